"""Batch jobs on weather stations, their daily climate records and their reports."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.geometry import line_between
from geoloom.functions.planar import located
from geoloom.functions.sql import double
from geoloom.functions.text import row_json
from geoloom.operators.layers import (
    geocode,
    filter_located_points,
    point_layer,
    with_shape,
)
from geoloom.operators.nearest import nearest
from geoloom.operators.ranking import add_row_number
from geoloom.operators.tables import aggregate, first_per_key, lookup
from geoloom.plans.contours import with_nearest_contour
from geoloom.session import run_concurrently, materialize, materialize_and_count
from geoloom.sources.schemas import DAYS
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

CALLOUT_OFFSET_DEGREES = 0.1
MISSING_VALUE = -9999
UNKNOWN_ELEVATION = "-999.9D"
LATEST_REPORT_FIRST = "observed_at DESC, line_id DESC"

_DAILY_VALUES_EXPR = f"array({', '.join(f'value{day}' for day in DAYS)})"
_DAILY_QUALITY_FLAGS_EXPR = f"array({', '.join(f'qflag{day}' for day in DAYS)})"


def station_observations_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the daily climate files and station list, and enrich each station-month with station name and location.

    Writes the point layers ``stations`` and ``station_observations``, and the table ``station_bad_lines``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    station_feed = tables.feed("stations")
    daily_feed = tables.feed("daily")
    stations, station_months, _ = run_concurrently(
        spark,
        lambda: store.write_layer(
            "stations",
            point_layer(geocode(station_feed.records, "longitude", "latitude")),
        ),
        lambda: add_row_number(daily_feed.records, "fid"),
        lambda: store.write(
            "station_bad_lines", station_feed.bad_lines.union(daily_feed.bad_lines)
        ),
    )
    location_cols = ("latitude", "longitude", "elevation")
    enriched = lookup(
        station_months,
        stations,
        {"id": "id"},
        "name AS station",
        *location_cols,
        "geom",
        "bbox",
        first_by="line_id",
    )
    return store.write_layer("station_observations", enriched).selectExpr(
        "line_id",
        "id AS station_id",
        "year AS obs_year",
        "month AS obs_month",
        "element AS element_code",
        f"{_DAILY_VALUES_EXPR} AS day_values",
        f"size(array_compact({_DAILY_QUALITY_FLAGS_EXPR})) AS n_flagged",
        "station",
        *location_cols,
    )


def station_callouts(spark: SparkSession, source: str) -> DataFrame:
    """Return each listed station's label, a short eastward callout line to the label, and its nearest contour."""
    tables = Tables(spark, source)
    stations = first_per_key(
        tables.feed("stations").records.filter("id IS NOT NULL"), ["id"], "line_id"
    )
    label_parts = ", ".join(
        f"coalesce(string({name}), '')"
        for name in ("id", "name", "latitude", "longitude", "elevation")
    )
    points = filter_located_points(stations, "longitude", "latitude")
    labelled = materialize(
        points.selectExpr(
            "id AS station_id", f"concat_ws(';', {label_parts}) AS label", "x", "y"
        )
    )
    callout_expr = line_between("x", "y", f"x + {double(CALLOUT_OFFSET_DEGREES)}", "y")
    return with_nearest_contour(labelled, tables).selectExpr(
        "station_id", "label", "contour_fid", "elev", f"geo_wkt({callout_expr}) AS wkt"
    )


def place_weather_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Link each place to its nearest reporting station and export that station's latest weather as an HTML paragraph.

    Writes the line layer ``place_station_links`` and the text files ``place_weather_html``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    reports = tables.feed("reports").records.filter(
        "station_id IS NOT NULL AND observed_at IS NOT NULL"
    )
    latest_reports = first_per_key(
        filter_located_points(reports, "longitude", "latitude"),
        ["station_id"],
        LATEST_REPORT_FIRST,
    )
    stations = point_layer(latest_reports).selectExpr(
        "station_id",
        "longitude",
        "latitude",
        "temp",
        "wind_sp",
        "wx",
        "sky",
        "geom",
        "bbox",
    )
    matched_places = nearest(
        point_layer(tables.located("places", "true", "fid", "nameascii")), stations
    )
    links = with_shape(
        matched_places, line_between("x", "y", "longitude", "latitude")
    ).selectExpr(
        "fid",
        "station_id",
        "distance",
        "temp AS temperature",
        "regexp_replace(regexp_replace(wx, '[A-Za-z0-9_]{2}', '$0 '), ' +', ' ') AS wx_spaced",
        f"concat('<p>', {row_json('nameascii', 'station_id', 'temp', 'wind_sp', 'sky')}, '</p>') AS html",
        "geom",
        "bbox",
    )
    stored = store.write_layer("place_station_links", links)
    store.publish("place_weather_html", stored.selectExpr("html").write.text)
    return stored.selectExpr("* EXCEPT (geom, bbox, srid)", "geo_wkt(geom) AS wkt")


def _compute_monthly_highs(tables: Tables) -> DataFrame:
    """Return each station-month's mean daily maximum in degrees, over valid readings, with the station's location."""
    valid_readings_expr = f"""array_compact(zip_with({_DAILY_VALUES_EXPR}, {_DAILY_QUALITY_FLAGS_EXPR},
        (value, failure) -> IF(failure IS NULL AND value <> {MISSING_VALUE}, value, NULL)))"""
    station_months = tables.feed("daily").records.filter(
        "element = 'TMAX' AND month BETWEEN 1 AND 12"
    )
    location_cols = ("latitude", "longitude", "elevation")
    enriched = lookup(
        station_months.selectExpr(
            "line_id", "id", "month", f"{valid_readings_expr} AS good_days"
        ),
        tables.feed("stations").records,
        {"id": "id"},
        *location_cols,
        first_by="line_id",
    )
    has_elevation = (
        f"elevation <> {UNKNOWN_ELEVATION} AND abs(elevation) < double('inf')"
    )
    return enriched.filter(
        f"size(good_days) > 0 AND {located('longitude', 'latitude')} AND {has_elevation}"
    ).selectExpr(
        "line_id",
        "right(id, 1) IN ('0', '5') AS is_test",
        "try_divide(aggregate(good_days, 0L, (total, value) -> total + value), size(good_days)) / 10 AS observed",
        "month",
        *location_cols,
    )


def build_temperature_pipeline() -> Pipeline:
    """Build a ridge regression pipeline on elevation, location and seasonal terms that interact with latitude."""
    feature_exprs = ["elevation", "latitude", "abs(latitude)", "latitude * latitude"]
    for trig_fn in ("sin", "cos"):
        season_expr = f"{trig_fn}(month * pi() / 6)"
        feature_exprs += [
            f"{trig_fn}(radians(longitude))",
            season_expr,
            f"{season_expr} * latitude",
            f"{season_expr} * sign(latitude)",
        ]
    feature_cols = [f"term{index}" for index in range(len(feature_exprs))]
    select_list = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(feature_exprs, feature_cols)
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LinearRegression(
                labelCol="observed",
                predictionCol="predicted",
                regParam=0.02,
                solver="normal",
            ),
        ]
    )


def station_temperature_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a model of monthly highs from location, elevation and season, and evaluate it on held-out stations.

    Stations whose id ends in 0 or 5 form the test set. Saves ``temperature_model`` and writes the training and test
    RMSE to ``temperature_model_errors``, alongside that of a baseline that always predicts the training mean.
    """
    monthly_highs, n_training = materialize_and_count(
        _compute_monthly_highs(Tables(spark, source)), "NOT is_test"
    )
    if n_training == 0:
        return monthly_highs.selectExpr(
            "line_id", "is_test", "observed", "double(NULL) AS predicted"
        )
    training = monthly_highs.filter("NOT is_test")
    store = Store(spark, output)
    model, (training_mean,) = run_concurrently(
        spark,
        lambda: build_temperature_pipeline().fit(training),
        lambda: training.selectExpr("avg(observed)").first(),
    )
    predictions = model.transform(monthly_highs).selectExpr(
        "line_id", "is_test", "observed", "predicted"
    )
    metrics = aggregate(
        predictions,
        ["is_test"],
        "count(*) AS n_rows",
        "sqrt(avg(pow(predicted - observed, 2))) AS rmse",
        f"sqrt(avg(pow({double(training_mean)} - observed, 2))) AS baseline_rmse",
    )
    run_concurrently(
        spark,
        lambda: store.publish("temperature_model", model.save),
        lambda: store.write("temperature_model_errors", metrics),
    )
    return predictions
