"""Streaming jobs for weather reports.

Late reports are never dropped, so there is no watermark. The queries are stateless: each batch is deduplicated
against a bucketed table that stores one small key per record already counted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.text import nan_to_null
from geoloom.operators.layers import filter_located_points
from geoloom.operators.spatial_join import PolygonIndex
from geoloom.operators.tables import aggregate
from geoloom.session import run_concurrently, materialize, drop_materialized
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables
from geoloom.sources.text import Parsed
from geoloom.streaming.upserts import (
    FILES_PER_BATCH,
    UpsertTable,
    process_available_batches,
)

SECONDS_PER_HOUR = 3600
DIGEST_BYTES = 16

_REPORTS_FILTER = "feed = 'reports'"


def _filter_valid_reports(parsed: Parsed) -> DataFrame:
    return parsed.records.filter("station_id IS NOT NULL AND observed_at IS NOT NULL")


def _build_station_updates(reports: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Return one row per report, plus a count increment for each new (station, observation time) key."""
    report_expr = "struct(observed_at, line_id, latitude, longitude, temp AS temperature, wind_sp, sky) AS report"
    increments = new_keys.selectExpr("station_id", "1L AS n_times")
    return reports.selectExpr("station_id", report_expr).unionByName(
        increments, allowMissingColumns=True
    )


def _merge_station_updates(rows: DataFrame) -> DataFrame:
    return aggregate(
        rows, ["station_id"], "max(report) AS report", "sum(n_times) AS n_times"
    )


def get_bad_report_lines_table(store: Store) -> UpsertTable:
    """Return the append-only quarantine table for report lines that could not be parsed."""
    return UpsertTable(store, "weather_bad_lines", ["line_id"])


def stream_latest_weather(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each station's latest report into ``latest_weather``.

    A correction replaces the report with the same observation time. A late-arriving older report affects only
    ``n_times``, the count of distinct observation times. Malformed lines are quarantined in ``weather_bad_lines``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    stations_table = UpsertTable(
        store, "latest_weather", ["station_id"], _merge_station_updates
    )
    dedup_table = UpsertTable(
        store, "latest_weather_times", ["station_id", "observed_at"]
    )
    quarantine_table = get_bad_report_lines_table(store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = tables.feed("reports", batch)
        parsed = replace(lines, checked=materialize(lines.checked))
        reports = _filter_valid_reports(parsed)
        new_keys = materialize(
            dedup_table.unseen(reports.select("station_id", "observed_at"))
        )
        run_concurrently(
            batch.sparkSession,
            lambda: stations_table.upsert(
                _build_station_updates(reports, new_keys), batch_id
            ),
            lambda: quarantine_table.upsert(parsed.bad_lines, batch_id),
        )
        # Commit the deduplication keys last, so a replayed batch still sees its own keys as new.
        dedup_table.upsert(new_keys, batch_id)
        drop_materialized(parsed.checked, new_keys)

    def build_schema_template() -> DataFrame:
        reports = _filter_valid_reports(tables.feed("reports"))
        return _build_station_updates(reports, reports)

    process_available_batches(
        tables.stream("feed_lines", files_per_batch).filter(_REPORTS_FILTER),
        store,
        "latest_weather",
        process_batch,
    )
    latest_reports = stations_table.read(build_schema_template)
    return latest_reports.selectExpr("station_id", "report.*", "n_times").drop(
        "line_id"
    )


def _aggregate_hourly_totals(rows: DataFrame) -> DataFrame:
    return aggregate(
        rows,
        ["subunit_fid", "hour_start"],
        "sum(n_reports) AS n_reports",
        "min(min_temp) AS min_temp",
        "max(max_temp) AS max_temp",
        "sum(temp_sum) AS temp_sum",
        "sum(n_temps) AS n_temps",
    )


def stream_weather_by_subunit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain report counts and temperature statistics per country and UTC hour in ``hourly_weather``.

    Reports are deduplicated on all fields.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    subunit_index = PolygonIndex(
        tables.valid("admin_areas", "layer = 'subunit'", "fid AS subunit_fid")
    )
    hourly_table = UpsertTable(
        store, "hourly_weather", ["subunit_fid", "hour_start"], _aggregate_hourly_totals
    )
    dedup_table = UpsertTable(store, "hourly_weather_reports", ["digest"])

    def prepare_reports(parsed: Parsed) -> DataFrame:
        reports = parsed.records.filter("observed_at IS NOT NULL").drop("line_id")
        # Normalize before hashing: adding zero turns -0.0 into 0.0, and epoch microseconds are time zone independent.
        normalizers = {"double": "{} + 0", "timestamp": "unix_micros({})"}
        field_exprs = ", ".join(
            normalizers.get(data_type, "{}").format(name)
            for name, data_type in reports.dtypes
        )
        digest_expr = f"substring(unhex(sha2(to_json(struct({field_exprs})), 256)), 1, {DIGEST_BYTES}) AS digest"
        return filter_located_points(reports, "longitude", "latitude").selectExpr(
            digest_expr, "observed_at", "temp", "x", "y"
        )

    def build_hourly_updates(reports: DataFrame) -> DataFrame:
        temp_expr = nan_to_null("temp")
        epoch_seconds = "unix_seconds(observed_at)"
        return subunit_index.locate(reports).selectExpr(
            "subunit_fid",
            f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {SECONDS_PER_HOUR})) AS hour_start",
            "1L AS n_reports",
            *(
                f"{temp_expr} AS {name}"
                for name in ("min_temp", "max_temp", "temp_sum")
            ),
            f"bigint({temp_expr} IS NOT NULL) AS n_temps",
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_reports = materialize(
            dedup_table.unseen(prepare_reports(tables.feed("reports", batch)))
        )
        hourly_table.upsert(build_hourly_updates(new_reports), batch_id)
        dedup_table.upsert(new_reports.select("digest"), batch_id)
        drop_materialized(new_reports)

    process_available_batches(
        tables.stream("feed_lines", files_per_batch).filter(_REPORTS_FILTER),
        store,
        "hourly_weather",
        process_batch,
    )
    hourly_totals = hourly_table.read(
        lambda: build_hourly_updates(prepare_reports(tables.feed("reports")))
    )
    return hourly_totals.selectExpr(
        "* EXCEPT (temp_sum, n_temps)", "try_divide(temp_sum, n_temps) AS mean_temp"
    )
