"""Jobs that build page indexes for a printed atlas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from geoloom.functions import planar
from geoloom.functions.projections import MERCATOR
from geoloom.functions.sql import is_in
from geoloom.functions.text import coordinate_label, collect_sorted, nan_to_null
from geoloom.operators.layers import transform_points
from geoloom.operators.ranking import add_row_number
from geoloom.operators.spatial_join import join_points_to_boxes
from geoloom.operators.tables import aggregate, first_per_key, lookup, union_all
from geoloom.plans.contours import (
    NATURAL_CLASSES,
    with_contour_shape,
    with_nearest_contour,
)
from geoloom.session import materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

MAJOR_PLACES_FILTER = "scalerank BETWEEN 0 AND 4"


def _load_pages(tables: Tables) -> DataFrame:
    """Load one row per numbered page, with its Mercator ``bbox`` if the extents file has a valid one for its centre."""
    pages = first_per_key(
        tables.lookup("atlas_pages.csv").filter("page IS NOT NULL"), ["page"], "line_id"
    )
    is_valid_extent = (
        f"x_min <= {nan_to_null('x_max')} AND y_min <= {nan_to_null('y_max')}"
    )
    bbox_expr = f"IF({is_valid_extent}, {planar.box('x_min', 'y_min', 'x_max', 'y_max')}, NULL) AS bbox"
    join_keys = {axis: nan_to_null(axis) for axis in ("longitude", "latitude")}
    return materialize(
        lookup(
            pages.drop("line_id"),
            tables.lookup("atlas_extents.csv"),
            join_keys,
            bbox_expr,
            first_by="line_id",
        )
    )


def _join_points_to_pages(points: DataFrame, pages: DataFrame) -> DataFrame:
    """Project lon/lat points to Mercator and join each to every ``page`` that contains it."""
    return join_points_to_boxes(
        transform_points(points, MERCATOR.forward), pages.selectExpr("page", "bbox")
    )


def atlas_place_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the major places on each page, alphabetically and by descending population.

    The lists are merged into the output table ``atlas_pages``.
    """
    tables = Tables(spark, source)
    pages = _load_pages(tables)
    page_places = _join_points_to_pages(
        tables.located("places", MAJOR_PLACES_FILTER, "fid", "name", "pop_max"), pages
    )
    index = aggregate(
        page_places,
        ["page"],
        "count(*) AS n_places",
        f"{collect_sorted('name', 'name IS NULL')} AS by_name",
        f"{collect_sorted('name', '~pop_max', 'fid')} AS by_population",
    )
    index = materialize(index)
    Store(spark, output).merge("atlas_pages", pages, index, "page")
    return index


def atlas_peak_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank the peaks on each page by elevation and label them like ``Name 4000m (79.4W/43.7N)``.

    Each page's labels, in rank order, are merged into the output table ``atlas_pages``.
    """
    tables = Tables(spark, source)
    pages = _load_pages(tables)
    label = f"concat(name, ' ', coalesce(elevation, dem), 'm (', {coordinate_label('lon', 'lat')}, ')') AS peak_label"
    peaks = _join_points_to_pages(
        tables.located("gazetteer", "featurecode = 'MT'", "geonameid", "dem", label),
        pages,
    )
    ranked = add_row_number(
        peaks, "peak_rank", [desc_nulls_first("dem"), "geonameid"], ["page"]
    )
    labels = aggregate(
        ranked, ["page"], f"{collect_sorted('peak_label', 'peak_rank')} AS peak_labels"
    )
    Store(spark, output).merge("atlas_pages", pages, labels, "page")
    return ranked.selectExpr(
        "page", "geonameid", "int(peak_rank) AS peak_rank", "peak_label"
    )


def window_contour_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Select the contours on which to place species and natural feature type labels in each map window.

    Each label uses the contour nearest to its lowest-ID record in the window. ``windows`` has ``page`` and Mercator
    ``bbox`` columns, and defaults to the atlas pages. Writes the line layer ``window_contours``, partitioned by page.
    """
    tables = Tables(spark, source)
    feature_label = "concat(featureclass, '.', featurecode) AS label"
    is_natural = is_in("featureclass", NATURAL_CLASSES)
    records = union_all(
        tables.located(
            "occurrences",
            "true",
            "'species' AS theme",
            "scientificname AS label",
            "gbifid AS id",
        ),
        tables.located(
            "gazetteer",
            is_natural,
            "'features' AS theme",
            feature_label,
            "geonameid AS id",
        ),
    )
    pages = _load_pages(tables) if windows is None else windows
    page_records = _join_points_to_pages(
        records.selectExpr("*", "struct(id, y, x) AS record"), pages
    )
    labels = aggregate(
        page_records,
        ["page", "theme", "label"],
        "count(*) AS n_rows",
        "min(record) AS earliest",
    )
    anchors = materialize(
        labels.selectExpr("* EXCEPT (earliest)", "earliest.x", "earliest.y")
    )
    lines = with_contour_shape(with_nearest_contour(anchors, tables), tables).hint(
        "rebalance", "page"
    )
    stored = Store(spark, output).write_layer(
        "window_contours", lines, partition_by=["page"]
    )
    return stored.selectExpr(*anchors.columns, "contour_fid", "distance")
