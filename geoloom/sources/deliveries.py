"""Ingestion of supplier deliveries: text feeds, layers in other coordinate systems, and incremental appends."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoloom.filesystem import FileSystem
from geoloom.functions.geometry import POLYGONS, register
from geoloom.functions.sql import quote
from geoloom.operators.layers import (
    inspect_shapes,
    reproject,
    require_same_srid,
    get_srid,
    with_srid,
)
from geoloom.operators.ranking import add_row_number
from geoloom.operators.tables import assign, union_all
from geoloom.session import run_concurrently, materialize
from geoloom.sources import schemas
from geoloom.sources.store import Store
from geoloom.sources.text import Parsed, parse_by_header, read_lines

TABULAR_FEEDS = (*schemas.FEEDS, "articles")

_LINE_AUDIT_SCHEMA = "feed string, file_name string, file_line bigint, status string, field_values array<string>"


def load_feed_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the text files under ``<folder>/<feed>`` into the typed tables ``feeds/<feed>`` and return a line audit.

    Malformed lines go to ``feed_bad_lines/<feed>`` with their file, line number and error. The audit has one row per
    non-header line, with its ``feed``, ``file_name``, ``file_line``, ``status`` and, if loaded, ``field_values``.
    Files are read regardless of name and identified by their path relative to the feed directory. If a feed is an
    export, only its current version is read.
    """
    store = Store(spark, output)

    def load_feed(feed: str) -> DataFrame:
        feed_path = Store(spark, folder).location(feed) or f"{folder}/{feed}"
        lines = read_lines(spark, feed_path, schemas.FEED_ENCODINGS.get(feed, "UTF-8"))
        layout = schemas.FEEDS.get(feed)
        parsed = (
            layout.parse(lines)
            if layout
            else parse_by_header(lines, "\t", schemas.ARTICLE_COLUMNS)
        )
        parsed = Parsed(materialize(parsed.checked), parsed.columns)
        store.write(f"feeds/{feed}", parsed.records)
        store.write(f"feed_bad_lines/{feed}", parsed.bad_lines)
        return parsed.account.selectExpr(
            f"{quote(feed)} AS feed",
            "file_name",
            "line_no AS file_line",
            "IF(problem IS NULL, 'loaded', 'bad') AS status",
            "field_values",
        )

    available_feeds = [
        feed
        for feed in FileSystem(spark, folder).names(folder)
        if feed in TABULAR_FEEDS
    ]
    if not available_feeds:
        return spark.createDataFrame([], _LINE_AUDIT_SCHEMA)
    return union_all(
        *run_concurrently(
            spark, *(partial(load_feed, feed) for feed in available_feeds)
        )
    )


def import_projected_layers(
    spark: SparkSession,
    path: str,
    output: str | None,
    source_srid: int,
    target_srid: int,
) -> DataFrame:
    """Reproject a Parquet table of polygons, with ``layer`` and ``wkb_geometry`` columns, to the target SRID.

    Overwrites and returns the MultiPolygon layer ``projected_layers``, partitioned by layer. Rows whose geometry
    cannot be parsed as a polygon or cannot be reprojected go to ``projected_layers_skipped`` with their status.
    """
    store = Store(register(spark), output)
    raw_features = spark.read.parquet(path).drop("bbox", "srid")
    inspected = inspect_shapes(
        raw_features.selectExpr("*", "wkb_geometry AS _delivered"), POLYGONS
    )
    is_polygon = "status IN ('valid', 'self_crossing', 'invalid')"
    multipolygons = assign(
        inspected, geom=f"IF({is_polygon}, geo_multi(geom, {POLYGONS}), NULL)"
    )
    reprojected = materialize(
        reproject(with_srid(multipolygons, source_srid), target_srid)
    )
    skipped = reprojected.filter("geom IS NULL").selectExpr(
        "* EXCEPT (geom, bbox, status, _delivered)",
        "_delivered AS wkb_geometry",
        f"IF({is_polygon}, 'no_image', status) AS status",
    )
    layers = reprojected.filter("geom IS NOT NULL").drop("status", "_delivered")
    stored, _ = run_concurrently(
        spark,
        lambda: store.write_layer("projected_layers", layers, target_srid, ["layer"]),
        lambda: store.write("projected_layers_skipped", skipped),
    )
    return stored


def append_delivery(
    store: Store, layer_name: str, delivery: DataFrame, srid: int, order: str
) -> DataFrame:
    """Append a delivery to a stored layer, continuing its ``fid`` sequence without gaps, sorted by column ``order``.

    Returns the full layer. If ``srid`` does not match the layer's, raises ValueError reporting both SRIDs before
    any ids are assigned.
    """
    layer = store.read(layer_name)
    require_same_srid(srid, get_srid(layer))
    max_fid = layer.selectExpr("coalesce(max(fid), 0)").first()[0]
    numbered = add_row_number(delivery, "fid", [order])
    return store.append(
        layer_name, assign(numbered, fid=f"fid + {max_fid}", srid=str(srid))
    )
