"""Streaming upserts of new and updated species occurrence records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators.layers import geocode, point_layer
from geoloom.operators.spatial_join import PolygonIndex
from geoloom.operators.tables import aggregate
from geoloom.plans.species import latest_versions
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables
from geoloom.streaming.upserts import (
    FILES_PER_BATCH,
    UpsertTable,
    process_available_batches,
)


def stream_occurrence_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest version of each record into ``current_occurrences`` as a point with its country.

    A late-arriving older version never overwrites a newer one.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    subunit_index = PolygonIndex(
        tables.valid("admin_areas", "layer = 'subunit'", "fid AS subunit_fid")
    )
    occurrences_table = UpsertTable(
        store, "current_occurrences", ["gbifid"], latest_versions
    )

    def with_country(records: DataFrame) -> DataFrame:
        points = geocode(records, "decimallongitude", "decimallatitude")
        # Look up countries on a narrow projection and join back on gbifid, so the wide records are shuffled only once.
        latest_match_expr = (
            "max(struct(lastinterpreted, ~subunit_fid, subunit_fid)) AS hit"
        )
        versions = points.selectExpr("gbifid", "lastinterpreted", "x", "y").distinct()
        matches = aggregate(
            subunit_index.locate(versions), ["gbifid"], latest_match_expr
        )
        country_expr = "IF(hit.lastinterpreted <=> lastinterpreted, hit.subunit_fid, NULL) AS subunit_fid"
        return point_layer(
            latest_versions(points)
            .join(matches, "gbifid", "left")
            .selectExpr("* EXCEPT (hit)", country_expr)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        occurrences_table.upsert(with_country(batch), batch_id)

    process_available_batches(
        tables.stream("occurrences", files_per_batch),
        store,
        "current_occurrences",
        process_batch,
    )
    occurrences = occurrences_table.read(
        lambda: with_country(tables.read("occurrences"))
    )
    return occurrences.selectExpr(
        "gbifid", "lastinterpreted", "taxonkey", "x", "y", "subunit_fid"
    )
