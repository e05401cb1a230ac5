"""Jobs on species occurrence records. Unless stated otherwise, duplicates and all versions of a record are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators.clustering import cluster_single_linkage
from geoloom.operators.layers import geocode, point_layer
from geoloom.operators.medians import geometric_medians
from geoloom.operators.skew import join_back
from geoloom.operators.spatial_join import count_in_polygons
from geoloom.operators.tables import aggregate, first_per_key, join_groups
from geoloom.plans.contours import with_contour_shape, with_nearest_contour
from geoloom.session import materialize
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

CLUSTER_RADIUS_DEGREES = 1
RICHNESS_STANDARD_ERROR = 0.02
TAXONOMY = (
    "kingdom",
    "phylum",
    "classname",
    "ordername",
    "family",
    "genus",
    "species",
    "scientificname",
)


def latest_versions(records: DataFrame) -> DataFrame:
    """Return the most recently interpreted record for each gbifid, treating null timestamps as the oldest."""
    return first_per_key(records, ["gbifid"], "lastinterpreted DESC NULLS LAST")


def occurrence_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of each occurrence record to a point layer, with its taxon's common names.

    Writes ``occurrences``, ``taxon_names`` and ``occurrences_set_aside``. The last holds superseded versions and
    duplicates, with each distinct row stored once and its count in ``n_rows``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    records = tables.read_checked("occurrences")
    names = tables.read_checked("vernacular_names")
    name_counts = aggregate(
        names.filter("vernacularname IS NOT NULL"),
        ["taxonid", "vernacularname"],
        "count(*) AS n",
    )
    name_list_expr = """listagg(concat(repeat(concat(vernacularname, ';'), int(n - 1)), vernacularname), ';')
        WITHIN GROUP (ORDER BY vernacularname) AS vernacularname"""
    taxon_names = store.write(
        "taxon_names", aggregate(name_counts, ["taxonid"], name_list_expr)
    )

    duplicate_counts = aggregate(records, ["gbifid"], "count(*) - 1 AS n_set_aside")
    latest = latest_versions(records).join(duplicate_counts, "gbifid")
    enriched = join_back(
        latest,
        taxon_names.withColumnRenamed("taxonid", "taxonkey"),
        ["taxonkey"],
        sample_from=records,
    )
    stored = store.write_layer(
        "occurrences",
        point_layer(geocode(enriched, "decimallongitude", "decimallatitude")),
    )

    latest_with_duplicates = stored.filter("n_set_aside > 0").selectExpr(
        "gbifid", "lastinterpreted AS latest"
    )
    versions = aggregate(
        join_groups(
            records.selectExpr("gbifid", "lastinterpreted", "struct(*) AS record"),
            latest_with_duplicates,
            ["gbifid"],
        ),
        ["gbifid", "lastinterpreted", "latest"],
        "any_value(record) AS record",
        "count(*) - IF(lastinterpreted <=> latest, 1, 0) AS n_rows",
    )
    store.write(
        "occurrences_set_aside",
        versions.filter("n_rows > 0").selectExpr("record.*", "n_rows"),
    )
    return stored.selectExpr(
        "gbifid",
        "n_set_aside",
        "taxonkey",
        "scientificname",
        "eventdate",
        "x",
        "y",
        "vernacularname",
    )


def preferred_vernacular(spark: SparkSession, source: str) -> DataFrame:
    """Return the first English common name for each taxon, in code point order."""
    english_names = Tables(spark, source).read("vernacular_names").filter("lang = 'en'")
    return aggregate(
        english_names, ["taxonid"], "min(vernacularname) AS vernacularname"
    )


def occurrences_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Count the records in each country polygon, using their coordinates rather than their reported country."""
    tables = Tables(spark, source)
    countries = tables.valid(
        "admin_areas", "layer = 'subunit'", "fid", "name", "iso_a2"
    )
    return count_in_polygons(tables.located("occurrences"), countries, "n_occurrences")


def occurrence_nearest_contour(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join each record to its nearest contour line at any distance. Writes the point layer ``occurrence_contours``."""
    tables = Tables(spark, source)
    records = with_nearest_contour(
        tables.located("occurrences", "true", "gbifid", *TAXONOMY), tables
    )
    stored = Store(spark, output).write_layer(
        "occurrence_contours", point_layer(records)
    )
    return stored.selectExpr("gbifid", "x", "y", "contour_fid", "elev", "distance")


def species_contour_labels(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """For each dataset and species, place a label on the contour nearest to the first record.

    Writes the line layer ``species_contour_labels`` with the scientific and English names.
    """
    tables = Tables(spark, source)
    english_names = preferred_vernacular(spark, source).withColumnRenamed(
        "taxonid", "taxonkey"
    )
    records = tables.located(
        "occurrences", "true", "gbifid", "datasetkey", "scientificname", "taxonkey"
    )
    records = join_back(records, english_names, ["taxonkey"])
    groups = aggregate(
        records,
        ["datasetkey", "scientificname"],
        "count(*) AS n_rows",
        "min(struct(gbifid, y, x)) AS earliest",
        "min(vernacularname) AS vname_en",
    )
    anchors = materialize(
        groups.selectExpr("* EXCEPT (earliest)", "earliest.x", "earliest.y")
    )
    labels = with_contour_shape(with_nearest_contour(anchors, tables), tables)
    stored = Store(spark, output).write_layer("species_contour_labels", labels)
    return stored.selectExpr(
        "datasetkey",
        "scientificname",
        "n_rows",
        "x",
        "y",
        "contour_fid",
        "distance",
        "vname_en",
    )


def occurrence_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Run single-linkage clustering on all records with a one-degree distance threshold."""
    records = geocode(
        Tables(spark, source).read("occurrences"), "decimallongitude", "decimallatitude"
    )
    return cluster_single_linkage(
        records.selectExpr("gbifid", "x", "y"), "gbifid", CLUSTER_RADIUS_DEGREES
    )


def species_medians(spark: SparkSession, source: str) -> DataFrame:
    """Compute each species' geometric median (a centre robust to outliers) and find the contour nearest to it."""
    tables = Tables(spark, source)
    medians = with_nearest_contour(
        geometric_medians(tables.located("occurrences"), ["species"]), tables
    )
    return medians.selectExpr(
        "species", "n_rows", "total_distance", "x", "y", "contour_fid"
    )


def species_richness_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct species in each one-degree cell, using a fixed-size sketch per cell."""
    records = Tables(spark, source).located("occurrences")
    return aggregate(
        records.selectExpr(
            "int(floor(x)) AS cell_i", "int(floor(y)) AS cell_j", "species"
        ),
        ["cell_i", "cell_j"],
        "count(*) AS n_rows",
        f"approx_count_distinct(species, {RICHNESS_STANDARD_ERROR}) AS n_species",
    )
