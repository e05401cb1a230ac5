"""Jobs on the free-form tags of street-map features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.sql import evaluate_once, quote
from geoloom.functions.tags import parse_tags, tag_is_true, parse_tag_integer
from geoloom.functions.text import guarded_cast
from geoloom.operators.tables import aggregate
from geoloom.session import repartition_small_scan
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables

# SQL predicate for each theme, evaluated against a feature's columns and its parsed ``tags``.
THEME_FILTERS = {
    "parks": "layer = 'polygons' AND tags['protection_title'] IN ('State Park', 'National Park')",
    "stations": "layer = 'points' AND tags['public_transport'] = 'station'",
    "subway": """layer = 'points' AND contains(other_tags, 'station"=>"subway"')""",
    "neighbourhoods": "layer = 'points' AND place = 'neighbourhood'",
    "construction": "layer = 'polygons' AND contains(other_tags, 'construction')",
    "accessible": f"""layer = 'points' AND {tag_is_true("tags['wheelchair']")}""",
}

_USAGE_AGGREGATES = ("count(*) AS n_features", "count(name) AS n_named")


def _read_features_with_tags(
    spark: SparkSession, source: str, condition: str
) -> DataFrame:
    features = repartition_small_scan(
        Tables(spark, source).read("map_features").filter(condition)
    )
    return features.selectExpr("*", evaluate_once(parse_tags("other_tags"), "tags"))


def tag_key_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count how often each tag key is used in each layer. Writes ``tagged_layers``, with the tags as a map."""
    features = (
        _read_features_with_tags(spark, source, "true")
        .drop("other_tags")
        .withColumnRenamed("tags", "other_tags")
    )
    stored = Store(spark, output).write("tagged_layers", features, ["layer"])
    tag_keys = stored.selectExpr(
        "layer", "name", "explode(map_keys(other_tags)) AS tag_key"
    )
    return aggregate(tag_keys, ["layer", "tag_key"], *_USAGE_AGGREGATES)


def tag_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count point features by tag key and value, such as cuisine or amenity type."""
    points = _read_features_with_tags(
        spark, source, "layer = 'points' AND other_tags IS NOT NULL"
    )
    return aggregate(
        points.selectExpr("name", "explode(tags) AS (tag_key, tag_value)"),
        ["tag_key", "tag_value"],
        *_USAGE_AGGREGATES,
    )


def landuse_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count polygons by land use in each extract, most frequent first, to help choose which land uses to colour."""
    polygons = (
        Tables(spark, source)
        .read("map_features")
        .filter("layer = 'polygons' AND landuse IS NOT NULL")
    )
    counts = aggregate(polygons, ["extract_name", "landuse"], "count(*) AS n_polygons")
    return counts.orderBy(
        "extract_name", "n_polygons", "landuse", ascending=[True, False, True]
    )


def building_heights(spark: SparkSession, source: str) -> DataFrame:
    """Parse integer heights and floor counts from free-text building tags."""
    buildings = _read_features_with_tags(
        spark,
        source,
        "layer = 'polygons' AND building IS NOT NULL AND other_tags IS NOT NULL",
    )
    raw_values = buildings.selectExpr(
        "fid",
        "tags['height'] AS height",
        "tags['levels'] AS levels",
        "tags['building:levels'] AS floors",
    )
    return raw_values.filter("coalesce(height, levels, floors) IS NOT NULL").selectExpr(
        "fid",
        f"coalesce({parse_tag_integer('height')}, {parse_tag_integer('levels')}) AS height",
        f"{guarded_cast('floors', '[0-9]+', 'int')} AS floors",
    )


def thematic_layers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign features to all matching themes in THEME_FILTERS in one scan. Writes ``themes``, partitioned by theme."""
    theme_exprs = ", ".join(
        f"IF({condition}, {quote(theme)}, NULL)"
        for theme, condition in THEME_FILTERS.items()
    )
    features = _read_features_with_tags(
        spark, source, "layer IN ('points', 'polygons')"
    )
    themed = features.selectExpr(
        "* EXCEPT (tags)", f"explode(array({theme_exprs})) AS theme"
    ).filter("theme IS NOT NULL")
    return (
        Store(spark, output)
        .write("themes", themed, ["theme"])
        .selectExpr("theme", "fid", "osm_id", "name")
    )
