"""Expectations for job output tables. Every test that runs a job reads and validates these tables without Spark."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from geoloom.sources import schemas
from geoloom.sources.store import COMMIT_FILE, Store
from tests.world import ReferenceDataset, first_row_per_key, is_number

MERCATOR_OUTPUTS = """admin_areas_mercator boundary_extracts census_areas census_points extract_grid merged_layers
    neighbourhood_roads night_lights road_districts road_surfaces street_blocks street_layers street_polygons_repaired
    streets terrain_lines""".split()

# Maps each input table to the outputs that must preserve all of its attribute columns.
ATTRIBUTE_PRESERVING_OUTPUTS = {
    "admin_areas": """admin_areas admin_areas_mercator areas_simplified census_areas census_geographies counties
        elevation_bands""",
    "gazetteer": "gazetteer gazetteer_ranked gazetteer_subsets gazetteer_top",
    "map_features": "boundary_extracts census_points street_polygons street_polygons_rejected street_polygons_repaired",
    "occurrences": "occurrences occurrences_set_aside",
    "places": "places places_with_articles",
    "world_layers": """basin_cells basin_hillshade basin_terrain basins_cut_by_rivers classified_regions river_terrain
        rivers_by_subunit snapped_layers terrain_lines vector_layers vector_layers_skipped world_layers""",
}


def _count_bad_lines(world: ReferenceDataset, *source_names: str) -> int:
    lines = [(row.feed, row.line_no, "") for row in world.rows("feed_lines")]
    lines += [
        (row.file_name, row.line_no, row.line_text)
        for row in world.rows("lookup_lines")
    ]
    is_data_line = [
        (
            not text.startswith("#")
            if name.endswith(".txt")
            else name == "stations" or line_no > 1
        )
        for name, line_no, text in lines
        if name in source_names
    ]
    return sum(is_data_line) - sum(len(world.records(name)) for name in source_names)


def _make_row_counter(column: str, predicate=bool):
    return lambda world, rows: sum(
        bool(predicate(getattr(row, column))) for row in rows
    )


def _total(column: str):
    return lambda world, rows: sum(getattr(row, column) for row in rows)


def _members(world: ReferenceDataset, rows: list) -> int:
    return sum(len(row.shape.members) for row in rows)


# Expected row counts, given the reference dataset and job result, for outputs that are not 1:1 with the result rows.
# None skips the check: either the job's own test covers the row count, or the output has no fixed row granularity.
ROWS = {
    "articles": None,
    "articles_bad_lines": None,
    "atlas_pages": lambda world, rows: len(
        first_row_per_key(world.records("atlas_pages.csv"), "page")
    ),
    "census_bad_lines": lambda world, rows: _count_bad_lines(world, "attributes"),
    "collapsed_paths": _total("n_dropped"),
    "contour_bands": None,
    "contour_pieces": _total("n_pieces"),
    "countries": lambda world, rows: len(world.records("country_info.txt")),
    "country_top_peaks": _make_row_counter("mt_ranks"),
    "country_top_towns": _make_row_counter("pop_ranks"),
    "fact_sheets": _make_row_counter("is_object"),
    "fact_sheets_rejected": _make_row_counter(
        "is_object", lambda is_object: not is_object
    ),
    "gazetteer_bad_lookup_lines": lambda world, rows: _count_bad_lines(
        world, "feature_codes.txt", "country_info.txt"
    ),
    "gazetteer_top": _make_row_counter("is_top"),
    "indicator_bad_lines": lambda world, rows: _count_bad_lines(
        world, "basic_indicators.tsv", "macro_indicators.tsv"
    ),
    "occurrences_set_aside": None,
    "ocean_basins": None,
    "owned_cells": _total("n_cells"),
    "population_bands": _members,
    "population_smoothed": lambda world, rows: len(world.raster("population")[1]),
    "raster_catalog": lambda world, rows: len({row.raster for row in rows}),
    "regridded": None,
    "river_bands": None,
    "river_pieces": _members,
    "rivers_simplified": lambda world, rows: sum(
        is_number(river.upland_skm) and river.upland_skm >= 500
        for river in world.valid("river")
    ),
    "station_bad_lines": lambda world, rows: _count_bad_lines(
        world, "stations", "daily"
    ),
    "stations": lambda world, rows: len(world.records("stations")),
    "street_elements_rejected": None,
    "street_polygons": lambda world, rows: len(world.layer("polygons")),
    "street_polygons_rejected": _make_row_counter("status", "rejected".__eq__),
    "street_polygons_repaired": _make_row_counter("status", "rejected".__ne__),
    "streets": _members,
    "tagged_layers": lambda world, rows: len(world.rows("map_features")),
    "taxon_names": lambda world, rows: len(
        {
            row.taxonid
            for row in world.rows("vernacular_names")
            if row.vernacularname is not None
        }
    ),
    "temperature_model_errors": lambda world, rows: len({row.is_test for row in rows}),
    "terrain_lines": lambda world, rows: len({row.fid for row in rows}),
    "vector_layers": _make_row_counter("status", "loaded".__eq__),
    "vector_layers_skipped": _make_row_counter("status", "loaded".__ne__),
    "world_grid": lambda world, rows: 1800 * 900,
    "world_layers": lambda world, rows: len(world.rows("world_layers")),
}


def assert_stored_outputs(store: Store, world: ReferenceDataset, rows: list) -> None:
    commits = sorted(
        Path(store.folder.removeprefix("file:")).glob(f"*/v*/{COMMIT_FILE}")
    )
    for name, commit in {
        commit.parents[1].name: commit for commit in commits if commit.stat().st_size
    }.items():
        fields = {
            field["name"]: field["metadata"]
            for field in json.loads(commit.read_text())["fields"]
        }
        files = [pq.ParquetFile(path) for path in commit.parent.rglob("*.parquet")]
        if get_expected_count := ROWS.get(name, lambda world, rows: len(rows)):
            assert sum(file.metadata.num_rows for file in files) == get_expected_count(
                world, rows
            ), f"rows of {name}"
        for table, outputs in ATTRIBUTE_PRESERVING_OUTPUTS.items():
            missing_columns = set(schemas.TABLE_SCHEMAS[table]) - {
                "wkb_geometry",
                *fields,
            }
            assert (
                name not in outputs.split() or not missing_columns
            ), f"{name} lacks {missing_columns}"
        if {"geom", "srid"} <= set(fields):
            srid = 3857 if name in MERCATOR_OUTPUTS else 4326
            assert fields["geom"] == {"srid": srid}, f"SRID of {name}"
            assert all(
                set(file.read(["srid"])["srid"].to_pylist()) <= {srid} for file in files
            ), f"SRID of {name}"
