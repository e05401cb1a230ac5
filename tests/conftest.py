"""Shared fixtures. Tests that use ``world`` or ``run`` are parametrized over the datasets listed in ``--tables``."""

from __future__ import annotations

import inspect
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

import geoloom
from geoloom.operators import components, spatial_join
from geoloom.sources.store import Store
from tests.odd_world import write_input_tables
from tests.world import ReferenceDataset, collect

# One job per core operator. On the 'built' dataset, these always use the code paths for large inputs.
CORE_JOBS = """occurrences_per_country places_near_terrain occurrence_nearest_contour rivers_by_subunit
    polygon_self_overlaps dissolve_ecoregions highway_buffer_dissolve street_blocks occurrence_clusters
    place_delaunay_edges basin_terrain population_bands gridify_shared gazetteer_import map_layers_import
    tag_value_counts export_geojson_by_county dissolve_rivers""".split()


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built,sf0.001",
        help="comma-separated sets of tables: 'built' (tests/odd_world.py) or folders in TEST_DATA_DIR",
    )
    parser.addoption(
        "--at-scale",
        action="store_true",
        help="run every job through the code paths for large inputs",
    )


def pytest_generate_tests(metafunc):
    if "world" in metafunc.fixturenames:
        metafunc.parametrize(
            "world",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return geoloom.register(session)


@pytest.fixture(scope="session")
def world(request, tmp_path_factory):
    if request.param == "built":
        return ReferenceDataset(write_input_tables(tmp_path_factory.mktemp("built")))
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def written_rows(spark, monkeypatch):
    """Record the row count of every Parquet table the test writes, including intermediate tables."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.schema("unread int").parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values, and unset them after the test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
