"""Tests for streaming jobs. Input rows are split randomly across files, some of which arrive after the first run."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from geoloom.plans.species import latest_versions
from geoloom.streaming import upserts, weather
from tests import shapes
from tests.frames import get_final_plan
from tests.world import (
    assert_rows_equal,
    collect,
    fields,
    group_rows,
    is_number,
    mean,
    filter_intersecting,
    position,
)

NUM_FILES = 4


@pytest.fixture
def run_in_instalments(spark, world, store, tmp_path, monkeypatch):
    """Return a runner that feeds a job over two runs, failing the first after a batch is written to force a replay."""
    monkeypatch.setattr(upserts, "MAX_PARTS", 2)
    original_upsert = upserts.UpsertTable.upsert

    def upsert_then_fail(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    def run(job, table_name):
        source_dir = tmp_path / "source"
        (source_dir / f"{table_name}.parquet").mkdir(parents=True)
        shutil.copy(f"{world.folder}/admin_areas.parquet", source_dir)
        rows = pq.read_table(f"{world.folder}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))

        def write_source_files(*file_indices):
            for index in file_indices:
                pq.write_table(
                    rows.take(shuffled_indices[index::NUM_FILES]),
                    source_dir / f"{table_name}.parquet" / f"{index}.parquet",
                )

        write_source_files(0, 1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(upserts.UpsertTable, "upsert", upsert_then_fail)
            job(spark, str(source_dir), store.folder, files_per_batch=1)
        write_source_files(*range(2, NUM_FILES))
        return collect(job(spark, str(source_dir), store.folder, files_per_batch=1))

    return run


def test_stream_latest_weather(world, run_in_instalments):
    expected = []
    for station_id, rows in group_rows(
        (r for r in world.records("reports") if r.station_id and r.observed_at),
        "station_id",
    ).items():
        latest = max(rows, key=lambda row: (row.observed_at, row.line_id))
        report = fields(
            latest, "observed_at", "latitude", "longitude", "temp", "wind_sp", "sky"
        )
        expected.append((station_id, *report, len({row.observed_at for row in rows})))
    actual = run_in_instalments(weather.stream_latest_weather, "feed_lines")
    assert_rows_equal(
        actual,
        "station_id observed_at latitude longitude temperature wind_sp sky n_times",
        expected,
    )


def test_stream_weather_by_subunit(world, run_in_instalments):
    distinct_reports = {
        repr(list(vars(row).values())[1:]): row for row in world.records("reports")
    }.values()
    subunits = world.valid("subunit")
    temps_by_subunit_hour = {}
    for row in distinct_reports:
        if row.observed_at and position(row.longitude, row.latitude):
            for subunit in filter_intersecting(
                shapes.point(row.longitude, row.latitude), subunits
            ):
                temps_by_subunit_hour.setdefault(
                    (subunit.fid, row.observed_at.replace(minute=0, second=0)), []
                ).append(row.temp)
    expected = []
    for group_key, temps in temps_by_subunit_hour.items():
        valid_temps = list(filter(is_number, temps))
        expected.append(
            (
                *group_key,
                len(temps),
                min(valid_temps, default=None),
                max(valid_temps, default=None),
                mean(valid_temps),
            )
        )
    actual = run_in_instalments(weather.stream_weather_by_subunit, "feed_lines")
    assert_rows_equal(
        actual, "subunit_fid hour_start n_reports min_temp max_temp mean_temp", expected
    )


def test_parts_merge_without_shuffle_and_compaction_skips_large_part(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_PARTS", 2)
    table = upserts.UpsertTable(store, "records", ["gbifid"], latest_versions)
    for batch_id, num_rows in enumerate([50_000, 10, 20]):
        table.upsert(
            spark.range(num_rows).selectExpr(
                "id AS gbifid", f"{batch_id} AS lastinterpreted"
            ),
            batch_id,
        )
    assert table._parts() == [range(0, 1), range(1, 3)]
    assert "Exchange" not in get_final_plan(table.read())
    assert dict(table.read().groupBy("lastinterpreted").count().collect()) == {
        0: 49_980,
        2: 20,
    }
