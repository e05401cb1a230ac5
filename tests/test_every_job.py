import inspect
import threading
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from geoloom import cli, register
from geoloom.session import run_concurrently
from tests.odd_world import write_input_tables


def test_all_jobs_return_no_rows_for_empty_input(spark, tmp_path):
    source = str(write_input_tables(tmp_path, empty=True))
    jobs = cli.discover_jobs()

    def run_job(name):
        writes_output = "output" in inspect.signature(jobs[name]).parameters
        return jobs[name](
            spark, source, **({"output": str(tmp_path / name)} if writes_output else {})
        ).collect()

    with ThreadPoolExecutor(6) as pool:
        assert dict(zip(jobs, pool.map(run_job, jobs))) == dict.fromkeys(jobs, [])


def test_functions_can_be_registered_in_new_session(spark):
    new_session = register(spark.newSession())
    assert (
        new_session.range(0, 3, 1, 2)
        .selectExpr("sum(geo_centroid(geo_point(id, 0)).x)")
        .first()[0]
        == 3
    )


def test_cli_lists_jobs_and_functions(capsys):
    cli.main(["list"])
    cli.main(["functions"])
    stdout = capsys.readouterr().out
    assert "street_blocks: Build the blocks" in stdout and "geo_area(shape)" in stdout


def test_cli_writes_job_output(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "run",
            "river_terrain",
            "--source",
            str(write_input_tables(tmp_path)),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        pq.read_table(capsys.readouterr().out.strip().removeprefix("file:")).num_rows
        == 7
    )
    assert (tmp_path / "out" / "river_terrain" / "v00001").is_dir()


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = threading.Barrier(2, timeout=60)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "a",
        "b",
    ]
