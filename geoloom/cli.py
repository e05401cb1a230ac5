"""Command-line interface, e.g. ``python -m geoloom list`` or ``python -m geoloom run JOB --source DIR --output DIR``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from geoloom import plans, streaming
from geoloom.functions.geometry import FUNCTIONS, register
from geoloom.functions.projections import WGS84_SRID
from geoloom.functions.sql import quote
from geoloom.operators.grids import Grid
from geoloom.operators.rasters import get_raster_grids
from geoloom.operators.regridding import KERNELS, regrid
from geoloom.plans.rasters import write_contour_map
from geoloom.session import build_session
from geoloom.sources.deliveries import import_projected_layers, load_feed_files
from geoloom.sources.inserts import insert_idempotent
from geoloom.sources.json_documents import load_json_folder
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables
from geoloom.sources.vector_files import FORMATS, import_vector_file
from geoloom.sources.xyz import import_xyz_rasters

MAX_DISPLAY_ROWS = 100


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions taking ``(spark, source, ...)`` in the plan and streaming modules."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    options = _build_parser(sorted(jobs)).parse_args(argv)
    if options.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    elif options.command == "functions":
        for spec in (spec for specs in FUNCTIONS.values() for spec in specs):
            print(f"geo_{spec.name}({spec.parameters}): {spec.meaning}")
    elif options.command == "run":
        print(run_job(jobs[options.job], options.source, options.output))
    else:
        options.action(register(build_session(f"geoloom {options.command}")), options)


def run_job(job: Callable[..., DataFrame], source: str, output: str) -> str:
    """Run a job and return the folder of its stored result."""
    spark = build_session(f"geoloom {job.__name__}")
    accepts_output = "output" in inspect.signature(job).parameters
    store = Store(spark, output)
    table_name = f"results/{job.__name__}"
    store.write(
        table_name, job(spark, source, output) if accepts_output else job(spark, source)
    )
    return store.location(table_name)


def _build_parser(job_names: Sequence[str]) -> ArgumentParser:
    parser = ArgumentParser(
        prog="geoloom", description="Spatial analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")
    subparsers.add_parser("functions", help="List the geo_* SQL functions.")

    def add_command(name: str, action: Callable, source_help: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=inspect.getdoc(action))
        subparser.set_defaults(action=action)
        subparser.add_argument("--source", required=True, help=source_help)
        subparser.add_argument(
            "--output", required=True, help="the folder for stored tables and exports"
        )
        return subparser

    add_command(
        "run", run_job, "the folder of the input tables or text files"
    ).add_argument("job", choices=job_names, metavar="JOB")
    add_command("load", _load, "the folder with one folder of files per feed")
    add_command("load-json", _load_json, "a folder of JSON files")
    add_command("import-xyz", _import_xyz, "a folder of XYZ files").add_argument(
        "--srid", type=int, default=WGS84_SRID
    )

    reproject_parser = add_command(
        "reproject",
        _reproject,
        "a Parquet table with the columns layer and wkb_geometry",
    )
    vector_parser = add_command(
        "import-vector", _import_vector, "a file, or a folder of files"
    )
    vector_parser.add_argument("--format", required=True, choices=FORMATS)
    vector_parser.add_argument(
        "--type",
        nargs=2,
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "SQL_TYPE"),
    )
    for subparser in (reproject_parser, vector_parser):
        subparser.add_argument("--source-srid", required=True, type=int)
        subparser.add_argument("--target-srid", required=True, type=int)

    regrid_parser = add_command(
        "regrid", _regrid, "the folder of the input tables, or the output of import-xyz"
    )
    regrid_parser.add_argument(
        "--pixel", required=True, nargs=2, type=float, metavar=("WIDTH", "HEIGHT")
    )
    regrid_parser.add_argument(
        "--origin",
        nargs=2,
        type=float,
        metavar=("WEST", "NORTH"),
        help="by default the raster's",
    )
    regrid_parser.add_argument("--kernel", choices=KERNELS, default="bilinear")
    contours_parser = add_command(
        "contours",
        _contours,
        "the folder of the input tables, or the output of import-xyz or regrid",
    )
    contours_parser.add_argument("--levels", required=True, nargs="+", type=float)
    for subparser in (regrid_parser, contours_parser):
        subparser.add_argument("--raster", required=True)

    insert_parser = add_command(
        "insert",
        _insert,
        "a Parquet table with the layer's columns but for its serial id",
    )
    insert_parser.add_argument(
        "--layer", required=True, help="the name of a layer in OUTPUT"
    )
    insert_parser.add_argument(
        "--key",
        required=True,
        help="the name by which a retry of this delivery is known",
    )
    insert_parser.add_argument(
        "--order", required=True, help="the column by which the rows are numbered"
    )
    insert_parser.add_argument(
        "--serial", default="fid", help="the column of the serial id"
    )
    return parser


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the text files in SOURCE/<feed> into typed tables."""
    _show_counts(
        load_feed_files(spark, options.source, options.output), "feed", "status"
    )


def _load_json(spark: SparkSession, options: Namespace) -> None:
    """Load JSON files as parsed documents, and list their key paths."""
    load_json_folder(spark, options.source, options.output).orderBy(
        "path", "json_type"
    ).show(MAX_DISPLAY_ROWS, False)


def _import_xyz(spark: SparkSession, options: Namespace) -> None:
    """Import rasters from 'x y value' lines and infer their grids."""
    pixels_df = import_xyz_rasters(spark, options.source, options.output, options.srid)
    _show_counts(pixels_df, "raster", "pixel_width", "pixel_height", "n_rejected")


def _reproject(spark: SparkSession, options: Namespace) -> None:
    """Import polygon layers and reproject them to another coordinate system."""
    import_projected_layers(
        spark, options.source, options.output, options.source_srid, options.target_srid
    )


def _import_vector(spark: SparkSession, options: Namespace) -> None:
    """Import GeoJSON, or CSV with WKT, into point, line and polygon layers."""
    srids = (options.source_srid, options.target_srid)
    features_df = import_vector_file(
        spark,
        options.source,
        options.format,
        *srids,
        options.output,
        dict(options.type),
    )
    _show_counts(features_df, "layer_name", "status")


def _regrid(spark: SparkSession, options: Namespace) -> None:
    """Resample a raster to another pixel size and origin."""
    strips_df, grid, srid = _read_raster(spark, options)
    target_grid = Grid(
        *(options.origin or (grid.x0, grid.y0)), options.pixel[0], -options.pixel[1]
    )
    metadata_exprs = (f"{quote(options.raster)} AS raster", f"{srid} AS srid")
    resampled_df = regrid(strips_df, grid, target_grid, options.kernel)
    Store(spark, options.output).write(
        "regridded", resampled_df.selectExpr("*", *metadata_exprs)
    )


def _contours(spark: SparkSession, options: Namespace) -> None:
    """Generate contour lines and contour bands from a raster."""
    strips_df, grid, srid = _read_raster(spark, options)
    _show_counts(
        write_contour_map(
            Store(spark, options.output), strips_df, grid, options.levels, srid
        ),
        "elev",
    )


def _insert(spark: SparkSession, options: Namespace) -> None:
    """Idempotently insert a batch into a stored layer."""
    store = Store(spark, options.output)
    batch_df = spark.read.parquet(options.source)
    result = insert_idempotent(
        store, options.layer, batch_df, options.key, options.order, options.serial
    )
    if result.status == "conflict":
        raise SystemExit(f"conflict: the key {result.key} belongs to other rows")
    print(f"{result.status}: {len(result.serials)} rows added")


def _read_raster(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, Grid, int]:
    """Return a raster's strips, grid and SRID from the first table that exists: imported, resampled, then input."""
    store = Store(spark, options.source)
    stored_table = next(filter(store.location, ("rasters", "regridded")), None)
    strips_df = (
        store.read(stored_table)
        if stored_table
        else Tables(spark, options.source).read("raster_strips")
    )
    strips_df = strips_df.filter(f"raster = {quote(options.raster)}")
    grids = get_raster_grids(strips_df, [options.raster])
    if not grids:
        raise SystemExit(f"{options.source} holds no raster {options.raster}")
    return (
        strips_df,
        grids[options.raster],
        strips_df.first().srid if stored_table else WGS84_SRID,
    )


def _show_counts(rows: DataFrame, *by: str) -> None:
    rows.groupBy(*by).count().orderBy(*by).show(MAX_DISPLAY_ROWS, False)
