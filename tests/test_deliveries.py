"""Tests for text file ingestion, reprojection and incremental appends."""

import shutil

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from geoloom import cli
from geoloom.functions.projections import STANDARD_PROJECTIONS, LambertConic
from geoloom.operators.layers import point_layer
from geoloom.plans import gazetteer, maintenance, places, street_map, weather
from geoloom.sources.deliveries import append_delivery, load_feed_files
from tests import shapes
from tests.frames import make_dataframe, points
from tests.odd_world import map_features, write_table, write_input_tables
from tests.world import ReferenceDataset, assert_rows_equal, collect, group_rows


@pytest.fixture(scope="module")
def built(tmp_path_factory):
    return ReferenceDataset(write_input_tables(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="module")
def text_files(built, tmp_path_factory):
    """Export the reference dataset with its feeds, lookups and places as text files."""
    folder = tmp_path_factory.mktemp("files")
    lines_by_path = {
        f"feeds/{feed}/{name}": [row.line_bytes for row in rows]
        for (feed, name), rows in group_rows(
            built.rows("feed_lines"), "feed", "file_name"
        ).items()
    }
    for name, rows in group_rows(built.rows("lookup_lines"), "file_name").items():
        lines_by_path[f"lookups/{name}"] = [row.line_text.encode() for row in rows]
    for path, lines in lines_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(b"".join(line + b"\n" for line in lines))
    table = folder / "places.csv"
    pyarrow.csv.write_csv(pq.read_table(f"{built.folder}/places.parquet"), table)
    table.write_bytes(
        table.read_bytes()
        .replace(b",nan", b",NaN")
        .replace(b"two\n", b"two ")
        .replace(b"\r", b"")
    )
    for table in ("gazetteer", "alt_names"):
        shutil.copy(f"{built.folder}/{table}.parquet", folder)
    return folder


@pytest.mark.parametrize(
    "job",
    [
        weather.station_observations_import,
        places.article_links_import,
        gazetteer.gazetteer_import,
    ],
)
def test_import_jobs_return_same_rows_for_text_and_parquet_sources(
    spark, built, text_files, job
):
    parquet_df, text_df = (
        job(spark, str(source)).drop("line_id") for source in (built.folder, text_files)
    )
    assert (
        sorted(map(repr, text_df.collect()))
        == sorted(map(repr, parquet_df.collect()))
        != []
    )


def test_load_feed_files_reports_status_for_every_line(spark, built, text_files, store):
    audit_rows = collect(load_feed_files(spark, f"{text_files}/feeds", store.folder))
    for feed in ("stations", "daily", "reports", "attributes"):
        valid_ids = {record.line_id for record in built.records(feed)}
        header_count = 0 if feed == "stations" else 1
        lines = [
            row
            for row in built.rows("feed_lines")
            if row.feed == feed and row.line_no > header_count
        ]
        expected = [
            (
                row.file_name,
                row.line_no,
                "loaded" if row.line_id in valid_ids else "bad",
            )
            for row in lines
        ]
        assert_rows_equal(
            (row for row in audit_rows if row.feed == feed),
            "file_name file_line status",
            expected,
        )
        assert store.read(f"feeds/{feed}").count() == len(valid_ids)
        assert store.read(f"feed_bad_lines/{feed}").count() == len(lines) - len(
            valid_ids
        )
    assert all(
        (row.field_values is None) == (row.status == "bad") for row in audit_rows
    )
    assert ["E2", 'The "Gap"', "1234567890123456789", None] in [
        row.field_values for row in audit_rows
    ]


SOUTHERN_LAMBERT_CONIC = LambertConic(6_378_137, 1 / 298.257222101, (-18, -36), 134, 0)


@pytest.mark.parametrize(
    "projection",
    [*STANDARD_PROJECTIONS.values(), SOUTHERN_LAMBERT_CONIC],
    ids=lambda p: type(p).__name__,
)
def test_projection_round_trips_coordinates(spark, projection):
    coords = [
        (x, y)
        for x in (-179, -91.5, 0, 0.001, 120)
        for y in (-80, -30, 0, 0.001, 49, 85)
    ]
    projected_df = points(spark, coords).selectExpr(
        "id", f"inline(array({projection.forward('x', 'y')}))"
    )
    round_trip_df = projected_df.selectExpr(
        "id", f"inline(array({projection.inverse('x', 'y')}))"
    )
    assert_rows_equal(
        collect(round_trip_df),
        "id x y",
        [(k, *xy) for k, xy in enumerate(coords)],
        within=1e-6,
    )


def test_cli_reprojects_layer_from_lambert_to_mercator(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    origin_wkb = shapes.to_wkb(
        shapes.polygon(
            (6_200_000, 3_000_000), (6_200_100, 3_000_000), (6_200_000, 3_000_100)
        )
    )
    make_dataframe(
        spark, layer=["block"] * 2, wkb_geometry=[origin_wkb, b"\x01"]
    ).write.parquet(f"{tmp_path}/delivery")
    srid_args = ["--source-srid", "3347", "--target-srid", "3857"]
    cli.main(
        [
            "reproject",
            "--source",
            f"{tmp_path}/delivery",
            "--output",
            store.folder,
            *srid_args,
        ]
    )
    (block,) = collect(store.read("projected_layers"))
    shape = shapes.from_wkb(block.geom)
    assert (block.srid, shape.kind) == (3857, "MULTIPOLYGON")
    assert shape.vertices[0] == pytest.approx(
        shapes.mercator(-(91 + 52 / 60), 63.390675), abs=1e-6
    )
    assert_rows_equal(
        collect(store.read("projected_layers_skipped")),
        "wkb_geometry status",
        [(b"\x01", "unreadable")],
    )


def test_ingest_reprojects_layers_to_target_srid(spark, built, store):
    ingested_df = maintenance.vector_layer_ingest(
        spark, built.folder, store.folder, target_srid=3857
    )
    shapes_by_fid = {row.fid: row.shape for row in collect(ingested_df)}
    for river in built.valid("river"):
        assert shapes_by_fid[river.fid].vertices == pytest.approx(
            river.shape.moved(shapes.mercator).vertices, abs=1e-6
        )


def test_append_delivery_continues_id_sequence_and_rejects_srid_mismatch(spark, store):
    first_df, second_df = (
        point_layer(points(spark, [(k, k) for k in range(count)])) for count in (2, 3)
    )
    store.write_layer("wells", first_df.limit(0).selectExpr("*", "0L AS fid"))
    append_delivery(store, "wells", first_df, 4326, "id")
    with pytest.raises(ValueError, match="3857 .* 4326"):
        append_delivery(store, "wells", second_df, 3857, "id")
    result_df = append_delivery(store, "wells", second_df, 4326, "id")
    assert_rows_equal(
        collect(result_df),
        "fid id srid",
        [(k + 1, key, 4326) for k, key in enumerate([0, 1, 0, 1, 2])],
    )


def test_rerun_reflects_source_changes(spark, store, tmp_path):
    features = map_features()
    area_fids = [row["fid"] for row in features if row.get("admin_level")]
    for run, excluded_fid in enumerate(area_fids[:2]):
        (tmp_path / str(run)).mkdir()
        rows = [row for row in features if row["fid"] != excluded_fid]
        write_table(tmp_path / str(run) / "map_features.parquet", "map_features", rows)
        amenity_counts = street_map.amenity_counts(
            spark, f"{tmp_path}/{run}", store.folder
        ).collect()
        assert {row.fid for row in amenity_counts} == set(area_fids) - {excluded_fid}
