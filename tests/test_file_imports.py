"""Tests for importing files of any name and size, and for idempotent inserts. Corrupt files and features are synthetic."""

import csv
import io
import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from geoloom import cli
from geoloom.filesystem import FileSystem
from geoloom.functions.planar import bbox_literal
from geoloom.operators.layers import filter_by_bbox, point_layer, with_srid
from geoloom.plans import exports
from geoloom.sources import files
from geoloom.sources.deliveries import load_feed_files
from geoloom.sources.exports import TEXT_LINES, write_documents
from geoloom.sources.files import Files
from geoloom.sources.inserts import insert_idempotent
from geoloom.sources.json_documents import load_json_folder, read_json_documents
from geoloom.sources.store import Store
from geoloom.sources.vector_files import import_vector_file, read_features
from tests.frames import get_final_plan, make_dataframe, points
from tests.odd_world import write_input_tables
from tests.world import assert_rows_equal, collect

EDGE_CASE_FILE_NAMES = [
    "a.txt",
    "_b.txt",
    ".c.txt",
    "2023/list.txt",
    "2024/list.txt",
    "_old/x=1/é +%20[1].txt",
    "10:30.txt",
]


def make_edge_case_texts(count):
    rng = random.Random(1)
    tokens = [
        '"',
        "\\",
        "{",
        "}",
        "[",
        "]",
        ",",
        "\n",
        "\r\n",
        "é",
        '"features":[',
        '},{"type":',
    ]
    return [
        "".join(rng.choices(tokens, k=rng.choice([1, 3, 9, 200]))) for _ in range(count)
    ]


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def as_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def feature(geometry, **properties):
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def collect_with_wkt(features_df):
    return features_df.selectExpr("*", "geo_wkt(geom) AS text").collect()


@pytest.mark.parametrize("range_bytes", [7, 1000])
@pytest.mark.parametrize("file_format", ["geojson", "geojsonl", "csv"])
def test_arbitrary_byte_range_splits_read_each_feature_once(
    spark, tmp_path, monkeypatch, file_format, range_bytes
):
    monkeypatch.setattr(files, "RANGE_BYTES", range_bytes)
    names = make_edge_case_texts(60)
    features = [
        feature({"type": "Point", "coordinates": [n, 1]}, name=name)
        for n, name in enumerate(names)
    ]
    nested_collection = {"features": features[:2]}
    contents = {
        "geojson": json.dumps(
            {
                "a": "features",
                "b": features[:1],
                "c": nested_collection,
                "features": features,
                "d": [nested_collection],
            }
        ),
        "geojsonl": "\r\n".join(map(json.dumps, features)),
        "csv": as_csv(
            [
                ("name", "WKT"),
                *((name, f"POINT ({n} 1)") for n, name in enumerate(names)),
            ]
        ),
    }
    folder = write_files(tmp_path, {"_all": contents[file_format]})
    rows = collect_with_wkt(read_features(spark, f"{folder}/_all", file_format))
    assert_rows_equal(
        rows,
        "name text",
        [(name, f"MULTIPOINT (({n} 1))") for n, name in enumerate(names)],
    )
    partition_ids_df = (
        Files.below(spark, folder)
        .records("lines")
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert file_format == "geojson" or partition_ids_df.count() > 1


GEOMETRY_CASES = [
    ("point z (1 2 3)", "Point", [1, 2, 3], "MULTIPOINT Z((1 2 3))"),
    (
        "MULTIPOINT (1 2, 3 4)",
        "MultiPoint",
        [[1, 2], [3, 4]],
        "MULTIPOINT ((1 2), (3 4))",
    ),
    (
        "MULTIPOINT((.5 -2e-3))",
        "MultiPoint",
        [[0.5, -2e-3]],
        "MULTIPOINT ((0.5 -0.002))",
    ),
    (
        "LINESTRING M (0 0 9, 0 0 9)",
        "LineString",
        [[0, 0], [0, 0]],
        "MULTILINESTRING ((0 0, 0 0))",
    ),
    (
        "MULTIPOLYGON (EMPTY, ((0 0, 1 1, 1 0, 0 1, 0 0)))",
        "MultiPolygon",
        [[], [[[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]]],
        "MULTIPOLYGON (((0 0, 1 1, 1 0, 0 1, 0 0)))",
    ),
    ("", None, None, "missing"),
    ("POINT EMPTY", "Point", [], "missing"),
    ("POLYGON EMPTY", "Polygon", [], "missing"),
    ("GEOMETRYCOLLECTION (POINT (1 2))", "GeometryCollection", None, "wrong_kind"),
    ("POLYGON ((0 0, 1 0, 1 1))", "Polygon", [[[0, 0], [1, 0], [1, 1]]], "unclosed"),
    ("POLYGON ((0 0, 1 0, 0 0))", "Polygon", [[[0, 0], [1, 0], [0, 0]]], "too_short"),
    (
        "MULTILINESTRING ((0 0, 1 1), (2 2))",
        "MultiLineString",
        [[[0, 0], [1, 1]], [[2, 2]]],
        "too_short",
    ),
    ("LINESTRING (0 0, 1 x)", "LineString", [[0, 0], [1, None]], "unreadable"),
    ("LINESTRING (0 0, 1 nan)", "LineString", [[0, 0], [1]], "unreadable"),
    (
        "POLYGON (0 0, 1 0, 1 1, 0 0)",
        "Polygon",
        [[0, 0], [1, 0], [1, 1], [0, 0]],
        "unreadable",
    ),
    (
        "POLYGON ((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5))",
        "Polygon",
        None,
        "unreadable",
    ),
    ("POINT (1 2, 3 4)", "Point", [[1, 2], [3, 4]], "unreadable"),
    ("CIRCLE (0 0)", "Circle", [0, 0], "unreadable"),
]


def test_geometries_are_validated_without_repair(spark, store, tmp_path):
    features = [
        feature(geom_type and {"type": geom_type, "coordinates": coords}, n=n)
        for n, (_, geom_type, coords, _) in enumerate(GEOMETRY_CASES)
    ]
    contents = {
        "geojson": json.dumps({"features": features}, indent=1),
        "csv": as_csv(
            [
                ("geometry", "n"),
                *((case[0], n) for n, case in enumerate(GEOMETRY_CASES)),
            ]
        ),
    }
    write_files(tmp_path, contents)
    for name in contents:
        rows = collect_with_wkt(
            import_vector_file(
                spark,
                f"{tmp_path}/{name}",
                name,
                4326,
                4326,
                store.folder,
                {"n": "int"},
            )
        )
        assert [row.text or row.status for row in sorted(rows)] == [
            case[3] for case in GEOMETRY_CASES
        ]
        expected_loaded = [
            (0, "points"),
            (1, "points"),
            (2, "points"),
            (3, "lines"),
            (4, "polygons"),
        ]
        assert_rows_equal(
            collect(store.read(f"vector_files/{name}")), "n layer_name", expected_loaded
        )
        rejects = collect(store.read(f"vector_rejects/{name}"))
        assert len(rejects) == len(GEOMETRY_CASES) - len(expected_loaded)
        assert all(
            contents[row.file_name].encode()[row.file_offset :].startswith(row.record)
            for row in rejects
        )


def test_vector_import_handles_attributes_layers_and_reprojection(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    rows = [
        "POINT (180 0),points,7,a,b",
        "POINT (0 0),1,,,",
        "POINT (0 0),river,1,,",
        "POINT (0 90),,1,,",
    ]
    rows += ["POINT (0 0),,seven,,", "POINT (0 0),short", "", 'POINT (0 0),,8,5" nail,']
    header = "\N{BYTE ORDER MARK}WKT,layer,n,status,N"
    for lines in (rows * 2, rows):
        write_files(
            tmp_path,
            {
                "in/a.csv": "\n".join([header, *lines]),
                "in/b.csv": "x.y,wkt\n1,POINT (0 0)",
            },
        )
        options = "--format csv --source-srid 4326 --target-srid 3857 --type n int"
        cli.main(
            [
                "import-vector",
                "--source",
                f"{tmp_path}/in",
                "--output",
                store.folder,
                *options.split(),
            ]
        )
    loaded = collect(
        store.read("vector_files/in").selectExpr("*", "round(bbox.xmin) AS x")
    )
    expected = [
        ("points", 7, "a", "b", None, 20037508.0),
        ("1", *[None] * 4, 0.0),
        (*[None] * 4, "1", 0.0),
    ]
    assert_rows_equal(
        loaded,
        "layer n status_2 N_2 x.y x",
        [*expected, (None, 8, '5" nail', None, None, 0.0)],
    )
    reject_statuses = ["wrong_kind", "no_image", "bad_attribute", "unreadable"]
    assert_rows_equal(
        collect(store.read("vector_rejects/in")), "status", zip(reject_statuses)
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"features":[{"type":"Feature"},',
        '{"a":{"features":[]}}',
        'WKT\n"POINT',
        "x\n1",
    ],
)
def test_corrupt_file_raises_without_writing_output(spark, store, tmp_path, text):
    folder = write_files(tmp_path / "in", {"broken": text})
    with pytest.raises(ValueError, match="broken"):
        import_vector_file(
            spark,
            folder,
            "geojson" if "{" in text else "csv",
            4326,
            output=store.folder,
        )
    assert store.children("vector_files") == []


def test_exported_feature_collections_round_trip(spark, store, tmp_path):
    exported_rows = exports.export_geojson_window(
        spark, str(write_input_tables(tmp_path)), store.folder
    ).collect()
    features_df = read_features(
        spark, store.location("window_geojson"), "geojson"
    ).select("name", "bbox.*")
    assert_rows_equal(
        features_df.collect(),
        "name xmin ymin",
        [(row.name, row.lon_min, row.lat_min) for row in exported_rows],
    )
    assert exported_rows


@pytest.mark.parametrize("as_export", [False, True])
def test_feed_files_of_any_name_are_loaded(spark, store, tmp_path, as_export):
    names = EDGE_CASE_FILE_NAMES + ["A.TXT", "", "_COMMITTED"] * as_export
    lines = ["item\tlabel", "Q1\tone", "", "Q2\ttwo\r"]
    if as_export:
        lines_df = make_dataframe(spark, name=names).selectExpr(
            "*", f"posexplode(array{tuple(lines)}) AS (place, line)"
        )
        write_documents(
            Store(spark, tmp_path),
            "articles",
            lines_df,
            "name",
            "line",
            "xxhash64(name)",
            "place",
            TEXT_LINES,
        )
    else:
        write_files(tmp_path / "articles", dict.fromkeys(names, "\n".join(lines)))
    load_report = collect(load_feed_files(spark, str(tmp_path), store.folder))
    expected_per_file = [(2, ["Q1", "one"]), (3, None), (4, ["Q2", "two"])]
    assert_rows_equal(
        load_report,
        "file_name file_line field_values",
        [(name, *line) for name in names for line in expected_per_file],
    )


def reference_profile(contents):
    def iter_path_types(value, path):
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        yield path, type_names.get(type(value), "number")
        for key, member in value.items() if isinstance(value, dict) else ():
            yield from iter_path_types(member, f"{path}.{key}")
        for element in value if isinstance(value, list) else ():
            yield from iter_path_types(element, f"{path}[]")

    counts = defaultdict(Counter)
    for name, content in contents.items():
        try:
            path_types = list(
                iter_path_types(json.loads(content.decode(), parse_constant=int), "$")
            )
        except ValueError:
            path_types = [("$", "broken")]
        for key in path_types:
            counts[key][name] += 1
    return [
        (*key, by_file.total(), len(by_file), min(by_file))
        for key, by_file in counts.items()
    ]


def test_json_folder_is_stored_parsed_and_profiled(spark, store, tmp_path):
    valid_json = [
        '{"a":1,"a":{"b":[1,2.5,[null],{"c":true}]},"A":"x","a.b":1e999,"":{}," k\\n":[]}',
        " 7\n",
        "null",
        '"é"',
    ]
    valid_json += [
        "[" * 60 + "]" * 60,
        '{"a":1,"n":123456789012345678901234567890123456789012}',
        '{"A":1}',
    ]
    malformed_json = [
        "",
        " ",
        "{} {}",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        '"tab\t"',
        '{"a":',
        "\N{BYTE ORDER MARK}1",
        "1x",
    ]
    contents = {
        name: text.encode()
        for name, text in [
            *zip(EDGE_CASE_FILE_NAMES, valid_json),
            *zip("klmnopqrstu", malformed_json),
        ]
    }
    folder = write_files(tmp_path / "in", contents := contents | {"latin": b'"\xe9"'})
    profile = collect(load_json_folder(spark, folder, store.folder))
    assert_rows_equal(
        profile,
        "path json_type n_values n_files first_file",
        reference_profile(contents),
    )

    documents_df = store.read("json_documents")
    assert dict(documents_df.dtypes)["document"] == "variant"
    assert (
        documents_df.where("try_variant_get(document, '$.a.b[1]', 'double') = 2.5")
        .first()
        .file_name
        == "a.txt"
    )
    assert {row.file_name for row in store.read("json_rejects").collect()} == set(
        contents
    ) - set(EDGE_CASE_FILE_NAMES)
    plan = get_final_plan(read_json_documents(spark, folder).drop("document"))
    assert "geo_read" not in plan[plan.index("Exchange") :]


def wells(spark, region, count, x0=0):
    positions = [(x0 + k % 40, k // 40) for k in range(count)]
    return with_srid(
        point_layer(points(spark, positions, region=[region] * count)), 4326
    )


def get_file_mtimes(store):
    paths = Path(store.folder.removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


@pytest.fixture
def empty_wells(spark, store):
    store.write_layer(
        "wells",
        wells(spark, "", 1).limit(0).selectExpr("*", "0L AS fid"),
        4326,
        ["region"],
        "fid",
    )


def test_batch_insert_is_idempotent(spark, store, empty_wells, caplog):
    north_df = wells(spark, "north", 5)
    south_df = wells(spark, "south", 3)
    assert insert_idempotent(store, "wells", north_df, "n", "id") == (
        "n",
        "appended",
        range(1, 6),
    )
    assert insert_idempotent(store, "wells", north_df.limit(0), "none", "id") == (
        "none",
        "appended",
        range(0),
    )
    mtimes_before = get_file_mtimes(store)
    reopened_store = Store(spark.newSession(), store.folder)
    reordered_df = north_df.orderBy("id", ascending=False).select(
        north_df.columns[::-1]
    )
    attempts = [
        (df, "n")
        for df in (
            reordered_df,
            south_df,
            north_df.union(north_df),
            north_df.replace(4, 5, "id"),
        )
    ]
    attempts.append((south_df, "none"))
    assert [
        insert_idempotent(reopened_store, "wells", *attempt, "id").status
        for attempt in attempts
    ] == ["repeated", *["conflict"] * 4]
    assert get_file_mtimes(store) == mtimes_before and "'none'" in caplog.text
    with pytest.raises(ValueError, match="3857"):
        insert_idempotent(store, "wells", with_srid(south_df, 3857), "s", "id")

    store.append("wells", store.read("wells").where("fid = 1").replace(1, 6, "fid"))
    assert insert_idempotent(store, "wells", south_df, "s", "id").serials == range(
        7, 10
    )
    assert insert_idempotent(store, "wells", north_df, "n", "id").status == "repeated"
    assert mtimes_before.items() <= get_file_mtimes(store).items()
    regions = ["north"] * 6 + ["south"] * 3
    assert_rows_equal(
        collect(store.read("wells")),
        "fid id region",
        zip(range(1, 10), [0, 1, 2, 3, 4, 0, 0, 1, 2], regions),
    )


def test_insert_failure_before_commit_adds_no_rows_and_can_be_retried(
    spark, store, empty_wells, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    wells(spark, "north", 5).write.parquet(f"{tmp_path}/delivery")
    command = f"insert --source {tmp_path}/delivery --output {store.folder} --layer wells --key n --order id".split()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "publish", lambda *args: 1 / 0)
        cli.main(command)
    assert store.read("wells").count() == 0
    cli.main(command)
    cli.main(command)
    assert capsys.readouterr().out.splitlines() == [
        "appended: 5 rows added",
        "repeated: 0 rows added",
    ]
    assert_rows_equal(collect(store.read("wells")), "fid", zip(range(1, 6)))


def test_bbox_reads_stay_selective_after_inserts(spark, store, empty_wells, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    for key, (region, x0) in enumerate([("north", 0), ("south", 0), ("north", 100)]):
        insert_idempotent(
            store, "wells", wells(spark, region, 1600, x0), str(key), "id"
        )
    filtered_df = filter_by_bbox(
        store.read("wells").where("region = 'north'"), bbox_literal(1, 1, 3, 3)
    )
    assert (
        filtered_df.count() == 9
        and "PushedFilters: [IsNotNull(bbox.xmin)" in get_final_plan(filtered_df)
    )
    assert "PartitionFilters: [isnotnull(region" in get_final_plan(filtered_df)
    paths = (path for path in get_file_mtimes(store) if path.suffix == ".parquet")
    coords_per_file = [
        pq.read_table(path, columns=["x", "y"]).to_pandas() for path in paths
    ]
    assert (
        sum((coords.min() <= 3).all() for coords in coords_per_file)
        <= len(coords_per_file) / 4
    )
