import json
from pathlib import Path
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from geoloom.functions.planar import bbox_literal
from geoloom.operators.layers import filter_by_bbox, point_layer
from geoloom.session import SHUFFLE_CLEANUP_CONFIG_KEY, materialize, drop_materialized
from geoloom.sources import exports
from geoloom.sources.text import DelimitedFormat, parse_by_header, read_lines
from tests.frames import get_final_plan, make_dataframe
from tests.world import assert_rows_equal, collect, read_exported_files


def test_failed_write_preserves_table_and_rerun_overwrites_it(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"),
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", store.read("numbers").union(spark.range(2)))
    assert store.read("numbers").count() == 5


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("nothing")


def test_bbox_read_can_skip_most_files_of_clustered_layer(spark, store, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.maxMetadataStringLength", 1000)
    scattered_df = spark.range(20_000).selectExpr(
        "id", "id * 7919 % 359 - 179D AS x", "id * 104729 % 179 - 89D AS y"
    )
    stored_df = store.write_layer(
        "scattered", point_layer(scattered_df), cluster_key="id"
    )
    assert "LessThanOrEqual(bbox.xmin,30.0)" in get_final_plan(
        filter_by_bbox(stored_df, bbox_literal(20, 20, 30, 30))
    )
    file_tables = [
        pq.read_table(path)
        for path in Path(store.location("scattered").removeprefix("file:")).glob(
            "*.parquet"
        )
    ]
    file_bounds = [
        [(min(table[axis].to_pylist()), max(table[axis].to_pylist())) for axis in "xy"]
        for table in file_tables
    ]
    assert (
        sum(
            all(low <= 30 and high >= 20 for low, high in bounds)
            for bounds in file_bounds
        )
        <= len(file_tables) / 2
    )


def test_text_lines_are_numbered_in_order_and_parse_errors_are_reported(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", 300)
    # The last four lines are intentionally malformed.
    lines = [
        "n,name",
        *(f'{k},"é, ""{k}"""' for k in range(100)),
        "x,y",
        "1",
        '1,"open',
        "1,2,3",
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode("latin-1"))
    (tmp_path / "b.csv").write_bytes(b"n,name\n,\n")
    parsed = DelimitedFormat({"n": "int", "name": "string"}).parse(
        read_lines(spark, f"{tmp_path}/*.csv", "ISO-8859-1")
    )
    expected = [(k + 2, k, f'é, "{k}"') for k in range(100)] + [(107, None, None)]
    assert_rows_equal(collect(parsed.records), "line_id n name", expected)
    expected_errors = [
        (102, "unparsable int"),
        (103, "field count"),
        (104, "quoting"),
        (105, "field count"),
    ]
    assert_rows_equal(collect(parsed.bad_lines), "line_no problem", expected_errors)


def test_export_preserves_valid_file_names_and_manifest_lists_all_documents(
    spark, store
):
    valid_names = ["a.svg", "North:_East 100%.svg", ".svg", "é" * 125 + ".svg"]
    invalid_names = ["../up.svg", "..", "", "é" * 300 + ".svg"]
    names = [*valid_names, "A.svg", "a.svg", "4", "_COMMITTED", *invalid_names]
    documents_df = make_dataframe(spark, id=list(range(len(names))), name=names)
    exports.write_documents(store, "drawings", documents_df, "name", "string(id)", "id")
    folder = Path(store.location("drawings").removeprefix("file:"))
    manifest = sorted(exports.read_manifest(store, "drawings").collect())
    assert [(row.file_name, (folder / row.path).read_text()) for row in manifest] == [
        (name, str(key)) for key, name in enumerate(names)
    ]
    assert [row.path for row in manifest[:8]] == [
        *valid_names,
        "4/A.svg",
        "5/a.svg",
        "6/4",
        "7/_COMMITTED",
    ]
    assert [
        unquote_plus("".join(row.path.split("/~")[1:])) for row in manifest[8:]
    ] == invalid_names


def test_group_of_any_size_is_written_as_one_sorted_json_array(spark, store):
    df = spark.range(0, 70_000, 1, 8).selectExpr("id", "repeat('x', 1000) AS filler")
    exports.write_json_arrays(
        store, "arrays", df, "-id", stem="IF(id < 3, 'few', 'many')"
    )
    arrays = {
        name: [item["id"] for item in json.loads(text)]
        for name, text in read_exported_files(store, "arrays").items()
    }
    assert arrays == {"few.json": [2, 1, 0], "many.json": list(range(69_999, 2, -1))}


@pytest.mark.parametrize("order", ["-id", "struct(-id AS rank)"])
def test_large_document_sort_is_distributed_across_partitions(
    spark, store, monkeypatch, order
):
    df = spark.range(0, 20_000, 1, 4)
    partition_sizes = []
    original_sort = type(df).sortWithinPartitions

    def record_sizes_and_sort(partitioned_df, *keys):
        partition_sizes.extend(
            count
            for _, count in partitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return original_sort(partitioned_df, *keys)

    monkeypatch.setattr(type(df), "sortWithinPartitions", record_sizes_and_sort)
    monkeypatch.setattr(exports, "SORTED_BYTES_PER_TASK", 100_000, raising=False)
    file_name_expr = "CASE WHEN id < 2 THEN 'few.json' WHEN id % 2 = 0 THEN 'even.json' ELSE 'odd.json' END"
    exports.write_documents(
        store,
        "lists",
        df,
        file_name_expr,
        "string(id)",
        "0",
        order,
        exports.Framing("[", ", ", "]"),
    )
    expected = {
        "few.json": range(1, -1, -1),
        "even.json": range(19_998, 1, -2),
        "odd.json": range(19_999, 1, -2),
    }
    assert read_exported_files(store, "lists") == {
        name: str(list(numbers)) for name, numbers in expected.items()
    }
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 3_000


def test_conflicting_column_names_get_suffixes(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"Label\tline_id\tx\tx\t\r\na\tb\tc\td\te\r\n")
    record = (
        parse_by_header(read_lines(spark, str(tmp_path)), "\t", ["label"])
        .records.first()
        .asDict()
    )
    assert record == {
        "line_id": 2,
        "label": None,
        "Label_2": "a",
        "line_id_2": "b",
        "x": "c",
        "x_2": "d",
        "_2": "e",
    }


def test_append_is_atomic_and_preserves_existing_files(spark, store):
    files_before = set(store.append("numbers", spark.range(3)).inputFiles())
    with pytest.raises(PySparkException):
        store.append(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"),
        )
    with pytest.raises(ValueError, match="columns"):
        store.append("numbers", spark.range(1).selectExpr("id AS other"))
    result_df = store.append("numbers", spark.range(3, 5))
    assert sorted(row.id for row in result_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
    ] and files_before < set(result_df.inputFiles())


def test_merge_syncs_with_source_and_preserves_columns_from_other_jobs(spark, store):
    store.merge(
        "towns",
        make_dataframe(spark, id=[1, 2], name=["A", "B"]),
        make_dataframe(spark, id=[1, 2], rank=[7, 8]),
        "id",
    )
    merged_df = store.merge(
        "towns",
        make_dataframe(spark, id=[2, 3], name=["b", "C"]),
        make_dataframe(spark, id=[3], size=[9]),
        "id",
    )
    assert_rows_equal(
        collect(merged_df), "id name rank size", [(2, "b", 8, None), (3, "C", None, 9)]
    )


def test_drop_materialized_deletes_only_temp_tables_and_leaves_config_unchanged(
    spark, store
):
    temp_df = materialize(spark.range(3))
    stored_df = store.write("numbers", spark.range(3))
    paths = [
        Path(df.inputFiles()[0].removeprefix("file://")) for df in (temp_df, stored_df)
    ]
    drop_materialized(temp_df, stored_df)
    assert [path.exists() for path in paths] == [False, True]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY, None) is None
