"""Jobs that process country-level indicators and fact sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.text import collect_sorted
from geoloom.operators.tables import aggregate, first_per_key, unpivot
from geoloom.session import run_concurrently, materialize
from geoloom.sources.exports import write_json_arrays
from geoloom.sources.schemas import INDICATOR_TYPE
from geoloom.sources.store import Store
from geoloom.sources.tables import Tables
from geoloom.sources.text import parse_json_documents


def indicator_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join the two country indicator files and rank the countries by each indicator, descending with nulls first.

    Population is converted from thousands to an absolute count. Writes the JSON array ``indicator_report`` and
    ``indicator_bad_lines``.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    basic = tables.lookup_file("basic_indicators.tsv")
    macro = tables.lookup_file("macro_indicators.tsv")
    left, right = (
        first_per_key(file.records, ["country"], "line_id").drop("line_id")
        for file in (basic, macro)
    )
    countries = left.join(right, "country")
    indicator_cols = [
        name for name, dtype in countries.dtypes if dtype == INDICATOR_TYPE
    ]
    # Each window partition holds only one row per country, so partitioning by indicator is safe.
    report = materialize(
        unpivot(
            countries, ["country"], indicator_cols, "indicator", "value", INDICATOR_TYPE
        ).selectExpr(
            "country",
            "indicator",
            f"try_cast(IF(indicator = 'pop', round(value * 1000), value) AS {INDICATOR_TYPE}) AS amount",
            "rank() OVER (PARTITION BY indicator ORDER BY value DESC NULLS FIRST) AS indicator_rank",
        )
    )
    entries_expr = collect_sorted(
        "struct(indicator, struct(amount, indicator_rank AS rank))", "indicator"
    )
    profiles = aggregate(
        report, ["country"], f"map_from_entries({entries_expr}) AS indicators"
    )
    run_concurrently(
        spark,
        lambda: write_json_arrays(store, "indicator_report", profiles, "country"),
        lambda: store.write(
            "indicator_bad_lines", basic.bad_lines.union(macro.bad_lines)
        ),
    )
    return report


def fact_sheets_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load each fact-sheet file as one JSON document and list its top-level keys.

    Writes the table ``fact_sheets``, the files that are not JSON objects as ``fact_sheets_rejected``, and
    ``fact_sheets_json`` with one array of documents per country code.
    """
    store = Store(spark, output)
    parsed = materialize(
        parse_json_documents(Tables(spark, source).feed_lines("fact_sheets"))
    )
    code_expr = "try_variant_get(try_parse_json(content), '$.code', 'variant')"
    sheets = parsed.selectExpr(
        "file_name",
        "content IS NOT NULL AS is_object",
        f"IF(schema_of_variant({code_expr}) = 'STRING', string({code_expr}), NULL) AS code",
        "sort_array(json_object_keys(content)) AS top_keys",
        "content",
    )
    documents = sheets.filter("is_object").drop("is_object")
    run_concurrently(
        spark,
        lambda: store.write("fact_sheets", documents),
        lambda: store.write(
            "fact_sheets_rejected", parsed.filter("content IS NULL").drop("content")
        ),
        lambda: write_json_arrays(
            store,
            "fact_sheets_json",
            documents,
            "file_name",
            document="content",
            stem="code",
        ),
    )
    return sheets
