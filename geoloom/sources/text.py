"""Parse text lines into typed records and quarantine malformed lines.

The parsers take a DataFrame of *lines*: ``line_id``, ``file_name``, ``line_no`` (1-based) and ``line_text``, which is
null if the line could not be decoded. Spark's CSV reader would pad short lines with nulls and conflate empty strings
with null; these formats are stricter and report a reason for each rejected line.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from geoloom.filesystem import FileSystem
from geoloom.functions.sql import identifier, let, evaluate_once, quote
from geoloom.functions.text import guarded_cast
from geoloom.operators.ranking import add_row_number
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate, lookup, union_all
from geoloom.session import materialize
from geoloom.sources.files import Files

MAX_COLUMNS = 2_000

# Paths that Spark's readers skip as hidden or temporary, or cannot open because the file name contains a colon.
_SKIPPED_PATH_PATTERN = r"/[._]|\._COPYING_(/|\z)|:[^/]*\z"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"


@dataclass(frozen=True)
class Parsed:
    """Parsed lines with their ``problem`` (null if valid), and the select expressions that build typed records."""

    checked: DataFrame
    columns: Sequence[str]

    @property
    def records(self) -> DataFrame:
        """``line_id`` and the typed columns of the valid lines."""
        return self.checked.filter("problem IS NULL").selectExpr(
            "line_id", *self.columns
        )

    @property
    def bad_lines(self) -> DataFrame:
        """The raw rejected lines, with the reason in ``problem``."""
        return self.checked.filter("problem IS NOT NULL").drop("_fields", "_header")

    @property
    def account(self) -> DataFrame:
        """Per-line audit: ``file_name``, ``line_no``, ``problem`` and string ``field_values`` (null if rejected)."""
        values_expr = "IF(problem IS NULL, transform(_fields, _field -> nullif(_field, '')), NULL) AS field_values"
        return self.checked.selectExpr("file_name", "line_no", "problem", values_expr)


@dataclass(frozen=True)
class DelimitedFormat:
    """CSV or TSV. Defaults to a header line, optional double quoting (escaped by doubling) and empty fields as null."""

    columns: Mapping[str, str]
    delimiter: str = ","
    header: bool = True
    quoting: bool = True
    null: str = ""
    comment: str | None = None

    @classmethod
    def plain(cls, columns: Mapping[str, str]) -> DelimitedFormat:
        r"""Create a database dump format: tab-delimited, no header or quoting, ``\N`` for null, ``#`` for comments."""
        return cls(columns, "\t", header=False, quoting=False, null=r"\N", comment="#")

    def parse(self, lines: DataFrame) -> Parsed:
        if self.header:
            lines = lines.filter("line_no > 1")
        if self.comment:
            lines = lines.filter(
                f"startswith(line_text, {quote(self.comment)}) IS NOT TRUE"
            )
        return _parse_typed_records(
            lines, split_fields(self.delimiter, self.quoting), self.columns, self.null
        )


@dataclass(frozen=True)
class FixedWidthFormat:
    """Space-trimmed fields at 1-based (start, length) spans. Empty fields are null, and short lines are allowed."""

    columns: Mapping[str, str]
    spans: Sequence[tuple[int, int]]

    def parse(self, lines: DataFrame) -> Parsed:
        field_exprs = ", ".join(
            f"trim(substring(line_text, {start}, {length}))"
            for start, length in self.spans
        )
        return _parse_typed_records(lines, f"array({field_exprs})", self.columns, "")


def parse_by_header(
    lines: DataFrame, delimiter: str, expected_columns: Sequence[str] = ()
) -> Parsed:
    """Parse delimited files into string columns using each file's header. Columns missing from a file are null.

    Records have the ``expected_columns`` followed by all other columns found in any header. A name that is empty, is
    ``line_id`` or is a case-insensitive duplicate gets a numeric suffix, as in ``Label_2``, so no column is lost.
    """
    fields_expr = split_fields(delimiter)
    headers = lines.filter("line_no = 1").selectExpr(
        "file_name", "line_id", f"{disambiguate_headers(fields_expr)} AS _header"
    )
    data_lines = lookup(
        lines.filter("line_no > 1"),
        headers,
        {"file_name": "file_name"},
        "_header",
        first_by="line_id",
        join=join_back,
    )
    error_expr = """CASE WHEN line_text IS NULL THEN 'encoding' WHEN _header IS NULL THEN 'no header'
        WHEN _fields IS NULL THEN 'quoting' WHEN size(_fields) <> size(_header) THEN 'field count' END"""
    validated = data_lines.selectExpr(
        "*", evaluate_once(fields_expr, "_fields")
    ).selectExpr("*", f"{error_expr} AS problem")
    column_exprs = [
        f"nullif(get(_fields, int(array_position(_header, {quote(header_key)})) - 1), '') AS {identifier(name)}"
        for header_key, name in column_names(
            headers, expected_columns, ["line_id"]
        ).items()
    ]
    return Parsed(validated, column_exprs)


def disambiguate_headers(names_expr: str) -> str:
    """Build an expression that makes names unique by prefixing each with its 0-based occurrence index and a colon."""
    occurrence_expr = "size(filter(slice(_names, 1, _at), _other -> _other = _name))"
    prefixed_expr = f"transform(_names, (_name, _at) -> concat(IF(_are_distinct, 0, {occurrence_expr}), ':', _name))"
    return let(
        prefixed_expr,
        _names=names_expr,
        _are_distinct="size(array_distinct(_names)) = size(_names)",
    )


def column_names(
    headers: DataFrame, expected_columns: Sequence[str], reserved_names: Sequence[str]
) -> dict[str, str]:
    """Map each :func:`disambiguate_headers` key in ``_header`` to a unique column name not in ``reserved_names``."""
    header_rows = (
        headers.selectExpr("explode(_header) AS heading")
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(header_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_COLUMNS} columns; some files probably have no header"
        )
    names, used_names = {}, {"", *reserved_names}
    for header_key in dict.fromkeys(
        [
            *(f"0:{name}" for name in expected_columns),
            *sorted(row.heading for row in header_rows),
        ]
    ):
        base_name = header_key.partition(":")[2]
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names[header_key] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[header_key].lower())
    return names


def parse_json_documents(lines: DataFrame) -> DataFrame:
    """Return one row per file with its full ``text`` and, if it is one JSON object, its single-line ``content``."""
    files = aggregate(
        lines,
        ["file_name"],
        "listagg(line_text, '\\n') WITHIN GROUP (ORDER BY line_no, line_id) AS text",
        "every(line_text IS NOT NULL) AS decoded",
    )
    return files.selectExpr(
        "file_name",
        "text",
        evaluate_once("IF(decoded, geo_json_object(text), NULL)", "content"),
    )


def decode(line_bytes: str, encoding: str = "UTF-8") -> str:
    """Build an expression that decodes a line's bytes. For UTF-8, invalid input yields null."""
    return (
        f"try_validate_utf8(string({line_bytes}))"
        if encoding == "UTF-8"
        else f"decode({line_bytes}, '{encoding}')"
    )


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Decode and number the output of :func:`scan_lines` for the parsers. Large files are processed in parallel."""
    numbered = add_row_number(
        scan_lines(spark, path), "line_id", ["file_name", "_block", "_order"]
    )
    first_line_ids = materialize(
        aggregate(numbered, ["file_name"], "min(line_id) AS _start")
    )
    text_expr = f"{decode('line_bytes', encoding)} AS line_text"
    return join_back(numbered, first_line_ids, ["file_name"]).selectExpr(
        "line_id",
        "file_name",
        "line_id - _start + 1 AS line_no",
        "line_bytes",
        text_expr,
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line_bytes`` for every line in a file, a directory tree or a glob's matches.

    File names follow :meth:`Files.below`, except that glob matches keep their full path. Files are read regardless of
    their names. Lines end in LF or CRLF. Sorting by ``_block`` and ``_order`` restores the line order within a file.
    """
    bytes_expr = "binary(value)"
    fs = FileSystem(spark, path)
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    decoded_path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    column_exprs = (
        f"IF(contains(_metadata.file_path, '%'), {decoded_path}, _metadata.file_path) AS path",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _order",
        f"IF(endswith({bytes_expr}, X'0D'), substring({bytes_expr}, 1, octet_length(value) - 1), {bytes_expr}) AS line_bytes",
    )
    if not fs.exists(path):
        return raw_lines.selectExpr(*column_exprs).withColumnRenamed(
            "path", "file_name"
        )
    listing = Files.below(spark, path).listing
    root = fs.qualified(path)
    relative_path = f"IF(path = {quote(root)}, concat('/', file_name), substring(path, {len(root) + 1}))"
    is_skipped = f"{relative_path} RLIKE {quote(_SKIPPED_PATH_PATTERN)}"
    lines = raw_lines.filter("NOT contains(_metadata.file_name, ':')").selectExpr(
        *column_exprs
    )
    lines = join_back(
        lines, listing.filter(f"NOT {is_skipped}").drop("size"), ["path"], "inner"
    ).drop("path")
    skipped_files = listing.filter(f"size > 0 AND {is_skipped}")
    if skipped_files.isEmpty():
        return lines
    line_exprs = (
        "file_name",
        "offset AS _block",
        "0L AS _order",
        "record AS line_bytes",
    )
    return union_all(
        lines, Files(skipped_files).records("lines").selectExpr(*line_exprs)
    )


def split_fields(delimiter: str, quoting: bool = True) -> str:
    """Build an expression that splits ``line_text`` into an array of fields, or null if its quoting is malformed."""
    separator = re.escape(delimiter)
    split_expr = f"split(line_text, {quote(separator)}, -1)"
    if not quoting:
        return split_expr
    field_pattern = f'("(?:[^"]++|"")*+"|[^"{separator}][^{separator}]*+|)'
    line_pattern = quote(rf"\A{field_pattern}(?:{separator}{field_pattern})*+\z")
    fields_expr = f"regexp_extract_all(concat({quote(delimiter)}, line_text), {quote(separator + field_pattern)}, 1)"
    unquote_expr = """IF(startswith(_field, '"'), replace(substring(_field, 2, length(_field) - 2), '""', '"'), _field)"""
    return f"""CASE WHEN NOT contains(line_text, '"') THEN {split_expr}
        WHEN line_text RLIKE {line_pattern} THEN transform({fields_expr}, _field -> {unquote_expr}) END"""


def _cast_field(expr: str, data_type: str) -> str:
    return (
        guarded_cast(expr, _TIMESTAMP_PATTERN, data_type)
        if data_type == "timestamp"
        else f"try_cast({expr} AS {data_type})"
    )


def _parse_typed_records(
    lines: DataFrame, fields_expr: str, columns: Mapping[str, str], null_value: str
) -> Parsed:
    def get_field(position: int | str) -> str:
        return f"IF(get(_fields, {position}) = {quote(null_value)}, NULL, get(_fields, {position}))"

    checks = ["line_text IS NULL THEN 'encoding'", "_fields IS NULL THEN 'quoting'"]
    checks.append(f"size(_fields) <> {len(columns)} THEN 'field count'")
    for data_type in sorted(set(columns.values()) - {"string"}):
        positions = ", ".join(
            str(position)
            for position, column_type in enumerate(columns.values())
            if column_type == data_type
        )
        is_unparsable = f"{get_field('_at')} IS NOT NULL AND {_cast_field(get_field('_at'), data_type)} IS NULL"
        checks.append(
            f"exists(array({positions}), _at -> {is_unparsable}) THEN 'unparsable {data_type}'"
        )
    error_expr = f"CASE WHEN {' WHEN '.join(checks)} END"
    validated = lines.selectExpr("*", evaluate_once(fields_expr, "_fields")).selectExpr(
        "*", evaluate_once(error_expr, "problem")
    )
    column_exprs = [
        f"{get_field(position) if column_type == 'string' else _cast_field(get_field(position), column_type)} AS {identifier(name)}"
        for position, (name, column_type) in enumerate(columns.items())
    ]
    return Parsed(validated, column_exprs)
