"""Remove boilerplate lines that repeat across many pages of a site, using only built-in Spark SQL functions."""

from __future__ import annotations

import sys
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    concat,
    conv,
    decode,
    expr,
    instr,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    unhex,
    when,
)

from geoloom.functions.sql import double
from geoloom.llm.rows import unpack_struct
from geoloom.operators.skew import join_back
from geoloom.operators.tables import aggregate
from geoloom.session import materialize, drop_materialized

# HTML elements whose opening and closing tags become line breaks.
BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h[1-6] header hr li main nav ol p "
    "pre section table td th title tr ul"
).split()
# Named character references to decode: the HTML 4 set plus apos, with nbsp mapped to a regular space.
ENTITIES = name2codepoint | {"apos": ord("'"), "nbsp": ord(" ")}

# Matches the rest of a tag. Quoted values may contain ">"; stopping at "<" keeps matching linear in time.
_TAG_END = r"""(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+')?+)*+>"""
_CHAR_REFERENCE = r"\A(#[0-9]{1,9}|#[xX][0-9A-Fa-f]{1,7}|[A-Za-z0-9]{1,8});"


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host from an absolute URL, without user info or port; null if there is none."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Extract the visible text from HTML, with one line per block and no blank lines.

    An unclosed script or comment extends to the end of the input. Numeric character references and ``ENTITIES`` are
    decoded; invalid code points become U+FFFD.
    """
    text = regexp_replace(
        html, r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))", ""
    )
    text = regexp_replace(
        text, rf"(?i)</?(?:{'|'.join(BLOCK_ELEMENTS)})(?=[\s/>]){_TAG_END}", "\n"
    )
    text = regexp_replace(text, f"<[/!?A-Za-z]{_TAG_END}", "")
    text = array_join(transform(split(text, "&"), _decode_char_reference), "")
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return array_join(array_remove(lines, ""), "\n")


def _decode_char_reference(piece: Column, number: Column) -> Column:
    """Decode the leading character reference in ``piece``, the element at index ``number`` of text split on ``&``."""
    name = regexp_extract(piece, _CHAR_REFERENCE, 1)
    entity_map = expr(
        f"map({', '.join(f'{entity!r}, {code}' for entity, code in ENTITIES.items())})"
    )
    digits = when(
        lower(name).startswith("#x"), conv(name.substr(3, 7), 16, 10)
    ).otherwise(name.substr(2, 9))
    code = when(name.startswith("#"), digits.cast("int")).otherwise(entity_map[name])

    def decode_code_point(code: Column) -> Column:
        is_valid = code.between(1, sys.maxunicode) & ~code.between(0xD800, 0xDFFF)
        character = decode(
            unhex(lpad(F.hex(when(is_valid, code).otherwise(0xFFFD)), 8, "0")), "UTF-32"
        )
        decoded = concat(character, substr(piece, instr(piece, ";") + 1))
        return when(code.isNull(), concat(lit("&"), piece)).otherwise(decoded)

    return when(number == 0, piece).otherwise(
        transform(array(code), decode_code_point)[0]
    )


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    small_host_ratio: float = 0.3,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages with the same ``host``.

    Adds ``n_lines`` and ``n_dropped``. Lines are trimmed, compared by 64-bit hash and counted once per page. To rule
    out chance matches, a line must also appear on at least ``min_pages`` pages. Since small hosts may have fewer
    pages, two are enough if they exceed ``small_host_ratio`` of the host's pages. Blank lines and lines exactly at a
    ratio threshold are kept, as are all lines from single-page hosts and pages with a null host. Every row counts as
    a page, including empty and duplicate rows. Null text becomes an empty string.
    """
    indexed_pages = materialize(
        pages.selectExpr("struct(*) AS page", "monotonically_increasing_id() AS serial")
    )
    page_lines = indexed_pages.selectExpr(
        "page",
        "serial",
        "string(page.host) AS host",
        r"IF(page.text <> '', split(page.text, '\n'), array()) AS lines",
    )
    hashed = page_lines.filter("host IS NOT NULL").selectExpr(
        "serial",
        "host",
        r"transform(lines, line -> xxhash64(btrim(line, ' \t\r'))) AS hashes",
    )
    frequent_lines = materialize(
        _find_frequent_lines(hashed, max_ratio, min_pages, small_host_ratio)
    )
    exploded_lines = hashed.selectExpr(
        "serial", "host", "posexplode(hashes) AS (position, line)"
    )
    matched_lines = join_back(exploded_lines, frequent_lines, ["host", "line"], "inner")
    dropped_positions = materialize(
        aggregate(matched_lines, ["serial"], "collect_list(position) AS dropped")
    )
    drop_materialized(frequent_lines)
    content_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    return page_lines.join(dropped_positions, "serial", "left").selectExpr(
        unpack_struct("page", pages, "text", "n_lines", "n_dropped"),
        rf"array_join(IF(dropped IS NULL, lines, {content_lines}), '\n') AS text",
        "size(lines) AS n_lines",
        "coalesce(array_size(dropped), 0) AS n_dropped",
    )


def _find_frequent_lines(
    hashed: DataFrame, max_ratio: float, min_pages: int, small_host_ratio: float
) -> DataFrame:
    """Return boilerplate (``host``, ``line``) pairs. Both counts use partial aggregation, so skewed hosts are cheap."""
    lines = hashed.selectExpr("host", "explode(array_distinct(hashes)) AS line").filter(
        "line <> xxhash64('')"
    )
    line_counts = aggregate(lines, ["host", "line"], "count(*) AS pages")
    repeated_lines = materialize(line_counts.filter(f"pages >= {min(min_pages, 2)}"))
    host_totals = aggregate(hashed, ["host"], "count(*) AS host_pages")
    line_stats = join_back(repeated_lines, host_totals, ["host"], "inner")
    candidates = line_stats.filter(
        f"pages >= {min_pages} OR pages / host_pages > {double(small_host_ratio)}"
    )
    return candidates.filter(f"pages / host_pages > {double(max_ratio)}").select(
        "host", "line"
    )
