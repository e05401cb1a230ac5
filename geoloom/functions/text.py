"""Cleaning, casting and formatting of text and numbers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from geoloom.functions.sql import quote


def guarded_cast(text: str, pattern: str, data_type: str) -> str:
    """Cast ``text`` to ``data_type`` if it fully matches the regex ``pattern``; otherwise return null."""
    anchored_pattern = quote(rf"\A(?:{pattern})\z")
    return f"IF({text} RLIKE {anchored_pattern}, try_cast({text} AS {data_type}), NULL)"


def parse_unsigned_int(text: str, max_digits: int = 15) -> str:
    """Parse a string of ASCII digits as a bigint. Values such as ``1,204`` or ``(X)`` return null."""
    return guarded_cast(text, f"[0-9]{{1,{max_digits}}}", "bigint")


def nan_to_null(number: str) -> str:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return f"nanvl({number}, NULL)"


def round_to_decimal(number: str, scale: int, precision: int) -> str:
    """Cast a double to a decimal, rounding its shortest representation half away from zero: 0.35 becomes 0.4."""
    return f"try_cast({number} AS decimal({precision}, {scale}))"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def split_chars(text: str) -> str:
    """Split a string into an array of code points."""
    return f"regexp_extract_all({text}, '(?s).', 0)"


def remove_first(text: str, pattern: str) -> str:
    """Remove the first match of a regex. A plain ``regexp_replace`` would remove every match."""
    first_match = quote(rf"(?s)\A(.*?)(?:{pattern})")
    return f"regexp_replace({text}, {first_match}, '$1')"


def coordinate_label(longitude: str, latitude: str) -> str:
    """Format coordinates as a label such as ``79.4W/43.7N``."""
    return f"""concat({round_to_decimal(f'abs({longitude})', 1, 4)}, IF({longitude} < 0, 'W', 'E'), '/',
        {round_to_decimal(f'abs({latitude})', 1, 4)}, IF({latitude} < 0, 'S', 'N'))"""


def row_json(*columns: str) -> str:
    """Serialize the columns to a JSON object, including null fields."""
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"


def collect_sorted(value: str, *order: str) -> str:
    """Aggregate all values, including nulls, into an array sorted by ``order``, ascending with nulls first.

    Use ``~n`` to sort by an integer in descending order, still with nulls first. Unlike ``-n``, it cannot overflow.
    """
    sort_keys = ", ".join(
        f"'key{index}', {expression}" for index, expression in enumerate(order)
    )
    return (
        f"sort_array(collect_list(named_struct({sort_keys}, 'value', {value}))).value"
    )
