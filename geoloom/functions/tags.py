"""Free-form key/value tags, stored as a map or as a tag string of comma-separated ``"key"=>"value"`` pairs."""

from __future__ import annotations

from geoloom.functions.sql import let, is_in, quote
from geoloom.functions.text import ascii_lower

# Possessive quantifiers keep the regular expression engine from recursing on very long values.
_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'
_PAIR = f"{_QUOTED}=>{_QUOTED}"
_TAG_TEXT = quote(rf"(?s)\A{_PAIR}(?:,{_PAIR})*+\z")
_BACKSLASH = quote("\\")
_ESCAPED = quote(r"(?s)\\(.)")
_NEEDS_ESCAPE = quote(r'(["\\])')
_ESCAPE_REPLACEMENT = quote(r"\\$1")

# Boolean tag values that are treated as true.
TRUTHY_VALUES = ("t", "true", "y", "yes", "on", "1")


def parse_tags(text: str) -> str:
    """Parse a tag string into a map, keeping the first value for duplicate keys.

    A backslash escapes the next character. Null or malformed input returns an empty map.
    """

    def extract_group(group: int) -> str:
        escaped = f"regexp_extract_all({text}, {quote('(?s)' + _PAIR)}, {group})"
        unescaped = (
            f"transform({escaped}, _part -> regexp_replace(_part, {_ESCAPED}, '$1'))"
        )
        return f"IF(contains({text}, {_BACKSLASH}), {unescaped}, {escaped})"

    first_values = (
        "filter(_values, (_value, _k) -> array_position(_keys, _keys[_k]) = _k + 1)"
    )
    tags = let(
        f"map_from_arrays(array_distinct(_keys), {first_values})",
        _keys=extract_group(1),
        _values=extract_group(2),
    )
    return f"IF({text} RLIKE {_TAG_TEXT}, {tags}, cast(map() AS map<string, string>))"


def tag(text: str, key: str) -> str:
    """Look up ``key`` in a tag string, returning null if it is absent."""
    return f"{parse_tags(text)}[{quote(key)}]"


def format_tags(tags: str) -> str:
    """Serialize a map to a tag string sorted by key, or null if no key has a value."""
    key, value = (
        f"regexp_replace(_tag.{part}, {_NEEDS_ESCAPE}, {_ESCAPE_REPLACEMENT})"
        for part in ("key", "value")
    )
    pair = f"""concat('"', {key}, '"=>"', {value}, '"')"""
    return f"nullif(array_join(transform(sort_array(map_entries({tags})), _tag -> {pair}), ','), '')"


def parse_tag_integer(value: str) -> str:
    """Parse the digits before the first dot in free text such as ``12.5 m`` as an integer; null if there are none."""
    return (
        f"try_cast(split_part(regexp_replace({value}, '[^0-9.]', ''), '.', 1) AS int)"
    )


def tag_is_true(value: str) -> str:
    """Check whether the value is in ``TRUTHY_VALUES``, ignoring case and surrounding spaces."""
    return is_in(ascii_lower(f"trim({value})"), TRUTHY_VALUES)
