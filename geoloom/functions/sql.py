"""Helpers for literals and local bindings in SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable


def double(value: float) -> str:
    """Format a double literal. Spark SQL would parse a bare ``0.2`` as a decimal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests the expression against the given strings."""
    return f"{expression} IN ({', '.join(map(quote, values))})"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named bindings that are each evaluated once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def evaluate_once(expression: str, name: str) -> str:
    """Build a select item that stops Spark from inlining an expensive expression into every filter on its result."""
    return f"explode(array({expression})) AS {name}"
