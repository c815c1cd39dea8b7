"""Helpers for rendering identifiers and literals as SQL strings."""

from __future__ import annotations

import json
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's default JSON timestamp format has millisecond precision, so a round trip would lose microseconds.
_JSON_OPTIONS = (
    "map('mode', 'FAILFAST', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX',"
    " 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def quote(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def as_column(expression: str | Column) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns, as in `df.agg(*named_columns(n="count(1)"))`."""
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def pushdown_barrier(expression: str) -> str:
    """Wrap a top-level column expression to block predicate pushdown, which would duplicate the expression."""
    return f"explode(array({expression}))"


def double(value: float) -> str:
    """Return a double literal exactly equal to `value`, including NaN and infinities."""
    return f"double('{float(value)!r}')"


def to_json(expression: str) -> str:
    """Serialize a struct or array to JSON that `constant_array` can read back losslessly."""
    return f"to_json({expression}, {_JSON_OPTIONS})"


def constant_array(elements: Iterable[object], element_type: str) -> str:
    """Build an array expression that Catalyst constant-folds into a single literal, regardless of length.

    Each element is a number, None, a list or dict of these, or a JSON-encoded string.
    """
    json_text = ",".join(
        str(item) if isinstance(item, str | Decimal) else json.dumps(item)
        for item in elements
    )
    # Escape quotes, which would end the literal, and dollar signs, which would trigger variable substitution.
    for character in "'$":
        json_text = json_text.replace(character, rf"\u{ord(character):04x}")
    return f"from_json(r'[{json_text}]', 'array<{element_type}>', {_JSON_OPTIONS})"
