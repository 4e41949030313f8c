"""Quoting and escaping helpers for building SQL expressions.

The tables here are wide and most operators need one expression per column. Each ``Column``
method is a round trip to the JVM, so per-column expressions are built as strings and parsed once.
Every identifier and literal in those strings goes through one of these functions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return a string literal, escaping ``$`` because Spark expands ``${...}`` even in quotes."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Return a full-precision double literal. Infinities are supported."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array_literal(values: Iterable, element_type: str) -> str:
    """Return SQL for a constant array, which Catalyst folds into one literal regardless of size."""
    escaped_json = (
        json.dumps(list(values)).replace("'", "\\u0027").replace("$", "\\u0024")
    )
    return f"from_json(r'{escaped_json}', 'array<{element_type}>')"


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Return SQL for an array of the given expressions, correctly typed even when empty."""
    elements = ", ".join(
        f"CAST({expression} AS {element_type})" for expression in expressions
    )
    return f"CAST(array({elements}) AS array<{element_type}>)"
