"""Helpers for building Spark SQL expressions."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods such as ``agg`` that do not accept SQL."""
    return [F.expr(text) for text in expressions]


def quoted(text: str) -> str:
    """Return a SQL string literal, escaped to prevent Spark's ``${variable}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def real(number: float) -> str:
    """Return a SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"({float(number)!r}D)"


def struct_of(columns: Iterable[str]) -> str:
    """Pack columns into a struct. Structs compare field by field; nulls are equal and sort first."""
    return f"struct({', '.join(columns)})"


def any_differs(pairs: Iterable[tuple[str, str]]) -> str:
    """Return a predicate that is true if any pair differs under null-safe equality."""
    return "NOT (" + " AND ".join(f"{left} <=> {right}" for left, right in pairs) + ")"


def stack_rows(column_names: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Return a SQL generator that expands each input row into ``rows``, preserving nulls."""
    structs = (
        struct_of(
            f"{value} AS {name}" for name, value in zip(column_names, row, strict=True)
        )
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def unpivot_metrics(columns: Iterable[str], sql_type: str = "double") -> str:
    """Return a SQL generator that unpivots the columns into (``metric``, ``value``) rows."""
    return stack_rows(
        ("metric", "value"),
        [(quoted(name), f"CAST({name} AS {sql_type})") for name in columns],
    )
