"""Helpers for building Spark SQL expression strings safely.

The tables here have hundreds of columns. A SQL string projection takes one JVM call per column,
while the equivalent Column expression takes dozens, so wide projections are written as SQL strings.
"""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | None

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _.,:()/-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a SQL literal. Strings with special characters are hex-encoded to avoid escaping issues."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _SAFE_LITERAL_PATTERN.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return f"{value}L"


def array_of(elements: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions that has the given element type even when it is empty."""
    return f"CAST(array({', '.join(elements)}) AS ARRAY<{element_type}>)"


def literal_array(values: Iterable[Scalar], element_type: str) -> str:
    return array_of(map(literal, values), element_type)


def partition_by_clause(columns: Sequence[str]) -> str:
    """Build a window's PARTITION BY clause, or an empty string if there are no columns."""
    return f"PARTITION BY {', '.join(map(quote, columns))}" if columns else ""


def exprs(*expressions: str) -> list[Column]:
    return [expr(expression) for expression in expressions]
