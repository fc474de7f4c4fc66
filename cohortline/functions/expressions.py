"""Helpers for building SQL expression strings and using them with the DataFrame API."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for ``agg`` and other methods with no ``selectExpr`` form."""
    return [expr(expression) for expression in expressions]


def with_exprs(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def codegen_barrier(df: DataFrame, keep: str = "true") -> DataFrame:
    """Evaluate the current columns before downstream operators, and filter rows by ``keep``.

    Whole-stage codegen compiles a chain of projections into one Java method, and predicate pushdown
    duplicates their expressions in filters. The JVM does not JIT-compile methods over 8 KB, so they
    run about six times slower. Exploding an array of at most one element starts a new method and is
    not moved by the optimizer.
    """
    return df.selectExpr("*", f"explode(if({keep}, array(0), NULL)) AS _fence").drop(
        "_fence"
    )


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a full-precision double literal. Spark would parse a bare ``0.5`` as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array(values: Iterable[str]) -> str:
    """Build an array expression with the values cast to double."""
    return f"CAST(array({', '.join(f'double({value})' for value in values)}) AS array<double>)"


def element_at_index(values: Iterable[str], index: str) -> str:
    """Select the value at a zero-based index, or null if the index is null."""
    return f"get(array({', '.join(values)}), int({index}))"


def struct_array(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an array of structs, one for each mapping of field name to expression."""
    structs = (
        ", ".join(f"{text(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return "array(" + ", ".join(f"named_struct({fields})" for fields in structs) + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build an ``OVER`` clause for a window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def over_cumulative(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build an ``OVER`` clause framed from the start of the partition through the current row."""
    return over(partition_by, order_by, "ROWS UNBOUNDED PRECEDING")
