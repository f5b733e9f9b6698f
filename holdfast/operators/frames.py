"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import quoted, text


def aggregate(rows: DataFrame, by: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply `groupBy(...).agg(...)` with the keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(F.expr, by)).agg(*map(F.expr, aggregates))


def aggregate_per_column(
    rows: DataFrame, aggregates: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's named aggregates in one pass, returning one row per `column_name`."""
    structs = ", ".join(
        f"struct({text(column)} AS column_name"
        + "".join(f", {expr} AS {name}" for name, expr in exprs.items())
        + ")"
        for column, exprs in aggregates.items()
    )
    return aggregate(rows, by, f"array({structs}) AS _figures").selectExpr(
        *by, "inline(_figures)"
    )


def with_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def compute_once(rows: DataFrame, keep: Sequence[str], **columns: str) -> DataFrame:
    """Select the `keep` columns and add expensive columns that are evaluated only once.

    Spark pushes a filter below a projection by duplicating the expressions it references. Passing
    the new columns through a generator blocks predicate pushdown for those columns only.
    """
    passthrough = [quoted(name) for name in keep]
    computed = rows.selectExpr(
        *passthrough, *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    return computed.selectExpr(
        *passthrough, f"inline(array(struct({', '.join(columns)})))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column reports list every column even for empty input."""
    null_row = rows.sparkSession.range(1, numPartitions=1).drop("id")
    return rows.unionByName(null_row, allowMissingColumns=True)
