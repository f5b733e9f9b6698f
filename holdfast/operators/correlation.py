"""Pearson correlations with pairwise deletion of missing values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from holdfast.functions.literals import quoted, string_array
from holdfast.operators.frames import aggregate, append_null_row

# A feature counts as correlated with the label if |r| is above this.
CORRELATION_THRESHOLD = 0.05


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute `n` and `r` for each `(column_a, column_b)`; `r` is null if a column is constant.

    All column pairs share one scan and one small aggregation keyed by pair. A single wide
    aggregation would have too many buffers for Spark's code generation.
    """
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    index_pairs = ", ".join(
        f"struct({columns.index(a)} AS i, {columns.index(b)} AS j)" for a, b in pairs
    )
    value_exprs = ", ".join(
        f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)" for name in columns
    )
    valid = "numbers[i] IS NOT NULL AND numbers[j] IS NOT NULL"
    pair_values = (
        append_null_row(df.selectExpr(f"array({value_exprs}) AS numbers"))
        .selectExpr("numbers", f"inline(array({index_pairs}))")
        .selectExpr(
            "i",
            "j",
            f"if({valid}, numbers[i], NULL) a",
            f"if({valid}, numbers[j], NULL) b",
        )
    )
    moments = aggregate(
        pair_values,
        ["i", "j"],
        "count(a) AS n",
        "min(a) < max(a) AND min(b) < max(b) AS both_vary",
        "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS ratio",
    )
    return moments.selectExpr(
        f"{string_array(columns)}[i] AS column_a",
        f"{string_array(columns)}[j] AS column_b",
        "n",
        "CASE WHEN both_vary THEN if(i = j OR abs(ratio) > 1, sign(ratio), ratio) END AS r",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered column pair by computing the upper triangle and mirroring it."""
    upper_triangle = correlate(df, list(combinations_with_replacement(columns, 2)))
    mirrored = "struct(column_b AS column_a, column_a AS column_b)"
    return upper_triangle.selectExpr(
        f"inline(array_distinct(array(struct(column_a, column_b), {mirrored})))",
        "n",
        "r",
    )


def label_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each column's `correlation` with the label and flag |r| above the threshold."""
    return correlate(df, [(column, label) for column in columns]).selectExpr(
        "column_a AS column_name",
        "r AS correlation",
        f"coalesce(abs(r) > {CORRELATION_THRESHOLD}D, false) AS correlated",
    )
