"""Joins that handle heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import BROADCAST_ROWS, SizeThreshold, checkpoint

# Maximum rows per key to join in a single task; keys with more rows are salted.
HOT_KEY_ROWS = SizeThreshold("spark.holdfast.keyRows", 5_000)
# Only the most frequent keys are salted. Any other key has at most 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4_096


def count_rows() -> Column:
    """Return the `n_rows` aggregate that these joins use to detect hot keys."""
    return F.count("*").alias("n_rows")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df` to a `lookup_df` with few rows per key, salting hot keys.

    Rows with a hot key are distributed across salts by row hash, and the matching lookup rows are
    replicated for each salt. Null keys never match, so those rows are salted without replication.
    Pass `sizes`, the `n_rows` per key, to avoid recomputing the counts.
    """
    join_keys, threshold = list(join_keys), HOT_KEY_ROWS.of(df.sparkSession)
    sizes = df.groupBy(*join_keys).agg(count_rows()) if sizes is None else sizes
    hot_keys_df = (
        sizes.filter(f"n_rows > {threshold}")
        .orderBy(F.desc("n_rows"), *join_keys)
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys_df = F.broadcast(
        hot_keys_df.selectExpr(
            *join_keys, f"least(ceil(n_rows / {threshold}), {_MAX_SALTS}) AS _n"
        )
    )

    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    salt = f"pmod(xxhash64({', '.join(df.columns)}), nvl(_n, {_MAX_SALTS}))"
    salted_df = df.join(hot_keys_df, join_keys, "left").selectExpr(
        "* EXCEPT (_n)", f"if(_n IS NOT NULL OR {has_null_key}, {salt}, 0L) AS _salt"
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").selectExpr(
        "* EXCEPT (_n)", "explode(sequence(0L, nvl(_n, 1L) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def join_summary(df: DataFrame, summary_df: DataFrame, *join_keys: str) -> DataFrame:
    """Join `df` to a summary aggregated by the same keys, which must include `count_rows`.

    Broadcast the summary if its row count is small enough; otherwise use a salted join.
    """
    summary_df = checkpoint(summary_df)
    if summary_df.count() <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(summary_df.drop("n_rows")), list(join_keys))
    return salted_join(df, summary_df.drop("n_rows"), join_keys, sizes=summary_df)
