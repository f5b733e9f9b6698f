"""Table profiling reports: column types, missing values, key uniqueness and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.literals import quoted, text, string_array
from holdfast.functions.values import label_code, present
from holdfast.operators.frames import aggregate, aggregate_per_column
from holdfast.operators.frequencies import is_numeric


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        name for name, dtype in df.dtypes if is_numeric(dtype) and name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if not is_numeric(dtype) and name not in exclude
    ]


def table_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and non-missing count."""
    aggregates = {
        name: {
            "column_no": str(position),
            "data_type": text(dtype),
            "kind": text("numeric" if is_numeric(dtype) else "categorical"),
            "n_rows": "count(*)",
            "n_present": f"count({present(name, dtype)})",
        }
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    }
    return aggregate_per_column(df, aggregates)


def missing_report(df: DataFrame) -> DataFrame:
    """Rank the columns that have missing values by descending missing count.

    `ratio` is a percentage, rounded half to even.
    """
    return rank_missing_columns(table_info(df))


def rank_missing_columns(info: DataFrame) -> DataFrame:
    """Build the `missing_report` from the output of `table_info`."""
    missing_counts = info.selectExpr(
        "column_name", "n_rows", "n_rows - n_present AS n_miss"
    )
    # Decimals represent rounding ties exactly; with doubles a tie could round either way.
    percent = "CAST(100 * n_miss AS DECIMAL(20)) / CAST(n_rows AS DECIMAL(17))"
    return missing_counts.filter("n_miss > 0").selectExpr(
        "column_name",
        "n_miss",
        f"CAST(bround({percent}, 2) AS DOUBLE) AS ratio",
        "row_number() OVER (ORDER BY n_miss DESC, column_name) AS place",
    )


def missing_map(df: DataFrame, key: str, bucket_width: int) -> DataFrame:
    """Compute each non-key column's missing rate per key range of size `bucket_width`."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name != key}
    missing_exprs = ", ".join(
        f"count(*) - count({present(name, dtype)})" for name, dtype in dtypes.items()
    )
    buckets = aggregate(
        df,
        [f"{quoted(key)} - pmod({quoted(key)}, {bucket_width}) AS range_start"],
        "count(*) AS n_rows",
        f"map_from_arrays({string_array(dtypes)}, array({missing_exprs})) AS gaps",
    )
    exploded = buckets.selectExpr(
        "range_start", "n_rows", "explode(gaps) AS (column_name, n_miss)"
    )
    return exploded.selectExpr(
        "range_start", "column_name", "n_rows", "n_miss", "n_miss / n_rows AS share"
    )


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the null, distinct and duplicate values of `key`."""
    key_counts = aggregate(df, [f"{quoted(key)} AS id"], "count(*) AS n")
    return key_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS n_without_id",
        "count(id) AS n_ids",
        "count(id) FILTER (WHERE n > 1) AS n_repeated_ids",
        "coalesce(max(n) FILTER (WHERE id IS NOT NULL), 0) AS max_rows_per_id",
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the count and percentage of each class among rows with a valid label."""
    code = label_code(quoted(label), dict(df.dtypes)[label])
    counts = df.selectExpr(
        f"count_if({code} = 0) AS stayers", f"count_if({code} = 1) AS leavers"
    )
    unpivoted = counts.selectExpr(
        "stayers + leavers AS total",
        f"stack(2, 0L, stayers, 1L, leavers) AS ({quoted(label)}, n)",
    )
    return unpivoted.selectExpr(
        quoted(label), "n", "try_divide(100D * n, total) AS percentage"
    )
