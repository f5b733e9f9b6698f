"""Running totals and ranks that stay parallel on skewed data.

`sum(...) OVER (PARTITION BY key ORDER BY ...)` sorts each group in a single task. Here, large
tables are range-partitioned by the sort order instead. Each partition is summed independently,
and only the partition subtotals, one row each, are combined in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import aggregate, with_columns
from holdfast.runtime import WINDOW_ROWS, checkpoint

_MAX_RANGES = 20_000


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, str],
    lag_column: str | None = None,
) -> DataFrame:
    """Add `<name>_before` and `<name>_total` for each named weight expression.

    `_before` sums the weight over the preceding rows of the group, in ascending `order`, and
    `_total` over the whole group. The `by` columns must not be null. If `lag_column` names the
    sort column, `previous_<column>` holds its value in the preceding row.
    """
    rows = checkpoint(rows)
    if rows.rdd.getNumPartitions() <= 1:
        # The data already fits in one partition. Making that explicit avoids the window shuffle.
        rows = rows.coalesce(1)
    elif (n_rows := rows.count()) > (limit := WINDOW_ROWS.of(rows.sparkSession)):
        n_ranges = max(
            min(n_rows // limit + 1, _MAX_RANGES), rows.rdd.getNumPartitions()
        )
        return _totals_by_ranges(rows, n_ranges, by, order, weights, lag_column)
    return rows.selectExpr("*", *_window_totals(by, order, weights, lag_column))


def number_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group from 1 in ascending `order`, as a bigint column."""
    numbered = running_totals(rows, by, order, {"_row": "1L"})
    return numbered.selectExpr(
        "* EXCEPT (_row_before, _row_total)", f"_row_before + 1 AS {name}"
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in `place`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle, so groups can
    be any size. For larger `n`, filter the result of `number_rows` instead.
    """
    rank_expr = f"row_number() OVER ({_window_spec(by, order)}) AS place"
    return rows.selectExpr("*", rank_expr).filter(f"place <= {n}")


def top_n_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in ascending `order`, with the row number in `place`."""
    top_rows = rows.orderBy(*map(F.expr, order)).limit(n)
    return top_rows.selectExpr(
        f"row_number() OVER ({_window_spec([], order)}) AS place", "*"
    )


def _totals_by_ranges(
    rows: DataFrame,
    n_ranges: int,
    by: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, str],
    lag_column: str | None,
) -> DataFrame:
    # Range boundaries are sampled. Checkpoint so both consumers below see the same partitions.
    partitioned = rows.repartitionByRange(n_ranges, *map(F.expr, [*by, *order]))
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = [*by, "_range"]
    local_totals = partitioned.repartitionById(n_ranges, "_range").selectExpr(
        "*", *_window_totals(range_keys, order, weights, lag_column)
    )

    subtotals = [f"sum({weight}) AS _{name}" for name, weight in weights.items()]
    global_exprs = {}
    for name in weights:
        global_exprs[f"{name}_before"] = f"{name}_before + coalesce(_{name}_before, 0)"
        global_exprs[f"{name}_total"] = f"coalesce(_{name}_total, {name}_total)"
    if lag_column:
        subtotals.append(f"max({lag_column}) AS _last")
        global_exprs[f"previous_{lag_column}"] = (
            f"coalesce(previous_{lag_column}, previous__last)"
        )
    subtotal_weights = {f"_{name}": f"_{name}" for name in weights}
    offsets = aggregate(partitioned, range_keys, *subtotals).selectExpr(
        *range_keys,
        *_window_totals(by, ["_range"], subtotal_weights, lag_column and "_last"),
        f"count(*) OVER ({_window_spec(by, [])}) AS _n_parts",
    )
    # Only groups spanning a range boundary need offsets, so broadcast at most two rows per range.
    joined = local_totals.join(
        F.broadcast(offsets.filter("_n_parts > 1")), range_keys, "left"
    )
    return (
        with_columns(joined, **global_exprs)
        .selectExpr(*local_totals.columns)
        .drop("_range")
    )


def _window_totals(
    by: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, str],
    lag_column: str | None,
) -> list[str]:
    # With the same partitioning and order, both frames are computed by one window operator.
    preceding_frame = (
        f"{_window_spec(by, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    full_frame = f"{_window_spec(by, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    exprs = []
    for name, weight in weights.items():
        exprs.append(
            f"coalesce(sum({weight}) OVER ({preceding_frame}), 0) AS {name}_before"
        )
        exprs.append(f"sum({weight}) OVER ({full_frame}) AS {name}_total")
    if lag_column:
        exprs.append(
            f"lag({lag_column}) OVER ({_window_spec(by, order)}) AS previous_{lag_column}"
        )
    return exprs


def _window_spec(by: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(by)} " if by else ""
    return partition_clause + (f"ORDER BY {', '.join(order)}" if order else "")
