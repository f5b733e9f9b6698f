"""Histograms and kernel density estimates for distribution charts.

All operators take the output of `value_counts` and read it more than once, so pass a checkpointed
DataFrame. The tables they broadcast have one row per column and class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import equal_width_bin
from holdfast.operators.frames import aggregate, union_all
from holdfast.operators.frequencies import distinct_counts

# A Gaussian kernel underflows to 0 in double precision this many bandwidths from its centre.
_KERNEL_CUTOFF = 39
_NEGLIGIBLE_DENSITY = 1e-12


def histogram(
    counts: DataFrame,
    bins: int,
    by: Sequence[str] = (),
    weights: Sequence[str] = ("n",),
    shared_range: bool = True,
) -> DataFrame:
    """Sum the `weights` of each numeric column in equal-width bins, including empty bins.

    The bins span the column's full range, or each `by` group's range if `shared_range` is false.
    """
    keys = [*by, "column_name"]
    numeric_counts = counts.filter("number IS NOT NULL")
    ranges = aggregate(numeric_counts, keys, "min(number) AS lo", "max(number) AS hi")
    if by and shared_range:
        ranges = _with_shared_range(ranges)
    binned = numeric_counts.join(F.broadcast(ranges), keys).selectExpr(
        *keys,
        "lo",
        "hi",
        f"{equal_width_bin('number', 'lo', 'hi', bins)} AS bin_no",
        *weights,
    )
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
    bin_totals = aggregate(
        union_all([binned, all_bins]),
        [*keys, "lo", "hi", "bin_no"],
        *(f"coalesce(sum({weight}), 0) AS {weight}" for weight in weights),
    )
    return bin_totals.selectExpr(
        *keys,
        "bin_no",
        f"lo + bin_no * (hi - lo) / {bins} AS lower_edge",
        f"lo + (bin_no + 1) * (hi - lo) / {bins} AS upper_edge",
        *weights,
    )


def class_histograms(counts: DataFrame, label: str, bins: int = 30) -> DataFrame:
    """Build per-class histograms over both the 'shared' range and each class's 'own' range."""
    return union_all(
        histogram(
            counts, bins, [label], shared_range=range_kind == "shared"
        ).selectExpr(f"'{range_kind}' AS range_kind", "*")
        for range_kind in ("shared", "own")
    )


def column_distributions(
    counts: DataFrame, more_than: int = 1, fewer_than: int = 1000, bins: int = 10
) -> DataFrame:
    """Return bucket counts for columns whose cardinality is strictly between the given bounds.

    String columns get one bucket per value; numeric columns get `bins` equal-width buckets.
    """
    eligible_columns = distinct_counts(counts).filter(
        f"n_distinct > {more_than} AND n_distinct < {fewer_than}"
    )
    category_counts = counts.filter("is_present AND number IS NULL")
    buckets = union_all(
        [
            histogram(counts, bins).selectExpr("*", "CAST(bin_no AS STRING) AS bucket"),
            category_counts.selectExpr("column_name", "item AS bucket", "n"),
        ]
    )
    return buckets.join(
        F.broadcast(eligible_columns), "column_name", "left_semi"
    ).select("column_name", "bucket", "lower_edge", "upper_edge", "n")


def kernel_density(
    counts: DataFrame, by: Sequence[str] = (), n_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density of each column and group, using Scott's bandwidth.

    All groups of a column share one grid of `n_points` equally spaced points. Groups with fewer
    than two distinct values are omitted.
    """
    keys = [*by, "column_name"]
    numeric_counts = counts.filter("number IS NOT NULL")
    group_stats = aggregate(
        numeric_counts,
        keys,
        "sum(n) AS size",
        "sum(number * n) / sum(n) AS mean",
        "min(number) AS lo",
        "max(number) AS hi",
        "count(*) > 1 AS varies",
    )
    kernels = aggregate(
        numeric_counts.join(
            F.broadcast(_with_shared_range(group_stats).filter("varies")), keys
        ),
        [*keys, "size", "lo", "hi"],
        "sqrt(sum(n * pow(number - mean, 2)) / (size - 1)) * pow(size, -0.2D) AS bandwidth",
    )

    last_index = n_points - 1
    x = f"lo + point_no * (hi - lo) / {last_index}"
    kernel = f"exp(-pow(({x} - number) / bandwidth, 2) / 2)"
    radius = f"{_KERNEL_CUTOFF} * bandwidth"
    steps_per_unit = f"{last_index} / (hi - lo)"
    start_index = f"greatest(floor((number - {radius} - lo) * {steps_per_unit}), 0)"
    end_index = (
        f"least(ceil((number + {radius} - lo) * {steps_per_unit}), {last_index})"
    )
    contributions = (
        numeric_counts.join(F.broadcast(kernels), keys)
        .selectExpr(
            "*", f"explode(sequence(int({start_index}), int({end_index}))) AS point_no"
        )
        .selectExpr(*kernels.columns, "point_no", f"n * {kernel} AS mass")
    )
    grid = kernels.selectExpr(
        "*", f"explode(sequence(0, {last_index})) AS point_no", "0D AS mass"
    )
    densities = aggregate(
        union_all([contributions, grid]),
        [*kernels.columns, "point_no"],
        "sum(mass) / (size * bandwidth * sqrt(2 * pi())) AS height",
    )
    return densities.selectExpr(
        *keys,
        "point_no",
        f"{x} AS x",
        "bandwidth",
        f"if(height < {_NEGLIGIBLE_DENSITY}D, 0D, height) AS density",
    )


def _with_shared_range(ranges: DataFrame) -> DataFrame:
    return ranges.selectExpr(
        "* EXCEPT (lo, hi)",
        "min(lo) OVER (PARTITION BY column_name) AS lo",
        "max(hi) OVER (PARTITION BY column_name) AS hi",
    )
