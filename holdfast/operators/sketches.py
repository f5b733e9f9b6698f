"""Fixed-size approximate profiles, for data too large or too short-lived to count exactly.

A profile has one row per column: exact counts, sum, min and max, a HyperLogLog sketch of the
distinct values and a KLL sketch of the quantiles (Karnin, Lang and Liberty 2016). Profiles can be
stored, merged and compared without the source rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.literals import double, quoted
from holdfast.functions.values import present
from holdfast.operators.drift import SIDES
from holdfast.operators.frames import (
    aggregate,
    aggregate_per_column,
    union_all,
    append_null_row,
)
from holdfast.operators.frequencies import is_numeric
from holdfast.operators.statistics import outlier_bounds

PROFILE_SCHEMA = (
    "column_name string, n_rows bigint, n bigint, total double, min_value double,"
    " max_value double, distinct_sketch binary, quantile_sketch binary"
)

# 2**14 registers: distinct counts have a standard error below 1%.
_HLL_PRECISION = 14
# Rank error is below 0.2%.
_QUANTILE_SKETCH_SIZE = 2000
# Number of quantiles taken from each profile when estimating drift.
_DRIFT_STEPS = 500
# Fill values and outlier fences need higher accuracy: rank error is about 0.02%.
_CLEANING_QUANTILE_SKETCH_SIZE = 16_000
# Merge in two stages so that no single task receives the sketches of all partitions.
_MERGE_GROUP = "spark_partition_id() div 512 AS _merge_group"


def sketch_profile(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quantile_size: int = _QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Profile the columns in one pass, for each `by` group."""
    dtypes = dict(df.dtypes)
    values = df.selectExpr(*by, *map(quoted, columns), _MERGE_GROUP)
    values = values if by else append_null_row(values)
    agg_exprs = {
        name: _profile_aggregates(name, dtypes[name], quantile_size) for name in columns
    }
    return merge_profiles(
        aggregate_per_column(values, agg_exprs, [*by, "_merge_group"]),
        by,
        quantile_size,
    )


def merge_profiles(
    profiles: DataFrame,
    by: Sequence[str] = (),
    quantile_size: int = _QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Merge profiles into one per `by` group, as if its rows had been profiled together."""
    return aggregate(
        profiles,
        [*by, "column_name"],
        *(f"sum({name}) AS {name}" for name in ("n_rows", "n", "total")),
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
        "hll_union_agg(distinct_sketch) AS distinct_sketch",
        f"kll_merge_agg_double(quantile_sketch, {quantile_size}) AS quantile_sketch",
    )


def extract_estimates(profiles: DataFrame) -> DataFrame:
    """Replace the sketches with `distinct_estimate`, `mean`, `q05`, `q50` and `q95`."""
    return profiles.selectExpr(
        "*", f"{_sketch_quantiles([0.05, 0.5, 0.95])} AS quantiles"
    ).selectExpr(
        "* EXCEPT (total, distinct_sketch, quantile_sketch, quantiles)",
        "hll_sketch_estimate(distinct_sketch) AS distinct_estimate",
        "try_divide(total, n) AS mean",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(["q05", "q50", "q95"])),
    )


def estimate_drift(
    baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate each numeric column's Kolmogorov-Smirnov distance from two profiles.

    Each distribution is approximated by equally spaced quantiles. A frequent value appears at
    several of them, which preserves its weight.
    """
    keys = [*by, "column_name"]
    quantiles = _sketch_quantiles(
        [(step + 0.5) / _DRIFT_STEPS for step in range(_DRIFT_STEPS)]
    )
    points = union_all(
        profile.selectExpr(
            *keys,
            f"n AS n_{side}",
            f"{sign} AS sign",
            f"explode_outer({quantiles}) AS number",
        )
        for profile, side, sign in zip((baseline, current), SIDES, (1, -1))
    )
    cumulative_diff = (
        f"sum(sign) OVER (PARTITION BY {', '.join(keys)} ORDER BY number) AS lead"
    )
    return aggregate(
        points.selectExpr("*", cumulative_diff),
        keys,
        *(f"coalesce(max(n_{side}), 0) AS n_{side}" for side in SIDES),
        f"CASE WHEN count(number) = {2 * _DRIFT_STEPS} THEN max(abs(lead)) / {_DRIFT_STEPS} END"
        " AS statistic_estimate",
    )


def find_frequent_items(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's items with a relative frequency of at least `support`, in bounded memory.

    Frequencies are estimated to within a tenth of `support`. The cutoff is 0.75 * `support`, so
    that no item above `support` is missed and none below half of it is reported.
    """
    items = df.selectExpr(
        _MERGE_GROUP, *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    top_k = int(2 / support)
    max_tracked = int(50 / support)
    sketches = aggregate(
        items.unpivot("_merge_group", None, "column_name", "item").filter(
            "item IS NOT NULL"
        ),
        ["column_name", "_merge_group"],
        "count(*) AS n",
        f"approx_top_k_accumulate(item, {max_tracked}) AS sketch",
    )
    merged = aggregate(
        sketches,
        ["column_name"],
        "sum(n) AS n_total",
        "approx_top_k_combine(sketch) AS sketch",
    )
    top_items_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (item, n_estimate)"
    )
    return (
        merged.selectExpr("column_name", "n_total", top_items_expr)
        .filter(f"n_estimate >= {double(0.75 * support)} * n_total")
        .select("column_name", "item", "n_total", "n_estimate")
    )


def estimate_cleaning_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's fill value (`q50`) and outlier fences in a single pass."""
    profile = sketch_profile(df, columns, quantile_size=_CLEANING_QUANTILE_SKETCH_SIZE)
    return extract_estimates(profile).selectExpr(
        "column_name",
        "n",
        "n_rows - n AS n_missing",
        "q05",
        "q50",
        "q95",
        *outlier_bounds("q05", "q95"),
    )


def _profile_aggregates(
    column: str, data_type: str, quantile_size: int
) -> dict[str, str]:
    value = present(column, data_type)
    numeric_value = f"double({value if is_numeric(data_type) else 'NULL'})"
    value_hash = f"if({value} IS NULL, NULL, xxhash64({value}))"
    return {
        "n_rows": "count(_merge_group)",
        "n": f"count({value})",
        "total": f"sum({numeric_value})",
        "min_value": f"min({numeric_value})",
        "max_value": f"max({numeric_value})",
        "distinct_sketch": f"hll_sketch_agg({value_hash}, {_HLL_PRECISION})",
        "quantile_sketch": f"kll_sketch_agg_double({numeric_value}, {quantile_size})",
    }


def _sketch_quantiles(probabilities: Sequence[float]) -> str:
    ranks = ", ".join(map(double, probabilities))
    quantiles_expr = f"kll_sketch_get_quantile_double(quantile_sketch, array({ranks}))"
    return f"CASE WHEN min_value IS NOT NULL THEN {quantiles_expr} END"
