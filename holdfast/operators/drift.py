"""Exact drift tests between baseline and current data.

Continuous columns use the two-sample Kolmogorov-Smirnov test; all others use Pearson's chi-square
test. Missing values are excluded. On very large tables even a tiny shift is significant, so the
test statistic is always reported alongside the drift category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.significance import (
    chi_square_tail,
    drift_category,
    kolmogorov_tail,
    zero_if_negligible,
)
from holdfast.operators.frames import aggregate, union_all
from holdfast.operators.frequencies import value_counts
from holdfast.operators.ordering import running_totals, top_per_group
from holdfast.operators.statistics import sort_values, summarize
from holdfast.runtime import broadcast_if_small, checkpoint

SIDES = ("baseline", "current")
SIDE_COUNTS = ("n_baseline", "n_current")

_BOTH_SIDES_NONEMPTY = "n_baseline > 0 AND n_current > 0"
_KS_P_VALUE = kolmogorov_tail(
    "statistic * sqrt(double(n_baseline) * n_current / (n_baseline + n_current))"
)
_CHI_SQUARE_P_VALUE = chi_square_tail("statistic", "n_values - 1")


def paired_counts(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute `value_counts` for both sides in one pass, as `n_baseline` and `n_current`."""
    combined = union_all(
        [
            baseline.selectExpr(*columns, "true AS _is_baseline"),
            current.selectExpr(*columns, "false AS _is_baseline"),
        ]
    )
    weights = {"n_baseline": "_is_baseline", "n_current": "NOT _is_baseline"}
    return value_counts(combined, columns, weights=weights)


def drift_report(paired: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Test every column in `paired_counts` for drift and summarize both sides.

    The result has `test_name`, `n_values`, `statistic`, `p_value` and `category`, and for each
    side `n_<side>`, `missing_<side>`, `distinct_<side>` and `mean_<side>`. A column that is empty
    on either side is 'UNSCORED'.
    """
    keys = [*by, "column_name"]
    counts = paired.selectExpr(
        "*", *(f"if(is_present, n_{side}, 0) AS {side}" for side in SIDES)
    )
    cumulative = running_totals(
        counts, keys, ["number", "item"], {side: side for side in SIDES}
    )
    cdfs = [f"try_divide({side}_before + {side}, {side}_total)" for side in SIDES]
    term = _chi_square_term("baseline", "current", "baseline_total", "current_total")
    is_continuous = "data_type IN ('double', 'float')"
    report = aggregate(
        cumulative,
        [*keys, "data_type"],
        f"if({is_continuous}, 'ks', 'chi_square') AS test_name",
        *(f"sum({side}) AS n_{side}" for side in SIDES),
        *(f"sum(n_{side} - {side}) AS missing_{side}" for side in SIDES),
        *(f"count_if({side} > 0) AS distinct_{side}" for side in SIDES),
        *(
            f"try_divide(sum(number * {side}), sum({side})) AS mean_{side}"
            for side in SIDES
        ),
        "count_if(baseline + current > 0) AS n_values",
        f"if({is_continuous}, max(abs({cdfs[0]} - {cdfs[1]})), sum({term})) AS statistic",
    )
    return _with_drift_category(
        report, f"if(test_name = 'ks', {_KS_P_VALUE}, {_CHI_SQUARE_P_VALUE})"
    )


def drifted_columns(report: DataFrame) -> DataFrame:
    return report.filter("category IN ('DRIFT', 'POSSIBLE_DRIFT')")


def side_profiles(paired: DataFrame) -> DataFrame:
    """Compute exact summary statistics for every column in `paired_counts`, per `side`."""
    unpivoted = paired.selectExpr(
        "* EXCEPT (n_baseline, n_current)",
        "stack(2, 'baseline', n_baseline, 'current', n_current) AS (side, n)",
    )
    return summarize(
        sort_values(unpivoted.filter("n > 0 OR NOT is_present"), ["side"]), ["side"]
    )


def frequency_difference(paired: DataFrame, top_n: int = 20) -> DataFrame:
    """Return baseline minus current frequency for each column's `top_n` baseline items.

    The sides differ in size, so both count and relative frequency differences are reported.
    """
    items = paired.filter("item IS NOT NULL")
    totals = aggregate(
        items, ["column_name"], *(f"sum(n_{s}) AS {s}_total" for s in SIDES)
    )
    top_items = top_per_group(
        items, ["column_name"], ["n_baseline DESC", "item"], top_n
    )
    # The totals have one row per column, so they are safe to broadcast.
    return top_items.join(F.broadcast(totals), "column_name").selectExpr(
        *("column_name", "item", "n_baseline", "n_current"),
        "n_baseline - n_current AS count_difference",
        "try_divide(n_baseline, baseline_total) - try_divide(n_current, current_total)"
        " AS share_difference",
        "place",
    )


def continuous_drift_by_group(
    baseline: DataFrame, current: DataFrame, group: str
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each group against one baseline, from their `value_counts`.

    A group's empirical CDF is constant between its own values, so the maximum distance occurs at
    or just below one of them. All groups' values are sorted together with the baseline's, and one
    running total gives the baseline CDF at each value. A value shared by many groups is spread
    across the range partitions of that sort.
    """
    value_keys = ["column_name", "number"]
    current = current.filter("is_present").select(group, *value_keys, "n")
    current_cumulative = running_totals(
        current, [group, "column_name"], ["number"], {"n": "n"}
    )
    # Emit each baseline value twice: `upto` sorts before equal group values, `below` after them.
    stack_expr = "stack(2, 0, n, 0L, 2, 0L, n) AS (side, upto, below)"
    dfs = [
        baseline.filter("is_present").selectExpr(*value_keys, stack_expr),
        current_cumulative.selectExpr("*", "1 AS side", "0L AS upto", "0L AS below"),
    ]
    weights = {"upto": "upto", "below": "below"}
    cumulative = running_totals(
        union_all(dfs), ["column_name"], ["number", "side", group], weights
    )
    distance_below = "abs(n_before / n_total - below_before / upto_total)"
    distance_at = "abs((n_before + n) / n_total - upto_before / upto_total)"
    test_results = aggregate(
        cumulative.filter("side = 1 AND upto_total > 0"),
        [group, "column_name"],
        "max(upto_total) AS n_baseline",
        "sum(n) AS n_current",
        f"max(greatest({distance_below}, {distance_at})) AS statistic",
    )
    return _with_drift_category(test_results, _KS_P_VALUE)


def discrete_drift_by_group(
    baseline: DataFrame, current: DataFrame, group: str
) -> DataFrame:
    """Run a chi-square test of each group against one baseline, from their `value_counts`.

    Baseline items absent from a group collapse into a single term, so they do not need to be
    materialized for every group.
    """
    baseline_counts = baseline.filter("is_present").selectExpr(
        "column_name", "item", "n AS baseline"
    )
    baseline_counts = checkpoint(baseline_counts)
    baseline_sizes = aggregate(
        baseline_counts,
        ["column_name"],
        "sum(baseline) AS baseline_total",
        "count(*) AS baseline_items",
    )
    counts = current.selectExpr(
        group, "column_name", "item", "if(is_present, n, 0) AS current"
    )
    group_sizes = aggregate(
        counts, [group, "column_name"], "sum(current) AS current_total"
    )
    term = _chi_square_term(
        "coalesce(baseline, 0)", "current", "baseline_total", "current_total"
    )
    absent_term = (
        "(baseline_total - coalesce(sum(baseline), 0)) / baseline_total * current_total"
    )
    # The baseline sizes have one row per column, so they are safe to broadcast.
    test_results = aggregate(
        counts.join(
            broadcast_if_small(baseline_counts), ["column_name", "item"], "left"
        )
        .join(group_sizes, [group, "column_name"])
        .join(F.broadcast(baseline_sizes), "column_name", "left"),
        [group, "column_name", "baseline_total", "current_total"],
        "max(baseline_items) + count_if(current > 0 AND baseline IS NULL) AS n_values",
        f"sum({term}) + {absent_term} AS statistic",
    ).withColumnsRenamed({"baseline_total": "n_baseline", "current_total": "n_current"})
    return _with_drift_category(
        test_results.fillna({"n_baseline": 0}), _CHI_SQUARE_P_VALUE
    )


def _chi_square_term(a: str, b: str, a_total: str, b_total: str) -> str:
    """Build the chi-square term for one column of a 2-by-k table; null if a marginal total is 0."""
    deviation = f"double({a}) * {b_total} - double({b}) * {a_total}"
    return f"try_divide(pow({deviation}, 2), double({a} + {b}) * {a_total} * {b_total})"


def _with_drift_category(results: DataFrame, p_value: str) -> DataFrame:
    with_tail = results.selectExpr(
        "*", f"CASE WHEN {_BOTH_SIDES_NONEMPTY} THEN {p_value} END AS tail"
    )
    return with_tail.selectExpr(
        "* EXCEPT (tail)",
        f"{zero_if_negligible('tail')} AS p_value",
        f"{drift_category('tail')} AS category",
    )
