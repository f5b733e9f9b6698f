"""Exact quantiles, moments and outlier fences.

Spark's `percentile` gathers all distinct values of a column in one buffer. Here quantiles are
computed from cumulative value counts, so no task has to hold a whole column in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.literals import double, quoted
from holdfast.operators.frames import aggregate, aggregate_per_column
from holdfast.operators.ordering import running_totals

# Outlier fences lie this many inter-quantile ranges beyond the two quantiles.
IQR_MULTIPLIER = 1.5


def sort_values(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add per-column running totals in value order, for `summarize`, `quantile` and outlier fences.

    `present_before` counts the smaller values and `distinct_before` the distinct smaller values.
    """
    weights = {
        "present": "if(is_present, n, 0)",
        "distinct": "if(is_present, 1L, 0L)",
        "gaps": "if(is_present, 0, n)",
        "mass": "number * n",
    }
    return running_totals(counts, [*by, "column_name"], ["number", "item"], weights)


def quantile(probability: float) -> str:
    """Return a SQL aggregate over `sort_values` that interpolates at probability * (n - 1)."""
    return _interpolate(f"{double(probability)} * (present_total - 1)", _value_at)


def quantile_after_imputation(probability: float) -> str:
    """Return a SQL aggregate over `sort_values` for the quantile after median imputation.

    Imputation inserts a block of medians into the sorted column and shifts the larger values by
    the length of that block, so the rows need not be imputed and counted a second time.
    """

    def imputed_value_at(position: str) -> str:
        shifted_value = _value_at(f"{position} - gaps_total")
        return (
            f"greatest({shifted_value}, least({quantile(0.5)}, {_value_at(position)}))"
        )

    return _interpolate(
        f"{double(probability)} * (present_total + gaps_total - 1)", imputed_value_at
    )


def outlier_bounds(low: str, high: str) -> list[str]:
    """Return SQL expressions for `lower_bound` and `upper_bound` from a low and a high quantile."""
    margin = f"{double(IQR_MULTIPLIER)} * ({high} - {low})"
    return [f"{low} - {margin} AS lower_bound", f"{high} + {margin} AS upper_bound"]


def summarize(sorted_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile each column from `sort_values` output. Moments and quartiles are null for text."""
    summary = aggregate(
        sorted_counts,
        [*by, "column_name", "data_type"],
        "max(gaps_total) AS n_missing",
        "count_if(is_present AND n > 0) AS n_distinct",
        "max(present_total) AS n",
        "max(mass_total) AS mass",
        "sum(n * pow(number - try_divide(mass_total, present_total), 2)) AS squares",
        "min(if(n > 0, number, NULL)) AS min_value",
        *(f"{quantile(percent / 100)} AS q{percent}" for percent in (25, 50, 75)),
        "max(if(n > 0, number, NULL)) AS max_value",
    )
    return summary.selectExpr(
        *by,
        *("column_name", "data_type", "n_missing", "n_distinct", "n"),
        *_moments("try_divide(mass, n)", "sqrt(squares / (n - 1))"),
        *("min_value", "q25", "q50", "q75", "max_value"),
    )


def quantile_bounds(
    sorted_counts: DataFrame,
    low_percents: Sequence[int] = (25,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute outlier fences per column and symmetric quantile pair from `sort_values` output."""
    quantile_pairs = ", ".join(
        f"struct({percent} AS low_percent, max(present_total) AS n,"
        f" {quantile(percent / 100)} AS lo, {quantile((100 - percent) / 100)} AS hi)"
        for percent in low_percents
    )
    return (
        aggregate(
            sorted_counts, [*by, "column_name"], f"array({quantile_pairs}) AS pairs"
        )
        .selectExpr(*by, "column_name", "inline(pairs)")
        .selectExpr("*", *outlier_bounds("lo", "hi"))
    )


def sigma_bounds(
    df: DataFrame, columns: Sequence[str], n_sigmas: float = 6.0
) -> DataFrame:
    """Compute bounds at `n_sigmas` standard deviations from the mean, and count the outliers."""
    numeric_exprs = {name: f"nanvl(double({quoted(name)}), NULL)" for name in columns}
    agg_funcs = {"n": "count", "average": "avg", "deviation": "stddev_samp"}
    agg_funcs |= {"min_value": "min", "max_value": "max"}
    first_pass = {
        name: {alias: f"{func}({expr})" for alias, func in agg_funcs.items()}
        for name, expr in numeric_exprs.items()
    }
    moments = aggregate_per_column(df, first_pass)
    bounds = moments.selectExpr(
        "column_name", "n", *_moments("average", "deviation")
    ).selectExpr(
        "*",
        f"mean - {double(n_sigmas)} * std AS lower_bound",
        f"mean + {double(n_sigmas)} * std AS upper_bound",
    )
    second_pass = {}
    for name, n, *stats in bounds.collect():
        literals, expr = (
            dict(zip(bounds.columns[2:], map(double, stats))),
            numeric_exprs[name],
        )
        outlier_count = f"count_if({expr} < {literals['lower_bound']} OR {expr} > {literals['upper_bound']})"
        second_pass[name] = {"n": f"{n}L", **literals, "n_outside": outlier_count}
    return aggregate_per_column(df, second_pass)


def _moments(mean: str, stddev: str) -> list[str]:
    """Return `mean` and `std` expressions that avoid floating-point error for constant columns."""
    return [
        f"if(min_value = max_value, min_value, {mean}) AS mean",
        f"CASE WHEN n < 2 THEN NULL WHEN min_value = max_value THEN 0D ELSE {stddev} END AS std",
    ]


def _value_at(position: str) -> str:
    return f"max(if(n > 0 AND present_before <= {position}, number, NULL))"


def _interpolate(position: str, value_at: Callable[[str], str]) -> str:
    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return f"({lower} + ({upper} - {lower}) * max({position} - floor({position})))"
