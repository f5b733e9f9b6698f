"""Single-pass value counts for multiple columns, and the reports derived from them.

The counts are the shared input of the exact statistics: quantiles, encoders, histograms and drift
tests. Partial aggregation emits one row per value from each task, however frequent the value is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.literals import case_when, quoted, string_array
from holdfast.operators.frames import aggregate, append_null_row
from holdfast.operators.ordering import number_rows, top_per_group

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL_TYPES = ("float", "double", "decimal")
_MISSING = "double('NaN')"


def is_numeric(data_type: str) -> bool:
    return _widest_type(data_type) != "string"


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weights: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count each distinct value of each column.

    The result has the `by` columns, `column_name`, `data_type`, the value, `is_present` and the
    count `n`. Numeric values are in `number` and discrete values, as strings, in `item`; integers
    are in both. Missing values are counted in one extra row where both are null. Without `by` that
    row always exists, so every column is listed even if the input is empty.

    `weights` replaces `n` with named sums, such as one count for each side of a comparison.
    """
    weights = weights or {"n": "1"}
    dtypes = dict(df.dtypes)
    numeric_keys, text_keys = zip(
        *(_grouping_key(name, dtypes[name]) for name in columns)
    )
    text_key = case_when(
        {f"_column = {i}": sql for i, sql in enumerate(text_keys) if sql}, "''"
    )
    weighted = df.selectExpr(
        *by,
        *map(quoted, columns),
        *(f"bigint({sql}) AS _{name}" for name, sql in weights.items()),
    )
    unpivoted = (weighted if by else append_null_row(weighted)).selectExpr(
        "*", f"posexplode(array({', '.join(numeric_keys)})) AS (_column, _number)"
    )
    sums = (f"sum(coalesce(_{name}, 0)) AS {name}" for name in weights)
    widened_type = (
        f"{string_array(_widest_type(dtypes[name]) for name in columns)}[_column]"
    )
    return aggregate(
        unpivoted, [*by, "_column", "_number", f"{text_key} AS _text"], *sums
    ).selectExpr(
        *by,
        f"{string_array(columns)}[_column] AS column_name",
        f"{string_array(dtypes[name] for name in columns)}[_column] AS data_type",
        f"if({widened_type} = 'string' OR isnan(_number), NULL, _number) AS number",
        f"""CASE WHEN {widened_type} = 'double' OR isnan(_number) THEN NULL
                 WHEN {widened_type} = 'bigint' AND _text = '' THEN string(bigint(_number))
                 ELSE _text END AS item""",
        "NOT isnan(_number) AS is_present",
        *weights,
    )


def merge_counts(counts: DataFrame, weights: Sequence[str] = ("n",)) -> DataFrame:
    """Sum the `value_counts` of several groups or tables into one row per value."""
    keys = ["column_name", "data_type", "number", "item", "is_present"]
    return aggregate(
        counts, keys, *(f"coalesce(sum({name}), 0) AS {name}" for name in weights)
    )


def rank_by_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank all items of each column by descending frequency, with the rank in `place`."""
    items = counts.filter("is_present").select(*by, "column_name", "item", "n")
    return number_rows(items, [*by, "column_name"], ["-n", "item"], "place")


def frequent_items(counts: DataFrame, top_n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's `top_n` most frequent items, breaking ties by code point order."""
    items = counts.filter("is_present").select(*by, "column_name", "item", "n")
    return top_per_group(items, [*by, "column_name"], ["n DESC", "item"], top_n)


def describe_items(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's non-missing count, distinct count, mode and mode frequency."""
    return aggregate(
        counts,
        [*by, "column_name"],
        "sum(if(is_present, n, 0)) AS n",
        "count_if(is_present) AS n_distinct",
        "min_by(item, struct(-n, item)) FILTER (WHERE is_present) AS top_value",
        "max(if(is_present, n, 0)) AS top_count",
    )


def distinct_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact distinct count of each column as `n_distinct`."""
    return aggregate(counts, [*by, "column_name"], "count_if(is_present) AS n_distinct")


def _widest_type(data_type: str) -> str:
    if data_type in _INTEGRAL_TYPES:
        return "bigint"
    return "double" if data_type.startswith(_FRACTIONAL_TYPES) else "string"


def _grouping_key(column: str, data_type: str) -> tuple[str, str | None]:
    """Build a numeric grouping key, plus a string key where a double cannot identify the value.

    Neither is ever null, because a null key bypasses the fast hash map in Spark's aggregation.
    """
    name = quoted(column)
    widened_type = _widest_type(data_type)
    if widened_type == "string":
        return f"if({name} IS NULL, {_MISSING}, 0D)", f"coalesce(string({name}), '')"
    is_lossy = f"{name} > {2**53} OR {name} < {-(2**53)}"
    text_key = (
        f"if({is_lossy}, coalesce(string({name}), ''), '')"
        if widened_type == "bigint"
        else None
    )
    return f"coalesce(double({name}), {_MISSING})", text_key
