"""Customer table cleaning: schema validation, label encoding, imputation and outlier removal."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.datasets import Dataset, Field
from holdfast.functions.literals import all_of, case_when, double, quoted, text
from holdfast.functions.values import fill_missing, label_code, present
from holdfast.operators.frames import aggregate, with_columns
from holdfast.operators.frequencies import is_numeric, value_counts
from holdfast.operators.statistics import (
    outlier_bounds,
    quantile,
    quantile_after_imputation,
    sort_values,
)

# Quantiles used to compute the outlier fences.
OUTLIER_QUANTILES = (0.05, 0.95)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


@dataclass(frozen=True)
class OutlierFences:
    """A column's imputation value and outlier fences; all None if the column has no values."""

    column: str
    fill_value: float | None
    lower_bound: float | None
    upper_bound: float | None

    @property
    def inside(self) -> str:
        """SQL predicate that is true when the imputed value is within the fences (inclusive)."""
        value = fill_missing(quoted(self.column), self.fill_value)
        bounds = f"{double(self.lower_bound)} AND {double(self.upper_bound)}"
        return f"coalesce({value} BETWEEN {bounds}, false)"


def require_fields(rows: DataFrame, fields: Iterable[Field]) -> None:
    """Raise `SchemaError` listing every field that is missing or not string/numeric as declared."""
    dtypes = dict(rows.dtypes)
    errors = []
    for field in fields:
        actual_type = dtypes.get(field.column)
        if actual_type is None:
            errors.append(f"{field.column} is missing")
        elif not (
            actual_type == "string" if field.is_text else is_numeric(actual_type)
        ):
            errors.append(f"{field.column} is {actual_type}, not {field.type}")
    if errors:
        raise SchemaError("; ".join(errors))


def nan_to_null(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(f"{present(name, dtype)} {quoted(name)}" for name, dtype in rows.dtypes)
    )


def encode_binary_label(rows: DataFrame, label: str, strict: bool = False) -> DataFrame:
    """Encode a No/Yes label as 0/1. Numeric labels are left unchanged.

    Any other value becomes null or, if `strict`, fails the job with an error naming the value.
    """
    if is_numeric(dict(rows.dtypes)[label]):
        return rows
    code = label_code(quoted(label), "string")
    if strict:
        value_sql = f"""coalesce(concat('"', {quoted(label)}, '"'), 'null')"""
        code = f"coalesce({code}, raise_error(concat({text(f'invalid {label} ')}, {value_sql})))"
    return with_columns(rows, **{label: code})


def filter_labelled(rows: DataFrame, label: str) -> DataFrame:
    """Keep rows with a valid label and encode it as 0/1."""
    dtype = dict(rows.dtypes)[label]
    valid_labels = "'No', 'Yes'" if dtype == "string" else "0, 1"
    valid_df = rows.filter(f"{quoted(label)} IN ({valid_labels})")
    return with_columns(valid_df, **{label: label_code(quoted(label), dtype)})


def drop_null_text(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop rows with a null text feature, since only numeric features can be imputed."""
    return rows.filter(_text_is_complete(dataset))


def filter_trainable(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep rows with no null text features and a valid label, encoding the label as 0/1."""
    return filter_labelled(drop_null_text(rows, dataset), dataset.label)


def unusable_reason(rows: DataFrame, dataset: Dataset) -> str:
    """Return SQL for why `filter_trainable` drops a row: 'bad_label', 'null_text', null if kept."""
    code = label_code(dataset.label, dict(rows.dtypes)[dataset.label])
    has_text = _text_is_complete(dataset)
    return case_when(
        {f"{code} IS NULL": "'bad_label'", f"NOT {has_text}": "'null_text'"}
    )


def compute_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact, interpolated median of each column."""
    counts_df = sort_values(value_counts(rows, columns))
    return dict(aggregate(counts_df, ["column_name"], quantile(0.5)).collect())


def impute_missing(
    rows: DataFrame,
    fill_values: Mapping[str, float | None],
    count_as: str | None = None,
) -> DataFrame:
    """Cast the columns in `fill_values` to double and impute their missing values.

    If `count_as` is set, add a column of that name with the number of values imputed per row.
    """
    dtypes = dict(rows.dtypes)
    columns = {
        name: fill_missing(quoted(name), value) for name, value in fill_values.items()
    }
    if count_as:
        imputed_cols = [
            name for name, value in fill_values.items() if value is not None
        ]
        missing_flags = [
            f"int({present(name, dtypes[name])} IS NULL)" for name in imputed_cols
        ]
        columns[count_as] = " + ".join(missing_flags) or "0"
    return with_columns(rows, **columns)


def compute_outlier_fences(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, OutlierFences]:
    """Compute each column's median and its outlier fences after median imputation."""
    low, high = OUTLIER_QUANTILES
    quantiles_df = aggregate(
        sort_values(value_counts(rows, columns)),
        ["column_name"],
        f"{quantile(0.5)} AS fill_value",
        f"{quantile_after_imputation(low)} AS lo",
        f"{quantile_after_imputation(high)} AS hi",
    )
    bounds = quantiles_df.selectExpr(
        "column_name", "fill_value", *outlier_bounds("lo", "hi")
    ).collect()
    return {row.column_name: OutlierFences(*row) for row in bounds}


def drop_outliers(rows: DataFrame, column: str) -> DataFrame:
    """Impute `column`, flag imputed rows in `was_filled`, and drop rows outside its fences."""
    bounds = compute_outlier_fences(rows, [column])[column]
    inliers_df = impute_missing(
        rows.filter(bounds.inside), {column: bounds.fill_value}, count_as="was_filled"
    )
    return with_columns(inliers_df, was_filled="was_filled > 0")


def row_retention(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a one-row summary of rows kept and dropped, by reason, including outlier removal."""
    column = dataset.outlier_column
    bounds = compute_outlier_fences(filter_trainable(rows, dataset), [column])[column]
    status_sql = f"coalesce({unusable_reason(rows, dataset)}, if({bounds.inside}, 'kept', 'outlier'))"
    statuses = ("bad_label", "null_text", "outlier", "kept")
    return rows.selectExpr(f"{status_sql} AS fate").selectExpr(
        "count(*) AS n_rows",
        *(f"count_if(fate = '{status}') AS n_{status}" for status in statuses),
        "try_divide(100D * count_if(fate = 'kept'), count(*)) AS percent_kept",
    )


def _text_is_complete(dataset: Dataset) -> str:
    return all_of(f"{column} IS NOT NULL" for column in dataset.text_features)
