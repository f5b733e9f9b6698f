"""Exploratory data analysis comparing churned and retained customers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.datasets import Dataset
from holdfast.functions.literals import text, string_array
from holdfast.functions.values import label_code
from holdfast.operators import profiling
from holdfast.operators.cleaning import (
    encode_binary_label,
    filter_labelled,
    require_fields,
)
from holdfast.operators.correlation import correlation_matrix, label_correlation
from holdfast.operators.distributions import class_histograms, column_distributions
from holdfast.operators.encoding import Encoder
from holdfast.operators.frames import aggregate, with_columns
from holdfast.operators.frequencies import merge_counts, describe_items, value_counts
from holdfast.operators.statistics import sort_values, summarize
from holdfast.runtime import checkpoint, run_concurrently, repartition_if_small
from holdfast.sources.tables import write_tables

SUMMARY_COLUMNS = ("n", "mean", "std", "min_value", "q25", "q50", "q75", "max_value")


def explore(
    customers: DataFrame, dataset: Dataset, output: str
) -> dict[str, DataFrame]:
    """Write all reports on a customer table, and return them by name.

    The reports are `column_types`, `numeric_summary`, `text_summary`, `column_distributions`,
    `class_balance`, `correlation_matrix`, `class_histograms`, `class_contrast`, and
    `missing_before` and `missing_after` (before and after median imputation).
    """
    require_fields(customers, dataset.fields)
    steps = (_write_table_reports, _write_value_count_reports)
    actions = [partial(step, customers, dataset, output) for step in steps]
    table_reports, value_count_reports = run_concurrently(actions)

    # Median imputation fully populates every numeric feature with at least one non-missing value.
    column_info = table_reports["column_types"]
    is_numeric = (
        f"array_contains({string_array(dataset.numeric_features)}, column_name)"
    )
    unimputed_columns = column_info.filter(f"NOT {is_numeric} OR n_present = 0")
    missing_value_reports = {
        "missing_before": profiling.rank_missing_columns(column_info),
        "missing_after": profiling.rank_missing_columns(unimputed_columns),
    }
    return (
        table_reports
        | value_count_reports
        | write_tables(missing_value_reports, output)
    )


def class_counts(
    customers: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Compute `value_counts` separately for churned and retained customers."""
    return value_counts(
        filter_labelled(customers, dataset.label), columns, [dataset.label]
    )


def correlated_features(customers: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the numeric features flagged as correlated with churn."""
    labelled_df = filter_labelled(customers, dataset.label).select(
        dataset.label, *dataset.numeric_features
    )
    correlations = label_correlation(
        labelled_df, dataset.numeric_features, dataset.label
    )
    return correlations.filter("correlated").drop("correlated")


def class_contrast(
    customers: DataFrame, dataset: Dataset, counts: DataFrame
) -> DataFrame:
    """Summarise the correlated features for each class, from their `class_counts`."""
    label = dataset.label
    summary = summarize(sort_values(counts, [label]), [label])
    # The broadcast side has one row per feature.
    contrast = summary.join(
        F.broadcast(correlated_features(customers, dataset)), "column_name"
    )
    return contrast.selectExpr("column_name", label, "correlation", *SUMMARY_COLUMNS)


def target_correlation(customers: DataFrame, dataset: Dataset) -> DataFrame:
    """Correlate every feature with the label, both raw and after imputation and encoding."""
    labelled_df = filter_labelled(customers, dataset.label)
    raw_columns = [f"raw:{name}" for name in dataset.numeric_features]
    raw_exprs = (
        f"{name} AS `{alias}`"
        for name, alias in zip(dataset.numeric_features, raw_columns)
    )
    features_df = Encoder.fit(labelled_df, dataset).transform(
        repartition_if_small(labelled_df).selectExpr("*", *raw_exprs)
    )
    is_raw = "startswith(variant, 'raw:')"
    correlations = label_correlation(
        features_df, [*raw_columns, *dataset.features], dataset.label
    )
    return aggregate(
        correlations.withColumnRenamed("column_name", "variant"),
        ["substring_index(variant, ':', -1) AS column_name"],
        f"max(correlation) FILTER (WHERE {is_raw}) AS r_raw",
        f"max(correlation) FILTER (WHERE NOT {is_raw}) AS r_encoded",
        f"any({is_raw} AND correlated) AS correlated",
    )


def _write_table_reports(customers: DataFrame, dataset: Dataset, output: str) -> dict:
    numeric_columns = [dataset.label, *dataset.numeric_features]
    numeric_df = repartition_if_small(
        encode_binary_label(customers, dataset.label).select(*numeric_columns)
    )
    reports = {
        "column_types": profiling.table_info(customers),
        "class_balance": profiling.class_balance(customers, dataset.label),
        "correlation_matrix": correlation_matrix(numeric_df, numeric_columns),
    }
    return write_tables(reports, output)


def _write_value_count_reports(
    customers: DataFrame, dataset: Dataset, output: str
) -> dict:
    """Write the reports that share per-class value counts. Invalid labels form a null class."""
    label = dataset.label
    with_class = with_columns(
        customers, _class=label_code(label, dataset.field(label).type)
    )
    counts = checkpoint(
        value_counts(with_class, [label, *dataset.features], ["_class"])
    )
    overall = checkpoint(merge_counts(counts))
    by_class = counts.filter("_class IS NOT NULL AND data_type <> 'string'")
    by_class = by_class.withColumnRenamed("_class", label)
    histogram_counts = by_class.filter(f"column_name = {text(dataset.outlier_column)}")
    reports = {
        "numeric_summary": lambda: summarize(
            sort_values(overall.filter("data_type <> 'string'"))
        ),
        "text_summary": describe_items(overall.filter("data_type = 'string'")),
        "column_distributions": column_distributions(overall),
        "class_histograms": class_histograms(histogram_counts, label),
        "class_contrast": lambda: class_contrast(customers, dataset, by_class),
    }
    return write_tables(reports, output)
