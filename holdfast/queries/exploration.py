"""Exploratory analysis and profiling queries for the customer tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import DATASETS, SHOP, TELCO, Dataset
from holdfast.operators import correlation, distributions, frequencies, profiling
from holdfast.operators.frames import union_all
from holdfast.operators.statistics import sort_values, summarize
from holdfast.plans import exploration
from holdfast.plans.exploration import SUMMARY_COLUMNS, class_counts
from holdfast.queries.common import per_dataset
from holdfast.runtime import (
    checkpoint,
    repartition_if_skewed,
    scratch_folder,
    repartition_if_small,
)
from holdfast.sources.payloads import log_entries
from holdfast.sources.tables import read_customers, read_table


def explore_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare churned and retained shop customers on the features correlated with churn."""
    customers = read_customers(spark, folder, SHOP)
    return exploration.explore(customers, SHOP, scratch_folder(spark, "explore"))[
        "class_contrast"
    ]


def describe_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compare churned and retained telco customers on the features correlated with churn."""
    customers = read_customers(spark, folder, TELCO)
    counts = class_counts(customers, TELCO, TELCO.numeric_features)
    return exploration.class_contrast(customers, TELCO, counts)


def table_info(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns of both tables with their data types and non-null counts."""
    return per_dataset(spark, folder, lambda df, _: profiling.table_info(df))


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer ID uniqueness in each dataset's customer table and log entries."""
    log = read_table(spark, folder, "prediction_log")
    sources = {}
    for dataset in DATASETS:
        sources[f"{dataset.name}_customers"] = read_customers(spark, folder, dataset)
        sources[f"{dataset.name}_entries"] = log_entries(
            log, dataset, [dataset.key], keep=()
        )
    return union_all(
        profiling.key_uniqueness(df, "customer_id").selectExpr(
            f"'{name}' AS source_name", "*"
        )
        for name, df in sources.items()
    )


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dataset's columns with missing values, most missing first."""
    return per_dataset(spark, folder, lambda df, _: profiling.missing_report(df))


def missing_map(spark: SparkSession, folder: str, width: int = 500) -> DataFrame:
    """Report missing values in the shop table by column and customer ID range."""
    return profiling.missing_map(read_customers(spark, folder, SHOP), SHOP.key, width)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moments and exact quartiles for all numeric columns except identifiers."""
    counts = _counts(
        spark, folder, lambda df, d: profiling.numeric_columns(df, d.identifiers)
    )
    summary = summarize(sort_values(counts, ["dataset"]), ["dataset"])
    return summary.selectExpr("dataset", "column_name", *SUMMARY_COLUMNS)


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, cardinality and mode of each text column."""
    counts = _counts(spark, folder, lambda df, _: profiling.text_columns(df))
    return frequencies.describe_items(counts, ["dataset"])


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for each text feature, ranked by descending frequency."""
    counts = _counts(spark, folder, lambda _, dataset: dataset.text_features)
    return frequencies.rank_by_frequency(counts, ["dataset"]).withColumnRenamed(
        "item", "category"
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count churned and retained customers in each dataset."""
    return per_dataset(
        spark, folder, lambda df, d: profiling.class_balance(df, d.label)
    )


def low_cardinality_numeric(
    spark: SparkSession, folder: str, fewer_than: int = 10
) -> DataFrame:
    """Find low-cardinality numeric columns that are effectively categorical."""
    counts = _counts(
        spark, folder, lambda df, d: profiling.numeric_columns(df, [d.key])
    )
    return frequencies.distinct_counts(counts, ["dataset"]).filter(
        f"n_distinct < {fewer_than}"
    )


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each shop feature with churn, before and after imputation and encoding."""
    return exploration.target_correlation(read_customers(spark, folder, SHOP), SHOP)


def correlated_features(spark: SparkSession, folder: str) -> DataFrame:
    """Find the numeric features in each dataset that are notably correlated with churn."""
    return per_dataset(spark, folder, exploration.correlated_features)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the numeric shop columns."""
    columns = [SHOP.label, *SHOP.numeric_features]
    df = repartition_if_small(read_customers(spark, folder, SHOP).selectExpr(*columns))
    return correlation.correlation_matrix(repartition_if_skewed(df), columns)


def column_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of each shop column with moderate cardinality."""
    customers = read_customers(spark, folder, SHOP)
    counts = frequencies.value_counts(customers, [SHOP.label, *SHOP.features])
    return distributions.column_distributions(checkpoint(counts))


def histogram_by_class(
    spark: SparkSession, folder: str, feature: str = "tenure"
) -> DataFrame:
    """Compute 30-bin histograms of a shop feature by class, over shared and per-class ranges."""
    counts = checkpoint(
        class_counts(read_customers(spark, folder, SHOP), SHOP, [feature])
    )
    return distributions.class_histograms(counts, SHOP.label).drop("column_name")


def density_by_class(
    spark: SparkSession, folder: str, feature: str = "tenure"
) -> DataFrame:
    """Compute a kernel density estimate of a shop feature for churned and retained customers."""
    counts = checkpoint(
        class_counts(read_customers(spark, folder, SHOP), SHOP, [feature])
    )
    return distributions.kernel_density(counts, [SHOP.label]).drop("column_name")


def _counts(
    spark: SparkSession,
    folder: str,
    columns_of: Callable[[DataFrame, Dataset], list[str]],
) -> DataFrame:
    return per_dataset(
        spark, folder, lambda df, d: frequencies.value_counts(df, columns_of(df, d))
    )
