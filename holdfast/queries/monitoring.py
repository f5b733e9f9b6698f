"""Queries that profile request traffic and test it for drift against the training tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import DATASETS, SHOP, TELCO, Dataset
from holdfast.operators import drift, frequencies, sketches
from holdfast.operators.cleaning import nan_to_null
from holdfast.operators.distributions import histogram
from holdfast.operators.frames import aggregate, union_all
from holdfast.operators.frequencies import value_counts
from holdfast.plans import monitoring
from holdfast.plans.daily_profiles import DailyProfiles
from holdfast.queries.common import per_dataset
from holdfast.runtime import checkpoint, scratch_folder, repartition_if_small
from holdfast.sources.payloads import log_entries, read_records
from holdfast.sources.tables import read_customers, read_table, write_tables
from holdfast.tracking.registry import ModelRegistry

_VERDICT = ("statistic", "p_value", "category")


def drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged shop columns, including the prediction, that drifted from the baseline."""
    scores = monitoring.check_drift(*_job_arguments(spark, folder, SHOP))["scores"]
    drifted = drift.drifted_columns(scores)
    return drifted.selectExpr("column_name", "test_name", *drift.SIDE_COUNTS, *_VERDICT)


def drift_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each shop column's drift before and after resampling gender in the baseline."""
    return monitoring.measure_sensitivity(*_job_arguments(spark, folder, SHOP))[
        "sensitivity"
    ]


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare column statistics of the telco table and log, with each column's drift category."""
    report = monitoring.write_drift_report(*_job_arguments(spark, folder, TELCO))
    metrics = ("n", "missing", "distinct", "mean")
    metric_columns = (f"{metric}_{side}" for metric in metrics for side in drift.SIDES)
    return report.selectExpr("column_name", *metric_columns, "statistic", "category")


def drift_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Build the drift baseline: the shop table with predictions in place of its labels."""
    registry = ModelRegistry(spark, folder)
    customers = nan_to_null(read_customers(spark, folder, SHOP).drop(SHOP.label))
    return registry.load(registry.find(SHOP)).score(customers).drop("probability")


def numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on every continuous feature of both datasets."""
    report = _feature_drift(spark, folder, lambda dataset: dataset.continuous_features)
    return report.selectExpr("dataset", "column_name", *drift.SIDE_COUNTS, *_VERDICT)


def categorical_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chi-square test on every discrete feature of both datasets."""
    report = _feature_drift(spark, folder, lambda dataset: dataset.discrete_features)
    return report.selectExpr(
        "dataset", "column_name", *drift.SIDE_COUNTS, "n_values", *_VERDICT
    )


def paired_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cashback and satisfaction histograms for the shop table and log on shared bins."""
    customers = read_customers(spark, folder, SHOP)
    log = _read_log(spark, folder)
    counts = monitoring.feature_counts(
        customers, log, SHOP, monitoring.CHARTED_FEATURES[SHOP.name]
    )
    return histogram(
        checkpoint(counts), monitoring.HISTOGRAM_BINS, weights=drift.SIDE_COUNTS
    )


def frequency_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Compare prediction and category frequencies between the shop baseline and the log."""
    customers = read_customers(spark, folder, SHOP)
    registry = ModelRegistry(spark, folder)
    model = registry.load(registry.find(SHOP))
    counts = monitoring.feature_and_prediction_counts(
        customers, _read_log(spark, folder), model, SHOP.text_features
    )
    return drift.frequency_difference(checkpoint(counts))


def drift_by_caller(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each caller's tenure and cashback drift against the shop table."""
    columns = ["tenure", "cashback_amount"]
    requests = _read_requests(spark, folder, "request_id", "caller_id").filter(
        "caller_id IS NOT NULL"
    )
    fields = [SHOP.field(column) for column in columns]
    records = read_records(
        requests, fields, keep=["request_id", "caller_id"]
    ).distinct()
    results = drift.continuous_drift_by_group(
        value_counts(read_customers(spark, folder, SHOP), columns),
        value_counts(records, columns, ["caller_id"]),
        "caller_id",
    )
    return results.select(
        "caller_id", "column_name", "n_current", "statistic", "category"
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exact profile of every column of the logged shop requests."""
    return monitoring.profile_log(
        _read_log(spark, folder), SHOP, scratch_folder(spark, "profile")
    )


def frequent_items(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Return the most frequent values of each discrete log column, with exact counts."""

    def count_values(dataset: Dataset) -> DataFrame:
        columns = [dataset.key, *dataset.discrete_features]
        entries = log_entries(_read_log(spark, folder), dataset, columns)
        counts = value_counts(entries, [*columns, "prediction"])
        return counts.selectExpr(f"{dataset.number}L AS dataset", "*")

    return frequencies.frequent_items(
        union_all(map(count_values, DATASETS)), top, ["dataset"]
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality and quantiles of every feature in the raw request traffic."""
    fields = [
        replace(field, column=f"{dataset.number}:{field.column}")
        for dataset in DATASETS
        for field in dataset.feature_fields
    ]
    records = read_records(_read_requests(spark, folder), fields)
    return sketches.extract_estimates(
        sketches.sketch_profile(records, records.columns)
    ).selectExpr(
        "bigint(split_part(column_name, ':', 1)) AS dataset",
        "split_part(column_name, ':', 2) AS column_name",
        *("n", "distinct_estimate", "min_value", "q05", "q50", "q95", "max_value"),
    )


def approx_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the callers, customers and shop categories with at least 1% of the request traffic."""
    fields = [SHOP.field(column) for column in (SHOP.key, *SHOP.text_features)]
    records = read_records(
        _read_requests(spark, folder, "caller_id"), fields, keep=["caller_id"]
    )
    return sketches.find_frequent_items(records, records.columns)


def approx_numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate continuous feature drift using only the stored baseline and log profiles."""

    def sketch_features(df: DataFrame, dataset: Dataset) -> DataFrame:
        return sketches.sketch_profile(df, dataset.continuous_features)

    def sketch_log(_: DataFrame, dataset: Dataset) -> DataFrame:
        entries = log_entries(
            _read_log(spark, folder), dataset, dataset.continuous_features, keep=()
        )
        return sketch_features(entries, dataset)

    profiles = {
        "baseline_profile": per_dataset(spark, folder, sketch_features),
        "log_profile": per_dataset(spark, folder, sketch_log),
    }
    stored = write_tables(profiles, scratch_folder(spark, "profiles"))
    return sketches.estimate_drift(
        stored["baseline_profile"], stored["log_profile"], ["dataset"]
    )


def approx_profile_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the shop log's stored daily profiles into weekly customer and cashback statistics."""
    output_path = scratch_folder(spark, "profiles")
    profiles = DailyProfiles(spark, SHOP, [SHOP.key, "cashback_amount"], output_path)
    profiles.update(_read_log(spark, folder))
    cashback_filter = "FILTER (WHERE column_name = 'cashback_amount')"
    return aggregate(
        profiles.weekly(),
        ["week_start"],
        "max(n_rows) AS n_entries",
        f"max(distinct_estimate) FILTER (WHERE column_name = '{SHOP.key}') AS customers_estimate",
        f"max(n) {cashback_filter} AS n",
        *(
            f"max({name}) {cashback_filter} AS cashback_{name}"
            for name in ("mean", "q50", "q95")
        ),
    )


def _read_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def _read_requests(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, folder, "score_requests").select(*keep, "payload")
    )


def _job_arguments(spark: SparkSession, folder: str, dataset: Dataset) -> tuple:
    customers = read_customers(spark, folder, dataset)
    registry = ModelRegistry(spark, folder)
    return (
        customers,
        _read_log(spark, folder),
        dataset,
        registry,
        scratch_folder(spark, "drift"),
    )


def _feature_drift(
    spark: SparkSession, folder: str, columns_of: Callable[[Dataset], list[str]]
) -> DataFrame:
    log = _read_log(spark, folder)
    counts = per_dataset(
        spark,
        folder,
        lambda df, d: monitoring.feature_counts(df, log, d, columns_of(d)),
    )
    return drift.drift_report(counts, ["dataset"])
