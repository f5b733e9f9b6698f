"""Queries that apply the stored models and evaluate stored and logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import DATASETS, SHOP, TELCO
from holdfast.operators import metrics
from holdfast.operators.frames import union_all
from holdfast.plans import scoring
from holdfast.queries.common import read_customer_tables
from holdfast.runtime import local_table, scratch_folder, repartition_if_small
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.payloads import with_label
from holdfast.sources.tables import read_customers, read_table
from holdfast.tracking.registry import ModelRegistry

_ACCURACIES = ("accuracy", "balanced_accuracy")


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each shop customer's churn probability with the current model."""
    customers = read_customers(spark, folder, SHOP)
    registry = ModelRegistry(spark, folder)
    output_path = scratch_folder(spark, "scores")
    return scoring.batch_score(customers, SHOP, registry, output_path)["predictions"]


def refresh_customer_scores(
    spark: SparkSession, folder: str, n_deliveries: int = 3
) -> DataFrame:
    """Ingest all CSV deliveries and return the score of each telco customer's latest record."""
    files = read_table(spark, folder, "telco_files")
    registry = ModelRegistry(spark, folder)
    output_path = scratch_folder(spark, "refresh")
    for index in range(n_deliveries):
        delivery_files = files.filter(f"pmod(file_id, {n_deliveries}) = {index}")
        delivery = Deliveries(spark, TELCO, delivery_files, required=False)
        scores = scoring.refresh_scores(
            delivery, registry, output_path, f"delivery-{index}"
        )
    return scores.select(
        "customer_id", "updated_at", "model_version", "probability", "prediction"
    )


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each dataset's current model on its full labelled table."""
    tables = read_customer_tables(spark, folder)
    registry = ModelRegistry(spark, folder)
    summary = scoring.evaluate(tables, registry, scratch_folder(spark, "evaluation"))[
        "summary"
    ]
    return summary.selectExpr(
        "dataset",
        "model_version",
        "n_rows",
        "n_evaluated",
        "tp",
        "fp",
        "fn",
        "tn",
        *_ACCURACIES,
    )


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all registered model versions by accuracy on the current customer tables."""
    ranked = scoring.compare_versions(
        read_customer_tables(spark, folder), ModelRegistry(spark, folder)
    )
    return ranked.selectExpr(
        "model_version", "dataset", "classifier", "n_evaluated", *_ACCURACIES, "place"
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of each current model."""
    evaluation = scoring.evaluate_ranking(
        read_customer_tables(spark, folder), ModelRegistry(spark, folder)
    )
    return evaluation.selectExpr(
        *("dataset", "model_version", "tp + fn AS n_positive", "tn + fp AS n_negative"),
        "roc_auc AS auc",
    )


def rescore_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each logged prediction with the current model's prediction."""
    log = read_table(spark, folder, "prediction_log")
    registry = ModelRegistry(spark, folder)
    return scoring.rescore_log(log, registry, scratch_folder(spark, "rescored"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of logged predictions against the labels in the requests."""
    dataset_ids = local_table(
        spark, ({"dataset": d.number} for d in DATASETS), "dataset bigint"
    )
    entries = union_all([_read_labelled_log(spark, folder), dataset_ids])
    counts = metrics.confusion_counts(entries, "actual", ["dataset"])
    return metrics.confusion_matrix(counts, ["dataset"])


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 of the logged predictions, per class and averaged."""
    counts = metrics.confusion_counts(
        _read_labelled_log(spark, folder), "actual", ["dataset"]
    )
    return metrics.classification_report(counts, ["dataset"])


def log_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and balanced accuracy of the logged predictions per dataset."""
    return _compute_accuracy(spark, folder)


def daily_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and balanced accuracy of the logged predictions per dataset and day."""
    return _compute_accuracy(spark, folder, log_day="to_date(logged_at)")


def caller_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and balanced accuracy of the logged predictions per dataset and caller."""
    return _compute_accuracy(spark, folder, caller_id="caller_id")


def _read_labelled_log(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    log = read_table(spark, folder, "prediction_log")
    return with_label(
        repartition_if_small(log.selectExpr("dataset", "prediction", "payload", *keep))
    )


def _compute_accuracy(spark: SparkSession, folder: str, **by: str) -> DataFrame:
    entries = _read_labelled_log(
        spark, folder, *(f"{expr} AS {alias}" for alias, expr in by.items())
    )
    counts = metrics.confusion_counts(entries, "actual", ["dataset", *by])
    accuracies = metrics.with_accuracy(counts).filter("n_evaluated > 0")
    return accuracies.selectExpr(
        "dataset", *by, "n_evaluated AS n_labelled", *_ACCURACIES
    )
