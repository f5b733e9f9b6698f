"""Queries on the training runs and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.promotion import promote_best_runs, service_status
from holdfast.runtime import scratch_folder
from holdfast.sources.tables import read_table
from holdfast.tracking import registry, runs
from holdfast.tracking.registry import ModelRegistry


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flattened row per training run, with its parameters and final metric values."""
    table = runs.FlatRuns(spark, scratch_folder(spark, "runs"))
    table.load(*_read_runs_and_metrics(spark, folder))
    return table.read()


def top_runs(spark: SparkSession, folder: str, top_n: int = 1) -> DataFrame:
    """Return the `top_n` active runs by training accuracy, across all datasets."""
    ranked_runs = runs.top_runs(*_read_runs_and_metrics(spark, folder), top_n)
    return ranked_runs.select(
        "run_id", "place", "training_accuracy", "dataset", "classifier"
    )


def best_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's promotion candidate: its best active run by test accuracy."""
    return runs.best_runs(*_read_runs_and_metrics(spark, folder))


def register_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Register each dataset's best run in a copy of the registry and return the new versions."""
    registry_copy = ModelRegistry(spark, scratch_folder(spark, "registry"))
    registry_copy.import_from(ModelRegistry(spark, folder))
    promotions = promote_best_runs(
        *_read_runs_and_metrics(spark, folder), registry_copy, "promotion"
    )
    return promotions.filter("run_id IS NOT NULL")


def model_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's current model, its run, and the log entry count and last log time."""
    versions = read_table(spark, folder, "model_versions")
    log = read_table(spark, folder, "prediction_log")
    return service_status(
        versions, *_read_runs_and_metrics(spark, folder), log
    ).selectExpr(
        *(
            "dataset",
            "model_version",
            "model_uuid",
            "model_size_bytes",
            "run_id",
            "created_at",
        ),
        *("run_name", "test_accuracy", "n_logged", "last_logged_at"),
    )


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored model's feature importances, as split count and share of total gain."""
    features = read_table(spark, folder, "model_features")
    return registry.split_counts(features, read_table(spark, folder, "model_nodes"))


def _read_runs_and_metrics(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "experiment_runs"), read_table(
        spark, folder, "run_metrics"
    )
