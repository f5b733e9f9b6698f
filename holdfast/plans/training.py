"""Training workflow: run a sweep, log the runs, then register and re-evaluate the best model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from holdfast.datasets import Dataset
from holdfast.learning.examples import TrainingSet
from holdfast.learning.mllib import fit_decision_tree
from holdfast.operators.metrics import (
    classification_report,
    confusion_counts,
    with_accuracy,
)
from holdfast.plans.sweep import Sweep, SweepResult, run_sweep
from holdfast.runtime import materialize, run_concurrently
from holdfast.sources.deliveries import Deliveries
from holdfast.sources.tables import write_table, write_tables
from holdfast.tracking.registry import ModelRegistry, RegistrationRequest, Version
from holdfast.tracking.runs import Run
from holdfast.tracking.workspace import Workspace


@dataclass(frozen=True)
class TrainingResult:
    """Result of `train_and_register`, including the report tables for the published model."""

    sweep: SweepResult
    winner: Run
    version: Version
    reports: dict[str, DataFrame]


def train_and_register(
    deliveries: Deliveries, output: str, job_id: str, sweep: Sweep = Sweep()
) -> TrainingResult:
    """Train on a dataset's files or table, and publish the run with the best test accuracy.

    `output` is the workspace path. The job writes `quarantine` to the dataset's subfolder, then
    reloads the model from the registry and writes `predictions` for all valid rows,
    `feature_importance`, `classification_report` and `accuracy`. Most of those rows were used for
    training, so accuracy is reported per subset as well as overall ('all').
    """
    spark = deliveries.spark
    dataset = deliveries.dataset
    workspace = Workspace(spark, output)
    folder = f"{output}/{dataset.name}"

    result = run_sweep(
        _ingest_and_quarantine(deliveries, folder), dataset, sweep, workspace, job_id
    )
    best_run = result.ranked()[0]
    (version,) = workspace.promote([best_run.run_id], job_id)

    model = workspace.registry.load(version)
    scored = model.score(result.training_set_of(best_run).split.rows)
    scored = scored.select(*dataset.identifiers, dataset.label, "subset", "prediction")
    predictions = write_table(scored, folder, "predictions")
    overall = confusion_counts(predictions, dataset.label).selectExpr(
        "'all' AS subset", "*"
    )
    by_subset = confusion_counts(predictions, dataset.label, ["subset"])
    reports = {
        "feature_importance": model.importances(spark).coalesce(1),
        "accuracy": with_accuracy(by_subset.unionByName(overall)),
        "classification_report": classification_report(overall),
    }
    reports = write_tables(reports, folder) | {"predictions": predictions}
    return TrainingResult(result, best_run, version, reports)


def publish_trees(
    tables: Mapping[Dataset, DataFrame], registry: ModelRegistry, job_id: str
) -> None:
    """Fit one decision tree per dataset on all valid rows, and publish the models together.

    A resumed job skips datasets whose models it has already published.
    """
    run_ids = {dataset: f"{job_id}-{dataset.name}" for dataset in tables}
    published_ids = {version.run_id for version in registry.versions()}

    def fit(dataset: Dataset) -> RegistrationRequest:
        training_set = TrainingSet.prepare(tables[dataset], dataset, test_share=0)
        training_set.require_rows()
        return RegistrationRequest.of(fit_decision_tree(training_set), run_ids[dataset])

    tasks = [
        partial(fit, dataset)
        for dataset in tables
        if run_ids[dataset] not in published_ids
    ]
    registry.publish(run_concurrently(tasks), job_id)


def _ingest_and_quarantine(deliveries: Deliveries, folder: str) -> DataFrame:
    """Write rejected rows to `quarantine` and return all rows, parsing the input only once."""
    records = deliveries.training_records()
    if deliveries.are_files:
        records = materialize(records)
    deliveries.account_for(
        write_table(records.filter("outcome <> 'ok'"), folder, "quarantine")
    )
    return records.select(*deliveries.dataset.columns)
