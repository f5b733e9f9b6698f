"""Retrain and publish models for datasets whose logged requests have drifted."""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from holdfast.datasets import Dataset
from holdfast.learning.examples import TrainingSet
from holdfast.learning.mllib import fit_decision_tree
from holdfast.operators.drift import drift_report, paired_counts
from holdfast.operators.frames import aggregate, union_all
from holdfast.runtime import local_table, materialize, run_concurrently
from holdfast.sources.payloads import log_entries
from holdfast.sources.tables import write_table
from holdfast.tracking.registry import utc_now
from holdfast.tracking.runs import Run
from holdfast.tracking.workspace import Workspace

_DECISIONS_SCHEMA = (
    "dataset bigint, n_drifted bigint, retrained boolean, n_rows bigint, n_test bigint,"
    " test_accuracy double, new_version bigint"
)


def retrain_on_drift(
    baselines: Mapping[Dataset, DataFrame],
    log: DataFrame,
    workspace: Workspace,
    job_id: str,
) -> DataFrame:
    """Retrain on the customers and labelled log entries of every dataset with a drifted feature.

    Writes the `drift_scores` behind the decision, records each retraining as a run and publishes
    its model in the workspace's registry. Returns one row per dataset. A resumed job skips any
    training and publishing it has already completed.
    """
    # Parse the payloads once and reuse them for both drift detection and training.
    parsed_logs = (
        log_entries(log, dataset, dataset.columns, keep=()) for dataset in baselines
    )
    entries = dict(
        zip(baselines, run_concurrently(partial(materialize, df) for df in parsed_logs))
    )
    counts = union_all(
        paired_counts(baselines[d], entries[d], d.features).selectExpr(
            f"{d.number}L AS dataset", "*"
        )
        for d in baselines
    )
    scores = write_table(
        drift_report(counts, ["dataset"]), workspace.folder, "drift_scores"
    )
    n_drifted = dict(
        aggregate(scores, ["dataset"], "count_if(category = 'DRIFT')").collect()
    )
    drifted = sorted(
        (d for d in baselines if n_drifted[d.number]), key=lambda d: d.number
    )

    actions = [
        partial(_retrain, baselines[d], entries[d], d, workspace, job_id)
        for d in drifted
    ]
    runs = run_concurrently(actions)
    versions = workspace.promote([run.run_id for run in runs], job_id)

    decisions = {
        dataset_id: {"dataset": dataset_id, "n_drifted": n, "retrained": n > 0}
        for dataset_id, n in n_drifted.items()
    }
    for run, version in zip(runs, versions):
        n_train = int(run.params["n_train"])
        n_test = int(run.params["n_test"])
        decisions[version.dataset] |= {
            "n_rows": n_train + n_test,
            "n_test": n_test,
            "test_accuracy": run.metrics["test_accuracy"],
            "new_version": version.model_version,
        }
    return local_table(workspace.spark, decisions.values(), _DECISIONS_SCHEMA)


def _retrain(
    customers: DataFrame,
    entries: DataFrame,
    dataset: Dataset,
    workspace: Workspace,
    job_id: str,
) -> Run:
    run_id = f"{job_id}-retrain-{dataset.name}"
    if finished_runs := workspace.run_log.finished([run_id]):
        return finished_runs[run_id]

    started_at = utc_now()
    timer_start = time.monotonic()
    combined_df = customers.select(*dataset.columns).unionByName(entries)
    training_set = TrainingSet.prepare(combined_df, dataset)
    training_set.require_rows()
    model = fit_decision_tree(training_set)
    params = {"classifier": model.classifier, **training_set.settings}
    run = Run(
        run_id,
        f"{dataset.name} after drift",
        started_at,
        {name: str(value) for name, value in params.items()},
        training_set.measure(model) | {"duration": time.monotonic() - timer_start},
    )
    workspace.record([(run, model)], job_id)
    return run
