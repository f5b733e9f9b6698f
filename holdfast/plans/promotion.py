"""Registry-wide jobs that promote the best logged runs and report on the models being served."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.datasets import DATASETS
from holdfast.operators.frames import aggregate
from holdfast.operators.ordering import top_per_group
from holdfast.runtime import local_table
from holdfast.tracking.registry import ModelRegistry, RegistrationRequest
from holdfast.tracking.runs import best_runs, final_metric

logger = logging.getLogger(__name__)

_PROMOTIONS_SCHEMA = (
    "dataset bigint, run_id string, classifier string, test_accuracy double,"
    " previous_version bigint, new_version bigint"
)


def promote_best_runs(
    runs: DataFrame,
    metrics: DataFrame,
    registry: ModelRegistry,
    job_id: str,
    source_registry: ModelRegistry | None = None,
) -> DataFrame:
    """Register each dataset's best logged run as the next version, even if it is no improvement.

    Models are taken from `source_registry`. If it is None, only version metadata is registered,
    for runs whose models are stored externally. Returns one row per dataset. A dataset with no
    runs has a null `run_id`, and nothing is registered for it.
    """
    top_runs = sorted(best_runs(runs, metrics).collect())
    if source_registry is None:
        requests = [
            RegistrationRequest(r.dataset, r.classifier or "unknown", r.run_id)
            for r in top_runs
        ]
    else:
        requests = source_registry.submissions_of([run.run_id for run in top_runs])
    new_versions = registry.publish(requests, job_id)

    report = {dataset.number: {"dataset": dataset.number} for dataset in DATASETS}
    first_new_version = min(
        (version.model_version for version in new_versions), default=math.inf
    )
    for version in registry.versions():
        if version.model_version < first_new_version:
            report[version.dataset]["previous_version"] = version.model_version
    for run, version in zip(top_runs, new_versions):
        report[run.dataset] |= run.asDict() | {"new_version": version.model_version}
    for dataset in DATASETS:
        if "run_id" not in report[dataset.number]:
            logger.warning("the %s dataset has no run to register", dataset.name)
    return local_table(registry.spark, report.values(), _PROMOTIONS_SCHEMA)


def service_status(
    versions: DataFrame, runs: DataFrame, metrics: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each dataset's current version, source run, log row count and latest log timestamp."""
    latest_versions = top_per_group(
        versions, ["dataset"], ["model_version DESC"], 1
    ).drop("place")
    # Every broadcast side has at most one row per dataset.
    run_ids = F.broadcast(latest_versions.select("run_id"))
    run_names = runs.select("run_id", "run_name").join(run_ids, "run_id", "left_semi")
    accuracies = final_metric(
        metrics.join(run_ids, "run_id", "left_semi"), "test_accuracy"
    )
    log_stats = aggregate(
        log, ["dataset"], "count(*) AS n_logged", "max(logged_at) AS last_logged_at"
    )
    return (
        latest_versions.join(F.broadcast(run_names), "run_id", "left")
        .join(F.broadcast(accuracies), "run_id", "left")
        .join(F.broadcast(log_stats), "dataset", "left")
        .fillna({"n_logged": 0})
    )
