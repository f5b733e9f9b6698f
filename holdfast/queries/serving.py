"""Queries on the scoring request and prediction log streams.

Each streaming query processes all available input, then returns the state of its output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import SHOP
from holdfast.operators.frames import aggregate
from holdfast.operators.requests import Deployment, match_deployments
from holdfast.plans.training import publish_trees
from holdfast.queries.common import read_customer_tables
from holdfast.runtime import scratch_folder, repartition_if_small
from holdfast.sources.tables import read_customers, read_table, table_path
from holdfast.streaming import log, serving
from holdfast.tracking.registry import ModelRegistry

_ANSWER = ("request_id", "outcome", "dataset", "model_version", "prediction")


def serve_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scoring service's response to each request, using the current models."""
    return _run_scoring_service(spark, folder, ModelRegistry(spark, folder)).select(
        *_ANSWER, "fell_back"
    )


def serve_with_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with the model version that was current when it was sent."""
    return _run_scoring_service(
        spark, folder, ModelRegistry(spark, folder), refresh=True
    ).select(*_ANSWER)


def stream_score_trained(spark: SparkSession, folder: str) -> DataFrame:
    """Train and publish two decision trees, then score the request stream with them."""
    registry_path = scratch_folder(spark, "registry")
    publish_trees(
        read_customer_tables(spark, folder),
        ModelRegistry(spark, registry_path),
        "first-models",
    )
    responses = _run_scoring_service(spark, folder, ModelRegistry(spark, registry_path))
    return responses.select("request_id", "dataset", "prediction")


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Route each request to its primary model by endpoint or payload key count."""
    job = serving.RequestRouter(spark, scratch_folder(spark, "routing"))
    return (
        job.catch_up(_requests_path(folder))
        .read()
        .select("request_id", "n_keys", "dataset")
    )


def reject_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that match neither current model, with their rejection reasons."""
    registry = ModelRegistry(spark, folder)
    job = serving.RejectCollector(spark, registry, scratch_folder(spark, "rejects"))
    return (
        job.catch_up(_requests_path(folder))
        .read()
        .select("request_id", "caller_id", "reason")
    )


def stream_hourly_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and predicted churners by hour and model; rejected requests are dataset 0."""
    registry = ModelRegistry(spark, folder)
    job = serving.HourlyTraffic(spark, registry, scratch_folder(spark, "hourly"))
    return job.catch_up(_requests_path(folder)).read()


def caller_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each caller's directly routed, fallback and rejected requests."""
    return aggregate(
        _validate_requests(spark, folder),
        ["caller_id"],
        "count(*) AS n_requests",
        "sum(n_copies - 1) AS n_redelivered",
        "count_if(NOT fell_back) AS n_direct",
        "count_if(fell_back) AS n_fallback",
        "count(reason) AS n_rejected",
    )


def fallback_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the misrouted requests that only the other dataset's model can score."""
    misrouted = _validate_requests(spark, folder).filter("fell_back")
    return misrouted.select("request_id", "caller_id", "endpoint", "dataset")


def prediction_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the log stream to a table and return its volume per dataset and day."""
    job = log.LogArchive(spark, scratch_folder(spark, "archive"))
    return job.catch_up(_entries(folder)).daily_volume()


def stream_log_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's running prediction count and latest prediction from the log stream."""
    return (
        log.LogStatus(spark, scratch_folder(spark, "status"))
        .catch_up(_entries(folder))
        .read()
    )


def log_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's prediction count and latest prediction from the stored log."""
    return log.log_status(read_table(spark, folder, "prediction_log"))


def stream_latest_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest logged prediction and the entry count for each customer."""
    job = log.LatestPredictions(spark, scratch_folder(spark, "latest"))
    latest = job.catch_up(_entries(folder)).read()
    return latest.select(
        "dataset", "customer_id", "log_id", "logged_at", "prediction", "n_entries"
    )


def stream_daily_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure daily drift in the shop's discrete features to show when a shift began."""
    customers = read_customers(spark, folder, SHOP)
    job = log.DailyDrift(spark, customers, SHOP, scratch_folder(spark, "daily-drift"))
    return job.catch_up(_entries(folder)).read()


def _requests_path(folder: str) -> str:
    return table_path(folder, "score_requests")


def _entries(folder: str) -> str:
    return table_path(folder, "prediction_log")


def _run_scoring_service(
    spark: SparkSession, folder: str, registry: ModelRegistry, refresh: bool = False
) -> DataFrame:
    service = serving.ScoringService(
        spark, registry, scratch_folder(spark, "service"), refresh
    )
    return service.catch_up(_requests_path(folder)).read()


def _validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate requests against the current models and deduplicate them, adding `n_copies`."""
    registry = ModelRegistry(spark, folder)
    signatures = registry.signatures(registry.current())
    requests = repartition_if_small(
        read_table(spark, folder, "score_requests").drop("sent_at")
    )
    validated = match_deployments(
        requests, [Deployment(*version) for version in signatures.items()]
    )
    group_columns = [
        "request_id",
        "caller_id",
        "endpoint",
        "dataset",
        "fell_back",
        "reason",
    ]
    return aggregate(validated, group_columns, "count(*) AS n_copies")
