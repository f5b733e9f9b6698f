"""Streaming jobs reach the same final state regardless of batching, redelivery and restarts."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast import SHOP
from holdfast.learning.model import DECISION_TREE
from holdfast.learning.trees import Node
from holdfast.plans import training
from holdfast.queries import common_sql, serving_sql
from holdfast.queries.serving import stream_score_trained
from holdfast.sources.incremental import AppendTable
from holdfast.sources.tables import read_customers, table_path
from holdfast.streaming import log, serving
from holdfast.tracking.registry import ModelRegistry, RegistrationRequest
from tests.builders import payload, make_request, write_rows
from tests.comparing import assert_same_rows, connect, to_rows


def _make_registry_job_factory(job_class, **options):
    return lambda spark, data, output: job_class(
        spark, ModelRegistry(spark, data), output, **options
    )


def _make_job_factory(job_class):
    return lambda spark, _, output: job_class(spark, output)


def _create_daily_drift_job(spark, data, output):
    return log.DailyDrift(spark, read_customers(spark, data, SHOP), SHOP, output)


# Maps each job name to its factory and the SQL for its expected final state.
JOBS = {
    "service": (
        _make_registry_job_factory(serving.ScoringService),
        serving_sql.SERVE_REQUEST_STREAM,
    ),
    "refreshing service": (
        _make_registry_job_factory(serving.ScoringService, refresh=True),
        serving_sql.SERVE_WITH_MODEL_REFRESH,
    ),
    "router": (_make_job_factory(serving.RequestRouter), serving_sql.ROUTE_REQUESTS),
    "rejects": (
        _make_registry_job_factory(serving.RejectCollector),
        serving_sql.REJECT_REQUESTS,
    ),
    "hourly": (
        _make_registry_job_factory(serving.HourlyTraffic),
        serving_sql.STREAM_HOURLY_PREDICTIONS,
    ),
    "archive": (_make_job_factory(log.LogArchive), "SELECT * FROM prediction_log"),
    "status": (_make_job_factory(log.LogStatus), serving_sql.STREAM_LOG_STATUS),
    "latest": (
        _make_job_factory(log.LatestPredictions),
        serving_sql.STREAM_LATEST_PREDICTION,
    ),
    "daily drift": (_create_daily_drift_job, serving_sql.STREAM_DAILY_DRIFT),
}


def _assert_state_matches_sql(name: str, job, data: str) -> None:
    with connect(data) as connection:
        expected = connection.sql(JOBS[name][1]).to_arrow_table()
    assert_same_rows(
        to_rows(job.read().select(*expected.column_names)), to_rows(expected)
    )


def _run_with_interruption(name: str, spark, data: str, folder: Path) -> None:
    """Stream shuffled rows in three micro-batches and verify the state after a restart.

    The job fails after writing the second batch but before Spark commits it to the checkpoint.
    """
    job_factory = JOBS[name][0]
    source = folder / "source"
    job = job_factory(spark, data, str(folder / "output"))
    table = pq.read_table(table_path(data, job.source_table))
    batch_indices = np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
    if job.source_table == "score_requests" or name == "archive":
        batch_indices[2] = np.concatenate([batch_indices[2], batch_indices[0]])
    source.mkdir()
    for i, row_indices in enumerate(batch_indices):
        pq.write_table(table.take(row_indices), source / f"{i}.parquet")
        os.utime(source / f"{i}.parquet", (i + 1, i + 1))

    def process_then_fail(batch_df, batch_id, process=job.process):
        process(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(str(source), max_files=1)
    _assert_state_matches_sql(
        name,
        job_factory(spark, data, job.output).catch_up(str(source), max_files=1),
        data,
    )


@pytest.fixture(scope="module")
def interrupted(spark, tiny, tmp_path_factory) -> dict[str, Future]:
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                _run_with_interruption,
                name,
                spark,
                tiny,
                tmp_path_factory.mktemp("job"),
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_final_state_is_unaffected_by_late_data_duplicates_and_restart(
    name, interrupted
):
    interrupted[name].result()


@pytest.mark.parametrize("name", ["service", "hourly"])
def test_restart_recovers_from_partial_write(name, spark, tiny, output, monkeypatch):
    def append_half_then_fail(table, df, append=AppendTable.append_new):
        append(table, df.where("request_id % 2 = 0"))
        raise InterruptedError("stopped by the test")

    job_factory = JOBS[name][0]
    source = table_path(tiny, "score_requests")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append_new", append_half_then_fail)
        job_factory(spark, tiny, output).catch_up(source)
    _assert_state_matches_sql(
        name, job_factory(spark, tiny, output).catch_up(source), tiny
    )


def test_aggregate_table_rejects_stream_with_different_checkpoint(spark, tiny, output):
    class WithOwnCheckpoint(log.LatestPredictions):
        """Uses a separate checkpoint, since checkpoints are named after the job class."""

    source = table_path(tiny, "prediction_log")
    job = log.LatestPredictions(spark, output).catch_up(source)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        WithOwnCheckpoint(spark, output).catch_up(source)
    _assert_state_matches_sql("latest", job, tiny)


def test_running_service_loads_new_model_version(spark, registry, tmp_path, output):
    base_model = replace(registry.load(registry.find(SHOP)), classifier=DECISION_TREE)
    categories = {**base_model.signature.categories, "gender": ["F", "X"]}
    new_signature = replace(base_model.signature, categories=categories)
    live_registry = ModelRegistry(spark, str(tmp_path / "registry"))
    source = tmp_path / "source"
    live_registry.publish(
        [RegistrationRequest.of(replace(base_model, trees=((Node(value=0),),)), "old")],
        "first",
    )
    known_payload = payload(SHOP)
    unseen_payload = payload(SHOP, Gender="X")
    future_ts = "2999-01-01T00:00"
    first_batch = [
        make_request(1, known_payload, future_ts),
        make_request(2, unseen_payload, future_ts),
        make_request(3, known_payload, "2001-01-01"),
    ]
    write_rows(source / "a.parquet", "score_requests", first_batch)

    service = serving.ScoringService(spark, live_registry, output, refresh=True)
    query = service.start(str(source), every="0 seconds")
    try:
        query.processAllAvailable()
        new_model = replace(
            base_model, signature=new_signature, trees=((Node(value=1),),)
        )
        live_registry.publish([RegistrationRequest.of(new_model, "new")], "second")
        late_request = make_request(
            5, known_payload, live_registry.versions()[0].created_at.isoformat()
        )
        write_rows(
            source / "b.parquet",
            "score_requests",
            [*first_batch, make_request(4, unseen_payload, future_ts), late_request],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        to_rows(
            service.read().select("request_id", "model_version", "prediction", "reason")
        ),
        [
            (1, 1, 0, None),
            (2, None, None, "unknown_category"),
            (3, None, None, "no_model"),
            (4, 2, 1, None),
            (5, 1, 0, None),
        ],
    )


def test_log_jobs_consume_scoring_service_log(spark, tiny, registry, output):
    service = serving.ScoringService(spark, registry, output)
    service.catch_up(table_path(tiny, "score_requests"))
    status_df = log.LogStatus(spark, output).catch_up(service.log.path).read()
    expected = to_rows(service.log.read().groupBy("dataset").count())
    assert_same_rows(to_rows(status_df.select("dataset", "n_entries")), expected)


def test_newly_trained_models_score_stream_accurately(spark, small):
    labels_sql = common_sql.per_dataset(
        lambda d: f"""SELECT DISTINCT request_id, {common_sql.label(d)} AS actual
                      FROM ({common_sql.with_fields("score_requests", [d.field(d.label)])})"""
    )
    responses_pdf = stream_score_trained(spark, small).toPandas()
    with connect(small) as connection:
        labelled_pdf = responses_pdf.merge(connection.sql(labels_sql).df()).dropna()
    assert (
        responses_pdf.request_id.is_unique
        and responses_pdf.prediction.notna().mean() > 0.9
    )
    assert (labelled_pdf.prediction == labelled_pdf.actual).mean() >= 0.8


def test_resumed_job_does_not_retrain(spark, tiny, output, monkeypatch):
    tables = {SHOP: read_customers(spark, tiny, SHOP)}
    registry = ModelRegistry(spark, output)
    training.publish_trees(tables, registry, "job")
    monkeypatch.delattr(training, "fit_decision_tree")
    training.publish_trees(tables, registry, "job")
    assert len(registry.versions()) == 1
