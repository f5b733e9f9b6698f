"""Streaming jobs that consume scoring requests.

Requests are delivered at least once. A duplicate has the same `sent_at` as the original, so it
can be deduplicated against that day's output partition, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.values import hour_start
from holdfast.learning.model import Model
from holdfast.operators.frames import aggregate, union_all
from holdfast.operators.requests import (
    Deployment,
    match_deployments,
    answer,
    route_requests,
)
from holdfast.runtime import run_concurrently, repartition_if_small, staged
from holdfast.sources.incremental import AppendTable, UpsertTable
from holdfast.sources.tables import SCHEMAS
from holdfast.streaming.arrivals import MicroBatch
from holdfast.streaming.job import StreamJob
from holdfast.tracking.registry import ModelRegistry, Version

_REQUEST_SCHEMA = f"{SCHEMAS['score_requests']}, log_day date"
_REJECTED_SCHEMA = f"{_REQUEST_SCHEMA}, reason string"
# A superset of the prediction log schema, so that the monitoring jobs can read the output.
_SCORED_SCHEMA = (
    f"{SCHEMAS['prediction_log']}, request_id bigint, model_version bigint, probability double,"
    " fell_back boolean, log_day date"
)


class ServingModels:
    """Caches the models used for scoring. Each version's encoding and trees load together, once.

    By default, uses the versions that were current when the job started. With `refresh`, the
    registry is read for every batch, and each request uses the version active when it was sent.
    """

    def __init__(self, registry: ModelRegistry, refresh: bool = False) -> None:
        self._registry, self._refresh = registry, refresh
        self._deployments: list[Deployment] = []
        self._models: dict[int, Model] = {}

    def answer(self, requests_df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Match requests sent on the given days to deployments and score them."""
        if self._refresh:
            self._deploy(_versions_active_on(self._registry.servable(), days))
        elif not self._models:
            self._deploy(self._registry.current())
        return answer(match_deployments(requests_df, self._deployments), self._models)

    def _deploy(self, versions: list[Version]) -> None:
        uncached = [
            version for version in versions if version.model_version not in self._models
        ]
        models = self._models | self._registry.load_all(uncached)
        self._models, self._deployments = {}, []
        for version in versions:
            version_no = version.model_version
            active_from = version.created_at if self._refresh else None
            self._models[version_no] = models[version_no]
            self._deployments.append(
                Deployment(version_no, models[version_no].signature, active_from)
            )


class _RequestJob(StreamJob):
    source_table = "score_requests"

    def _table(self, name: str, schema: str, *partition_by: str) -> AppendTable:
        path = f"{self.output}/{name}"
        return AppendTable(
            self.spark, path, schema, ["request_id"], [*partition_by, "log_day"]
        )


class ScoringService(_RequestJob):
    """Writes each request exactly once: to `log` with a prediction or `rejects` with a reason."""

    def __init__(
        self,
        spark: SparkSession,
        registry: ModelRegistry,
        output: str,
        refresh: bool = False,
    ) -> None:
        super().__init__(spark, output)
        self._models = ServingModels(registry, refresh)
        self.log = self._table("log", _SCORED_SCHEMA, "dataset")
        self.rejects = self._table("rejects", _REJECTED_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        micro_batch = _to_micro_batch(batch_df)
        # Deduplicate against both tables: a newer model might accept a previously rejected request.
        new_df = micro_batch.fresh(self.log, self.rejects)
        with staged(self._models.answer(new_df, micro_batch.days)) as results_df:
            scored_df = results_df.filter("reason IS NULL").selectExpr(
                "*", "string(request_id) AS log_id", "sent_at AS logged_at"
            )
            writes = [
                partial(self.log.append_new, scored_df),
                partial(
                    self.rejects.append_new, results_df.filter("reason IS NOT NULL")
                ),
            ]
            run_concurrently(writes)

    def read(self) -> DataFrame:
        """Return the union of both tables, with `outcome` set to 'scored' or 'rejected'."""
        scored_df = self.log.read().selectExpr("*", "'scored' AS outcome")
        return union_all(
            [scored_df, self.rejects.read().selectExpr("*", "'rejected' AS outcome")]
        )


class RequestRouter(_RequestJob):
    """Writes requests to `routed`, partitioned by their preferred dataset."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.routed = self._table(
            "routed", f"{_REQUEST_SCHEMA}, n_keys int, dataset bigint", "dataset"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.routed.append_new(
            route_requests(_to_micro_batch(batch_df).fresh(self.routed))
        )

    def read(self) -> DataFrame:
        return self.routed.read()


class RejectCollector(_RequestJob):
    """Writes requests that match no current model to `rejects`, without scoring the others."""

    def __init__(
        self, spark: SparkSession, registry: ModelRegistry, output: str
    ) -> None:
        super().__init__(spark, output)
        self._registry = registry
        self.rejects = self._table("rejects", _REJECTED_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        micro_batch = _to_micro_batch(batch_df)
        # Deduplicate after validation so that only rejected payloads are shuffled.
        rejected_df = match_deployments(
            repartition_if_small(micro_batch.rows), self._deployments
        ).filter("reason IS NOT NULL")
        rejected_df = rejected_df.select(*micro_batch.rows.columns, "reason")
        self.rejects.append_new(micro_batch.fresh(self.rejects, rows=rejected_df))

    def read(self) -> DataFrame:
        return self.rejects.read()

    @cached_property
    def _deployments(self) -> list[Deployment]:
        signatures = self._registry.signatures(self._registry.current())
        return [
            Deployment(version_no, signature)
            for version_no, signature in signatures.items()
        ]


class HourlyTraffic(_RequestJob):
    """Counts requests and churn predictions by hour and dataset. Rejects count as dataset 0."""

    def __init__(
        self, spark: SparkSession, registry: ModelRegistry, output: str
    ) -> None:
        super().__init__(spark, output)
        self._models = ServingModels(registry)
        self._counted = self._table("counted", "request_id bigint, log_day date")
        sum_exprs = ("sum(n_requests) AS n_requests", "sum(n_churn) AS n_churn")
        self._hours = UpsertTable(
            spark,
            f"{output}/hourly",
            "hour_start timestamp_ntz, dataset bigint, n_requests bigint, n_churn bigint",
            lambda df: aggregate(df, ["hour_start", "dataset"], *sum_exprs),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        micro_batch = _to_micro_batch(batch_df)
        # Deduplicate after scoring to avoid shuffling payloads.
        results_df = self._models.answer(
            repartition_if_small(micro_batch.rows), micro_batch.days
        ).selectExpr(
            *("request_id", "log_day", f"{hour_start('sent_at')} AS hour_start"),
            *(
                "coalesce(dataset, 0) AS dataset",
                "1L AS n_requests",
                "prediction AS n_churn",
            ),
        )
        with staged(micro_batch.fresh(self._counted, rows=results_df)) as new_df:
            # Merge first, so a replay either counts the same requests or only appends missing IDs.
            self._hours.merge(new_df, batch_id)
            self._counted.append_new(new_df)

    def read(self) -> DataFrame:
        return self._hours.read().selectExpr("*", "n_churn / n_requests AS churn_share")


def _to_micro_batch(batch_df: DataFrame) -> MicroBatch:
    return MicroBatch(batch_df, "request_id", "sent_at")


def _versions_active_on(
    versions: Sequence[Version], days: Sequence[date]
) -> list[Version]:
    """Return the versions active at the start of, or created during, any of the given days."""
    active = set()
    for day in days:
        active.update(
            {v.dataset: v for v in versions if v.created_at.date() < day}.values()
        )
        active.update(v for v in versions if v.created_at.date() == day)
    return sorted(active)
