"""Streaming jobs that consume the prediction log."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.datasets import Dataset
from holdfast.operators.drift import discrete_drift_by_group
from holdfast.operators.frames import aggregate
from holdfast.operators.frequencies import value_counts
from holdfast.runtime import checkpoint, repartition_if_small
from holdfast.sources.incremental import AppendTable, UpsertTable
from holdfast.sources.payloads import log_entries, with_customer_id
from holdfast.sources.tables import SCHEMAS
from holdfast.streaming.arrivals import MicroBatch
from holdfast.streaming.job import StreamJob

_LOG_DAY_EXPR = "to_date(logged_at) AS log_day"
# The max of this struct is the latest entry, with ties broken by the highest log_id.
_ENTRY_STRUCT = "struct(logged_at, log_id, prediction)"
_ENTRY_SCHEMA = "logged_at timestamp_ntz, log_id string, prediction bigint"


class _LogJob(StreamJob):
    source_table = "prediction_log"


class LogArchive(_LogJob):
    """Appends deduplicated entries to the `log` table, partitioned by dataset and day."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"{SCHEMAS[self.source_table]}, log_day date"
        self.log = AppendTable(
            spark, f"{output}/log", schema, ["log_id"], ["dataset", "log_day"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append_new(MicroBatch(batch_df, "log_id", "logged_at").fresh(self.log))

    def read(self) -> DataFrame:
        return self.log.read()

    def daily_volume(self) -> DataFrame:
        return aggregate(
            self.read(),
            ["dataset", "log_day"],
            "count(*) AS n_entries",
            "count_if(prediction = 1) AS n_churn",
            "sum(octet_length(payload)) AS payload_bytes",
        )


class LogStatus(_LogJob):
    """Maintains each dataset's entry count and latest entry in the `status` table.

    The state is only one row per dataset, so this uses Spark's built-in streaming aggregation.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"dataset bigint, n_entries bigint, {_ENTRY_SCHEMA}"
        merge_fn = partial(_latest_per_key, key=["dataset"], n_entries="max(n_entries)")
        self._status = UpsertTable(spark, f"{output}/status", schema, merge_fn)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _latest_per_key(stream_df, ["dataset"], "count(*)")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Merge replayed batches too: this is idempotent, and Spark needs it to rebuild its state.
        self._status.merge(batch_df)

    def read(self) -> DataFrame:
        return _as_status(self._status.read())


class LatestPredictions(_LogJob):
    """Maintains each customer's latest prediction and entry count in the `latest` table."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            f"dataset bigint, customer_id bigint, n_entries bigint, {_ENTRY_SCHEMA}"
        )
        merge_fn = partial(
            _latest_per_key, key=["dataset", "customer_id"], n_entries="sum(n_entries)"
        )
        self._latest = UpsertTable(spark, f"{output}/latest", schema, merge_fn)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = with_customer_id(repartition_if_small(batch_df)).filter(
            "customer_id IS NOT NULL"
        )
        self._latest.merge(entries_df.selectExpr("*", "1L AS n_entries"), batch_id)

    def read(self) -> DataFrame:
        return self._latest.read()


class DailyDrift(_LogJob):
    """Tests each day's discrete features for drift from a baseline and writes to `daily_drift`.

    Daily value counts are also stored and updated incrementally. Drift is recomputed only for
    the days present in each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        customers_df: DataFrame,
        dataset: Dataset,
        output: str,
    ) -> None:
        super().__init__(spark, output)
        self._customers = customers_df
        self._dataset = dataset
        key = ["log_day", "column_name"]
        self._counts = UpsertTable(
            spark,
            f"{output}/daily_counts",
            "log_day date, column_name string, item string, is_present boolean, n bigint",
            lambda rows: aggregate(rows, [*key, "item", "is_present"], "sum(n) AS n"),
        )
        latest_exprs = [
            f"max_by({c}, batch_id) AS {c}"
            for c in ("n_current", "statistic", "category")
        ]
        self._verdicts = UpsertTable(
            spark,
            f"{output}/daily_drift",
            "log_day date, column_name string, n_current bigint, statistic double,"
            " category string, batch_id bigint",
            lambda rows: aggregate(
                rows, key, *latest_exprs, "max(batch_id) AS batch_id"
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        features = self._dataset.discrete_features
        entries_df = log_entries(
            batch_df, self._dataset, features, keep=[_LOG_DAY_EXPR]
        )
        self._counts.merge(value_counts(entries_df, features, ["log_day"]), batch_id)
        days = MicroBatch(batch_df, "log_id", "logged_at").days
        updated_counts_df = self._counts.read().filter(F.col("log_day").isin(days))
        drift_df = discrete_drift_by_group(self._baseline, updated_counts_df, "log_day")
        self._verdicts.merge(
            drift_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    def read(self) -> DataFrame:
        return self._verdicts.read().drop("batch_id")

    @cached_property
    def _baseline(self) -> DataFrame:
        return checkpoint(
            value_counts(self._customers, self._dataset.discrete_features)
        )


def log_status(log_df: DataFrame) -> DataFrame:
    """Compute the batch equivalent of `LogStatus` from a stored log."""
    return _as_status(_latest_per_key(log_df, ["dataset"], "count(*)"))


def _latest_per_key(rows: DataFrame, key: list[str], n_entries: str) -> DataFrame:
    latest_df = aggregate(
        rows, key, f"{n_entries} AS n_entries", f"max({_ENTRY_STRUCT}) AS entry"
    )
    return latest_df.selectExpr(*key, "n_entries", "entry.*")


def _as_status(latest_df: DataFrame) -> DataFrame:
    return latest_df.selectExpr(
        *("dataset", "n_entries", "logged_at AS newest_at", "log_id AS newest_log_id"),
        "prediction AS newest_prediction",
    )
