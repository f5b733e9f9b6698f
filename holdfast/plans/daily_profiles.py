"""Persisted sketch profiles, used to build reports without rescanning the log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.datasets import Dataset
from holdfast.operators.sketches import (
    PROFILE_SCHEMA,
    extract_estimates,
    merge_profiles,
    sketch_profile,
)
from holdfast.sources.payloads import log_entries


class DailyProfiles:
    """Stores one small, mergeable profile of a dataset's log entries per UTC day."""

    def __init__(
        self, spark: SparkSession, dataset: Dataset, columns: Sequence[str], output: str
    ) -> None:
        self._spark = spark
        self._dataset = dataset
        self._columns = columns
        self._path = f"{output}/{dataset.name}_daily_profiles"

    def update(self, log: DataFrame, day: date | None = None) -> None:
        """Profile one day of the log, or all days in it, and overwrite the matching partitions."""
        if day is not None:
            start, end = (
                f"TIMESTAMP_NTZ '{d} 00:00:00'" for d in (day, day + timedelta(days=1))
            )
            log = log.filter(f"logged_at >= {start} AND logged_at < {end}")
            if "log_day" in log.columns:
                log = log.filter(f"log_day = DATE '{day}'")
        entries = log_entries(
            log, self._dataset, self._columns, ["to_date(logged_at) AS log_day"]
        )
        profiles = sketch_profile(entries, self._columns, ["log_day"])
        num_partitions = self._spark.sparkContext.defaultParallelism
        writer = profiles.repartition(num_partitions, "log_day").write.partitionBy(
            "log_day"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(f"{PROFILE_SCHEMA}, log_day date").parquet(
            self._path
        )

    def weekly(self) -> DataFrame:
        """Return `extract_estimates` output per column and week; `week_start` is a Monday."""
        profiles = self.read().selectExpr(
            "*", "date_sub(log_day, weekday(log_day)) AS week_start"
        )
        return extract_estimates(merge_profiles(profiles, ["week_start"]))
