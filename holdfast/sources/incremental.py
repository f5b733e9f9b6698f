"""Parquet sinks for incremental jobs: writes are idempotent and interruptions lose no data.

Each table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.runtime import local_table
from holdfast.sources import folders
from holdfast.sources.tables import read_if_present


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with unique keys.

    Incoming rows are deduplicated against the stored keys, so there is no growing state store,
    and replaying an interrupted write completes it.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        df = read_if_present(self.spark, self.path, self.schema)
        return df.selectExpr(*StructType.fromDDL(self.schema).names)

    def stored_keys(self, **partitions: Sequence) -> DataFrame | None:
        """Return the keys in the given partitions, or None if none of those partitions exist.

        Other partition directories are neither read nor listed.
        """
        partition_globs = [
            (
                f"{name}={{{','.join(map(str, partitions[name]))}}}"
                if name in partitions
                else "*=*"
            )
            for name in self.partition_by
        ]
        paths = folders.glob_paths(self.spark, "/".join([self.path, *partition_globs]))
        if not paths:
            return None
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*self.key, *partitions)

    def append(self, df: DataFrame) -> None:
        """Append the rows whose keys are not stored yet. `df` must not contain duplicate keys."""
        existing = self.stored_keys()
        self.append_new(
            df if existing is None else df.join(existing, list(self.key), "left_anti")
        )

    def append_new(self, df: DataFrame) -> None:
        """Append rows without deduplicating. The caller must ensure that their keys are new."""
        new_df = df.selectExpr(*StructType.fromDDL(self.schema).names)
        # Rebalance so that small partitions produce few files and large ones use many tasks.
        new_df = new_df.hint("rebalance", *self.partition_by)
        # Sort by key so that lookups can skip Parquet pages outside their key range.
        new_df = new_df.sortWithinPartitions(*self.partition_by, *self.key)
        writer = new_df.write.partitionBy(*self.partition_by)
        # Use a unique staging directory to avoid committing files left by a crashed write.
        writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().getrandbits(31),
        )
        writer.mode("append").parquet(self.path)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table that supports batch upserts.

    `combine` reduces rows to one per key, and must be associative and commutative. That lets a
    batch be compacted with only the table's newer parts, so a small batch does not rewrite a large
    table. Each part covers a power-of-two number of batches, as in a binary counter: after n
    batches there are at most log2(n) + 1 parts, and no row has been written more often than that.

    A merge writes a new part and then a commit file that lists the current parts. Nothing is
    modified in place, so the last commit stays readable after an interruption at any point.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    @staticmethod
    def lies_at(spark: SparkSession, path: str) -> bool:
        return all(
            folders.exists(spark, f"{path}/{name}") for name in ("commits", "parts")
        )

    def read(self) -> DataFrame:
        parts = self._last_commit()["parts"]
        return self.combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one batch of rows.

        Streaming queries pass their `batch_id` so that replayed batches are skipped. Batch IDs are
        specific to a query, so the table only accepts batches from a single streaming checkpoint.
        """
        last_commit = self._last_commit()
        progress = {
            "stream": last_commit["stream"],
            "batch_id": last_commit["batch_id"],
        }
        if batch_id is not None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if last_commit["stream"] not in (None, query_id):
                raise ValueError(
                    f"{self.path} belongs to a stream with another checkpoint"
                )
            if batch_id <= last_commit["batch_id"]:
                return
            progress = {"stream": query_id, "batch_id": batch_id}
        version = last_commit["number"] + 1
        n_retained = version.bit_count() - 1
        retained = last_commit["parts"][:n_retained]
        to_compact = last_commit["parts"][n_retained:]
        new_part = f"{version}-{uuid.uuid4().hex}"
        merged = self.combine(
            self._scan(to_compact).unionByName(batch_df, allowMissingColumns=True)
        )
        merged.write.parquet(f"{self.path}/parts/{new_part}")
        commit = {"number": version, "parts": [*retained, new_part], **progress}
        folders.create_text(self.spark, self._commit_path(version), json.dumps(commit))

    def superseded_parts(self) -> list[str]:
        """Return the part directories used only by older commits, for retention cleanup."""
        last_commit = self._last_commit()
        return [
            f"{self.path}/parts/{part}"
            for part in folders.list_names(self.spark, f"{self.path}/parts")
            if part not in last_commit["parts"]
            and int(part.split("-")[0]) <= last_commit["number"]
        ]

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return local_table(self.spark, [], self.schema)
        paths = [f"{self.path}/parts/{part}" for part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _last_commit(self) -> dict:
        """Return the last commit. Versions are contiguous, so exponential search avoids listing."""
        version, step = 0, 1
        while step:
            if folders.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return {"number": 0, "parts": [], "stream": None, "batch_id": -1}
        return json.loads(folders.read_text(self.spark, self._commit_path(version)))
