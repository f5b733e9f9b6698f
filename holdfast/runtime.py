"""Session-level helpers: configuration, shared scratch space, checkpoints and bounded collects."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STRETCHES = "lot bigint, start bigint, numbers array<{}>"
_NUMBER_TYPES = {"float": np.float32, "double": np.float64}
_STRETCH_NUMBERS = 4_096
_TASKS_PER_LOT = 1_024


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold at which an operator switches strategy, configurable per session."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Max pre-aggregated rows to sort in a single window; larger tables are range-partitioned.
WINDOW_ROWS = SizeThreshold("spark.holdfast.windowRows", 250_000)
# Max rows to broadcast in a join; larger tables are shuffled.
BROADCAST_ROWS = SizeThreshold("spark.holdfast.broadcastRows", 200_000)
# Max categories to inline in a query plan; larger vocabularies are joined.
INLINE_CATEGORIES = SizeThreshold("spark.holdfast.inlineCategories", 1_000)
# Max categories per feature that a model holds in memory; larger vocabularies are joined as tables.
MODEL_CATEGORIES = SizeThreshold("spark.holdfast.modelCategories", 10_000)
# Max tree nodes to compile into a query plan; larger models are evaluated on Arrow batches.
INLINE_NODES = SizeThreshold("spark.holdfast.inlineNodes", 4_000)
# Max training rows for building a subtree in one task; larger nodes are split using shuffles.
SUBTREE_ROWS = SizeThreshold("spark.holdfast.subtreeRows", 400_000)
# Max binned examples for boosting locally in each task; larger sets are partitioned across tasks.
BOOSTING_ROWS = SizeThreshold("spark.holdfast.boostingRows", 200_000)


def build_session(
    app_name: str = "holdfast", master: str | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs do not require them."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.checkpoint.compress", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    Defaults to a directory under the session's warehouse, which is also on shared storage.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{shared_folder(spark)}/holdfast/{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory on shared storage that is deleted on application exit."""
    return TemporaryFolder.create(spark, f"{shared_folder(spark)}/holdfast")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the result survives executor loss.

    The files are deleted on application exit, unless Spark's cleaner removes them first.
    """
    return _checkpoint(rows)[0]


@contextmanager
def passing_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint `rows` for the duration of a `with` block, then delete the files."""
    checkpointed_df, folder = _checkpoint(rows)
    with folder:
        yield checkpointed_df


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that reads of large tables can prune columns."""
    return _write_and_read(rows, temporary_folder(rows.sparkSession).path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet for the duration of a `with` block, for reuse by multiple writes."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_read(rows, folder)


def broadcast_if_small(checkpointed_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is within `BROADCAST_ROWS`, else a sort-merge join."""
    is_small = checkpointed_df.count() <= BROADCAST_ROWS.of(
        checkpointed_df.sparkSession
    )
    return checkpointed_df.hint("broadcast" if is_small else "merge")


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object with its code, so executors do not need it installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core for CPU-heavy work.

    A scan that already uses most cores, as any large one does, is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a scan if its largest partition has at least twice the average rows per core.

    Files are split by bytes, so a split may contain no row group at all, or many similar rows that
    compress well. The skew check reads no columns. A balanced scan, or one with very few rows per
    core, is not shuffled. Rows are assigned by their index in the split, which is stable on retry.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    indices_df = df.select(row_index.alias("place"))
    n_rows, max_partition_rows = indices_df.selectExpr(
        "count(*)", "nvl(max(place) + 1, 0)"
    ).first()
    if max_partition_rows < 2 * max(n_rows / cores, cores):
        return df
    return df.repartitionById(cores, (row_index % cores).cast("int"))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def sum_partition_vectors(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    element_type: str = "double",
    n_tasks: int | None = None,
) -> np.ndarray:
    """Map each partition to a vector of length `size` and return the element-wise sum.

    Vectors are split into chunks and tree-aggregated, first within groups of tasks and then across
    groups. No task reads them all, and only the total is collected. Partition vectors are shuffled
    as `element_type` but always summed as doubles. If `n_tasks`, the number of partitions, is known
    to fit in one group, the second shuffle is skipped.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        group_id = TaskContext.get().partitionId() // _TASKS_PER_LOT
        for start in range(0, size, _STRETCH_NUMBERS):
            chunk = vector[start : start + _STRETCH_NUMBERS]
            yield _make_chunk(
                group_id, start, chunk.astype(_NUMBER_TYPES[element_type])
            )

    def reduce_chunks(chunks_df: DataFrame) -> DataFrame:
        partitioned_df = chunks_df.repartition("lot", "start")
        return partitioned_df.mapInArrow(_sum_chunks, _STRETCHES.format("double"))

    sums = reduce_chunks(
        rows.mapInArrow(compute_chunks, _STRETCHES.format(element_type))
    )
    if n_tasks is None or n_tasks > _TASKS_PER_LOT:
        sums = reduce_chunks(sums)
    total = np.zeros(size)
    for start, chunk in _read_chunks(sums.toArrow().to_batches()):
        total[start : start + _STRETCH_NUMBERS] += chunk
    return total


def local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def run_concurrently(actions: Iterable[Callable[[], Any]]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling it cancels them all.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=8) as pool:
        # Wrap each action separately so each thread gets its own copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles as `value`. Broadcasts would otherwise pickle classes by reference."""

    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _make_chunk(lot: int, start: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lot": [lot], "start": [start], "numbers": [numbers]})


def _read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["numbers"]):
            yield start, np.asarray(chunk.values, np.float64)


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for start, chunk in _read_chunks(batches):
        sums[start] = sums.get(start, 0.0) + chunk
    for start, chunk in sums.items():
        yield _make_chunk(0, start, chunk)


def _checkpoint(rows: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
    shared_folder(rows.sparkSession)
    return TemporaryFolder.checkpoint(rows)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
