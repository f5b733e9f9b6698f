"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`
and `labels` tables. Every stage except the last preserves its input columns, regardless of name.
Null text is treated as empty, empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.repetition import drop_repetitive
from holdfast.llm.substring_dedup import drop_repeated_passages
from holdfast.runtime import materialize, repartition_if_small, staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_small_batches(stage: Stage) -> Stage:
    """Limit Arrow batches to 8 MB, unless the session already configures a size.

    Each batch is copied several times off-heap, and the operators process smaller chunks anyway.
    The setting is not restored afterwards because a stage's result is evaluated lazily.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(
            _ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "8m")
        )
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in `sf_dir`."""
    model = queries.fit_quality_model(spark, sf_dir)
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


@_with_small_batches
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than ten words."""
    return drop_repetitive(docs)


@_with_small_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% similarity and keep the lowest-id row in each cluster."""
    return drop_near_duplicates(docs)


@_with_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first occurrence, and recompute `n_chars`.

    All rows are retained, even if their text becomes empty.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


@_with_small_batches
def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return queries.build_packing_plan(repartition_if_small(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each intermediate result is staged in shared storage and deleted once the next one is written.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
