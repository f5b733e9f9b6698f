"""Near-duplicate document detection using MinHash LSH.

1. A single scan computes each document's shingle set digest and LSH buckets. Documents with
   identical sets are linked immediately, and only one representative is processed further.
2. Candidate pairs form a star graph per bucket: the document with the smallest id (the centre) is
   paired with every other. A bucket of n documents therefore needs n - 1 comparisons and is never
   collected into a single task.
3. Candidate pairs are verified against the full sets and merged into connected components.
4. Two bucket members can be similar to each other but not to the centre. Members of buckets that
   still span multiple components therefore go through the exact search in `missed_links`. This
   guarantees that any two similar documents sharing a bucket end up in the same component.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import quoted
from holdfast.llm.arrays import combine, row_sums, to_lists
from holdfast.llm.components import connected_components, relabel
from holdfast.llm.joins import count_rows, join_summary, salted_join
from holdfast.llm.minhash import band_buckets, shingle_sets, signatures
from holdfast.llm.missed_links import missed_links
from holdfast.llm.tasks import make_text_udf
from holdfast.runtime import broadcast_if_small, checkpoint, materialize, staged

_DIGEST = ["digest_high", "digest_low"]
_SKETCH = (
    "n_shingles bigint, digest_high bigint, digest_low bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH settings, where `percent` is the Jaccard similarity threshold for shingle sets.

    With the default bands, a pair shares no bucket with probability 2e-4 at 80% similarity, 9e-7
    at 85% and 7e-11 at 90%. Reduce `band_rows` when lowering `percent`.
    """

    percent: int = 80
    shingle_words: int = 5
    n_bands: int = 36
    band_rows: int = 7


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in a connected component of near-duplicates, and `kept` flags
    the document with that id. Texts are compared in full, regardless of length. Null texts and
    texts without words never match. Neither do rows with a null id, which get a null component.
    Rows that share an id are treated as versions of one document and get the same component. Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketch = make_text_udf(partial(_compute_sketches, similarity), _SKETCH)(
        "text"
    ).alias("sketch")
    with staged(docs.select("doc_id", sketch).select("doc_id", "sketch.*")) as sketches:
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        min_ids = valid_sketches.groupBy(*_DIGEST).agg(
            F.min("doc_id").alias("a"), count_rows()
        )
        with_min_id = join_summary(valid_sketches, min_ids, *_DIGEST)
        exact_edges = with_min_id.filter("doc_id != a").selectExpr("a", "doc_id AS b")
        members = with_min_id.filter("doc_id = a").selectExpr(
            "doc_id", "explode(buckets) AS bucket"
        )
        labels = connected_components(
            exact_edges.union(_find_bucket_edges(docs, members, similarity))
        )
        labeled = relabel(
            sketches.select("doc_id", "n_shingles"), "doc_id", labels, "component_id"
        )
        return materialize(labeled.selectExpr("*", "doc_id <=> component_id AS kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate to one row per component, preserving all columns and all rows with a null id.

    If several rows share the retained id, the one with the smallest text hash is kept.
    """
    components = find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = components.groupBy("doc_id", "kept").count()
    dup_ids = checkpoint(id_counts.filter("NOT kept OR count > 1"))
    unique_docs = docs.join(
        broadcast_if_small(dup_ids.select("doc_id")), "doc_id", "left_anti"
    )
    versions = docs.join(
        broadcast_if_small(dup_ids.filter("kept").select("doc_id")), "doc_id"
    )
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    deduplicated = (
        versions.groupBy("doc_id").agg(min_hash_row).select("row.*").union(unique_docs)
    )
    return deduplicated.select(*map(quoted, docs.columns))


def _find_bucket_edges(
    docs: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all similar documents that share a bucket."""
    centres = _mixed_buckets(members, "doc_id").withColumnRenamed("least", "centre")
    shingles = make_text_udf(
        partial(_compute_shingle_sets, similarity), "array<bigint>"
    )("text").alias("shingles")
    with staged(join_summary(members, centres, "bucket")) as candidates:
        candidate_ids = broadcast_if_small(
            checkpoint(candidates.select("doc_id").distinct())
        )
        with staged(
            docs.join(candidate_ids, "doc_id").select("doc_id", shingles)
        ) as sets:
            edges = candidates.filter("doc_id != centre").selectExpr(
                "centre AS a", "doc_id AS b"
            )
            edges = checkpoint(edges.distinct())
            labels = connected_components(
                _filter_by_jaccard(edges, sets, similarity.percent)
            )

            labeled = relabel(candidates, "doc_id", labels, "component")
            unresolved = join_summary(
                labeled, _mixed_buckets(labeled, "component"), "bucket"
            )
            unresolved = sets.join(
                unresolved.select("doc_id", "component").distinct(), "doc_id"
            )
            return missed_links(unresolved, similarity.percent).union(labels)


def _mixed_buckets(members: DataFrame, column: str) -> DataFrame:
    """Return buckets with multiple distinct values of `column`, with the minimum as `least`."""
    min_max = F.min(column).alias("least"), F.max(column).alias("most")
    bucket_stats = members.groupBy("bucket").agg(*min_max, count_rows())
    return bucket_stats.filter("least < most").drop("most")


def _filter_by_jaccard(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    # Join the centre last to avoid shuffling its shingle set once per edge.
    joined = edges.join(sets.toDF("b", "theirs"), "b")
    degrees = edges.groupBy("a").agg(count_rows())
    pairs = salted_join(joined, sets.toDF("a", "ours"), ["a"], sizes=degrees)
    overlap = F.size(F.array_intersect("ours", "theirs"))
    total = F.size("ours") + F.size("theirs")
    return pairs.filter(
        overlap.cast("bigint") * (100 + percent) >= total.cast("bigint") * percent
    )


def _compute_sketches(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    minhashes = signatures(shingles, offsets, similarity.n_bands * similarity.band_rows)
    buckets = band_buckets(minhashes, similarity.n_bands).view(np.int64)
    sketch = {
        "n_shingles": np.diff(offsets),
        "digest_high": row_sums(shingles, offsets).view(np.int64),
        "digest_low": row_sums(combine(shingles, 1), offsets).view(np.int64),
        "buckets": to_lists(
            buckets.ravel(), np.arange(len(offsets)) * similarity.n_bands
        ),
    }
    return pa.record_batch(sketch).to_struct_array()


def _compute_shingle_sets(similarity: Similarity, texts: pa.Array) -> pa.ListArray:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    return to_lists(shingles.view(np.int64), offsets)
