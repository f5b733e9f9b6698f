"""Approximate nearest neighbour search using balanced posting lists (Chen et al., SPANN, 2021).

Centroids are fitted on a bounded sample and searched through an in-memory graph. Each vector is
assigned to the posting list of its nearest centroid, and boundary vectors are replicated to a few
more. A query probes the lists whose centroids are within a given ratio of its nearest centroid
distance. This probe ratio is calibrated per index by measuring recall against brute-force search.

To handle skew, oversized or heavily probed lists are split into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    run_start_indices,
    to_lists,
)
from holdfast.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from holdfast.runtime import SizeThreshold, broadcast, local_table, materialize, staged

# Average number of rows on each side of a tile (indexed vectors and queries).
TILE_ROWS = SizeThreshold("spark.holdfast.tileRows", 8_192)

_BLOCK_ROWS = 256
_CANDIDATE_RATIOS = (*(1 + 0.01 * 1.15**step for step in range(45)), math.inf)
_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a posting list index.

    An index of n vectors targets `sqrt(n)` lists, capped at `max_lists`. Centroids are fitted on
    `sample_size` vectors. Each vector is assigned to up to `max_replicas` lists within
    `replica_ratio` of its nearest centroid distance. Searches use the smallest probe ratio at which
    `n_trials` sampled vectors reach `target_recall` on their true `k` nearest neighbours.
    """

    k: int = 10
    target_recall: float = 0.98
    n_trials: int = 256
    sample_size: int = 100_000
    max_lists: int = 8_192
    max_replicas: int = 3
    replica_ratio: float = 1.1
    beam: int = 12


@dataclass(frozen=True)
class PostingIndex:
    """Vector index backed by posting lists.

    `postings` holds each vector with its assigned `lists`. `recall` is measured at probe `ratio`.
    """

    settings: IndexSettings
    postings: DataFrame
    graph: CentroidGraph | None = None
    ratio: float = math.inf
    recall: float = 1.0

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the `k` nearest vectors found per query: `query_id`, `rank`, `vec_id`, `score`.

        The score is the double-precision Euclidean distance, with ties broken by the smaller id.
        Results exclude the query's own id, and include all other vectors if there are fewer than
        `k`. Queries are filtered and deduplicated in the same way as indexed rows.
        """
        spark, k = queries.sparkSession, self.settings.k
        if self.graph is None:
            return _rank_top_k(local_table(spark, [], _PAIRS_SCHEMA), k)
        sizes = np.zeros(len(self.graph.centroids), np.int64)
        for list_id, size in self.postings.groupBy(F.col("lists")[0]).count().collect():
            sizes[list_id] = size
        select_lists = partial(
            _select_probe_lists, self.graph, self.settings, self.ratio, sizes
        )
        queries = _deduplicate_with_dimension(
            _filter_valid_vectors(queries), self.graph.centroids.shape[1]
        )
        probes = materialize(
            queries.withColumn("lists", _lists_column(queries, select_lists))
        )

        tile_rows = TILE_ROWS.of(spark)
        part_counts, block_counts = (
            _explode_lists(df)
            .groupBy("list")
            .agg(F.expr(f"ceil(count(*) / {tile_rows}) AS n_{axis}"))
            for df, axis in ((self.postings, "part"), (probes, "block"))
        )
        # Safe to broadcast: one row per list, so at most 2 * `max_lists` rows.
        layout = F.broadcast(part_counts.join(block_counts, "list"))
        tiles = _replicate_to_tiles(probes, layout, "block", "part")
        tiles = tiles.cogroup(
            _replicate_to_tiles(self.postings, layout, "part", "block")
        )
        pairs = tiles.applyInArrow(
            lambda left, right: _find_k_nearest(left, right, k), _PAIRS_SCHEMA
        )
        return _rank_top_k(pairs, k)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PostingIndex:
    """Build an index from the valid rows of a DataFrame with `vec_id` and `embedding` columns.

    A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the
    lexicographically smallest vector. Other columns are ignored, and empty input produces an empty
    index.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    if (
        most_common := dimension_counts.orderBy(F.desc("count"), "length").first()
    ) is None:
        return PostingIndex(settings, valid_df)
    dimension, n_vectors = most_common
    with staged(_deduplicate_with_dimension(valid_df, dimension)) as valid_df:
        sample = _to_embedding_matrix(
            _sample_by_hash(valid_df, settings.sample_size, seed=0)
        )
        n_lists = min(math.isqrt(n_vectors), settings.max_lists)
        graph = CentroidGraph.build(fit_balanced_centroids(sample, n_lists))
        list_ids = _lists_column(
            valid_df, partial(_assign_posting_lists, graph, settings)
        )
        postings = materialize(valid_df.withColumn("lists", list_ids))
    queries = _sample_by_hash(postings, settings.n_trials, seed=1)
    return PostingIndex(
        settings,
        postings,
        graph,
        *_calibrate_probe_ratio(postings, queries, graph, settings),
    )


def _calibrate_probe_ratio(
    postings: DataFrame,
    queries: pa.Table,
    graph: CentroidGraph,
    settings: IndexSettings,
) -> tuple[float, float]:
    """Return the smallest probe ratio that meets the recall target on `queries`, and its recall."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(
                queries, pa.table(batch), settings.k
            ).to_batches()

    # Safe to broadcast: at most `n_trials` * `k` rows.
    ground_truth = F.broadcast(
        _rank_top_k(postings.mapInArrow(search_brute_force, _PAIRS_SCHEMA), settings.k)
    )
    expected = (
        postings.join(ground_truth, "vec_id").select("query_id", "lists").collect()
    )
    vectors = _to_embedding_matrix(queries)
    ids = queries["vec_id"].to_numpy()
    for ratio in _CANDIDATE_RATIOS:
        result = graph.search(vectors, settings.beam, ratio)
        probed = set(
            zip(ids[result.rows[result.is_near]], result.centroids[result.is_near])
        )
        hits = [
            any((query, list_id) in probed for list_id in lists)
            for query, lists in expected
        ]
        if (recall := float(np.mean(hits or 1))) >= settings.target_recall:
            break
    return ratio, recall


def _assign_posting_lists(
    graph: CentroidGraph, settings: IndexSettings, vectors: np.ndarray
) -> tuple:
    result = graph.search(vectors, settings.beam, 1.0)
    is_candidate = result.ranks < settings.max_replicas
    rows = result.rows[is_candidate]
    list_ids = result.centroids[is_candidate]
    distances = np.linalg.norm(vectors[rows] - graph.centroids[list_ids], axis=1)
    within_ratio = (
        distances
        <= settings.replica_ratio * distances[run_start_indices(run_start_mask(rows))]
    )
    return rows[within_ratio], list_ids[within_ratio]


def _select_probe_lists(
    graph: CentroidGraph,
    settings: IndexSettings,
    ratio: float,
    sizes: np.ndarray,
    vectors: np.ndarray,
) -> tuple:
    """Select lists within `ratio`, adding the next nearest until they hold over `k` vectors."""
    beam_width = settings.beam + settings.k + int((sizes == 0).sum())
    result = graph.search(vectors, beam_width, ratio)
    offsets = sizes_to_offsets(sizes[result.centroids])[:-1]
    selected = result.is_near | (
        offsets - offsets[run_start_indices(result.ranks == 0)] <= settings.k
    )
    return result.rows[selected], result.centroids[selected]


def _lists_column(df: DataFrame, select_lists: partial) -> Column:
    """Build an array column with the posting list ids for each embedding.

    `select_lists` maps an embedding matrix to parallel arrays of row indices and list ids.
    """
    broadcast_selector = broadcast(df.sparkSession, select_lists)

    def compute_list_ids(embeddings):
        vectors = _to_embedding_matrix(pa.table({"embedding": embeddings}))
        chunks = []
        for block in np.array_split(vectors, math.ceil(len(vectors) / _BLOCK_ROWS)):
            rows, list_ids = broadcast_selector.value(block)
            chunks.append(
                to_lists(list_ids, np.searchsorted(rows, np.arange(len(block) + 1)))
            )
        return pa.concat_arrays(chunks)

    return F.arrow_udf(compute_list_ids, "array<bigint>")("embedding")


def _find_k_nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's `k` nearest candidates: shortlist by matrix product, then rerank exactly."""
    vectors = _to_embedding_matrix(candidates)
    ids = candidates["vec_id"].to_numpy()
    kth = min(k, len(ids) - 1)
    scale = (vectors**2).sum(axis=1).max()
    chunks = []
    for start in range(0, len(queries), _BLOCK_ROWS):
        block = queries.slice(start, _BLOCK_ROWS)
        query_vecs, query_ids = _to_embedding_matrix(block), block["vec_id"].to_numpy()
        sq_dists = squared_distances(query_vecs, vectors)
        bounds = np.partition(sq_dists, kth)[:, kth] + 1e-12 * (
            scale + (query_vecs**2).sum(axis=1)
        )
        rows, columns = np.nonzero(
            ~(sq_dists > bounds[:, None]) & (query_ids[:, None] != ids)
        )
        scores = np.sqrt(
            sum((x[rows] - y[columns]) ** 2 for x, y in zip(query_vecs.T, vectors.T))
        )
        order = np.lexsort([ids[columns], scores, rows])
        top_k = order[
            np.arange(len(order)) - run_start_indices(run_start_mask(rows)) < k
        ]
        pairs = [query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]]
        chunks.append(pa.table(pairs, names=["query_id", "vec_id", "score"]))
    return pa.concat_tables(chunks)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    # Replicas of a vector share a dense rank. Spark also applies the limit before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _replicate_to_tiles(
    df: DataFrame, layout: DataFrame, hash_axis: str, replica_axis: str
) -> GroupedData:
    """Hash-partition each list's rows along `hash_axis` and replicate them along `replica_axis`."""
    exploded = _explode_lists(df).join(layout, "list")
    tiled = exploded.selectExpr(
        "vec_id",
        "embedding",
        "list",
        f"pmod(xxhash64(vec_id), n_{hash_axis}) AS {hash_axis}",
        f"explode(sequence(0, n_{replica_axis} - 1)) AS {replica_axis}",
    )
    return tiled.groupBy("list", "part", "block")


def _explode_lists(df: DataFrame) -> DataFrame:
    return df.selectExpr("vec_id", "embedding", "explode(lists) AS list")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _deduplicate_with_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    by_id = vectors.filter(F.size("embedding") == dimension).groupBy("vec_id")
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample_by_hash(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    """Sample the `size` rows with the smallest id hashes, sorting only ids rather than full rows."""
    ids = (
        vectors.select("vec_id").orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(size)
    )
    return vectors.join(F.broadcast(ids), "vec_id").toArrow()


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)
