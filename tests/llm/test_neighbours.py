import math

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from holdfast.llm.neighbours import TILE_ROWS, build_index
from holdfast.runtime import local_table
from holdfast.sources.tables import table_path
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    df = local_table(spark, records, "vec_id bigint, embedding array<float>")
    return with_conflicting_columns(df, "lists", "list", "rank", "query_id")


def euclidean_distance(x, y) -> float:
    return math.sqrt(math.fsum((a - b) ** 2 for a, b in zip(x, y)))


def recall(result_df, vectors: dict, query_ids) -> float:
    """Validate ranks and scores, and return recall@10 against an exact search."""
    rows = result_df.orderBy("rank").collect()
    hits = []
    assert {row.query_id for row in rows} == set(query_ids)
    for query_id in query_ids:
        distances = {
            i: euclidean_distance(vectors[query_id], x)
            for i, x in vectors.items()
            if i != query_id
        }
        ground_truth = sorted(distances, key=lambda i: (distances[i], i))[:10]
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, len(ground_truth) + 1))
        assert query_rows == sorted(query_rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in query_rows] == pytest.approx(
            [distances[r.vec_id] for r in query_rows], 1e-14
        )
        hits += [row.vec_id in ground_truth for row in query_rows]
    return np.mean(hits)


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    vectors = np.random.default_rng(0).normal(size=(20_000, 8))
    graph = CentroidGraph.build(fit_balanced_centroids(vectors, 500))
    nearest = squared_distances(vectors, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 2 * 40
    result = graph.search(vectors[:1_000], beam=12, ratio=1.0)
    assert np.mean(result.centroids[result.ranks == 0] == nearest[:1_000]) > 0.99


def test_tiled_search_handles_skew_from_duplicate_vectors(spark, lower):
    lower(TILE_ROWS, 20)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 12))[rng.integers(30, size=1_500)] * 3
    matrix = (matrix + rng.normal(size=matrix.shape)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df)
    n_rows, n_postings = index.postings.selectExpr(
        "count(*)", "sum(size(lists))"
    ).first()
    assert n_rows == 1_500 < n_postings and index.ratio < 2 and index.recall >= 0.98
    result_df = index.search(embeddings_df.filter("vec_id % 20 = 0"))
    assert recall(result_df, vectors, range(0, 1_500, 20)) >= 0.95


def test_invalid_rows_are_ignored_and_small_index_has_full_recall(spark):
    large_value = float(np.float32(3e38))
    vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [large_value, -large_value],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    invalid_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (2, [5.0, 5.0]),
    ]
    embeddings_df = embeddings(spark, [*vectors.items(), *invalid_rows])
    assert (
        recall(build_index(embeddings_df).search(embeddings_df), vectors, vectors) == 1
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(rows, spark):
    result_df = build_index(embeddings(spark, rows)).search(
        embeddings(spark, [(0, [1.0])])
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and not result_df.collect()
    )


def test_sample_embeddings_meet_recall_target(spark, small):
    embeddings_df = spark.read.parquet(table_path(small, "embeddings"))
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    result_df = queries.nearest_neighbours(spark, small)
    assert recall(result_df, vectors, [i for i in vectors if i % 100 == 0]) >= 0.9
