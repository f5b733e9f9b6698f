import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import near_duplicates, queries
from holdfast.llm.components import EDGES_PER_TASK, connected_components
from holdfast.llm.joins import HOT_KEY_ROWS
from holdfast.llm.minhash import shingle_sets, signatures
from holdfast.llm.missed_links import BLOCK_SHINGLES
from holdfast.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from holdfast.runtime import BROADCAST_ROWS, local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    sorted_rows,
    split_words,
)

EDGE_SCHEMA = "a bigint, b bigint"


def shingles(text: str | None) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_components(edges: list[tuple]) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [(i, s) for i, s in doc_shingles if s and i is not None], 2
    )
    cluster_ids = expected_components(
        [
            (a, b)
            for (a, x), (b, y) in pairs
            if x & y and 100 * len(x & y) >= threshold_pct * len(x | y)
        ]
    )
    return sorted_rows(
        (i, len(s), cluster_ids.get(i, i), cluster_ids.get(i, i) == i)
        for i, s in doc_shingles
    )


@pytest.mark.parametrize("n_words", [12, 60, 2_000])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    texts = [random_text(seed, n_words) for seed in range(150)]
    edited_texts = [
        replace_words(text, range(n_words // 6), f"x{i}_")
        for i, text in enumerate(texts)
    ]
    original_sigs, edited_sigs = (
        signatures(*shingle_sets(pa.array(batch), 5), 252)
        for batch in (texts, edited_texts)
    )
    x = shingles(texts[0])
    y = shingles(edited_texts[0])
    assert np.mean(original_sigs == edited_sigs) == pytest.approx(
        len(x & y) / len(x | y), abs=0.015
    )


def test_edge_case_clusters_match_brute_force(spark):
    long_text = random_text(1, 50_000)
    boundary_text = random_text(2, 24)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two WORDS",
        long_text,
        replace_words(long_text, range(0, 50_000, 100), "x"),
    ]
    # Nested sets of 20, 17 and 14 shingles: 85% similarity meets the threshold, 82% does not.
    texts += [
        boundary_text,
        *(" ".join(boundary_text.split()[:n]) for n in (21, 18)),
        "la " * 9,
        "LA " * 900,
    ]
    rows = [
        *enumerate(texts, -3),
        (None, long_text),
        (None, None),
        (90, boundary_text),
        (90, boundary_text),
    ]
    rows += [
        (91, random_text(3, 40)),
        (92, random_text(3, 40)),
        (92, random_text(4, 40)),
        (93, random_text(4, 41)),
    ]
    result_df = find_near_duplicates(documents(spark, rows), Similarity(percent=85))
    assert sorted_rows(result_df.collect()) == brute_force_clusters(rows, 85)


def test_tiled_comparison_finds_edges_missed_by_star_candidates(
    spark, lower, monkeypatch
):
    lower(BLOCK_SHINGLES, 40_000)
    lower(BROADCAST_ROWS, 0)
    lower(HOT_KEY_ROWS, 10)
    rng = random.Random(0)
    base_text = random_text(1, 150)
    # The documents with the lowest IDs are the centres of most buckets but have no near-duplicates.
    rows = [
        (i, replace_words(base_text, range(5 + i, 150, 35), f"c{i}_"))
        for i in range(30)
    ]
    rows += [
        (i, replace_words(base_text, rng.sample(range(150), 2), f"v{i}_"))
        for i in range(30, 150)
    ]
    rows += [(i, f"{base_text[:400]} {random_text(i, 20)}") for i in range(150, 200)]
    expected = brute_force_clusters(rows, 80)
    assert 10 < sum(not is_canonical for *_, is_canonical in expected) < 120
    assert (
        sorted_rows(find_near_duplicates(documents(spark, rows)).collect()) == expected
    )

    monkeypatch.setattr(
        near_duplicates, "missed_links", lambda *_: local_table(spark, [], EDGE_SCHEMA)
    )
    assert (
        sorted_rows(find_near_duplicates(documents(spark, rows)).collect()) != expected
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = random_text(1, 200)
    expected_rows = [
        (1, text),
        (4, random_text(2, 50)),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    docs_df = documents(
        spark,
        [*expected_rows, (1, text), (2, text), (3, replace_words(text, [9], "x"))],
    )
    docs_df = docs_df.select(*reversed(docs_df.columns))
    expected_df = documents(spark, expected_rows).select(*docs_df.columns)
    assert sorted_rows(drop_near_duplicates(docs_df).collect()) == sorted_rows(
        expected_df.collect()
    )


def test_graph_contraction_finds_components_of_chains_and_hubs(spark, lower):
    lower(EDGES_PER_TASK, 20)
    lower(HOT_KEY_ROWS, 10)
    nodes = random.Random(0).sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[200:500]),
    ]
    edges += [*zip(nodes[500::2], nodes[501::2]), (7_000, 7_000)]
    edges_df = local_table(spark, ({"a": a, "b": b} for a, b in edges), EDGE_SCHEMA)
    assert dict(connected_components(edges_df).collect()) == expected_components(edges)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, small):
    rows = queries.read_documents(spark, small).select("doc_id", "text").collect()
    result_df = queries.near_duplicates(spark, small)
    assert sorted_rows(result_df.collect()) == brute_force_clusters(rows, 85)
