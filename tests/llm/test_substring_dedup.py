import hashlib
import random

import numpy as np
import pytest

from holdfast.llm import queries, recurring_passages
from holdfast.llm.joins import HOT_KEY_ROWS
from holdfast.llm.substring_dedup import drop_repeated_passages, find_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    sorted_rows,
    split_words,
)


def expected_dedup_rows(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(doc_id, words):
        n_windows = 0 if doc_id is None else len(words) - window_size + 1
        return [
            (tuple(words[i : i + window_size]), (doc_id, i)) for i in range(n_windows)
        ]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_seen = {}
    result = []
    for row in tokenized_docs:
        for window, position in get_windows(*row):
            first_seen[window] = min(position, first_seen.get(window, position))
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            position[1]
            for window, position in get_windows(doc_id, words)
            if first_seen[window] < position
        ]
        removed_indices = {
            start + i for start in duplicate_starts for i in range(window_size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        result.append(
            (doc_id, len(words), len(removed_indices), " ".join(remaining_words))
        )
    return sorted_rows(result)


def actual_dedup_rows(docs_df, window_size: int) -> list[tuple]:
    rows = find_repeated_passages(docs_df, window_size).collect()
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed for row in rows
    )
    return sorted_rows(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text))) for r in rows
    )


def test_dedup_matches_brute_force_on_edge_cases(spark):
    long_text = random_text(1, 60_000)
    passage = random_text(2, 55)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            long_text,
            replace_words(long_text, [7, 30_000, 59_990], "x"),
            "la " * 3_000,
            "tick tock " * 50,
        ),
        *(
            f"{random_text(10 + i, 30)}\n{passage}\t{random_text(40 + i, i)}"
            for i in range(25)
        ),
        *(
            random_text(3, 19),
            random_text(3, 19),
            random_text(4, 20),
            random_text(4, 20),
            random_text(4, 20).upper(),
        ),
    ]
    rows = [
        *enumerate(texts, -5),
        (None, passage),
        (None, passage),
        *[(900, random_text(5, 40))] * 2,
    ]
    assert actual_dedup_rows(documents(spark, rows), 20) == expected_dedup_rows(
        rows, 20
    )


@pytest.mark.parametrize("width, n_distinct", [(1, 900), (4, 7), (9, 2)])
def test_overlapping_repeats_and_duplicate_ids_match_brute_force(
    width, n_distinct, spark, lower
):
    lower(recurring_passages.RANGE_BYTES, 1_000)
    lower(recurring_passages.RANGE_TASKS, 4)
    lower(HOT_KEY_ROWS, 1)
    rng = random.Random(width)
    rows = [
        (rng.randrange(40), random_text(i, rng.randrange(90), n_distinct))
        for i in range(60)
    ]
    assert actual_dedup_rows(documents(spark, rows), width) == expected_dedup_rows(
        rows, width
    )


def test_dedup_preserves_surrounding_text_and_other_columns(spark):
    passage = random_text(1, 25)
    rows = [
        (1, f" {passage}\n"),
        (2, f"\tHead,  line\n{passage}\n\nTail ü "),
        (3, None),
    ]
    deduplicated_df = drop_repeated_passages(documents(spark, rows))
    expected_df = documents(spark, [rows[0], (2, "\tHead,  line\nTail ü "), rows[2]])
    assert deduplicated_df.columns == expected_df.columns
    assert sorted_rows(deduplicated_df.collect()) == sorted_rows(expected_df.collect())


def test_hot_fingerprint_is_spread_across_partitions():
    partition_sizes = np.zeros(50)
    for chunk in range(200):
        records = np.zeros(100, recurring_passages._WINDOW_DTYPE)
        records["hash"], records["doc_id"] = 7, np.arange(100) + 100 * chunk
        for row in recurring_passages._partition_by_hash(records, 48, 50).to_pylist():
            partition_sizes[row["range"]] += len(row["records"])
    assert partition_sizes.max() < 4 * partition_sizes.mean()


def test_empty_input_returns_empty_result(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_dedup_matches_brute_force_on_sample_documents(spark, small):
    rows = queries.read_documents(spark, small).select("doc_id", "text").collect()
    expected = [
        (*r[:3], hashlib.sha256(r[3].encode()).hexdigest())
        for r in expected_dedup_rows(rows, 20)
    ]
    assert sorted_rows(
        queries.repeated_passages(spark, small).collect()
    ) == sorted_rows(expected)
