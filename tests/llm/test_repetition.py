from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.arrays import sizes_to_offsets
from holdfast.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from holdfast.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sorted_rows,
    split_words,
)


def expected_base_metrics(doc_id, text) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        *(doc_id, len(words), sum(map(len, words))),
        *(
            sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)),
            len(repeated_positions),
        ),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4))
def test_suffix_and_lcp_arrays_match_brute_force(rows):
    offsets = sizes_to_offsets([len(row) for row in rows])
    order, lcp = suffix_array(np.array(sum(rows, []), np.int32), offsets)
    suffixes = sorted(
        (row_index, row[i:], offsets[row_index] + i)
        for row_index, row in enumerate(rows)
        for i in range(len(row))
    )
    assert order.tolist() == [start for _, _, start in suffixes]
    for (row_index, suffix, _), (next_row_index, next_suffix, _), actual in zip(
        suffixes, suffixes[1:], lcp[1:]
    ):
        prefix_length = max(
            n for n in range(len(suffix) + 1) if suffix[:n] == next_suffix[:n]
        )
        assert actual == (prefix_length if row_index == next_row_index else 0)


def test_edge_case_metrics_match_brute_force(spark):
    multiline_text = "a #b\n\n \n \na #b\na #b\r\n<c>|$%&*\na #b"
    texts = [
        *EDGE_CASE_TEXTS,
        multiline_text,
        "la " * 100_000,
        random_text(1, 300, 3),
        random_text(2, 100_000),
    ]
    rows = [*enumerate(texts), (None, random_text(3, 30)), (7, "twice"), (7, "twice")]
    actual = measure_repetition(documents(spark, rows)).collect()
    assert sorted_rows(row[:7] for row in actual) == sorted_rows(
        expected_base_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_drops_documents_exceeding_repeat_length_or_coverage_limit(spark):
    passage = random_text(1, 30)
    long_words = " ".join(letter * 60 for letter in "abcde")
    rows = [
        (0, random_text(2, 500)),
        (1, f"{passage} {random_text(3, 500)} {passage}"),
        (2, f"{long_words} {random_text(4, 100)} {long_words}"),
    ]
    docs_df = documents(spark, rows)
    rules = RepetitionRules(max_longest_repeat=29)
    metrics_df = measure_repetition(docs_df, rules).orderBy("doc_id")
    assert sorted_rows(
        metrics_df.select("doc_id", "n_repeats", "longest_repeat").collect()
    ) == [
        (0, 0, 0),
        (1, 2, 30),
        (2, 2, 5),
    ]
    assert metrics_df.filter("base_failed").isEmpty()
    assert (
        drop_repetitive(docs_df, rules).collect()
        == docs_df.filter("doc_id = 0").collect()
    )
    assert drop_repetitive(docs_df, RepetitionRules(max_longest_repeat=30)).count() == 2


def test_empty_input_returns_no_metrics(spark):
    assert measure_repetition(documents(spark, [])).isEmpty()


def test_sample_metrics_are_computed_in_one_python_pass(spark, small):
    docs_df = queries.read_documents(spark, small)
    expected = (
        expected_base_metrics(row.doc_id, row.text) for row in docs_df.collect()
    )
    actual = queries.repetition_rules(spark, small).collect()
    assert sorted_rows(row[:7] for row in actual) == sorted_rows(expected)
    plan = measure_repetition(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("over_chunks(") == 1 and "Exchange" not in plan
