import math
import random

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.pseudo_likelihood import (
    BROADCAST_WORDS,
    TrainingConfig,
    train_masked_model,
)
from holdfast.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sorted_rows,
    split_words,
)


def test_gradient_matches_finite_differences():
    network = WindowNetwork(5, 4, 2, 3, 6)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=len(network.initial(np.full(4, 0.25))))
    batch = rng.integers(5, size=(7, 4)), rng.integers(4, size=7)
    numerical_gradient = [
        np.mean(
            network.log_probabilities(parameters - step, *batch)
            - network.log_probabilities(parameters + step, *batch)
        )
        / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert network.gradient(parameters, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_held_out_words_are_predicted_from_bidirectional_context(spark):
    # Synthetic language of eight word pairs, where each word determines the other word in its pair.
    def make_paired_text(seed: int, matched: bool = True) -> str:
        pair_ids = [random.Random(seed * 100 + i).randrange(8) for i in range(50)]
        return " ".join(
            f"open{n} close{n if matched else (n + 1) % 8}" for n in pair_ids
        )

    train_df = documents(spark, [(i, make_paired_text(i)) for i in range(400)])
    model = train_masked_model(
        train_df, TrainingConfig(mask_rate=1.0, learning_rate=0.02)
    )
    held_out_df = documents(
        spark,
        [(0, make_paired_text(1_000)), (1, make_paired_text(1_000, matched=False))],
    )
    perplexity = dict(model.score(held_out_df).select("doc_id", "perplexity").collect())
    # With one-sided context, every second word would be a 1-in-8 guess, giving perplexity sqrt(8).
    assert perplexity[0] < 1.3 < math.sqrt(8) and perplexity[1] > 50


def test_probabilities_of_broadcast_and_joined_words_sum_to_one(spark, lower):
    lower(BROADCAST_WORDS, 0)
    rows = [(i, random_text(i, 2_000, 3_000)) for i in range(30)]
    model = train_masked_model(documents(spark, rows), TrainingConfig(n_averagings=1))
    vocabulary = sorted({word for _, text in rows for word in text.split()})
    assert len(model.lexicon.hashes) < len(vocabulary) == model.word_counts.count()
    word_scores_df = model.score(documents(spark, enumerate(vocabulary)))
    # The remaining probability mass is reserved for out-of-vocabulary words.
    assert 0.98 < word_scores_df.selectExpr("sum(exp(log_likelihood))").first()[0] < 1


@pytest.mark.parametrize("is_corpus_empty", [False, True])
def test_edge_case_rows_are_scored(is_corpus_empty, spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 350_000)]),
        (None, "one"),
        (3, "one"),
    ]
    train_df = documents(spark, [] if is_corpus_empty else rows[:-3])
    model = train_masked_model(train_df, TrainingConfig(n_averagings=1))
    scores = model.score(documents(spark, rows)).collect()
    assert sorted_rows(r[:2] for r in scores) == sorted_rows(
        (i, len(split_words(t))) for i, t in rows
    )
    assert all(r.perplexity > 1 if r.n_words else r[2:] == (0, None) for r in scores)
    assert (
        len({round(r.log_likelihood, 5) for r in scores if r.doc_id in (3, None)}) == 1
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_reversing_word_order_lowers_held_out_likelihood(spark, small):
    docs_df = queries.read_documents(spark, small)
    model = train_masked_model(docs_df.filter("doc_id % 5 > 0"))
    held_out_df = docs_df.filter("doc_id % 5 = 0 AND n_chars > 1000")
    reversed_df = held_out_df.selectExpr(
        "doc_id", r"concat_ws(' ', reverse(split(text, r'\s'))) text"
    )
    original_scores, reversed_scores = (
        model.score(df).orderBy("doc_id").collect() for df in (held_out_df, reversed_df)
    )
    assert (
        np.mean(
            [
                x.log_likelihood > y.log_likelihood
                for x, y in zip(original_scores, reversed_scores)
            ]
        )
        > 0.85
    )


def test_every_sample_document_is_scored(spark, tiny):
    assert (
        queries.pseudo_likelihoods(spark, tiny).filter("perplexity > 1").count() == 200
    )
