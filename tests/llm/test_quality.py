import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import quality, queries
from holdfast.llm.quality import Ftrl, HashedNgrams, train_quality_model
from holdfast.runtime import BROADCAST_ROWS, local_table
from holdfast.sources.tables import table_path
from tests.event_log import logged_stages, shuffle_sizes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

SMALL_FEATURIZER = HashedNgrams(bits=14)


def labels(spark, rows):
    records = ({"doc_id": doc_id, "quality": label} for doc_id, label in rows)
    return local_table(spark, records, "doc_id bigint, quality int")


def test_ftrl_updates_match_published_algorithm():
    ftrl = Ftrl(0.5, 1.0, 0.1, 0.2)
    state = np.zeros((2, 3))
    z = [0.0] * 3
    n = [0.0] * 3

    def expected_weight(i):
        thresholded_z = z[i] - math.copysign(0.1, z[i]) if abs(z[i]) > 0.1 else 0
        return -thresholded_z / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)

    for x, label in [({0: 1.0, 1: 0.5}, 1), ({1: 2.0, 2: 0.01}, 0), ({0: 1.0}, 1)] * 3:
        ftrl.learn(state, np.array(list(x)), np.array(list(x.values())), label)
        error = (
            1
            / (1 + math.exp(-sum(expected_weight(i) * value for i, value in x.items())))
            - label
        )
        for i, value in x.items():
            g = error * value
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / 0.5 * expected_weight(i)
            n[i] += g * g
    assert ftrl.weights(*state) == pytest.approx(
        [expected_weight(0), expected_weight(1), 0]
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a", None, "a a", "B!"]
    indices, values, offsets = SMALL_FEATURIZER.of(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = SMALL_FEATURIZER.of(pa.array([text], pa.string()))
        assert indices[start:end].tolist() == expected[0].tolist()
        assert values[start:end].tolist() == expected[1].tolist()


def test_model_learns_word_order_and_scores_edge_case_rows(spark):
    # The two synthetic classes use the same words and differ only in word order.
    def make_text(i):
        return (
            f"{random_text(i, 6)} {('red green blue ', 'blue green red ')[i % 2] * 4}"
        )

    rows = [(i, make_text(i)) for i in range(80)]
    label_rows = [
        *((i, i % 2) for i in range(60)),
        (0, 0),
        (None, 1),
        (61, None),
        (62, 7),
        (999, 1),
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "x"),
        rows[0],
        (200, random_text(0, 400_000)),
    ]
    docs_df = documents(spark, [*rows, *edge_case_rows])
    model = train_quality_model(
        docs_df, labels(spark, label_rows), features=SMALL_FEATURIZER
    )
    scores = model.score(docs_df).collect()
    assert len(scores) == len(rows) + len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [round(dict(scores)[i]) for i in range(60, 80)] == [0, 1] * 10
    assert dict(scores)[100] == dict(scores)[101] == dict(scores)[102]

    filtered_df = model.keep_good(docs_df, 0.5)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(score >= 0.5 for _, score in scores)
    retrained_model = train_quality_model(
        documents(spark, rows, 1), labels(spark, label_rows), features=SMALL_FEATURIZER
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize(("shard_bytes", "broadcast_rows"), [(2_000, 100), (500, 0)])
def test_training_deduplicates_examples_and_averages_shard_states(
    spark, lower, monkeypatch, shard_bytes, broadcast_rows
):
    lower(BROADCAST_ROWS, broadcast_rows)
    monkeypatch.setattr(quality, "_SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(quality, "_MIN_UPDATES", 20)
    duplicate_id_rows = [(20, None), (20, None), (20, ""), (20, "a b"), (20, "b a")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (21, "a b"),
        (None, "x"),
        *[(22, random_text(0, 30))] * 500,
    ]
    label_rows = [*((i, i % 2) for i in range(23)), (20, 1), (22, 0), (None, 1)]
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, labels(spark, label_rows), features=SMALL_FEATURIZER
    )

    joined_df = docs_df.join(labels(spark, label_rows), "doc_id")
    examples = joined_df.selectExpr("doc_id", "quality AS label", "text").distinct()
    key_exprs = ("hash(doc_id) AS shard_key", "xxhash64(doc_id, label, text) AS place")
    examples = examples.selectExpr("*", *key_exprs).toArrow().sort_by("place")
    n_bytes = sum(
        len(text.encode()) for text in examples["text"].drop_null().to_pylist()
    )
    n_shards = n_bytes // shard_bytes + 1
    shard_ids = examples["shard_key"].to_numpy() % n_shards
    shards = [
        examples.filter(shard_ids == shard_id).to_batches()
        for shard_id in range(n_shards)
    ]
    broadcast_state = SimpleNamespace(
        value=np.zeros((2, SMALL_FEATURIZER.size), np.float32)
    )
    for _ in range(2):
        states = [
            quality._train_shard(SMALL_FEATURIZER, Ftrl(), broadcast_state, shard)
            for shard in shards
        ]
        broadcast_state.value = (
            np.mean(states, axis=0, dtype=np.float64).astype(np.float32).reshape(2, -1)
        )
    assert model.weights.any() and np.array_equal(
        model.weights, Ftrl().weights(*broadcast_state.value)
    )


@pytest.mark.parametrize("n_copies", [0, 400])
def test_texts_are_shuffled_once_regardless_of_epochs_and_duplicates(
    spark, output, tmp_path, n_copies
):
    rows = [(i, random_text(i, 1_000)) for i in range(100)]
    documents(spark, [*rows, *[rows[0]] * n_copies]).write.parquet(output)
    docs_df = spark.read.parquet(output)
    labels_df = labels(spark, [(i, i % 2) for i in range(100)])
    with logged_stages(spark, tmp_path) as stages:
        train_quality_model(docs_df, labels_df, epochs=3, features=HashedNgrams(bits=8))
    n_bytes = sum(len(text) for _, text in rows)
    assert 0.5 * n_bytes < sum(shuffle_sizes(stages)) < 1.2 * n_bytes


def test_score_is_one_half_without_training_examples(spark):
    docs_df = documents(spark, [(1, "text")])
    model = train_quality_model(
        docs_df, labels(spark, [(1, 1)]), max_examples=0, features=SMALL_FEATURIZER
    )
    assert model.score(docs_df).collect() == [(1, 0.5)]
    empty_df = documents(spark, [])
    assert (
        train_quality_model(empty_df, labels(spark, []), features=SMALL_FEATURIZER)
        .score(empty_df)
        .isEmpty()
    )


def test_held_out_sample_documents_meet_per_class_recall_target(spark, small):
    scores_df = queries.quality_scores(spark, small).filter("held_out")
    labelled_df = scores_df.join(
        spark.read.parquet(table_path(small, "labels")), "doc_id"
    )
    hits_by_class = labelled_df.selectExpr(
        "quality", "int(predicted = quality) AS hit"
    ).groupBy("quality")
    assert [recall > 0.9 for _, recall in hits_by_class.avg("hit").collect()] == [
        True,
        True,
    ]
