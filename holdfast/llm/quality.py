"""Quality classifier using logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Shards are trained in parallel and their optimizer states are averaged after every epoch. Scoring
takes a single scan: a sparse dot product of each text's n-grams with the broadcast weights.

Features are n-grams of both words and word shapes (for example, `Hello,` has the shape `Aa,`).
Shape features help the model generalize to low-quality text with a different vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    combine,
    from_blobs,
    hash_strings,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    run_offsets,
    to_blobs,
)
from holdfast.llm.tasks import chunks, make_text_udf
from holdfast.llm.words import TokenizedTexts
from holdfast.runtime import (
    broadcast,
    broadcast_if_small,
    checkpoint,
    passing_checkpoint,
    staged,
    sum_partition_vectors,
)

_SHARD_BYTES = 16 << 20
# Minimum updates per shard per epoch. Small shards repeat their examples to reach it.
_MIN_UPDATES = 2_000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of up to `order` words into `2 ** bits` buckets."""

    order: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        """The number of weights, including the trailing bias term."""
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR (indices, values, offsets) of bucket counts divided by the text's word count."""
        words = TokenizedTexts.of(texts)
        row_prefixes = offsets_to_row_indices(words.offsets) << 32
        keys = []
        for token_hashes in (words.hashes(), _shapes(words)):
            for width in range(1, self.order + 1):
                buckets = words.widen(token_hashes, width) >> (64 - self.bits)
                keys.append(row_prefixes | buckets.view(np.int64))
        keys = np.sort(np.concatenate(keys))
        is_run_start = run_start_mask(keys)
        keys = keys[is_run_start]
        counts = np.diff(run_offsets(is_run_start))
        values = (counts / words.counts[keys >> 32]).astype(np.float32)
        return (
            keys.astype(np.int32),
            values,
            np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with L1 and L2 regularization.

    The per-coordinate learning rate is `alpha / (beta + sqrt(n))`. For each weight, the state holds
    `z`, the adjusted sum of gradients, and `n`, the sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, n = state[0][indices], state[1][indices]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        state[1][indices] = new_n = n + gradient * gradient
        state[0][indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    features: HashedNgrams
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for each row of `docs`.

        The score depends only on the text, which is never truncated. Null and empty texts are
        scored using just the bias. Rows with null ids and duplicate rows are scored normally.
        Other columns are ignored.
        """
        return docs.select("doc_id", self._score(docs).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return docs.filter(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        weights_bc = broadcast(docs.sparkSession, self.weights)
        return make_text_udf(
            partial(_predict_probabilities, self.features, weights_bc), "double"
        )("text")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    epochs: int = 2,
    features: HashedNgrams = HashedNgrams(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a text classifier on the 0/1 column `label` of `labels`, joined to `docs` on `doc_id`.

    If more than `max_examples` documents are labeled, those with the smallest id hashes are
    sampled. Rows without an id or a 0/1 label are ignored, and duplicate rows count once. A
    document with both labels yields one example per label. With no examples, every text scores
    0.5. The model is independent of the input partitioning.
    """
    valid_labels = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).distinct()
    sampled_labels = checkpoint(
        valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    state = np.zeros((2, features.size), np.float32)
    with staged(
        examples.withColumn("row_id", F.monotonically_increasing_id())
    ) as examples:
        shards, n_shards = _shard_examples(examples)
        with passing_checkpoint(shards) as shards:
            for _ in range(epochs):
                state_bc = broadcast(docs.sparkSession, state)
                train_fn = partial(_train_shard, features, ftrl, state_bc)
                state_sum = sum_partition_vectors(
                    shards, train_fn, state.size, "float", n_tasks=n_shards
                )
                state = (state_sum / n_shards).astype(np.float32).reshape(state.shape)
                state_bc.destroy()
    return QualityModel(features, ftrl.weights(*state))


def _shard_examples(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return deduplicated examples in training order, one partition per shard, and the shard count.

    Duplicates are detected by digest and dropped by their materialized `row_id`, so the text is
    shuffled only once, when repartitioning into shards.
    """
    digest = F.unhex(F.sha2("text", 256))
    size = F.octet_length("text").alias("size")
    first_rows = examples.groupBy("doc_id", "label", digest, size).agg(
        F.min("row_id").alias("row_id")
    )
    first_rows = checkpoint(first_rows.select("row_id", "size"))
    n_bytes = first_rows.agg(F.sum("size")).first()[0] or 0
    n_shards = n_bytes // _SHARD_BYTES + 1
    deduplicated = examples.join(
        broadcast_if_small(first_rows), "row_id", "left_semi"
    ).drop("row_id")
    shards = deduplicated.repartitionById(
        n_shards, F.pmod(F.hash("doc_id"), F.lit(n_shards))
    )
    return shards.sortWithinPartitions(F.xxhash64("doc_id", "label", "text")), n_shards


def _train_shard(
    features: HashedNgrams,
    ftrl: Ftrl,
    start: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    state, examples = start.value.copy(), []
    bias_index = np.int32(features.size - 1)
    bias_value = np.float32(1)
    for chunk in chunks(batches):
        indices, values, offsets = features.of(chunk["text"])
        for begin, end, label in zip(offsets, offsets[1:], chunk["label"].to_pylist()):
            row = np.append(indices[begin:end], bias_index), np.append(
                values[begin:end], bias_value
            )
            examples.append((*row, label))
    for example in examples * math.ceil(_MIN_UPDATES / max(len(examples), 1)):
        ftrl.learn(state, *example)
    return state.ravel()


def _predict_probabilities(
    features: HashedNgrams, weights: Broadcast, texts: pa.Array
) -> pa.Array:
    indices, values, offsets = features.of(texts)
    return pa.array(
        _sigmoid(row_sums(weights.value[indices] * values, offsets) + weights.value[-1])
    )


def _shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's shape (character class runs) and whether it repeats the previous word."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last, char_class in (b"aza", b"AZA", b"090", b"\x80\xffa"):
        char_classes[first : last + 1] = char_class
    data, offsets = from_blobs(words.vocabulary, "u1")
    is_run_start = run_start_mask(char_classes[data], offsets_to_row_indices(offsets))
    shapes = to_blobs(
        char_classes[data[is_run_start]], sizes_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    return combine(
        hashes[words.ids],
        run_start_mask(words.ids, offsets_to_row_indices(words.offsets)),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
