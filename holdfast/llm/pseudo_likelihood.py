"""Score documents by masked pseudo-log-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. A document's score is
the sum of the resulting log probabilities. Each probability is the product of two factors:

- P(class | context), predicted by a fixed-window network. The most frequent words each have their
  own class, and the rest are bucketed by spelling.
- P(word | class), estimated from corpus-wide word counts.

This keeps the network size fixed while allowing an unbounded vocabulary. Counts for frequent words
are broadcast, and counts for the remaining words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    combine,
    from_blobs,
    hash_strings,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_lists,
)
from holdfast.llm.joins import salted_join
from holdfast.llm.tasks import chunks, make_text_udf
from holdfast.llm.window_network import Adam, WindowNetwork
from holdfast.llm.words import TokenizedTexts
from holdfast.operators.ordering import running_totals
from holdfast.runtime import (
    SizeThreshold,
    broadcast,
    materialize,
    sum_partition_vectors,
)

# Maximum number of word counts to broadcast. Less frequent words are looked up with a join.
BROADCAST_WORDS = SizeThreshold("spark.holdfast.broadcastWords", 500_000)

# The most frequent words get their own class and embedding. The rest are bucketed by spelling.
_CLASS_WORDS, _SPELLING_CLASSES = 64, 64
_INPUT_WORDS, _SPELLINGS = 2_048, 1_024
_PADDING_ID = _INPUT_WORDS + _SPELLINGS

_STEPS_PER_CHUNK = 64
_LEAST_BATCH = 32
_SCORING_BATCH = 2_048
_PARTIAL_SCORE_SCHEMA = "n_words bigint, partial double, rare array<bigint>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for a single training epoch that masks a `mask_rate` fraction of the words.

    Documents are hashed into `n_averagings` splits, one per training round. In each round, every
    task trains a local copy of the network on its rows, and the parameters are then averaged.
    """

    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 48
    mask_rate: float = 0.15
    learning_rate: float = 0.005
    n_averagings: int = 4


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of the most frequent words, sorted by hash, with smoothed counts per class."""

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    class_sizes: np.ndarray

    def look_up(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return each word's hash, input id, class and count (0 if it is not in the lexicon)."""
        hashes = hash_strings(words.vocabulary).view(np.int64)
        spellings = _encode_spellings(words)
        indices = np.searchsorted(self.hashes, hashes)
        found = indices < len(self.hashes)
        found[found] = self.hashes[indices[found]] == hashes[found]
        ranks = np.full(len(hashes), _INPUT_WORDS)
        counts = np.zeros(len(hashes), np.int64)
        ranks[found], counts[found] = (
            self.ranks[indices[found]],
            self.counts[indices[found]],
        )
        input_ids = np.where(ranks < _INPUT_WORDS, ranks, _INPUT_WORDS + spellings)
        classes = np.where(ranks < _CLASS_WORDS, ranks, _spelling_class(spellings))
        return tuple(
            column[words.ids] for column in (hashes, input_ids, classes, counts)
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    network: WindowNetwork
    parameters: np.ndarray
    lexicon: Lexicon
    word_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `log_likelihood` and `perplexity` for each row of `docs`.

        All words are scored, including out-of-vocabulary words. Null texts and texts with no words
        get a log-likelihood of 0 and a null perplexity. Rows with null ids and duplicate rows are
        scored normally. Other columns are ignored.
        """
        model_bc = broadcast(docs.sparkSession, (self.parameters, self.lexicon))
        score_udf = make_text_udf(
            partial(_score, self.network, model_bc), _PARTIAL_SCORE_SCHEMA
        )
        scored = docs.select("doc_id", score_udf("text").alias("scored")).select(
            "doc_id", "scored.*"
        )
        scored = scored.selectExpr("*", "xxhash64(rare) AS key", "size(rare) AS n_rare")
        scored = materialize(scored)

        rare_words = scored.selectExpr("key", "explode(rare) AS word")
        rare_words = rare_words.join(self.word_counts, "word", "left")
        mean_log_counts = materialize(
            rare_words.groupBy("key").agg(F.expr("avg(log1p(nvl(count, 0))) AS mean"))
        )
        # Salt the join to handle skew: duplicates share a key, as do documents with no rare words.
        totals = salted_join(
            scored.drop("rare"), mean_log_counts, ["key"], "left"
        ).selectExpr(
            "doc_id", "n_words", "partial + n_rare * nvl(mean, 0) AS log_likelihood"
        )
        return totals.selectExpr(
            "*", "exp(try_divide(-log_likelihood, n_words)) AS perplexity"
        )


def train_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Compute word counts and train a masked language model on all of `docs`, which may be empty.

    The network parameters vary slightly with the partitioning of `docs`; the word counts do not.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        _count_words, "word bigint, class bigint, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(word_counts)

    dimensions = training.radius, training.embedding_size, training.hidden_size
    network = WindowNetwork(_PADDING_ID + 1, len(lexicon.class_sizes), *dimensions)
    parameters = network.initial(lexicon.class_sizes / lexicon.class_sizes.sum())
    for round_index in range(training.n_averagings):
        split = texts.filter(
            f"pmod(xxhash64(text), {training.n_averagings}) = {round_index}"
        )
        model_bc = broadcast(docs.sparkSession, (parameters, lexicon))
        sums = sum_partition_vectors(
            split,
            partial(_train_partition, network, training, model_bc),
            len(parameters) + 1,
        )
        parameters = parameters + (sums[:-1] / max(sums[-1], 1)).astype(np.float32)
        model_bc.destroy()
    return MaskedLanguageModel(network, parameters, lexicon, word_counts)


def _build_lexicon(word_counts: DataFrame) -> Lexicon:
    limit = max(BROADCAST_WORDS.of(word_counts.sparkSession), _INPUT_WORDS)
    # First find the lowest count cutoff that keeps at most `limit` words, so no task sorts more.
    histogram = word_counts.groupBy("count").agg(F.expr("count(*) AS n"))
    histogram = running_totals(
        histogram.selectExpr("*", "0 AS whole"), ["whole"], ["-count"], {"n": "n"}
    )
    min_count = (
        histogram.filter(f"n_before + n <= {limit}").agg(F.min("count")).first()[0]
    )
    top_words = word_counts.filter(F.col("count") >= F.lit(min_count)).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    hashes, classes, counts = (
        top_words[name].to_numpy() for name in ("word", "class", "count")
    )

    # Apply add-one smoothing, reserving one count per class for unseen words.
    class_sizes = np.ones(_CLASS_WORDS + _SPELLING_CLASSES)
    for word_class, size in (
        word_counts.groupBy("class").agg(F.expr("sum(count + 1)")).collect()
    ):
        class_sizes[word_class] += size
    singleton_sizes = counts[:_CLASS_WORDS] + 1
    np.subtract.at(class_sizes, classes[:_CLASS_WORDS], singleton_sizes)
    class_sizes[: len(singleton_sizes)] = singleton_sizes
    ranks = np.argsort(hashes)
    return Lexicon(hashes[ranks], ranks.astype(np.int32), counts[ranks], class_sizes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        counts = {
            "word": hash_strings(words.vocabulary).view(np.int64),
            "class": _spelling_class(_encode_spellings(words)),
            "count": np.bincount(words.ids),
        }
        yield pa.record_batch(counts)


def _train_partition(
    network: WindowNetwork,
    training: TrainingConfig,
    shared: Broadcast,
    batches: Iterator,
) -> np.ndarray:
    """Return the parameter delta weighted by the masked word count, with that count appended."""
    initial_parameters, lexicon = shared.value
    optimizer = Adam(initial_parameters, training.learning_rate)
    n_masked = 0
    for chunk in chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        hashes, input_ids, classes, _ = lexicon.look_up(words)
        contexts = _build_context_windows(input_ids, words.offsets, network.radius)
        order = np.random.default_rng(hashes.view(np.uint64).sum()).permutation(
            len(input_ids)
        )
        masked_indices = order[: math.ceil(training.mask_rate * len(input_ids))]
        batch_size = max(
            _LEAST_BATCH, math.ceil(len(masked_indices) / _STEPS_PER_CHUNK)
        )
        for start in range(0, len(masked_indices), batch_size):
            batch = masked_indices[start : start + batch_size]
            optimizer.step(
                network.gradient(optimizer.parameters, contexts[batch], classes[batch])
            )
        n_masked += len(masked_indices)
    return np.append(optimizer.parameters - initial_parameters, 1) * n_masked


def _score(
    network: WindowNetwork, shared: Broadcast, texts: pa.Array
) -> pa.StructArray:
    """Score texts with out-of-lexicon words treated as unseen, and return their hashes to join."""
    parameters, lexicon = shared.value
    words = TokenizedTexts.of(texts)
    hashes, input_ids, classes, counts = lexicon.look_up(words)
    contexts = _build_context_windows(input_ids, words.offsets, network.radius)
    scores = np.log((counts + 1) / lexicon.class_sizes[classes])
    for start in range(0, len(scores), _SCORING_BATCH):
        batch = slice(start, start + _SCORING_BATCH)
        scores[batch] += network.log_probabilities(
            parameters, contexts[batch], classes[batch]
        )
    columns = {
        "n_words": words.counts,
        "partial": row_sums(scores, words.offsets),
        "rare": to_lists(
            hashes[counts == 0], sizes_to_offsets(row_sums(counts == 0, words.offsets))
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _build_context_windows(
    input_ids: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the input ids around each word, excluding the word and padded at text boundaries."""
    positions = np.arange(len(input_ids)) + radius * (
        offsets_to_row_indices(offsets) + 1
    )
    padded = np.full(len(input_ids) + radius * len(offsets), _PADDING_ID, np.int32)
    padded[positions] = input_ids
    return np.stack(
        [padded[positions + shift] for shift in range(-radius, radius + 1) if shift],
        axis=1,
    )


def _encode_spellings(words: TokenizedTexts) -> np.ndarray:
    """Hash each vocabulary entry into a bucket by its last two bytes and initial capitalization."""
    data, offsets = from_blobs(words.vocabulary, "u1")
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    is_capitalized = (data[first_indices] >= ord("A")) & (
        data[first_indices] <= ord("Z")
    )
    suffixes = (
        data[np.maximum(first_indices, last_indices - 1)].astype(np.uint64) << 8
        | data[last_indices]
    )
    return (combine(suffixes, is_capitalized) % _SPELLINGS).view(np.int64)


def _spelling_class(spellings: np.ndarray) -> np.ndarray:
    return _CLASS_WORDS + spellings % _SPELLING_CLASSES
