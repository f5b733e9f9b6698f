"""A Bloom filter cascade for exact membership over a known universe (Larisch et al., CRLite, 2017).

Level 1 stores the member keys. Level 2 stores the non-members that are false positives at level 1,
level 3 the members that are false positives at level 2, and so on until a level has no false
positives. A key is a member if it matches an odd number of levels before its first miss.

The keys stay on the executors. Only the bits are collected: about `1.44 * log2(universe / members)
+ 7` per member, so the cascade grows very slowly with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import combine, hash_strings
from holdfast.runtime import broadcast, checkpoint

# Per-task memory limit for one level; enough for about 200 million member keys.
MAX_LEVEL_BYTES = 512 << 20
# Hashes per key after the first level. Each halves the false positive rate, saving levels and jobs.
_LATER_LEVEL_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_hashes: int
    n_bits: int
    words: np.ndarray | None = None

    def places(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit word indices and bit masks for each key."""
        hash_indices = np.arange(self.n_hashes, dtype=np.uint64)
        bit_indices = combine(
            hash_indices, hash_strings(keys, self.seed)[:, None]
        ) % np.uint64(self.n_bits)
        return (bit_indices >> 6).view(np.int64), (1 << (bit_indices & 63)).view(
            np.int64
        )

    def passes(self, keys: pa.Array) -> np.ndarray:
        word_indices, masks = self.places(keys)
        return (self.words[word_indices] & masks).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. Exact for the keys that the cascade was built over."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passes(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
    """Build a cascade that distinguishes member keys from the rest of the universe.

    Both inputs have one non-null string column, `key`. Keys may be duplicated or appear in both.
    """
    included_df = checkpoint(members_df.distinct())
    excluded_df = universe_df
    levels = []
    n_universe = universe_df.agg(F.approx_count_distinct("key")).first()[0]
    while n_keys := included_df.count():
        n_hashes = (
            _LATER_LEVEL_HASHES
            if levels
            else math.ceil(math.log2(2 + n_universe / n_keys))
        )
        n_bits = math.ceil(n_keys * n_hashes / math.log(2))
        levels.append(
            _populate_filter(BloomFilter(len(levels), n_hashes, n_bits), included_df)
        )
        level = broadcast(members_df.sparkSession, levels[-1])
        matched_df = excluded_df.mapInArrow(
            partial(_filter_matching_keys, level), "key string"
        ).distinct()
        if len(levels) == 1:
            matched_df = matched_df.subtract(included_df)
        included_df, excluded_df = checkpoint(matched_df), included_df
        level.unpersist()
    return BloomCascade(tuple(levels))


def _populate_filter(level: BloomFilter, keys_df: DataFrame) -> BloomFilter:
    if level.n_bits > 8 * MAX_LEVEL_BYTES:
        raise ValueError(
            f"the list needs a filter of more than {MAX_LEVEL_BYTES:,} bytes"
        )
    masks_df = keys_df.mapInArrow(
        partial(_compute_bit_masks, level), "word bigint, mask bigint"
    )
    merged_masks = (
        masks_df.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    )
    words = np.zeros(level.n_bits // 64 + 1, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    return replace(level, words=words)


def _compute_bit_masks(
    level: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, masks = level.places(batch["key"])
        yield pa.record_batch({"word": word_indices.ravel(), "mask": masks.ravel()})


def _filter_matching_keys(
    level: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].unique()
        yield pa.record_batch({"key": keys.filter(level.value.passes(keys))})
