"""Shingling and MinHash signatures using one-permutation hashing.

Each shingle is hashed only once for the whole signature (Li, Owen and Zhang, 2012). Empty bins are
filled from non-empty ones using optimal densification (Shrivastava, 2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    combine,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from holdfast.llm.words import TokenizedTexts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the row offsets.

    Only ASCII letters are lowercased. A text with at least one word but fewer than `width` words
    produces a single shingle.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    is_shingle = words.remaining() >= np.repeat(
        np.minimum(words.counts, width), words.counts
    )
    shingles = words.hashes(width)[is_shingle]
    offsets = sizes_to_offsets(row_sums(is_shingle, words.offsets))
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, offsets_to_row_indices(offsets))
    return shingles[distinct_mask], sizes_to_offsets(row_sums(distinct_mask, offsets))


def signatures(shingles: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute one MinHash signature of `n_bins` values per set.

    Two signatures match in a given bin with probability equal to the sets' Jaccard similarity.
    """
    n_sets = len(offsets) - 1
    flat_idx = offsets_to_row_indices(offsets) * n_bins + _hash_to_bin(shingles, n_bins)
    minhashes = np.full(n_sets * n_bins, np.iinfo(np.uint64).max)
    np.minimum.at(minhashes, flat_idx, shingles)
    is_filled = np.zeros(len(minhashes), bool)
    is_filled[flat_idx] = True

    # Densify empty bins. Each bin has its own probe sequence, which is the same for all sets.
    empty_idx = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, n_bins))
    attempt = 0
    bins = empty_idx % n_bins
    while len(empty_idx):
        attempt += 1
        probes = _hash_to_bin(
            combine(combine(np.arange(n_bins, dtype=np.uint64), 1), attempt), n_bins
        )
        source_idx = empty_idx - bins + probes[bins]
        found = is_filled[source_idx]
        minhashes[empty_idx[found]] = minhashes[source_idx[found]]
        empty_idx, bins = empty_idx[~found], bins[~found]
    return minhashes.reshape(n_sets, n_bins)


def band_buckets(minhashes: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute LSH buckets by hashing each signature band together with its band index."""
    buckets = np.arange(n_bands, dtype=np.uint64)
    for start in range(0, minhashes.shape[1], n_bands):
        buckets = combine(buckets, minhashes[:, start : start + n_bands])
    return buckets


def _hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
