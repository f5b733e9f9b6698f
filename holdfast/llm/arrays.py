"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, {"f": "f8", "u": "u8"}.get(values.dtype.kind, "i8")
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any span `[start, end)`."""
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts, ends)
    return np.maximum.accumulate(max_ends[:size]) > np.arange(size)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each position."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking positions in runs of two or more elements."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return an order-dependent 64-bit hash of two unsigned 64-bit integers."""
    mixed = left * _GOLDEN_RATIO_64 + right
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    values = strings.cast(pa.binary()).to_pylist()
    return np.array([digest(value, seed) for value in values], np.uint64)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into `lists.flatten()`, treating null lists as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of values to raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_blobs(blobs: pa.Array, dtype: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize strings or blobs to values and offsets, inverting `to_blobs`; nulls become empty."""
    blobs = blobs.cast(pa.binary()).fill_null(b"")
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(blobs) + 1, 4 * blobs.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
