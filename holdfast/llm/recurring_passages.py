"""Find duplicate passages in a corpus without shuffling one row per word.

1. Each sliding window of words gets an anchor: the minimum hash of its half-width n-grams
   (winnowing; Schleimer et al., 2003). Adjacent windows usually share an anchor, so few anchors
   are shuffled, and a window can only be a duplicate if its anchor is.
2. Windows with a duplicate anchor are fingerprinted in full. This confirms which are duplicates
   and matches each to an earlier occurrence.
3. Consecutive windows that match consecutive source positions are merged into passages, whose text
   is then extracted from the source documents.

Fingerprints are shuffled as packed records, with one blob per text chunk and hash partition
("range"). To limit skew, a chunk sends only the first occurrence of each hash to that hash's range.
A passage found in a third of all documents therefore adds no more load there than one that appears
once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    combine,
    span_coverage_mask,
    from_blobs,
    duplicate_run_mask,
    list_offsets,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    run_offsets,
    run_start_indices,
    to_blobs,
    to_lists,
)
from holdfast.llm.joins import salted_join
from holdfast.llm.tasks import chunks
from holdfast.llm.words import TokenizedTexts
from holdfast.runtime import SizeThreshold

# Bytes of input text per hash range. A single task sorts each range's records in memory.
RANGE_BYTES = SizeThreshold("spark.holdfast.rangeBytes", 8 << 20)
# Maximum number of tasks. With more ranges than tasks, a task processes several sequentially.
RANGE_TASKS = SizeThreshold("spark.holdfast.rangeTasks", 50_000)
# Split passages at multiples of this many windows so duplicate texts share the same short passages.
_GRID = 64

# Records store only the high bytes of the hash, since the low bytes select the range. `version`
# distinguishes different texts with the same id. Small integers are big-endian so that their
# leading zeros compress together with the preceding fields.
_ANCHOR_DTYPE = np.dtype(
    [("doc_id", "i8"), ("start", ">i4"), ("n_windows", "i4"), ("hash", ">u8")]
)
_WINDOW_DTYPE = np.dtype(
    [("doc_id", "i8"), ("version", "u2"), ("start", ">i4"), ("hash", "u8")]
)
_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", ">i4"), ("n_windows", "i4")])
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("source_id", "i8"),
        ("versions", "u4"),
        ("shift", "i4"),
        ("start", ">i4"),
    ]
)
_ANCHOR_BITS, _WINDOW_BITS = 32, 48

_LOCATION_COLUMNS = ["source_id", "source_start", "n_words"]
_LOCATION_SCHEMA = "source_id bigint, source_start int, n_words int"
_PARTITIONED_SCHEMA = "range int, records binary"


def find_candidate_passages(docs: DataFrame, width: int, n_bytes: int) -> DataFrame:
    """Return candidate duplicate passages as `doc_id`, `source_id`, `source_start` and `passage`.

    Each passage starts at word offset `source_start` in document `source_id`. Together, a
    document's candidates cover all of its `width`-word windows that have an earlier occurrence.
    `n_bytes` is the total text size of `docs`, which must have no null ids and must return its rows
    in the same order on every read.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(n_bytes // RANGE_BYTES.of(docs.sparkSession), parallelism) + 1
    n_tasks = min(n_ranges, RANGE_TASKS.of(docs.sparkSession))

    def apply_by_range(
        blobs: DataFrame, dtype: np.dtype, func: Callable, schema: str
    ) -> DataFrame:
        """Repartition the blobs by range and apply `func` to each range's records."""
        groups = blobs.repartitionById(n_tasks, "range").groupBy("range")
        return groups.applyInArrow(
            lambda rows: pa.table(
                func(from_blobs(rows["records"].combine_chunks(), dtype)[0])
            ),
            schema,
        )

    anchors = docs.mapInArrow(
        partial(_extract_anchors, width, n_ranges), _PARTITIONED_SCHEMA
    )
    spans = apply_by_range(
        anchors,
        _ANCHOR_DTYPE,
        partial(_find_recurring_spans, n_ranges),
        _PARTITIONED_SCHEMA,
    )
    candidates = apply_by_range(
        spans, _SPAN_DTYPE, _merge_spans_by_document, "doc_id bigint, spans binary"
    )
    windows = docs.join(candidates, "doc_id").mapInArrow(
        partial(_fingerprint_windows, width, n_ranges), _PARTITIONED_SCHEMA
    )
    matches = apply_by_range(
        windows,
        _WINDOW_DTYPE,
        partial(_match_earliest_windows, n_ranges),
        _PARTITIONED_SCHEMA,
    )
    merged_matches = apply_by_range(
        matches,
        _MATCH_DTYPE,
        partial(_merge_adjacent_matches, width),
        f"doc_id bigint, {_LOCATION_SCHEMA}",
    )

    source_spans = F.collect_list(F.struct("source_start", "n_words")).alias("wanted")
    by_source = (
        merged_matches.select(*_LOCATION_COLUMNS)
        .distinct()
        .groupBy(F.col("source_id").alias("doc_id"))
    )
    passages = docs.join(by_source.agg(source_spans), "doc_id").mapInArrow(
        _extract_passages, f"{_LOCATION_SCHEMA}, passage string"
    )
    return salted_join(merged_matches, passages, _LOCATION_COLUMNS).drop("n_words")


def _extract_anchors(
    width: int, n_ranges: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    ngram_size = (width + 1) // 2
    for chunk in chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        ngram_hashes = words.hashes(ngram_size)
        min_hashes, n_covered = ngram_hashes, ngram_size
        while n_covered < width:
            step = min(n_covered - ngram_size + 1, width - n_covered)
            min_hashes = np.minimum(min_hashes, np.roll(min_hashes, -step))
            n_covered = n_covered + step
        window_starts = np.flatnonzero(words.remaining() >= width)
        row_indices = offsets_to_row_indices(words.offsets)[window_starts]
        # Also end a run once it moves past its anchor, so identical windows never share a record.
        is_run_start = run_start_mask(min_hashes[window_starts], row_indices) | (
            ngram_hashes[window_starts - 1] == min_hashes[window_starts]
        )
        run_starts = window_starts[is_run_start]
        row_indices = row_indices[is_run_start]
        anchors = _build_records(
            _ANCHOR_DTYPE,
            hash=min_hashes[run_starts],
            doc_id=chunk["doc_id"].to_numpy()[row_indices],
            start=run_starts - words.offsets[row_indices],
            n_windows=np.diff(run_offsets(is_run_start)),
        )
        yield _partition_by_hash(anchors, _ANCHOR_BITS, n_ranges)


def _find_recurring_spans(n_ranges: int, anchors: np.ndarray) -> pa.RecordBatch:
    anchors = _split_duplicates(anchors)[0]
    return _partition_by_document(
        _build_records(
            _SPAN_DTYPE, **{name: anchors[name] for name in _SPAN_DTYPE.names}
        ),
        n_ranges,
    )


def _merge_spans_by_document(spans: np.ndarray) -> dict:
    """Merge adjacent spans and return one row per document."""
    spans = spans.take(np.lexsort([spans["start"], spans["doc_id"]]))
    ends = spans["start"] + spans["n_windows"]
    is_run_start = run_start_mask(spans["doc_id"]) | (
        spans["start"] != np.roll(ends, 1)
    )
    spans = spans.compress(is_run_start)
    spans["n_windows"] = ends[np.roll(is_run_start, -1)] - spans["start"]
    return dict(zip(["doc_id", "spans"], _serialize_by_key(spans, spans["doc_id"])))


def _fingerprint_windows(
    width: int, n_ranges: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        spans, offsets = from_blobs(chunk["spans"], _SPAN_DTYPE)
        row_indices = offsets_to_row_indices(offsets)
        starts = words.offsets[row_indices] + spans["start"]
        doc_ends = words.offsets[row_indices + 1]
        ends = np.minimum(starts + spans["n_windows"], doc_ends)
        is_candidate = span_coverage_mask(
            np.minimum(starts, doc_ends), ends, len(words.ids)
        )
        window_starts = np.flatnonzero(is_candidate & (words.remaining() >= width))
        row_indices = offsets_to_row_indices(words.offsets)[window_starts]
        hashes = words.hashes(width)
        windows = _build_records(
            _WINDOW_DTYPE,
            hash=hashes[window_starts],
            doc_id=chunk["doc_id"].to_numpy()[row_indices],
            version=row_sums(hashes, words.offsets)[row_indices],
            start=window_starts - words.offsets[row_indices],
        )
        yield _partition_by_hash(windows, _WINDOW_BITS, n_ranges)


def _match_earliest_windows(n_ranges: int, windows: np.ndarray) -> pa.RecordBatch:
    """Match each duplicate window to the earliest window with the same fingerprint."""
    windows = _split_duplicates(windows)[0]
    sources = windows.take(run_start_indices(run_start_mask(windows["hash"])))
    is_later = (windows["doc_id"] != sources["doc_id"]) | (
        windows["start"] != sources["start"]
    )
    windows = windows.compress(is_later)
    sources = sources.compress(is_later)
    matches = _build_records(
        _MATCH_DTYPE,
        doc_id=windows["doc_id"],
        source_id=sources["doc_id"],
        versions=windows["version"].astype(np.uint32) << 16 | sources["version"],
        shift=windows["start"] - sources["start"],
        start=sources["start"],
    )
    return _partition_by_document(matches, n_ranges)


def _merge_adjacent_matches(width: int, echoes: np.ndarray) -> pa.Table:
    """Merge window matches that are consecutive in both the document and its source."""
    keys = [echoes[name].astype(np.int64) for name in _MATCH_DTYPE.names]
    order = np.lexsort(keys[::-1])
    doc_ids, source_ids, versions, shifts, starts = (key[order] for key in keys)
    is_run_start = run_start_mask(
        doc_ids, source_ids, versions, shifts, starts // _GRID
    )
    is_run_start[1:] |= np.diff(starts) > 1
    columns = {
        "doc_id": doc_ids[is_run_start],
        "source_id": source_ids[is_run_start],
        "source_start": starts[is_run_start].astype(np.int32),
        "n_words": (
            starts[np.roll(is_run_start, -1)] - starts[is_run_start] + width
        ).astype(np.int32),
    }
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _extract_passages(batches: Iterator) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        row_indices = offsets_to_row_indices(list_offsets(chunk["wanted"]))
        starts, lengths = (
            field.to_numpy() for field in chunk["wanted"].flatten().flatten()
        )
        in_bounds = starts + lengths <= words.counts[row_indices]
        row_indices = row_indices[in_bounds]
        starts = starts[in_bounds]
        lengths = lengths[in_bounds]
        tokens = words.vocabulary.take(
            words.ids[concat_ranges(words.offsets[row_indices] + starts, lengths)]
        )
        passages = pc.binary_join(
            to_lists(tokens, sizes_to_offsets(lengths)), pa.scalar(" ", tokens.type)
        )
        columns = [chunk["doc_id"].take(row_indices), starts, lengths, passages]
        yield pa.record_batch(columns, names=[*_LOCATION_COLUMNS, "passage"])


def _partition_by_hash(
    records: np.ndarray, hash_bits: int, n_ranges: int
) -> pa.RecordBatch:
    """Assign each hash's first record to its range, and each duplicate group to a salted range."""
    duplicates, unique = _split_duplicates(records)
    first_records = duplicates.compress(run_start_mask(duplicates["hash"]))
    salt = records["doc_id"][:1].astype(np.uint64).sum()
    hashes = np.concatenate(
        [unique["hash"], first_records["hash"], combine(duplicates["hash"], salt)]
    )
    records = np.concatenate([unique, first_records, duplicates], dtype=records.dtype)
    records["hash"] >>= 64 - hash_bits
    return _partition_records(records, hashes, n_ranges)


def _partition_by_document(records: np.ndarray, n_ranges: int) -> pa.RecordBatch:
    # Sort so that consecutive records differ by only a byte or two, which improves compression.
    records = records.take(np.lexsort([records["start"], records["doc_id"]]))
    return _partition_records(
        records, combine(records["doc_id"].astype(np.uint64), 0), n_ranges
    )


def _partition_records(
    records: np.ndarray, hashes: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    range_ids = (hashes % np.uint64(n_ranges)).astype(np.min_scalar_type(n_ranges))
    distinct_range_ids, blobs = _serialize_by_key(records, range_ids)
    return pa.record_batch(
        {"range": distinct_range_ids.astype(np.int32), "records": blobs}
    )


def _split_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split records into those with a duplicate hash, sorted by hash and position, and the rest."""
    hashes = records["hash"].astype(np.uint64)
    order = np.argsort(hashes)
    is_duplicate = np.zeros(len(records), bool)
    is_duplicate[order] = duplicate_run_mask(run_start_mask(hashes[order]))
    duplicates = records.compress(is_duplicate)
    duplicate_order = np.lexsort(
        [duplicates["start"], duplicates["doc_id"], hashes[is_duplicate]]
    )
    return duplicates.take(duplicate_order), records.compress(~is_duplicate)


def _build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields["start"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _serialize_by_key(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the distinct keys and one blob of serialized records per key."""
    order = np.argsort(keys, kind="stable")
    is_run_start = run_start_mask(keys[order])
    return keys[order][is_run_start], to_blobs(
        records.take(order), run_offsets(is_run_start)
    )
