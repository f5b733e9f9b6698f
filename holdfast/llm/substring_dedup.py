"""Substring deduplication: remove repeated passages, keeping the first occurrence of each.

`find_candidate_passages` identifies the repeated passages. They are compiled into Aho-Corasick
automata, which scan each document for occurrences. The automata are sharded with the documents:
each chunk is matched only against the passages it may contain, so automaton size does not grow
with the corpus and documents are not rescanned for every shard of the corpus.

Matching uses words rather than hashes, so any removed passage is guaranteed to occur earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.literals import quoted
from holdfast.llm.arrays import (
    span_coverage_mask,
    from_blobs,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    run_offsets,
    slice_by_size,
    to_blobs,
    to_lists,
)
from holdfast.llm.recurring_passages import find_candidate_passages
from holdfast.llm.tasks import chunks
from holdfast.llm.words import TokenizedTexts

_AUTOMATON_WORDS = 200_000
_DIGIT_BITS = 6
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, end: bigint>>"
)


def find_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier.

    Occurrences are ordered by document id, then start position. Windows are matched against the
    original input, and texts are never truncated. Returns one row per input row with `doc_id`,
    the remaining `text`, `n_words`, `n_removed`, and `removed` (end-exclusive spans of word
    indices). Each word is removed with its trailing whitespace; everything else is preserved.

    Null text stays null. Rows with a null id cannot be ordered and pass through unchanged. Rows
    with the same id tie in the ordering, so duplicate rows get identical results. Other columns
    are ignored.
    """
    return _remove_repeated_passages(docs.select("doc_id", "text"), window_words).drop(
        "others"
    )


def drop_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Deduplicate `text` as in `find_repeated_passages`, keeping all rows and columns of `docs`."""
    deduplicated_df = _remove_repeated_passages(docs, window_words).select(
        "others.*", "text"
    )
    return deduplicated_df.select(*map(quoted, docs.columns))


def _remove_repeated_passages(docs: DataFrame, width: int) -> DataFrame:
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "struct(* EXCEPT (text)) AS others"
    )
    # Shuffle the texts once; every pass and join below reuses this exchange.
    partitioned_df = docs.filter("doc_id IS NOT NULL").repartition("doc_id")
    partitioned_df = partitioned_df.sortWithinPartitions("doc_id", "text").hint("merge")
    agg_expr = F.collect_list(F.struct("source_id", "source_start", "passage")).alias(
        "passages"
    )
    passages_df = (
        find_candidate_passages(partitioned_df, width, n_bytes)
        .groupBy("doc_id")
        .agg(agg_expr)
    )
    joined_df = partitioned_df.join(passages_df, "doc_id", "left")
    # Union order matters: the first branch keeps its aliases, which would prevent exchange reuse.
    joined_df = docs.filter("doc_id IS NULL").unionByName(
        joined_df, allowMissingColumns=True
    )
    return joined_df.mapInArrow(
        _deduplicate_batches,
        StructType.fromDDL(_RESULT_SCHEMA).add(docs.schema["others"]),
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        passages = _keep_earliest_passages(
            pa.Table.from_struct_array(chunk["passages"].flatten())
        )
        words = TokenizedTexts.of(
            pa.concat_arrays([chunk["text"], *passages["passage"].chunks])
        )
        offsets = words.offsets[: len(chunk) + 1]
        passage_indices, starts, ends = _find_occurrences(words, len(chunk))

        row_indices = np.searchsorted(offsets, starts, "right") - 1
        ids = chunk["doc_id"].take(row_indices)
        positions = starts - offsets[row_indices]
        source_ids = passages["source_id"].to_numpy()[passage_indices]
        starts_later = positions > passages["source_start"].to_numpy()[passage_indices]
        is_repeat = pc.if_else(
            pc.equal(ids, source_ids), starts_later, pc.greater(ids, source_ids)
        )
        is_repeat = is_repeat.fill_null(False).to_numpy(zero_copy_only=False)
        removal_mask = span_coverage_mask(
            starts[is_repeat], ends[is_repeat], offsets[-1]
        )
        result = {
            "doc_id": chunk["doc_id"],
            "text": _remove_words(chunk["text"], removal_mask),
            "n_words": np.diff(offsets),
            "n_removed": row_sums(removal_mask, offsets),
            "removed": _mask_to_spans(removal_mask, offsets),
            "others": chunk["others"],
        }
        yield pa.record_batch(result)


def _keep_earliest_passages(passages: pa.Table) -> pa.Table:
    """Deduplicate passages, keeping the earliest known source position of each."""
    passages = passages.sort_by(
        [("source_id", "ascending"), ("source_start", "ascending")]
    )
    codes = passages["passage"].combine_chunks().dictionary_encode().indices.to_numpy()
    return passages.take(np.unique(codes, return_index=True)[1])


def _find_occurrences(
    words: TokenizedTexts, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search the first `n_texts` rows of `words` for the passages in the remaining rows.

    Returns the passage index and the flat start and exclusive end word positions of every match.
    Each word id is encoded as a few digits, with a separate alphabet per digit position, which
    aligns matches to word boundaries and keeps the automaton's branching factor low.
    """
    digits = np.arange(
        math.ceil((len(words.vocabulary) + 1).bit_length() / _DIGIT_BITS)
    )
    codes = (words.ids[:, None] >> _DIGIT_BITS * digits) % (1 << _DIGIT_BITS)
    encoded = (
        (codes + (digits << _DIGIT_BITS) + 1)
        .astype("<u2")
        .tobytes()
        .decode("utf-16-le")
    )
    bounds = (words.offsets * len(digits)).tolist()
    rows = [encoded[start:end] for start, end in zip(bounds, bounds[1:])]

    matches = []
    passage_lengths = words.counts[n_texts:]
    for shard in slice_by_size(passage_lengths, _AUTOMATON_WORDS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index in range(shard.start, shard.stop):
            automaton.add_word(rows[n_texts + index], index)
        automaton.make_automaton()
        for start, text in zip(bounds, rows[:n_texts]):
            matches += [
                (index, start + last_pos) for last_pos, index in automaton.iter(text)
            ]
    passage_indices, last_positions = np.array(matches, np.int64).reshape(-1, 2).T
    ends = last_positions // len(digits) + 1
    return passage_indices, ends - passage_lengths[passage_indices], ends


def _remove_words(texts: pa.Array, removal_mask: np.ndarray) -> pa.Array:
    data, offsets = from_blobs(texts, "u1")
    in_word = (data != 32) & ((data < 9) | (data > 13))
    is_run_start = run_start_mask(in_word)
    is_run_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_run_start & in_word)
    next_starts = np.append(starts[1:], len(data))[: len(starts)][removal_mask]
    starts = starts[removal_mask]
    ends = np.minimum(next_starts, offsets[np.searchsorted(offsets, starts, "right")])
    keep_mask = ~span_coverage_mask(starts, ends, len(data))
    filtered = to_blobs(data[keep_mask], sizes_to_offsets(row_sums(keep_mask, offsets)))
    indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return filtered.view(pa.string()).take(indices)


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    runs = run_offsets(run_start_mask(mask, offsets_to_row_indices(offsets)))
    starts = runs[:-1][mask[runs[:-1]]]
    ends = runs[1:][mask[runs[:-1]]]
    row_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.record_batch(
        {"start": starts - row_starts, "end": ends - row_starts}
    ).to_struct_array()
    return to_lists(spans, np.searchsorted(starts, offsets))
