"""Quality rules that filter out repetitive documents.

A suffix array is built over each document's words. Suffixes that start with the same repeated
phrase form a longest common prefix (LCP) interval. The innermost interval containing a suffix gives
the longest repeat starting at that position, and a repeat is maximal if no other contains it. The
rules limit the length of maximal repeats and how much text the union of their spans covers.

Each document is evaluated independently, so the rules need a single scan and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from holdfast.llm.arrays import (
    span_coverage_mask,
    from_blobs,
    list_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from holdfast.llm.suffix_array import suffix_array
from holdfast.llm.tasks import byte_lengths, make_text_udf
from holdfast.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean,"
    " n_repeats bigint, longest_repeat bigint, covered_fraction double"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for filtering repetitive documents.

    A repeat is a phrase of at least `repeat_words` words that occurs more than once in a text.
    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent of
    them in repeats. In addition, repeats may cover at most `max_covered_fraction` of the characters
    in words, and no repeat may exceed `max_longest_repeat` words.
    """

    repeat_words: int = 5
    min_words: int = 10
    max_repeat_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 200


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return `doc_id`, repetition metrics and a `kept` flag for each row of `docs`.

    `word_chars` counts code points in words, `n_symbols` counts occurrences of `SYMBOLS`, and
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeats` counts
    occurrences of maximal repeats and `n_repeat_words` counts the words they cover, both including
    first occurrences.

    Null and empty texts get metrics of 0 and fail the base rules. Texts are never truncated. Rows
    with null ids and duplicate rows are evaluated normally. Other columns are ignored.
    """
    return docs.select("doc_id", _metrics_column(rules).alias("measures")).select(
        "doc_id", "measures.*"
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to rows that `measure_repetition` flags as `kept`, preserving all columns."""
    return docs.filter(_metrics_column(rules)["kept"])


def maximal_repeats(
    words: TokenizedTexts, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of repeats not contained in a longer repeat."""
    order, lcp = suffix_array(words.ids, words.offsets)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def _metrics_column(rules: RepetitionRules) -> Column:
    return make_text_udf(partial(_compute_metrics, rules), _METRICS_SCHEMA)("text")


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    starts, lengths = maximal_repeats(words, rules.repeat_words)
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, row_indices, lengths)

    in_repeat = span_coverage_mask(starts, starts + lengths, len(words.ids))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    n_words = words.counts
    n_repeat_words = row_sums(in_repeat, words.offsets)
    word_chars = row_sums(word_lengths, words.offsets)
    coverage = row_sums(word_lengths * in_repeat, words.offsets) / np.maximum(
        word_chars, 1
    )

    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    within_limits = (coverage <= rules.max_covered_fraction) & (
        longest_repeat <= rules.max_longest_repeat
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": within_limits & ~base_failed,
        "n_repeats": np.bincount(row_indices, minlength=len(texts)),
        "longest_repeat": longest_repeat,
        "covered_fraction": coverage,
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = from_blobs(texts, "u1")
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    row_indices = offsets_to_row_indices(list_offsets(lines_by_text))
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    keys = np.sort(
        (row_indices << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))
