"""Tokenize documents with a `tokenizers` tokenizer file and split the token ids into pieces."""

from __future__ import annotations

import itertools
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from holdfast.llm.arrays import from_blobs, sizes_to_offsets, concat_ranges, to_blobs
from holdfast.llm.tasks import chunks
from holdfast.llm.words import TokenizedTexts
from holdfast.runtime import broadcast

ID_TYPE = "<u4"

_MAX_CACHED_WORDS = 1_200_000
# Each chunk requires a full scan of the word cache, so use larger chunks than the default.
_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's a  test,\tof\n12 small\rwords:\x0b-\x0cend. Why? Well; so!"
_TAG = re.compile(r"<\S+>|\[\S+\]")
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split into pieces of up to `capacity` ids.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` packed as little-endian uint32. Null and empty texts yield only `end_id`. Rows with a null
    `doc_id` and duplicates are tokenized as usual; other columns are ignored. The tokenizer file
    is read on the driver, so executors do not need a copy.
    """
    definition = broadcast(
        docs.sparkSession, _TokenizerDefinition(Path(tokenizer_file).read_text("utf-8"))
    )
    text_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return text_df.mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id), _PIECES_SCHEMA
    )


class TextEncoder:
    """Encodes texts as token ids without adding special tokens.

    If the tokenizer splits on whitespace and discards it, a word's ids are independent of context,
    so each word is tokenized once and cached. If the tokenizer also lowercases or splits off
    punctuation, variants such as `Word`, `word,` and `word` share a cache entry.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _word_table({})
        probe = pa.array(_PROBE_TEXT.split())
        expected = self._pre_tokens([f" {_PROBE_TEXT} "])
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        only_tags_added = all(map(_TAG.fullmatch, added_tokens))
        self._is_wordwise = (
            only_tags_added and self._pre_tokens(_PROBE_TEXT.split()) == expected
        )
        self._keeps_plain_words = self._pre_tokens([ascii_lowercase]) == [
            ascii_lowercase
        ]
        self._rewrites = [
            rewrite
            for rewrite in (_uncapitalise, _detach_punctuation)
            if self._pre_tokens(rewrite(probe).to_pylist()) == expected
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        if not self._is_wordwise:
            raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
            encodings = (self._encode(text.decode(errors="replace")) for text in raw)
            blobs = [
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            ]
            return from_blobs(pa.array(blobs, pa.binary()), ID_TYPE)
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            self._known = self._known.slice(0, _MAX_CACHED_WORDS // 2)
        words = TokenizedTexts.of(texts)
        normalized = TokenizedTexts.of(
            reduce(lambda acc, fn: fn(acc), self._rewrites, words.vocabulary)
        )
        ids = self._look_up(normalized.vocabulary.cast(pa.binary()))
        return words.expand(*normalized.expand(*from_blobs(ids, ID_TYPE)))

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        new_entries = _word_table(dict(self._tokenize(cache_misses.to_pylist())))
        self._known, cached = (
            pa.concat_tables([table, new_entries]) for table in (self._known, cached)
        )
        return cached["ids"].combine_chunks().take(pc.index_in(words, cached["word"]))

    def _tokenize(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield (word, packed ids). Words of only a-z skip preprocessing if it is a no-op."""
        tokenize = self._tokenizer.model.tokenize
        remaining_words = []
        for word in words:
            if self._keeps_plain_words and word.isalpha() and word.islower():
                ids = [token.id for token in tokenize(word.decode())]
                yield word, struct.pack(f"<{len(ids)}I", *ids)
            else:
                remaining_words.append(word)
        for batch in itertools.batched(remaining_words, _WORDS_PER_CALL):
            decoded = [word.decode(errors="replace") for word in batch]
            encoding = self._encode(" ".join(decoded))
            space_positions = sizes_to_offsets([len(word) + 1 for word in decoded]) - 1
            offsets = np.searchsorted(
                [start for start, _ in encoding.offsets], space_positions
            )
            yield from zip(
                batch, to_blobs(np.array(encoding.ids, ID_TYPE), offsets).to_pylist()
            )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _pre_tokens(self, texts: list[str]) -> list[str]:
        """Normalize and pre-tokenize `texts` into the strings passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            texts = [normalizer.normalize_str(text) for text in texts]
        if pre_tokenizer is None:
            return texts
        return [
            token for text in texts for token, _ in pre_tokenizer.pre_tokenize_str(text)
        ]


@dataclass
class _TokenizerDefinition:
    """The contents of a tokenizer file. Each Python worker caches its encoder across tasks."""

    content: str

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(Tokenizer.from_str(self.content))


def _word_table(word_to_ids: dict[bytes, bytes]) -> pa.Table:
    columns = (
        pa.array(list(col), pa.binary()) for col in (word_to_ids, word_to_ids.values())
    )
    return pa.table(list(columns), names=["word", "ids"])


def _uncapitalise(words: pa.Array) -> pa.Array:
    is_capitalised = pc.match_substring_regex(words, "^[A-Z][a-z][^A-Z]*$")
    return pc.if_else(is_capitalised, pc.ascii_lower(words), words)


def _detach_punctuation(words: pa.Array) -> pa.Array:
    """Insert a space before a trailing punctuation mark that follows a lowercase letter."""
    data, offsets = from_blobs(words, "u1")
    last_positions = offsets[1:] - 1
    prev_bytes = data[np.maximum(last_positions - 1, offsets[:-1])]
    needs_space = (
        np.isin(data[last_positions], list(b".,;:!?"))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    spaced = to_blobs(
        np.insert(data, last_positions[needs_space], ord(" ")),
        offsets + sizes_to_offsets(needs_space),
    )
    return spaced.view(pa.string())


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _CHUNK_BYTES):
        ids, offsets = definition.value.encoder(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // capacity)
        row_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(sizes[row_indices] - piece_indices * capacity, capacity)
        pieces = {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_blobs(ids, sizes_to_offsets(lengths)),
        }
        yield pa.record_batch(pieces)
