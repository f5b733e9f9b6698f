"""SentencePiece unigram encoding (Viterbi) and decoding.

A double-array trie finds every piece that occurs in a text, and Viterbi selects the segmentation
with the highest total log score. Out-of-vocabulary characters fall back to their UTF-8 bytes.
Each distinct word in a chunk is encoded once, vectorised across words. No shuffle is needed.

Text is not normalised. Spaces map to the whitespace marker, and a leading space is prepended.
A literal marker character in the text is encoded as bytes, so decoding is lossless.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import (
    span_coverage_mask,
    from_blobs,
    list_offsets,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    run_offsets,
    run_start_indices,
    slice_by_size,
    to_blobs,
    to_lists,
)
from holdfast.llm.double_array import DoubleArrayTrie
from holdfast.llm.tasks import byte_lengths, make_text_udf
from holdfast.llm.words import TokenizedTexts
from holdfast.runtime import broadcast

# SentencePiece conventions: the whitespace marker, the decoded text of the unknown piece, the byte
# piece format, and the penalty for unknown characters relative to the lowest piece score.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_UNKNOWN_PENALTY = 10.0

_SPACE = 32
_LATTICE_BYTES = 1 << 18
_DECODE_BATCH_IDS = 1 << 20


class UnigramModel:
    """A unigram model of pieces and log scores, indexed by id. Control pieces never match text."""

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        unknown_id: int,
        control_ids: Collection[int] = (),
    ) -> None:
        self.unknown_id = unknown_id
        self.byte_ids = np.full(256, unknown_id, np.int32)
        surfaces, surface_to_id = [], {}
        for piece_id, piece in enumerate(pieces):
            if piece_id == unknown_id or piece_id in control_ids:
                surfaces.append(UNKNOWN_TEXT.encode() * (piece_id == unknown_id))
            elif byte_match := _BYTE_PIECE.fullmatch(piece):
                surfaces.append(bytes.fromhex(byte_match[1]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                surface_to_id[surfaces[-1]] = piece_id
        min_score = min(
            (scores[piece_id] for piece_id in surface_to_id.values()), default=0.0
        )
        # Append the score for unknown characters last, so that id -1 indexes it.
        self._scores = np.array([*scores, min_score - _UNKNOWN_PENALTY])
        self._trie = DoubleArrayTrie.build(surface_to_id)
        self._surfaces = from_blobs(pa.array(surfaces, pa.binary()), "u1")
        self._spans_words = any(
            b" " in surface.lstrip(b" ") for surface in surface_to_id
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._split(texts)
        slices = slice_by_size(byte_lengths(words.vocabulary), _LATTICE_BYTES)
        encoded = [
            self._viterbi(*from_blobs(words.vocabulary[chunk], "u1"))
            for chunk in slices
        ]
        word_pieces = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        ids = to_lists(
            *words.expand(word_pieces.flatten().to_numpy(), list_offsets(word_pieces))
        )
        return pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = self._surfaces
        ids = np.where((ids >= 0) & (ids < len(offsets) - 1), ids, self.unknown_id)
        surfaces = to_lists(to_blobs(data, offsets).take(ids), list_offsets(id_lists))
        joined = pc.binary_join(surfaces, b"").to_pylist()
        texts = [raw.removeprefix(b" ").decode(errors="replace") for raw in joined]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    def _split(self, texts: pa.Array) -> TokenizedTexts:
        """Prepend a space to each non-empty text and split before spaces that no piece can span."""
        data, offsets = from_blobs(texts, "u1")
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], _SPACE)
        offsets = offsets + sizes_to_offsets(non_empty)
        is_word_start = (
            (data == _SPACE) & run_start_mask(data) & (not self._spans_words)
        )
        is_word_start[offsets[:-1][non_empty]] = True
        bounds = run_offsets(is_word_start)
        return TokenizedTexts.from_flat(
            to_blobs(data, bounds), np.searchsorted(bounds, offsets)
        )

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        starts, ends, piece_ids = self._lattice(data, offsets)
        path = best_path(starts, ends, self._scores[piece_ids], len(data))
        starts = starts[path]
        ends = ends[path]
        piece_ids = piece_ids[path]

        has_byte_fallback = self.byte_ids[data[starts]] != self.unknown_id
        sizes = np.where((piece_ids < 0) & has_byte_fallback, ends - starts, 1)
        positions = concat_ranges(starts, sizes)
        piece_ids = np.repeat(piece_ids, sizes)
        ids = np.where(piece_ids < 0, self.byte_ids[data[positions]], piece_ids)
        return to_lists(ids, np.searchsorted(positions, offsets))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of all piece matches. Unknown characters get id -1."""
        char_mask = data & 0xC0 != 0x80
        char_mask[offsets[:-1]] = True
        bounds = run_offsets(char_mask)
        char_starts = bounds[:-1]
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_starts] = bounds[1:]
        starts, ends, _ = matches = self._trie.matches(
            data, char_starts, offsets[1:][offsets_to_row_indices(offsets)[char_starts]]
        )
        char_mask[starts[ends == char_ends[starts]]] = False
        unknown = np.flatnonzero(char_mask)
        fallback = np.array(
            [unknown, char_ends[unknown], np.full(len(unknown), -1)], np.int32
        )
        return np.concatenate([matches, fallback], axis=1)


def load_model(model_file: str) -> UnigramModel:
    """Load a SentencePiece model file as a unigram model.

    BPE models store integer merge ranks instead of log probabilities. These ranks are converted
    to log probabilities using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    ids = range(processor.get_piece_size())
    scores = np.array([processor.get_score(i) for i in ids])
    if (scores % 1 == 0).all():
        zipf_weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    control_ids = {i for i in ids if processor.is_control(i) or processor.is_unused(i)}
    return UnigramModel(
        processor.id_to_piece(list(ids)), scores, processor.unk_id(), control_ids
    )


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode the full text of each row of `docs`, returning `doc_id`, `ids` and `round_trip`.

    `round_trip` is true if decoding reproduces the text, which byte fallback guarantees. Null text
    yields null `ids` and empty text an empty list. Ties go to the path with the longest trailing
    pieces. Rows with a null `doc_id` and duplicates are encoded as usual; other columns are ignored.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    encode = make_text_udf(
        partial(_encode, broadcast_model), "ids array<int>, round_trip boolean"
    )
    return docs.select("doc_id", encode("text").alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode the `ids` of each row of `encoded_df`, returning `doc_id` and `text`.

    A null list yields null text. Null or out-of-range ids decode as the unknown piece, and invalid
    UTF-8 bytes as replacement characters.
    """
    broadcast_model = broadcast(encoded_df.sparkSession, model)

    def decode(id_lists):
        slices = slice_by_size(np.diff(list_offsets(id_lists)), _DECODE_BATCH_IDS)
        texts = [broadcast_model.value.decode(id_lists[chunk]) for chunk in slices]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return encoded_df.select(
        "doc_id", F.arrow_udf(decode, "string")("ids").alias("text")
    )


def best_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the ordered edge indices of the highest-scoring path from position 0 to `size`.

    Positions that no edge spans are cut points, which every path must visit. The segments between
    them are independent, so step k solves the k-th position of all segments at once.
    """
    is_cut = ~span_coverage_mask(starts + 1, ends, size + 1)
    steps = ends - run_start_indices(is_cut)[starts]
    order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.full(size + 1, size, starts.dtype)
    for edges in np.split(order, run_offsets(run_start_mask(steps[order]))[1:-1]):
        sources, targets = starts[edges], ends[edges]
        path_scores = np.where(is_cut[sources], 0, best_scores[sources]) + scores[edges]
        np.maximum.at(best_scores, targets, path_scores)
        is_best = path_scores == best_scores[targets]
        np.minimum.at(backpointers, targets[is_best], sources[is_best])

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_cut)[1:]
    while len(positions):
        on_path[positions] = True
        positions = backpointers[positions]
        positions = positions[~is_cut[positions]]
    path = np.flatnonzero(on_path[ends] & (backpointers[ends] == starts))
    return path[np.argsort(starts[path])]


def _encode(model: Broadcast, texts: pa.Array) -> pa.StructArray:
    ids = model.value.encode(texts)
    round_trip = pc.equal(model.value.decode(ids), texts).fill_null(True)
    return pa.record_batch({"ids": ids, "round_trip": round_trip}).to_struct_array()
