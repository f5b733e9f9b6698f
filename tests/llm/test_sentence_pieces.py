import functools
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm import queries
from holdfast.llm.double_array import DoubleArrayTrie
from holdfast.llm.sentence_pieces import (
    UnigramModel,
    decode_documents,
    encode_documents,
    load_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sorted_rows

# The piece types of SentencePiece's model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@functools.cache
def stored_model() -> UnigramModel:
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@functools.cache
def made_up_models(spans_words: bool) -> tuple[UnigramModel, SentencePieceProcessor]:
    """Build both implementations from one synthetic unigram vocabulary with many tied scores."""
    rng = random.Random(0)
    alphabet = "abé▁" if spans_words else "abé"
    stems = {"".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(40)}
    normal_pieces = sorted(
        {*stems, *(f"▁{stem[1:]}" for stem in stems), "a", "b", "▁", "▁▁", "ca"}
    )
    vocabulary = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL)]
    vocabulary += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    vocabulary += [(piece, -rng.randint(2, 12) / 2, NORMAL) for piece in normal_pieces]

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    proto = b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in vocabulary
    )
    # Configure a unigram model that uses byte fallback and preserves repeated spaces.
    proto += encode_field(2, b"\x18\x01\x98\x02\x01") + encode_field(3, b"\x20\x00")
    pieces, scores, _ = zip(*vocabulary)
    return UnigramModel(pieces, scores, 0, {1}), SentencePieceProcessor(
        model_proto=proto
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4)), st.text("ab\x00ÿ", max_size=30)
)
def test_trie_finds_all_key_occurrences(keys, text):
    entries = {key.encode("latin-1"): key_id for key_id, key in enumerate(keys)}
    data = text.encode("latin-1")
    positions = np.arange(len(text))
    matches = DoubleArrayTrie.build(entries).matches(
        np.frombuffer(data, np.uint8), positions, np.full(len(data), len(data))
    )
    spans = (
        [i, i + len(key), key_id] for key, key_id in entries.items() for i in positions
    )
    expected = [
        [i, j, key_id]
        for i, j, key_id in spans
        if j <= len(data) and entries.get(data[i:j]) == key_id
    ]
    assert sorted(matches.T.tolist()) == sorted(expected)


@pytest.mark.parametrize("spans_words", [False, True])
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("aabbé c\n語", max_size=40), max_size=4))
def test_token_ids_match_sentencepiece_library(spans_words, texts):
    model, reference = made_up_models(spans_words)
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == texts


def test_encode_prefers_optimal_over_greedy_segmentation():
    pieces = ["<unk>", "▁", "▁ab", "▁a", "bc", "c"]
    model = UnigramModel(pieces, [0, -1, -1, -2, -1, -5], unknown_id=0)
    ids = model.encode(pa.array(["abc", "é"]))
    assert ids.to_pylist() == [[3, 4], [1, 0]]
    assert model.decode(ids).to_pylist() == ["abc", " ⁇ "]


def test_decode_handles_edge_case_token_ids():
    ids = pa.array([None, [], [1, 2 + 65], [2 + 65, 9_999, None, -4], [2 + 0xC3]])
    model, _ = made_up_models(spans_words=False)
    assert model.decode(ids).to_pylist() == [None, "", "A", "A" + " ⁇ " * 3, "�"]


def test_edge_case_rows_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " lead and  trail ",
        "<s><0x41>",
        random_text(0, 400_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    encoded_df = encode_documents(documents(spark, rows), stored_model())
    assert sorted_rows(
        decode_documents(encoded_df, stored_model()).collect()
    ) == sorted_rows(rows)
    assert encode_documents(documents(spark, []), stored_model()).isEmpty()


def test_all_sample_documents_round_trip(spark, small):
    assert queries.sentence_pieces(spark, small).filter("round_trip").count() == 1_000
