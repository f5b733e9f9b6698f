import functools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import queries
from holdfast.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from holdfast.llm.tokenizing import TextEncoder, tokenize_into_pieces
from holdfast.runtime import local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sorted_rows

FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0aZJé'sΣİ1.,!\u0301\u0323\u030c\u1100\u1161\u0344\u0958📱",
    *("Ab", " Word", "word. ", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def encoders(name: str = "word_bpe_49k.json") -> tuple[TextEncoder, Tokenizer]:
    tokenizer, reference = (Tokenizer.from_file(tokenizer_file(name)) for _ in range(2))
    return TextEncoder(tokenizer), reference


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = encoders()[1].encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def count_sequences(packed_rows, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    ids, offsets = encoder(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    packer, gaps, rng = SumOfSquaresPacker(30), [], random.Random(0)
    for length in (rng.randint(1, 30) for _ in range(500)):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        costs = [
            sum_of_squares([*gaps[:i], gaps[i] - length, *gaps[i + 1 :]])
            for i in candidates
        ]
        sequence_id, offset = packer.place(length)
        gaps += [] if candidates else [30]
        assert offset == 30 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert (
            sum_of_squares(gaps) == min(costs, default=sum_of_squares(gaps))
            and gaps[sequence_id] >= 0
        )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        random_text(0, 3_000),
        *(random_text(i, i) for i in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    pieces_df = tokenize_into_pieces(documents(spark, rows), tokenizer_file(), 64, 0)
    packed_df = pack_pieces(pieces_df, 64, shard_pieces=150)
    packed_rows = packed_df.collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(
        expected_pieces(rows, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_rows, 64)
    assert all(
        sequences[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in packed_rows
    )
    assert sorted_rows(
        pack_pieces(packed_df.repartition(5), 64, 150).collect()
    ) == sorted_rows(packed_rows)


def test_pieces_with_invalid_length_get_null_placement(spark):
    pieces_df = local_table(
        spark, ({"length": n} for n in (None, 0, 9, 8)), "length bigint"
    )
    expected = [(None, None, None), (0, None, None), (9, None, None), (8, 0, 0)]
    assert sorted_rows(pack_pieces(pieces_df, 8).collect()) == sorted_rows(expected)


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_packing_plan(documents(spark, [])).isEmpty()


def test_sample_documents_are_packed_near_optimally(spark, small):
    rows = queries.read_documents(spark, small).select("doc_id", "text").collect()
    packed_rows = queries.packed_sequences(spark, small).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(expected)
    assert (
        count_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 3
    )
