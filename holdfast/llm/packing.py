"""Pack document pieces into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open
sequences by remaining capacity (gap) and places each piece to minimize the sum of squared counts.
This keeps gaps of every size available for later pieces to fill exactly.

Pieces are hash-partitioned into shards of bounded size, and one task packs each shard, longest
piece first. Since all pieces are known up front, a new sequence is opened only when a piece fits
in no existing one. Opening it earlier would create gaps left unfilled at the end of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import quoted
from holdfast.runtime import materialize


class SumOfSquaresPacker:
    """Online bin packer. Breaks ties by smallest gap, then by most recently used sequence."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.n_sequences = 0
        self._counts = np.zeros(capacity, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and the piece's offset."""
        new_gaps = np.flatnonzero(self._counts[length:])
        if len(new_gaps):
            # Cost of decrementing the old gap's count and, unless full, incrementing the new gap's.
            deltas = 2 * (self._counts[new_gaps] - self._counts[new_gaps + length]) + (
                new_gaps > 0
            )
            gap = int(new_gaps[deltas.argmin()]) + length
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        else:
            sequence_id, gap = self.n_sequences, self.capacity
            self.n_sequences += 1
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self.capacity - gap


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` based on its `length`.

    Sequences are filled contiguously from offset 0, up to `capacity`. Rows whose length is null or
    outside [1, `capacity`] get nulls. Duplicate rows are packed individually. Existing
    `sequence_id` and `offset` columns are replaced, and all other columns are preserved. The
    result is deterministic regardless of input order or partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    n_shards = pieces.count() // shard_pieces + 1
    row_hash = F.xxhash64(*map(quoted, pieces.columns))
    # Shard s assigns sequence ids s, s + n_shards, s + 2 * n_shards and so on.
    with_shard_id = pieces.withColumn("sequence_id", F.pmod(row_hash, F.lit(n_shards)))
    shards = with_shard_id.repartitionById(n_shards, F.col("sequence_id").cast("int"))
    shards = shards.sortWithinPartitions(F.desc("length"), row_hash)
    schema = shards.withColumn("offset", F.lit(0).cast("bigint")).schema.toNullable()
    return shards.mapInArrow(partial(_pack_shard, capacity, n_shards), schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate binary `ids` per sequence. Returns `sequence_id`, `ids`, `doc_ids`, `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _pack_shard(
    capacity: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(capacity)
    for batch in batches:
        lengths = batch["length"].fill_null(0).to_numpy()
        is_invalid = (lengths < 1) | (lengths > capacity)
        local_ids, offsets = np.zeros((2, len(batch)), np.int64)
        for row in np.flatnonzero(~is_invalid):
            local_ids[row], offsets[row] = packer.place(int(lengths[row]))
        sequence_ids = local_ids * n_shards + batch["sequence_id"].to_numpy()
        new_columns = [
            pa.array(column, mask=is_invalid) for column in (sequence_ids, offsets)
        ]
        yield pa.record_batch(
            [*batch.columns[:-1], *new_columns], names=[*batch.schema.names, "offset"]
        )
