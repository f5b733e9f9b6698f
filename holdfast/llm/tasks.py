"""Helpers that bound Spark task memory by processing text in chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.arrays import slice_by_size

CHUNK_BYTES = 2 << 20


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), max_bytes):
            yield batch[chunk]


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a chunk of texts to one value per text."""

    def apply_in_chunks(texts):
        slices = list(slice_by_size(byte_lengths(texts), CHUNK_BYTES)) or [slice(0, 0)]
        return pa.concat_arrays([function(texts[chunk]) for chunk in slices])

    return F.arrow_udf(apply_in_chunks, return_type)
