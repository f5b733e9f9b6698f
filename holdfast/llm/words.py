"""Word-level tokenization of a batch of texts, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    combine,
    hash_strings,
    list_offsets,
    sizes_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, where text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`.

    Context-independent operations run only once per vocabulary entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace. Null, empty and blank texts have no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls.from_flat(word_lists.flatten(), list_offsets(word_lists))

    @classmethod
    def from_flat(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each position (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    def hashes(self, width: int = 1) -> np.ndarray:
        """Hash the `width`-word n-gram starting at each word, truncated at the end of its text."""
        return self.widen(hash_strings(self.vocabulary)[self.ids], width)

    def widen(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Combine word hashes into n-gram hashes, doubling the width at each step."""
        current_width, remaining = 1, self.remaining()
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = combine(hashes, np.roll(hashes, -step) * (remaining > step))
            current_width += step
        return hashes

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's row of values and concatenate them per text."""
        sizes = np.diff(offsets)[self.ids]
        return (
            values[concat_ranges(offsets[self.ids], sizes)],
            sizes_to_offsets(sizes)[self.offsets],
        )
