"""A double-array trie (Aoe, 1989) with vectorized traversal from multiple start positions."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node `n` transitions to `base[n] + b` on byte `b` if `check[base[n] + b] == n`."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        padding = 2 * _ALPHABET_SIZE
        used = bytearray(b"\1" * _ALPHABET_SIZE + bytes(padding))
        first_free = _ALPHABET_SIZE
        last_used = _ALPHABET_SIZE
        base, check, values = {}, {}, {}
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            groups = itertools.groupby(keys, key=lambda key: key[depth])
            if not (children := {label: list(group) for label, group in groups}):
                continue
            # A single child takes the first free slot. For multiple children, search the sparser tail.
            first_free, min_label = used.find(0, first_free), min(children)
            slot = (
                first_free
                if len(children) == 1
                else max(first_free, last_used - _ALPHABET_SIZE)
            )
            while any(used[slot - min_label + label] for label in children):
                slot = used.find(0, slot + 1)
            base[node] = slot - min_label
            for label, group in children.items():
                child = base[node] + label
                used[child], check[child], last_used = 1, node, max(last_used, child)
                stack.append((child, depth + 1, group))
            used.extend(bytes(last_used + padding - len(used)))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(used), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(values, -1))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find every key that begins at one of `starts` and ends at or before the corresponding limit.

        Return an array with three rows: match starts, ends and values.
        """
        results = [np.empty((3, 0), np.int32)]
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            children = self.base[nodes] + data[ends]
            has_child = self.check[children] == nodes
            ends = ends + 1
            values = self.values[children]
            matched = np.flatnonzero(has_child & (values >= 0))
            results.append(
                np.array([starts[matched], ends[matched], values[matched]], np.int32)
            )
            active = np.flatnonzero(has_child & (ends < limits))
            nodes = children[active]
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
        return np.concatenate(results, axis=1)
