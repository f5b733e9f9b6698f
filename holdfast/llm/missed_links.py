"""Exact set similarity join across connected components.

Two similar sets must share one of their rarest shingles (prefix filtering, Chaudhuri et al., 2006).
Common passages fall outside the prefix, so this prunes nearly all sets. Sets connected by rare
shingles form neighbourhoods, which are compared in tiles of bounded size. The largest component in
a neighbourhood is never compared with itself, and each tile returns a spanning forest rather than
all matching pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    list_offsets,
    offsets_to_row_indices,
    run_start_mask,
    run_offsets,
)
from holdfast.llm.components import connected_components, local_connected_components
from holdfast.llm.joins import count_rows, join_summary
from holdfast.runtime import SizeThreshold, checkpoint, staged

# Average number of shingles per block (one side of a tile). Larger neighbourhoods are split.
BLOCK_SHINGLES = SizeThreshold("spark.holdfast.blockShingles", 500_000)
# Each set counts as at least this many shingles, which bounds the number of sets per block.
_MIN_SET_WEIGHT = 1_000
_MATRIX_COLUMNS = 4_096


def missed_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges (`a`, `b`) connecting components with sets at least `percent` similar.

    `sets` has a bigint `component` and an array of distinct bigint `shingles`.
    """
    keyed_sets = sets.selectExpr(
        "xxhash64(component, shingles) AS node", "component", "shingles"
    )
    with staged(keyed_sets) as keyed_sets:
        neighbourhoods = connected_components(_rare_shingle_edges(keyed_sets, percent))
        tiles = _replicate_to_tiles(
            keyed_sets.join(neighbourhoods.toDF("node", "neighbourhood"), "node")
        )
        edges = tiles.groupBy("neighbourhood", "low", "high").applyInArrow(
            lambda tile: _compare_tile(percent, tile), "a bigint, b bigint"
        )
        return checkpoint(edges)


def _rare_shingle_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Build star-graph edges between sets whose prefixes (their rarest shingles) overlap.

    Shingles that occur in only one component are ordered first. They cannot produce an edge, but
    still count toward the prefix length.
    """
    shingles = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    counts = shingles.groupBy("shingle").agg(
        count_rows(), (F.min("component") < F.max("component")).alias("crosses")
    )
    counts = counts.filter("crosses").selectExpr(
        "shingle", "n_rows", "n_rows AS frequency"
    )
    rarest_first = F.sort_array(F.collect_set(F.struct("frequency", "shingle"))).alias(
        "crossing"
    )
    with_frequency = join_summary(shingles, counts, "shingle")
    by_set = with_frequency.groupBy("node", "size").agg(rarest_first)
    prefix_length = f"size(crossing) - ({percent}L * size + 99) div 100 + 1"
    prefixes = checkpoint(
        by_set.filter(f"{prefix_length} > 0").selectExpr(
            "node AS b",
            f"explode(slice(crossing.shingle, 1, int({prefix_length}))) AS shingle",
        )
    )
    centres = prefixes.groupBy("shingle").agg(F.min("b").alias("a"), count_rows())
    return (
        join_summary(prefixes, centres, "shingle")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )


def _replicate_to_tiles(sets: DataFrame) -> DataFrame:
    """Assign each set to a `block` and replicate it to that block's tiles (`low`, `high`).

    The largest component in a neighbourhood gets negative block ids, which are only paired with
    non-negative ones.
    """
    block_size = BLOCK_SHINGLES.of(sets.sparkSession)
    weight = F.sum(F.greatest(F.size("shingles"), F.lit(_MIN_SET_WEIGHT))).alias(
        "weight"
    )
    components = sets.groupBy("neighbourhood", "component").agg(weight, count_rows())
    layout = components.groupBy("neighbourhood").agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr("max(struct(weight, component)).component AS largest"),
        F.expr(f"ceil(max(weight) / {block_size}) AS n_inner"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {block_size}) AS n_outer"),
    )
    blocks = join_summary(
        sets, layout.filter("n_outer > 0"), "neighbourhood"
    ).selectExpr(
        "*",
        "if(component = largest, -1 - pmod(node, n_inner), pmod(node, n_outer)) AS block",
    )
    block_pairs = blocks.selectExpr(
        "*", "explode(sequence(if(block < 0, 0, -n_inner), n_outer - 1)) AS other"
    )
    return block_pairs.selectExpr(
        "neighbourhood",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "component",
        "shingles",
    )


def _compare_tile(percent: int, tile: pa.Table) -> pa.Table:
    sets = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy()
    offsets = list_offsets(sets)
    overlaps = _intersection_sizes(sets.flatten().to_numpy(), offsets, components)
    sizes = np.diff(offsets)
    a, b = np.nonzero(
        (100 + percent) * overlaps >= percent * np.add.outer(sizes, sizes)
    )
    is_edge = components[a] < components[b]
    nodes, labels = local_connected_components(
        components[a[is_edge]], components[b[is_edge]]
    )
    return pa.table({"a": labels, "b": nodes})


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for sets in different components using matrix multiplication."""
    order = np.argsort(shingles)
    rows, runs = offsets_to_row_indices(offsets)[order], run_offsets(
        run_start_mask(shingles[order])
    )
    min_ids, max_ids = (
        f.reduceat(components[rows], runs[:-1]) for f in (np.minimum, np.maximum)
    )
    run_lengths = np.diff(runs)
    spans_components = min_ids < max_ids
    rows = rows[np.repeat(spans_components, run_lengths)]
    columns = np.repeat(
        np.arange(spans_components.sum()), run_lengths[spans_components]
    )

    overlaps = np.zeros((len(components), len(components)), np.int64)
    for first_column in range(0, spans_components.sum(), _MATRIX_COLUMNS):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _MATRIX_COLUMNS]
        )
        matrix = np.zeros(
            (len(components), columns[end - 1] - first_column + 1), np.float32
        )
        matrix[rows[start:end], columns[start:end] - first_column] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps
