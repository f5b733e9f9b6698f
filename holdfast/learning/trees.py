"""Binary decision trees and their evaluation over DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import double, quoted
from holdfast.operators.frames import compute_once
from holdfast.runtime import INLINE_NODES

# Deeper nesting risks a stack overflow in Spark's parser.
_MAX_INLINE_DEPTH = 24
_SMALL_TREE_NODES = 128

# Whole-stage codegen compiles a projection into one method. For a large projection, that method
# exceeds the JVM's JIT size limit and runs several times slower. A lambda anywhere in the
# projection disables whole-stage codegen for it, so Spark generates many short methods instead.
ZERO_OUTSIDE_CODEGEN = "aggregate(array(0D), 0D, (total, term) -> total)"


class Node(NamedTuple):
    """A tree node. An internal node routes a row `left` if its `feature` is at most `threshold`.

    A leaf has no feature and outputs `value`. `gain` is the split's reduction in training loss.
    """

    feature: int = -1
    threshold: float = 0.0
    left: int = -1
    right: int = -1
    value: float = 0.0
    gain: float = 0.0

    @property
    def is_leaf(self) -> bool:
        return self.feature < 0


# The root is node 0. Parents precede their children, and the right child directly follows the left.
Tree = tuple[Node, ...]


def build_tree(root, get_node: Callable[[object], Node]) -> Tree:
    """Build a tree in breadth-first order from arbitrary node IDs.

    `get_node` maps an ID to a Node whose `left` and `right` are also IDs.
    """
    node_ids, nodes = [root], []
    for node_id in node_ids:
        node = get_node(node_id)
        if node.is_leaf:
            nodes.append(Node(value=float(node.value)))
            continue
        node_ids += [node.left, node.right]
        split = (
            int(node.feature),
            float(node.threshold),
            len(node_ids) - 2,
            len(node_ids) - 1,
        )
        nodes.append(Node(*split, gain=float(node.gain)))
    return tuple(nodes)


def tree_depth(tree: Tree) -> int:
    depths = [0] * len(tree)
    for node_idx, node in enumerate(tree):
        if not node.is_leaf:
            depths[node.left] = depths[node.right] = depths[node_idx] + 1
    return max(depths)


def find_leaves(nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each input row reaches.

    `nodes` is a tree as a 2D array with one Node per row. `columns` has shape (n_features, n_rows).
    """
    if len(nodes) < _SMALL_TREE_NODES:
        # For small trees, evaluating every split on whole columns is faster than per-row gathers.
        current = np.zeros(columns.shape[1], np.uint8)
        scalar_type = columns.dtype.type
        for idx, (feature, threshold, left) in enumerate(nodes[:, :3].tolist()):
            if feature >= 0:
                goes_right = columns[int(feature)] > scalar_type(threshold)
                current += (current == idx).view(np.uint8) * (
                    goes_right.view(np.uint8) + int(left - idx)
                )
        return current.astype(np.intp)

    feature = nodes[:, 0].astype(np.intp)
    threshold = nodes[:, 1]
    children = nodes[:, 2:4].astype(np.intp).ravel()
    n_rows, values = columns.shape[1], columns.ravel()
    leaves = np.zeros(n_rows, np.intp)
    rows = np.arange(n_rows if feature[0] >= 0 else 0)
    current = leaves[rows]
    while rows.size:
        current = children[
            2 * current
            + (values[feature[current] * n_rows + rows] > threshold[current])
        ]
        is_internal = feature[current] >= 0
        if not is_internal.all():
            leaves[rows] = current
            rows = rows[is_internal]
            current = current[is_internal]
    return leaves


def with_leaf_sums(
    df: DataFrame,
    input_columns: Sequence[str],
    forests: Mapping[str, Sequence[Tree]],
    filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add one column per named forest with the sum of the leaf values that each row reaches.

    `input_columns` are the double columns that hold the trees' features. `filters` optionally maps
    a forest to a SQL predicate; its sum is null for non-matching rows. Moderately sized forests
    are inlined as nested `if` expressions that run in the JVM. Larger ones are broadcast and
    traversed over Arrow batches.
    """
    conditions = {name: (filters or {}).get(name, "true") for name in forests}
    trees = [tree for forest in forests.values() for tree in forest]
    if sum(map(len, trees)) > INLINE_NODES.of(df.sparkSession) or any(
        tree_depth(tree) > _MAX_INLINE_DEPTH for tree in trees
    ):
        return _traverse_in_batches(df, input_columns, forests, conditions)

    sum_exprs = {}
    for name, forest in forests.items():
        sum_sql = " + ".join(
            [
                ZERO_OUTSIDE_CODEGEN,
                *(_tree_to_sql(tree, input_columns) for tree in forest),
            ]
        )
        sum_exprs[name] = f"if({conditions[name]}, {sum_sql}, NULL)"
    return compute_once(df, df.columns, **sum_exprs)


def _tree_to_sql(tree: Tree, input_columns: Sequence[str], node_idx: int = 0) -> str:
    node = tree[node_idx]
    if node.is_leaf:
        return double(node.value)
    left = _tree_to_sql(tree, input_columns, node.left)
    right = _tree_to_sql(tree, input_columns, node.right)
    return f"if({input_columns[node.feature]} <= {double(node.threshold)}, {left}, {right})"


def _traverse_in_batches(
    df: DataFrame,
    input_columns: Sequence[str],
    forests: Mapping[str, Sequence[Tree]],
    conditions: Mapping[str, str],
) -> DataFrame:
    forest_arrays = [
        [np.array(tree, np.float64) for tree in forest] for forest in forests.values()
    ]
    broadcast_forests = df.sparkSession.sparkContext.broadcast(forest_arrays)
    names = list(forests)
    n_inputs = len(input_columns)

    @F.arrow_udf(", ".join(f"{name} double" for name in names))
    def leaf_sums(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [array.to_numpy(zero_copy_only=False) for array in batch]
            columns, sums = np.stack(values[:n_inputs]), []
            for forest, mask in zip(broadcast_forests.value, values[n_inputs:]):
                selected, total = np.ascontiguousarray(columns[:, mask]), np.zeros(
                    len(mask)
                )
                total[mask] = sum(
                    nodes[find_leaves(nodes, selected), 4] for nodes in forest
                )
                sums.append(pa.array(total, mask=~mask))
            yield pa.StructArray.from_arrays(sums, names)

    udf_args = [
        *input_columns,
        *(f"coalesce({condition}, false)" for condition in conditions.values()),
    ]
    scored_df = df.withColumn("_sums", leaf_sums(*map(F.expr, udf_args)))
    return scored_df.selectExpr(*map(quoted, df.columns), "inline(array(_sums))")
