from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from holdfast.learning.trees import Node, build_tree, find_leaves, with_leaf_sums

FEATURE_COLUMNS = ["x0", "x1", "x2", "x3", "x4"]

_rng = np.random.default_rng(11)
X = _rng.integers(0, [12, 2, 5, 1, 9], (400, 5)).astype(float)
Y = (
    _rng.random(400) < 0.1 + 0.5 * (X[:, 0] < 3) + 0.3 * X[:, 1] * (X[:, 2] > 1)
).astype(int)
FOLD_IDS = np.arange(400) % 2


def _create_training_df(spark, x, y):
    random_values = np.random.default_rng(2).integers(-(2**63), 2**63, len(y))
    columns = dict(zip(FEATURE_COLUMNS, x.T)) | {
        "label": y,
        "fold": FOLD_IDS[: len(y)],
        "draw": random_values,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def _sum_leaf_values(trees) -> np.ndarray:
    node_arrays = map(np.array, trees)
    return sum(
        nodes[find_leaves(nodes, np.ascontiguousarray(X.T)), 4] for nodes in node_arrays
    )


def test_scores_very_deep_tree(spark):
    def make_node(node_id: int) -> Node:
        return (
            Node(0, node_id, -node_id - 1, node_id + 1)
            if 0 <= node_id < 1500
            else Node(value=node_id)
        )

    deep_tree = build_tree(0, make_node)
    df = spark.range(0, 2000, 400).selectExpr("double(id) AS x")
    scored_df = with_leaf_sums(df, ["x"], {"total": [deep_tree]}, {"total": "x > 0"})
    assert [row.total for row in scored_df.collect()] == [None, -401, -801, -1201, 1500]
