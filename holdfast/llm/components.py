"""Connected components of an edge list.

Large graphs are reduced by local contraction (Lacki et al., "Connected Components at Scale via
Local Contractions", 2018): each node merges into its neighbour with the smallest hash. This needs
only partial aggregations and salted joins, so nodes can have any degree. Once the edge count is
small enough, a single task computes the remaining components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.joins import salted_join
from holdfast.runtime import SizeThreshold, checkpoint

# Maximum number of edges one task processes in memory; larger graphs are contracted first.
EDGES_PER_TASK = SizeThreshold("spark.holdfast.taskLinks", 250_000)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in columns `a` and `b` with its `component`, the smallest reachable node ID."""
    edges_df = checkpoint(edges_df.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    contractions = []
    while edges_df.count() > EDGES_PER_TASK.of(edges_df.sparkSession):
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        representatives = F.min_by(
            "other", F.xxhash64("other", F.lit(len(contractions)))
        ).alias("component")
        contractions.append(
            checkpoint(neighbours_df.groupBy("node").agg(representatives))
        )
        edges_df = checkpoint(relabel(edges_df, "a", contractions[-1]))
        edges_df = relabel(edges_df, "b", contractions[-1]).filter("a != b")
        edges_df = checkpoint(
            edges_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    labels_df = edges_df.repartition(1).mapInArrow(
        _find_partition_components, "node bigint, component bigint"
    )
    for contraction_df in reversed(contractions):
        labels_df = checkpoint(relabel(contraction_df, "component", labels_df))
    if contractions:
        representatives = (
            labels_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        labels_df = relabel(labels_df, "component", checkpoint(representatives))
    return checkpoint(labels_df)


def relabel(
    df: DataFrame, column: str, labels_df: DataFrame, output_column: str | None = None
) -> DataFrame:
    """Map the node IDs in `column` to component IDs, in place or in `output_column` if given.

    A node missing from `labels_df` is its own component. `df` is scanned twice.
    """
    labels_df = labels_df.selectExpr(f"node AS {column}", "component AS _component")
    joined_df = salted_join(df, labels_df, [column], "left").select(
        *df.columns, "_component"
    )
    return joined_df.withColumn(
        output_column or column, F.coalesce("_component", column)
    ).drop("_component")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, components = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": components})
