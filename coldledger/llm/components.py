"""Connected components over integer node IDs, with a map-side merge before shuffling."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.operators.components import connected_components
from coldledger.runtime import register_pickle_by_value, stage

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list to its ``component``, identified by a member node.

    Upstream searches emit related edges together, so merging a bounded chunk within each task
    resolves most of them. Only edges between the results of different tasks are shuffled.
    """
    register_pickle_by_value()

    def merge_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]
        )
        nodes, node_indices = np.unique(edges, return_inverse=True)
        roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
        return pa.record_batch({"node": nodes, "root": nodes[roots]})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield merge_batches(buffer)
                buffer = []
        if buffer:
            yield merge_batches(buffer)

    edges_df = stage(edges_df.toDF("one", "other"))
    num_partitions = edges_df.count() // links_per_task + 1
    roots_df = stage(
        edges_df.coalesce(num_partitions).mapInArrow(
            merge_partition, "node bigint, root bigint"
        )
    )
    min_roots_df = stage(roots_df.groupBy("node").agg(F.min("root").alias("leader")))
    components_df = connected_components(
        roots_df.join(min_roots_df, "node").select("root", "leader")
    )
    return min_roots_df.join(
        components_df.toDF("leader", "component"), "leader", "left"
    ).selectExpr("node", "coalesce(component, leader) AS component")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Indices are 0-based."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent
