"""Connected components for duplicate and alias graphs: many small components and a few huge ones."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.joins import lookup_join
from claimflow.sources.scratch import materialize_with_metrics

CHUNK_EDGES = 250_000


class UnionFind:
    """Disjoint sets over ``range(size)``. ``root`` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[is_disjoint]]
            right = self.root[right[is_disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    ``edges`` holds undirected ``source``-``target`` pairs. In each iteration, every task contracts
    its edges chunk by chunk, labelling each node with the minimum node reachable in that chunk.
    Labels that share a node are connected to form the next, smaller graph. A node has at most one
    label per chunk, so neither a high-degree node's edges nor a huge component is ever collected in
    one task. Each iteration is materialized to the shared scratch directory. Edges with a null
    endpoint are ignored.
    """
    # Sorting makes chunks deterministic, so a retried task produces labels consistent with those
    # already read from its first attempt.
    edges = (
        edges.select("source", "target")
        .dropna()
        .sortWithinPartitions("target", "source")
    )
    node_type = edges.schema["source"].dataType.simpleString()
    min_label = F.col("labels")[0]
    other_labels = F.slice("labels", 2, F.size("labels"))
    iterations = []
    while True:
        chunk_labels_df = edges.mapInArrow(
            partial(_label_partition, chunk_edges),
            f"node {node_type}, label {node_type}",
        )
        labels_df = chunk_labels_df.groupBy("node").agg(
            F.sort_array(F.collect_set("label")).alias("labels")
        )
        labels_df, metrics = materialize_with_metrics(
            labels_df, "labels", edges=F.sum(F.size(other_labels))
        )
        iterations.append(labels_df.select("node", min_label.alias("component")))
        if not metrics["edges"]:
            break
        edges = labels_df.select(
            min_label.alias("source"), F.explode(other_labels).alias("target")
        )
        edges = _repartition_edges(
            edges, len(iterations), math.ceil(metrics["edges"] / chunk_edges)
        )

    components_df = iterations.pop()
    for previous_df in reversed(iterations):
        joined_df = lookup_join(
            previous_df, components_df.toDF("component", "later"), ["component"]
        )
        components_df = joined_df.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components_df


def with_component_leaders(
    nodes: DataFrame, edges: DataFrame, member_col: str
) -> DataFrame:
    """Add ``leader``, the minimum ``member_col`` of each component, to distinct ``node`` rows."""
    labelled_df = lookup_join(nodes, connected_components(edges), ["node"])
    connected_df = labelled_df.where("component IS NOT NULL")
    leaders_df = connected_df.groupBy("component").agg(
        F.min(member_col).alias("leader")
    )
    labelled_df = labelled_df.withColumn("component", F.coalesce("component", "node"))
    joined_df = lookup_join(labelled_df, leaders_df, ["component"]).drop("component")
    return joined_df.withColumn("leader", F.coalesce("leader", member_col))


def _repartition_edges(edges: DataFrame, seed: int, n_partitions: int) -> DataFrame:
    """Partition edges by a random endpoint, so that even a chain shrinks by a constant factor."""
    partition_key = F.least(
        *[F.xxhash64(F.lit(seed), endpoint) for endpoint in ("source", "target")]
    )
    partitioned_df = (
        edges.withColumn("owner", partition_key)
        .hint("rebalance", "owner")
        .coalesce(n_partitions)
    )
    return partitioned_df.sortWithinPartitions("owner", "source", "target").drop(
        "owner"
    )


def _label_partition(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, chunk_edges):
        endpoints = pa.chunked_array(chunk["source"].chunks + chunk["target"].chunks)
        nodes = endpoints.unique().sort()
        union_find = UnionFind(len(nodes))
        union_find.unite(*pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes.take(union_find.root)})


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        pending = table.to_batches() if len(table) else []
    if pending:
        yield pa.Table.from_batches(pending)
