"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from editstream.operators.skew import salted_join
from editstream.session import materialize

EDGES_PER_TASK = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (`left`, `right`) pair in place; `roots` maps each item to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def find_connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` (source, target) with a representative node of its `component`.

    Uses randomized contraction with a combiner. Each task runs union-find on about `task_edges`
    edges at a time and emits the lowest-hash member of each node's local set as a candidate label.
    Every node takes its lowest-hash candidate, and edges between different labels form the next,
    smaller graph.
    """
    edges = materialize(edges.select("source", "target"))
    label_history = []
    while not edges.isEmpty():
        candidates = materialize(
            _compute_candidate_labels(edges, len(label_history), task_edges)
        )
        best_label = min_by("offer", "priority").alias("component")
        labels = materialize(candidates.groupBy("node").agg(best_label))
        label_history.append(labels)
        # Only the second join needs salting: a node has at most one candidate per task, but any
        # number of nodes can share a candidate.
        with_source = candidates.join(labels.toDF("node", "source"), "node")
        relabeled = salted_join(
            with_source,
            labels.toDF("offer", "target"),
            ["offer"],
            salt="node",
            sampled=candidates,
        )
        edges = materialize(
            relabeled.filter("source != target").select("source", "target").distinct()
        )
    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        final_labels = components.toDF("component", "final")
        components = salted_join(
            labels, final_labels, ["component"], "left", salt="node"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _compute_candidate_labels(
    edges: DataFrame, seed: int, task_edges: int
) -> DataFrame:
    def label_subgraph(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        endpoints = np.concatenate(columns[:2])
        hashes = np.concatenate(columns[2:])
        # XXH64 of one 64-bit integer is a bijection, so hashes uniquely identify nodes.
        priorities, first_idx, node_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = np.arange(len(first_idx))
        union_sets(roots, *np.split(node_idx, 2))
        candidates = {
            "node": nodes,
            "offer": nodes[roots],
            "priority": priorities[roots],
        }
        return pa.record_batch(candidates)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), task_edges):
                buffer.append(batch.slice(start, task_edges))
                if sum(map(len, buffer)) >= task_edges:
                    yield label_subgraph(buffer)
                    buffer = []
        if buffer:
            yield label_subgraph(buffer)

    hashes = (xxhash64(lit(seed), name).alias(f"{name}_hash") for name in edges.columns)
    return edges.select("*", *hashes).mapInArrow(
        label_partition, "node long, offer long, priority long"
    )
