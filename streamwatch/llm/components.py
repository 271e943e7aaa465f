"""Connected components of a graph with integer node ids.

In each iteration, every task finds the components of its local edges and labels each with one of
its nodes. Labels that share a node form the edges of the next, contracted graph. The label is the
node with the lowest hash, reseeded per iteration, so even a long chain shrinks by a constant factor
each time. Edges are never grouped by node, so even a node with a third of all edges causes no skew.
"""

from __future__ import annotations

from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
)

from streamwatch.llm.arrays import mix64
from streamwatch.llm.batches import Batches, map_batches
from streamwatch.workspace import Store

_BATCHES_PER_CHUNK = 100


def merge_components(df: DataFrame, edges: DataFrame, store: Store) -> DataFrame:
    """Relabel ``component`` so that components connected by edges (``a``, ``b``) share one label.

    The resulting label is an arbitrary one of the merged labels.
    """
    label_mappings = []
    for step in count():
        # Sort so that a retried task splits its edges into the same chunks.
        edges = edges.sortWithinPartitions("a", "b")
        local_labels = map_batches(
            edges,
            partial(_label_local_components, step),
            "node long, rank long, name long",
        )
        ranked_labels = sort_array(collect_set(struct("rank", "name")))["name"]
        nodes = store(
            local_labels.groupBy("node").agg(ranked_labels.alias("names")),
            "component-step",
        )
        first_label = col("names")[0]
        label_mappings.append(nodes.select("node", first_label.alias("component")))
        other_labels = F.slice("names", 2, size("names"))
        edges = nodes.select(first_label.alias("a"), explode(other_labels).alias("b"))
        if edges.isEmpty():
            break
    label_mapping = label_mappings.pop()
    for previous_mapping in reversed(label_mappings):
        label_mapping = _relabel_components(previous_mapping, label_mapping)
    return _relabel_components(df, label_mapping)


def _relabel_components(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.toDF("component", "new_name"), "component", "left")
    return joined.withColumn("component", coalesce("new_name", "component")).select(
        df.columns
    )


def _label_local_components(step: int, batches: Batches) -> Batches:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.concat_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        ranks = mix64(mix64(nodes) + np.uint64(step)).view(np.int64)
        by_rank = np.argsort(ranks)
        roots = by_rank[
            _find_component_roots(
                len(nodes), *np.argsort(by_rank)[endpoints.reshape(2, -1)]
            )
        ]
        yield pa.record_batch(
            {"node": nodes[by_rank], "rank": ranks[roots], "name": nodes[roots]}
        )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find: hook roots to their lowest neighbour and compress paths until convergence."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        crosses_components = roots[src] != roots[dst]
        src = roots[src[crosses_components]]
        dst = roots[dst[crosses_components]]
    return roots
