"""Connected components by randomized contraction.

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours, using a new hash each time. The graph shrinks by a constant fraction per iteration on
average, so even a long chain converges in a logarithmic number of increasingly cheap iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis"). Only min aggregations and
equi-joins are used; no adjacency list is built, so high-degree nodes need no special handling.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from streamwatch.workspace import materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the undirected edges (``a``, ``b``).

    Node IDs are strings. Each component is labelled with the ID of an arbitrary member.
    """
    with scratch(edges.sparkSession) as checkpoint:
        mappings = []
        for iteration in count():
            mappings.append(
                checkpoint(_choose_leaders(edges, iteration), "component-merges")
            )
            edges = checkpoint(_contract_edges(edges, mappings[-1]), "component-edges")
            if edges.isEmpty():
                break
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = mapping.join(
                labels.toDF("component", "final"), "component", "left"
            ).select("node", coalesce("final", "component").alias("component"))
        return materialize(labels, "components")


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def build_rank_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(iteration), node_col).alias("rank"),
            col(node_col).alias("name"),
        )

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(build_rank_key("a"), build_rank_key("b")).alias("leader"),
        )
        .groupBy("node")
        .agg(F.min("leader")["name"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        mapped_edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
