"""Link matching members within arbitrarily large groups without materializing all pairs.

Each group is partitioned into blocks of bounded weight, and a task processes a *tile* of one or two
blocks. Within a tile, only members of different components are compared, and only links that merge
two components are emitted. ``link_around_hubs`` connects most of a near-duplicate group in a single
pass; ``link_remainder`` then compares the remaining components, so no link is missed.

Members have ``group``, ``node``, ``component`` and a positive integer ``weight``. Comparisons use
``payload``, ``size`` and ``centrality``, and run in descending order of centrality.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from streamwatch.llm.batches import Batches, iter_sorted_groups, map_batches

Matches = Callable[[int, np.ndarray], np.ndarray]
"""Compares one row of a tile with candidate rows and returns a boolean mask of matches."""

Matcher = Callable[[pa.Array, np.ndarray], Matches]
"""Builds a tile's ``Matches`` function from its payloads and sizes."""

_LINKS_PER_BATCH = 10_000


def find_group_hubs(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each multi-member group with its block count and hub (its most central member)."""
    groups = members.groupBy("group").agg(
        count("*").alias("n_members"),
        ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.max(struct("centrality", "node"))["node"].alias("hub"),
    )
    return groups.filter("n_members > 1")


def link_around_hubs(
    members: DataFrame, groups: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return links (``a``, ``b``) between matching members within each block.

    Each group's hub, from ``find_group_hubs``, is replicated to all of the group's blocks.
    """
    hub_blocks = when(col("node") == col("hub"), _index_sequence("blocks"))
    tiled = members.join(groups, "group").select(
        "*",
        explode(hub_blocks.otherwise(array(_assign_block("blocks")))).alias("block"),
    )
    role_cols = dict.fromkeys(["is_probe", "is_target", "is_outsider"], lit(True))
    return _link_tiles(
        tiled.withColumns({"tile": xxhash64("group", "block"), **role_cols}), matcher
    )


def find_unmerged_groups(
    members: DataFrame, block_weight: int, is_required: Column | bool = True
) -> DataFrame:
    """Return groups with multiple components and at least one member satisfying ``is_required``.

    Each row includes the group's largest component by weight and its block counts.
    """
    components = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight"), bool_or(lit(is_required)).alias("has_needed")
    )
    groups = components.groupBy("group").agg(
        bool_or("has_needed").alias("has_needed"),
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.sum("weight") / block_weight).alias("blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "outsider_blocks"
        ),
    )
    return groups.filter("has_needed AND outsider_blocks > 0")


def link_remainder(
    members: DataFrame, groups: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return links (``a``, ``b``) between components that have matching members.

    ``groups`` comes from ``find_unmerged_groups``. Each block of outsiders (members outside the
    group's largest component by weight) is compared with every block of the group.
    """
    is_outsider = col("component") != col("main")
    probe_block = _assign_block("outsider_blocks")
    target_block = _assign_block("blocks")

    def make_cell(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    target_cells = transform(
        _index_sequence("outsider_blocks"), lambda row: make_cell(row, target_block)
    )
    probe_cells = transform(
        _index_sequence("blocks"), lambda column: make_cell(probe_block, column)
    )
    probe_only_cells = F.filter(
        probe_cells, lambda cell: cell["column"] != target_block
    )
    cells = when(is_outsider, concat(target_cells, probe_only_cells)).otherwise(
        target_cells
    )
    tiled = (
        members.select("group", "node", "component")
        .join(groups, "group")
        .join(payloads.select("node", "payload", "size", "centrality"), "node")
        .select("*", inline(cells))
    )
    tile_cols = {
        "tile": xxhash64("group", "row", "column"),
        "is_probe": is_outsider & (col("row") == probe_block),
        "is_target": col("column") == target_block,
        "is_outsider": is_outsider,
    }
    return _link_tiles(tiled.withColumns(tile_cols), matcher)


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _assign_block(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _link_tiles(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    ordered = tiled.repartition("tile").sortWithinPartitions(
        "tile", desc("centrality"), "node"
    )
    projected = ordered.select(
        "tile", "component", "is_probe", "is_target", "is_outsider", "payload", "size"
    )
    return map_batches(projected, partial(_spanning_links, matcher), "a long, b long")


def _spanning_links(matcher: Matcher, batches: Batches) -> Batches:
    links: dict[str, list[int]] = {"a": [], "b": []}
    for _, tile_batches in iter_sorted_groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        match_fn = matcher(tile["payload"], tile["size"].to_numpy())
        components, is_probe, is_target, is_outsider = (
            tile[name].to_numpy(zero_copy_only=False, writable=True)
            for name in ("component", "is_probe", "is_target", "is_outsider")
        )
        # All tiles share a sort order, so only the earlier of two outsiders needs to probe.
        target_ranks = (
            np.where(is_outsider, np.arange(len(tile)), len(tile)) * is_target
        )
        for row in np.flatnonzero(is_probe):
            candidates = np.flatnonzero(
                (target_ranks > row) & (components != components[row])
            )
            if len(candidates) and (is_match := match_fn(row, candidates)).any():
                merged = np.unique(components[candidates[is_match]])
                components[np.isin(components, merged)] = components[row]
                links["a"] += [int(components[row])] * len(merged)
                links["b"] += merged.tolist()
        if len(links["a"]) >= _LINKS_PER_BATCH:
            yield pa.record_batch(links)
            links = {"a": [], "b": []}
    if links["a"]:
        yield pa.record_batch(links)
