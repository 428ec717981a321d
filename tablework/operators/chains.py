"""Pointer jumping: traverse chains of any length in a logarithmic number of joins."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tablework.operators.skew import get_hot_key_threshold, lookup_join
from tablework.staging import stage, staged_result

_HOPS_PER_PASS = 3


@staged_result
def trace_roots(nodes: DataFrame) -> DataFrame:
    """Trace each (node, parent, weight) row to its root, the first node with no known parent.

    Returns node and weight plus ``root``, ``root_parent`` (the root's dangling parent reference,
    if any), ``depth`` (the number of hops) and ``weight_above`` (the total ancestor weight). All
    four are null if the path leads into a cycle. Each iteration quadruples the distance covered.
    """
    nodes = stage(nodes)
    parents = nodes.selectExpr(
        "node AS parent", "weight AS parent_weight", "true AS known"
    )
    paths = lookup_join(nodes, parents, ["parent"]).selectExpr(
        "node",
        "weight",
        "IF(known, parent, node) AS root",
        "IF(known, NULL, parent) AS root_parent",
        "IF(known, 1L, 0L) AS depth",
        "IF(known, parent_weight, 0) AS weight_above",
        "known IS NULL AS arrived",
    )
    # Depths are contiguous, so if an iteration resolves no path, the rest all lead into cycles.
    unresolved_count = None
    while True:
        paths = stage(_extend_walks(paths))
        previous_count = unresolved_count
        unresolved_count = paths.where("NOT arrived").count()
        if unresolved_count in (0, previous_count):
            break
    result_columns = ("root", "root_parent", "depth", "weight_above")
    return paths.selectExpr(
        "node",
        "weight",
        *(f"IF(arrived, {name}, NULL) AS {name}" for name in result_columns),
    )


def _extend_walks(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by repeatedly appending the path that starts at its endpoint."""
    next_paths = paths.select(col("node").alias("root"), struct("*").alias("onward"))
    unresolved = paths.where("NOT arrived")
    for _ in range(_HOPS_PER_PASS):
        # A root's own path is empty, so appending it only sets the arrived flag.
        unresolved = lookup_join(unresolved, next_paths, ["root"], "inner").selectExpr(
            "node",
            "weight",
            "onward.root",
            "onward.root_parent",
            "depth + onward.depth AS depth",
            "try_add(weight_above, onward.weight_above) AS weight_above",
            "onward.arrived",
        )
    return paths.where("arrived").unionByName(unresolved)


@staged_result
def path_from_first(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nodes visited for each key by following ``next`` from node 1.

    Each key's nodes must be numbered consecutively from 1, with ``next`` greater than ``node``.
    Nodes are partitioned into blocks of bounded size. Tasks compute each node's exit from its
    block, pointer doubling over those exits finds the path's entry into each block, and tasks then
    traverse each block from its entry node.
    """
    block_size = get_hot_key_threshold(links.sparkSession)
    node_key = [*keys, "node"]
    links = stage(
        links.selectExpr(*node_key, "next", f"node DIV {block_size} AS block")
    )
    last_block = links.agg(F.max("block")).first()[0] or 0

    exits = links.groupBy(*keys, "block").applyInPandas(_find_block_exits, links.schema)
    jumps = stage(exits.drop("block"))
    entry_nodes = links.where("node = 1").select(*node_key)
    for _ in range(last_block.bit_length()):
        reached = jumps.join(entry_nodes, node_key, "left_semi").selectExpr(
            *keys, "next AS node"
        )
        entry_nodes = stage(entry_nodes.unionByName(reached))
        # Prune nodes that are neither on the path nor a jump target; they cannot affect the result.
        active_nodes = entry_nodes.unionByName(
            jumps.selectExpr(*keys, "next AS node")
        ).distinct()
        next_jumps = jumps.selectExpr(*keys, "node AS next", "next AS beyond")
        doubled = lookup_join(
            jumps.join(active_nodes, node_key, "left_semi"),
            next_jumps,
            [*keys, "next"],
            "inner",
        )
        jumps = stage(doubled.selectExpr(*node_key, "beyond AS next"))

    flagged = links.join(entry_nodes.withColumn("entry", lit(True)), node_key, "left")
    visited = flagged.groupBy(*keys, "block").applyInPandas(_walk_block, flagged.schema)
    return visited.select(*node_key)


def _find_block_exits(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("node")
    first_node = block["node"].iloc[0]
    exits = block["next"].to_numpy() - first_node
    while (unresolved := np.flatnonzero(exits < len(exits))).size:
        exits[unresolved] = exits[exits[unresolved]]
    return block.assign(next=exits + first_node)


def _walk_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("node")
    next_indices = (block["next"] - block["node"].iloc[0]).tolist()
    index = min(np.flatnonzero(block["entry"].notna()), default=len(next_indices))
    visited = []
    while index < len(next_indices):
        visited.append(index)
        index = next_indices[index]
    return block.iloc[visited]
