"""Connected components by iterative graph contraction.

The method is local contraction, from Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.counting import filter_not_null
from rollcall.operators.edges import (
    symmetrize_edges,
    resolve_final_labels,
    assign_group_ids,
    relabel_edges,
)
from rollcall.operators.joins import salted_join
from rollcall.runtime import stage


def find_connected_groups(
    memberships: DataFrame, member_col: str, key_col: str
) -> DataFrame:
    """Group members that share a key, directly or transitively. Null keys are ignored.

    Returns ``member_col``, ``group_id`` (the group's minimum member) and ``group_size`` for every member
    of a group of two or more. A key's members are linked to its minimum member rather than pairwise,
    so a key with n members produces n edges.
    """
    pairs = stage(
        filter_not_null(memberships, member_col, key_col).select(
            F.col(member_col).alias("src"), key_col
        )
    )
    member_bounds = pairs.groupBy(key_col).agg(
        F.min("src").alias("dst"), F.max("src").alias("_highest")
    )
    shared_keys = member_bounds.filter(F.col("dst") < F.col("_highest"))
    labels = stage(
        find_connected_components(salted_join(pairs, shared_keys, [key_col]))
    )
    return assign_group_ids(labels).withColumnRenamed("node", member_col)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``node`` a component ``label``, which is the ID of a node in that component.

    Each iteration merges nodes into nearby leaders and continues on the contracted graph until no
    edges remain. Even a long path needs only a logarithmic number of iterations.
    """
    levels: list[DataFrame] = []
    remaining_edges = stage(_normalize_edges(edges))
    while not levels or not remaining_edges.isEmpty():
        levels.append(stage(_assign_leaders(remaining_edges, seed=len(levels))))
        remaining_edges = stage(
            _normalize_edges(relabel_edges(remaining_edges, levels[-1]))
        )
    return resolve_final_labels(levels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.filter(F.col("src") < F.col("dst")).distinct()


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest hash within two hops.

    Nodes are ranked by hash rather than ID, because a path with increasing IDs would contract only at one end.
    """

    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    arcs = symmetrize_edges(edges)
    min_hash_node = F.when(hash_node("src") < hash_node("dst"), F.col("src")).otherwise(
        F.col("dst")
    )
    one_hop = arcs.groupBy("dst").agg(
        F.min_by(min_hash_node, hash_node(min_hash_node)).alias("label")
    )
    two_hops = salted_join(arcs, one_hop, ["dst"]).groupBy(F.col("src").alias("node"))
    return two_hops.agg(F.min_by("label", hash_node("label")).alias("label"))
