"""Community detection by modularity optimization.

Implements the Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008)
with synchronous node updates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.counting import column_sum
from rollcall.operators.edges import (
    symmetrize_edges,
    resolve_final_labels,
    relabel_edges,
)
from rollcall.operators.joins import repeated_join
from rollcall.runtime import stage

# Modularity gains below this are floating-point noise.
CONVERGENCE_TOLERANCE = 1e-9


def detect_communities(
    edges: DataFrame, tolerance: float = CONVERGENCE_TOLERANCE
) -> DataFrame:
    """Assign a community ``label`` to each ``node`` in ``edges`` (``src``, ``dst``, ``weight``).

    Edges are treated as undirected. Nodes move between communities while modularity improves by more
    than ``tolerance``; then each community is contracted to a node and the process repeats. Modularity
    cannot exceed 1, so both loops terminate. By default they run to convergence.
    """
    arcs = stage(_sum_weights(symmetrize_edges(edges)))
    total_weight = arcs.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return arcs.select(
            F.col("src").alias("node"), F.col("src").alias("label")
        ).distinct()

    levels = []
    while True:
        labels, gain = _optimize_modularity(arcs, total_weight, tolerance)
        levels.append(labels)
        if gain <= tolerance:
            return resolve_final_labels(levels)
        arcs = stage(_sum_weights(relabel_edges(arcs, labels)))


def _sum_weights(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _optimize_modularity(
    arcs: DataFrame, total_weight: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run local move passes from singleton communities; return the best labels found and the modularity gain."""
    degrees = arcs.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    labels = stage(degrees.withColumn("label", F.col("node")))
    with repeated_join(arcs, ["dst"]) as join_arcs:
        candidate_labels, initial_modularity = _run_local_move_pass(
            join_arcs, labels, total_weight
        )
        modularity = initial_modularity
        while True:
            next_labels, candidate_modularity = _run_local_move_pass(
                join_arcs, candidate_labels, total_weight
            )
            gain = candidate_modularity - modularity
            if gain > 0:
                labels, modularity = candidate_labels, candidate_modularity
            if gain <= tolerance:
                return labels, modularity - initial_modularity
            candidate_labels = next_labels


def _run_local_move_pass(
    join_arcs: Callable[[DataFrame], DataFrame], labels: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Move each node to its best neighbouring community; return the new labels and the input labels' modularity."""
    neighbours = join_arcs(
        labels.select(F.col("node").alias("dst"), F.col("label").alias("option"))
    )
    non_loop_weight = F.when(F.col("src") != F.col("dst"), F.col("weight")).otherwise(0)
    link_weights = (
        neighbours.select(
            F.col("src").alias("node"),
            "option",
            "weight",
            non_loop_weight.alias("pull"),
        )
        .union(labels.select("node", "label", F.lit(0), F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"), F.sum("pull").alias("pull"))
    )
    community_degrees = labels.groupBy(F.col("label").alias("option")).agg(
        F.sum("degree").alias("size")
    )
    # A separate shuffle on each side lets Spark split skewed join partitions for very large communities.
    candidates = link_weights.join(community_degrees.hint("rebalance"), "option").join(
        labels, "node"
    )

    is_current = F.col("option") == F.col("label")
    degree_share = F.col("degree") / total_weight
    gain = F.col("pull") - degree_share * (
        F.col("size") - F.when(is_current, F.col("degree")).otherwise(0)
    )
    community = F.struct("size", F.xxhash64("option").alias("lot"), "option")
    best_moves = candidates.groupBy("node", "degree").agg(
        F.max_by(community, F.struct(gain, is_current, community)).alias("best"),
        F.max_by(community, is_current).alias("own"),
        F.sum(F.when(is_current, F.col("weight") - degree_share * F.col("size"))).alias(
            "surplus"
        ),
    )
    # A singleton may only join a larger community; otherwise two singletons would just swap labels.
    can_move = (F.col("own.size") > F.col("degree")) | (F.col("best") > F.col("own"))
    new_label = F.when(can_move, F.col("best.option")).otherwise(F.col("own.option"))
    updated_labels = stage(
        best_moves.select("node", "degree", new_label.alias("label"), "surplus")
    )
    return (
        updated_labels.drop("surplus"),
        column_sum(updated_labels, "surplus") / total_weight,
    )
