"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.counting import column_sum
from rollcall.operators.joins import repeated_join, salted_join
from rollcall.runtime import materialize, stage


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over ``edges`` (``src``, ``dst``, ``weight``), starting from uniform scores.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``; the scores sum to 1. The scores of
    dangling nodes (no outgoing edges) are redistributed uniformly. That mass is derived from what was not
    propagated along edges, so it costs one sum per iteration. The edges are shuffled once for all iterations.
    """
    edges = stage(edges)
    nodes = stage(_degrees(edges))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))

    out_weights = nodes.select(F.col("node").alias("src"), "weight_out")
    edges_with_totals = salted_join(edges, out_weights, ["src"])
    # Zero-weight self-loops keep nodes with no incoming edges in the result of every iteration.
    self_loops = nodes.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("share"),
    )
    transitions = stage(
        self_loops.union(
            edges_with_totals.select(
                "src", "dst", F.col("weight") / F.col("weight_out")
            )
        )
    )

    scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
    with repeated_join(transitions, ["src"]) as join_transitions:
        for _ in range(iterations):
            contributions = join_transitions(scores.withColumnRenamed("node", "src"))
            contribution_sums = contributions.groupBy("dst").agg(
                (damping * F.sum(F.col("share") * F.col("score"))).alias("inflow")
            )
            inflow = materialize(contribution_sums)
            base_score = (1 - column_sum(inflow, "inflow")) / node_count
            scores = inflow.select(
                F.col("dst").alias("node"),
                (F.col("inflow") + base_score).alias("score"),
            )
    return nodes.join(scores, "node")


def _degrees(edges: DataFrame) -> DataFrame:
    zero = F.lit(0)
    incoming = edges.select(
        F.col("dst").alias("node"), F.col("weight").alias("in"), zero.alias("out")
    )
    endpoints = incoming.union(edges.select("src", zero, "weight"))
    return endpoints.groupBy("node").agg(
        F.sum("in").alias("weight_in"), F.sum("out").alias("weight_out")
    )
