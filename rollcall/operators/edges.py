"""Helpers for graphs stored as edge list DataFrames with ``src`` and ``dst`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import salted_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(directions), *edges.drop("src", "dst").columns)


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with the ``label`` of that ``node``."""
    for endpoint in ("src", "dst"):
        lookup = labels.select(F.col("node").alias(endpoint), "label")
        edges = (
            edges.join(lookup, endpoint)
            .withColumn(endpoint, F.col("label"))
            .drop("label")
        )
    return edges


def resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's final label, where each level relabels the labels of the previous level.

    A label missing from the next level is final. Levels get progressively smaller, so they are joined
    in reverse order and the largest is read only once.
    """

    def compose_labels(resolved: DataFrame, level: DataFrame) -> DataFrame:
        lookup = resolved.select(
            F.col("node").alias("label"), F.col("label").alias("_onward")
        )
        joined = level.join(lookup, "label", "left")
        return joined.select("node", F.coalesce("_onward", "label").alias("label"))

    return reduce(compose_labels, reversed(levels)).select("node", "label")


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``group_id`` (the minimum node sharing its label) and ``group_size``."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(labels, groups, ["label"]).drop("label")
