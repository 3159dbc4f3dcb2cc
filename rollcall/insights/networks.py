"""Graph analysis of centers and accounts linked by shared admins, phones, devices and moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.insights.stays import get_approved_stays, moves
from rollcall.operators.communities import CONVERGENCE_TOLERANCE, detect_communities
from rollcall.operators.components import find_connected_groups
from rollcall.operators.edges import symmetrize_edges, assign_group_ids, relabel_edges
from rollcall.operators.pagerank import pagerank
from rollcall.runtime import stage
from rollcall.sources.tables import Source, Tables


def center_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each center to a chain: a connected component of centers linked by shared admins."""
    tables = Tables(spark, source)
    centers = tables.centers.select(F.col("id").alias("center_id"))
    components = find_connected_groups(
        tables.admins.join(centers, "center_id", "left_semi"), "center_id", "user_id"
    )
    return centers.join(components, "center_id", "left").select(
        "center_id",
        F.coalesce("group_id", "center_id").alias("chain_id"),
        F.coalesce("group_size", F.lit(1)).alias("chain_size"),
    )


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that share a phone number or device and may belong to the same household.

    Phone numbers are normalized to digits. Empty and all-zero values are placeholders and are ignored.
    """
    tables = Tables(spark, source)
    users = tables.users.withColumnRenamed("id", "user_id")
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    phones = users.select(
        "user_id", F.lit("phone").alias("sort"), phone_digits.alias("value")
    )
    user_workspaces = tables.workspaces.withColumnRenamed("user_pk", "user_id").join(
        users, "user_id", "left_semi"
    )
    identifiers = phones.union(
        user_workspaces.select("user_id", F.lit("device"), "device_id")
    )
    valid_df = identifiers.filter(F.col("value").rlike("[^0]"))
    return find_connected_groups(
        valid_df.withColumn("trait", F.concat_ws(":", "sort", "value")),
        "user_id",
        "trait",
    )


def center_move_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each center's PageRank in the graph of teacher moves between centers."""
    ranks = pagerank(
        _build_move_edges(get_approved_stays(Tables(spark, source), ["teacher"])),
        iterations,
        damping,
    )
    return ranks.toDF("center_id", "moves_in", "moves_out", "score")


def center_communities(
    spark: SparkSession, source: Source, tolerance: float = CONVERGENCE_TOLERANCE
) -> DataFrame:
    """Detect communities (local markets) in the graph of teacher and child moves between centers.

    Returns one row per center. ``community_id`` is the lowest center id in the community, and a center
    with no moves forms a singleton. ``moves_inside`` and ``moves_outside`` count its intra-community and
    inter-community moves in either direction. Moves to or from deleted centers are excluded. The search
    stops once a pass gains less modularity than ``tolerance``, so larger values stop it earlier.
    """
    tables = Tables(spark, source)
    centers = tables.centers.select(F.col("id").alias("node"))
    edges = _build_move_edges(get_approved_stays(tables))
    for endpoint in ("src", "dst"):
        edges = edges.join(centers.toDF(endpoint), endpoint, "left_semi")
    edges = stage(edges)

    labels = stage(detect_communities(edges, tolerance))
    is_same_community = F.col("src") == F.col("dst")
    move_counts = (
        relabel_edges(symmetrize_edges(edges).withColumn("node", F.col("src")), labels)
        .groupBy("node")
        .agg(
            F.sum(F.when(is_same_community, F.col("weight"))).alias("moves_inside"),
            F.sum(F.when(~is_same_community, F.col("weight"))).alias("moves_outside"),
        )
    )
    return centers.join(
        assign_group_ids(labels).join(move_counts, "node"), "node", "left"
    ).select(
        F.col("node").alias("center_id"),
        F.coalesce("group_id", "node").alias("community_id"),
        F.coalesce("group_size", F.lit(1)).alias("community_size"),
        F.zeroifnull("moves_inside").alias("moves_inside"),
        F.zeroifnull("moves_outside").alias("moves_outside"),
    )


def _build_move_edges(stays: DataFrame) -> DataFrame:
    endpoints = [
        F.col("from_center_id").alias("src"),
        F.col("to_center_id").alias("dst"),
    ]
    return moves(stays).groupBy(*endpoints).agg(F.count("*").alias("weight"))
