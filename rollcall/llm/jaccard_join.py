"""Jaccard similarity self-join on word shingles, using MinHash LSH with Bayesian candidate pruning.

1. Documents with identical word sequences are deduplicated into one node, which gets a MinHash signature.
2. Nodes that share an LSH bucket are candidate pairs. Their signatures are compared incrementally, and a pair is
   pruned as soon as it is too unlikely to reach the threshold. The remaining pairs form candidate components.
3. Only then are texts shuffled, by candidate component, to verify the remaining pairs with exact Jaccard similarity.

Buckets and components of any size are split into bounded-size tiles (pairs of blocks). Node pairs are materialised
only within a tile, which emits each node's link count and one spanning forest edge. Clustering n distinct
near-duplicates takes O(n) work, since nodes already known to be connected are not compared again. Counting their
links takes O(n^2) comparisons, distributed over as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_batches, map_groups
from rollcall.llm.corpus import (
    KEY_COLUMNS,
    join_document_rows,
    build_key_columns,
    text_or_empty,
)
from rollcall.llm.minhash import (
    SIGNATURE_DTYPE,
    VALUES_PER_BAND,
    SimilarityConfig,
    label_connected_components,
    words_of,
)
from rollcall.operators.components import find_connected_components
from rollcall.operators.joins import join_lookup_table, salted_join
from rollcall.runtime import stage

# Approximate upper bounds on block size. Each tile holds two blocks.
_NODES_PER_BLOCK = 700
_WORDS_PER_BLOCK = 400_000

_TILE_KEYS = ["group", "low_block", "high_block"]

# A tile sorted by block and node, plus the left and right row indices of its pairs.
TilePairs = tuple[pa.Table, np.ndarray, np.ndarray]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns one row per document: ``KEY_COLUMNS``, ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates. A cluster
    is a connected component of linked documents. The document with the smallest id (nulls last) provides the
    ``class_id`` and is marked ``kept``. Words are compared in lower case. A text shorter than one shingle, including a
    null or empty one, links only to texts with the same words. Duplicate rows count once. Disabling ``count_links``
    omits ``n_links`` and makes large clusters much cheaper to process.
    """
    sketches = stage(_compute_sketches(docs, similarity))
    doc_nodes = sketches.select(*KEY_COLUMNS, "doc_id", "node").distinct()
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *KEY_COLUMNS)
    node_stats = doc_nodes.groupBy("node").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    nodes = stage(
        sketches.select("node", "words", "signature")
        .distinct()
        .join(node_stats, "node")
    )

    candidate_components = stage(
        find_connected_components(_build_candidate_edges(nodes, similarity))
    )
    links = stage(
        _verify_candidate_links(
            docs, nodes, candidate_components, similarity, count_links
        )
    )
    link_counts = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    labelled_nodes = stage(
        nodes.join(link_counts, "node", "left")
        .join(find_connected_components(links), "node", "left")
        .select(
            "node",
            "first",
            "copies",
            F.coalesce("label", "node").alias("label"),
            (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
        )
    )
    clusters = labelled_nodes.groupBy("label").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    node_clusters = salted_join(
        labelled_nodes.select("node", "label", "n_links"), clusters, ["label"]
    )
    return salted_join(doc_nodes, node_clusters, ["node"]).select(
        *KEY_COLUMNS,
        "doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        *(["n_links"] if count_links else []),
        (sort_key == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per cluster found by ``cluster_near_duplicates``."""
    clusters = cluster_near_duplicates(docs, similarity, count_links=False)
    return join_document_rows(
        docs, clusters.filter("kept").select(*KEY_COLUMNS)
    ).select("row.*")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        columns = {name: batch[name] for name in [*KEY_COLUMNS, "doc_id"]} | {
            "node": [],
            "words": [],
            "signature": [],
        }
        for words in map(words_of, batch["text"].to_pylist()):
            columns["node"].append(xxhash.xxh3_128_digest(b" ".join(words)))
            columns["words"].append(len(words))
            columns["signature"].append(similarity.signature(words))
        return columns

    texts = docs.select(
        *build_key_columns(),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    schema = "key_id long, key_hash long, doc_id long, node binary, words int, signature binary"
    return map_batches(texts, sketch_batch, schema)


def _build_candidate_edges(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build edges with the same connected components as the LSH candidate pairs that survive pruning."""
    band_bytes = VALUES_PER_BAND * SIGNATURE_DTYPE.itemsize
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket_key = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = banded.select("node", bucket_key.alias("group"))
    # Near-duplicates collide in most bands, so deduplicate buckets with identical members.
    buckets = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
        )
        .filter(F.col("size") > 1)
        .groupBy("size", "membership")
        .agg(F.min("group").alias("group"))
        .select("group", F.ceil(F.col("size") / _NODES_PER_BLOCK).alias("blocks"))
    )

    # Join signatures last to avoid shuffling them once per band for the many nodes that have no candidates.
    def with_signatures(assignments: DataFrame) -> DataFrame:
        return assignments.join(nodes.select("node", "signature"), "node")

    candidates = join_lookup_table(members, buckets, ["group"])
    return _build_spanning_edges(
        candidates,
        with_signatures,
        partial(_find_candidate_pairs, similarity=similarity),
    )


def _verify_candidate_links(
    docs: DataFrame,
    nodes: DataFrame,
    candidate_components: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Verify candidate pairs using exact Jaccard similarity.

    For each tile, returns its linked nodes (``src``), a node in the same component (``dst``) and the link count
    (``partners``, which is 0 unless ``count_links`` is set).
    """
    members = stage(
        nodes.join(candidate_components.withColumnRenamed("label", "group"), "node")
    )
    required_blocks = F.greatest(
        F.count("*") / _NODES_PER_BLOCK, F.sum("words") / _WORDS_PER_BLOCK
    )
    block_counts = members.groupBy("group").agg(F.ceil(required_blocks).alias("blocks"))
    grouped_nodes = salted_join(
        members.select("node", "group"), block_counts, ["group"]
    )
    node_metadata = members.select(
        *(f"first.{name}" for name in KEY_COLUMNS), "node", "signature", "copies"
    )
    texts = docs.select(*build_key_columns(), text_or_empty().alias("text"))

    def with_texts(assignments: DataFrame) -> DataFrame:
        return (
            join_lookup_table(
                texts, assignments.join(node_metadata, "node"), KEY_COLUMNS
            )
            .drop(*KEY_COLUMNS)
            .distinct()
        )

    def find_similar_pairs(tile: pa.Table) -> TilePairs:
        tile, src, dst = _find_candidate_pairs(tile, similarity)
        is_similar = similarity.reach_threshold(tile["text"].to_pylist(), src, dst)
        return tile, src[is_similar], dst[is_similar]

    def count_tile_links(tile: pa.Table) -> dict:
        tile, src, dst = find_similar_pairs(tile)
        doc_counts = tile["copies"].to_numpy()
        degrees = np.bincount(src, doc_counts[dst], len(tile)) + np.bincount(
            dst, doc_counts[src], len(tile)
        )
        linked_rows = np.flatnonzero(degrees)
        roots = label_connected_components(len(tile), src, dst)[linked_rows]
        link_counts = degrees[linked_rows].astype(np.int64)
        return {
            "src": tile["node"].take(linked_rows),
            "dst": tile["node"].take(roots),
            "partners": link_counts,
        }

    if not count_links:
        return _build_spanning_edges(
            grouped_nodes, with_texts, find_similar_pairs
        ).withColumn("partners", F.lit(0))
    tiles = _replicate_to_tiles(
        with_texts(grouped_nodes).withColumns(
            {"block": _assign_block("blocks"), "open_blocks": F.col("blocks")}
        )
    )
    return map_groups(
        tiles, _TILE_KEYS, count_tile_links, "src binary, dst binary, partners long"
    )


def _build_spanning_edges(
    members: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    find_pairs: Callable[[pa.Table], TilePairs],
) -> DataFrame:
    """Build edges with the same connected components as evaluating every tile would produce.

    ``enrich`` adds the columns that ``find_pairs`` reads.

    The first pass compares each group's first block with every block. Nodes that this connects to the group's first
    node are marked ``anchored`` and need not be compared with each other. The second pass compares only unanchored
    nodes with the rest, so no link between two components is missed.
    """

    def build_tile_forest(tile: pa.Table) -> dict:
        tile, src, dst = find_pairs(tile)
        roots = label_connected_components(len(tile), src, dst)
        block_ids = tile["block"].to_numpy()
        output_rows = np.flatnonzero((roots != np.arange(len(tile))) | (block_ids > 0))
        edges = {
            "src": tile["node"].take(output_rows),
            "dst": tile["node"].take(roots[output_rows]),
        }
        block_columns = {
            name: tile[name].take(output_rows) for name in ("group", "blocks", "block")
        }
        return (
            edges
            | block_columns
            | {"anchored": (roots[output_rows] == 0) & (block_ids[0] == 0)}
        )

    def compare_blocks(assignments: DataFrame) -> DataFrame:
        schema = f"src binary, dst binary, group {dict(members.dtypes)['group']}, blocks long, block long"
        return map_groups(
            _replicate_to_tiles(enrich(assignments)),
            _TILE_KEYS,
            build_tile_forest,
            f"{schema}, anchored boolean",
        )

    first_pass = stage(
        compare_blocks(
            members.withColumns(
                {"block": _assign_block("blocks"), "open_blocks": F.lit(1)}
            )
        )
    )
    remaining = first_pass.filter(F.col("block") > 0)
    anchored_fraction = F.avg(F.col("anchored").cast("int"))
    num_blocks = F.max("blocks")
    block_counts = remaining.groupBy("group").agg(
        F.ceil((1 - anchored_fraction) * num_blocks).alias("open_blocks"),
        F.ceil(anchored_fraction * num_blocks).alias("closed_blocks"),
    )
    block_counts = stage(block_counts.filter(F.col("open_blocks") > 0))
    if block_counts.isEmpty():
        return first_pass.select("src", "dst")
    block_id = F.when(
        F.col("anchored"), F.col("open_blocks") + _assign_block("closed_blocks")
    ).otherwise(_assign_block("open_blocks"))
    assignments = salted_join(
        remaining.select("group", F.col("src").alias("node"), "anchored"),
        block_counts,
        ["group"],
    )
    second_pass = compare_blocks(
        assignments.withColumns(
            {"block": block_id, "blocks": F.col("open_blocks") + F.col("closed_blocks")}
        )
    )
    return first_pass.select("src", "dst").union(second_pass.select("src", "dst"))


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each node to every tile that includes its ``block``.

    The first ``open_blocks`` blocks of a group are paired with all of its ``blocks``.
    """
    num_tiles = F.when(
        F.col("block") < F.col("open_blocks"), F.col("blocks")
    ).otherwise(F.col("open_blocks"))
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return replicated.withColumns(tile_columns).drop("open_blocks", "other")


def _find_candidate_pairs(tile: pa.Table, similarity: SimilarityConfig) -> TilePairs:
    """Return the sorted tile and its pairs that survive pruning. Each pair belongs to exactly one tile."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), SIGNATURE_DTYPE
    ).reshape(len(tile), -1)
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )
    return tile, *similarity.surviving_pairs(signatures, left, right)
