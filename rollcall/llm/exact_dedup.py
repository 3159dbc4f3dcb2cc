"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block a unique integer id (``name``).
Adjacent ids are then paired and the pairs assigned new ids, halving each document until a single id remains.
Value hashes are used only for bucketing, so collisions cannot cause false matches. The text is shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    KEY_COLUMNS,
    join_document_rows,
    build_key_columns,
    text_or_empty,
)
from rollcall.llm.expressions import ascii_lower, split_byte_blocks
from rollcall.operators.joins import join_lookup_table, salted_join
from rollcall.runtime import stage

BLOCK_BYTES = 2048

_BUCKETS = 1 << 40
_ROWS_PER_PART = 500
_MAX_PARTS = 4096
# Only this many of the largest buckets are salted. Any other holds under 0.01% of the rows and is sorted in one task.
_MAX_SPLIT_BUCKETS = 10_000

_DOCUMENT_COLUMNS = [*KEY_COLUMNS, "doc_id"]


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per document with its ``KEY_COLUMNS``, ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are duplicates if they match after ASCII lowercasing; null equals empty. Exactly one document per group
    is kept: the one with the largest id, with null ids ranked lowest. Rows with the same id and text count once.
    """
    content_ids = stage(compute_content_ids(docs, block_bytes))
    priority = F.struct("doc_id", "key_hash")
    groups = content_ids.groupBy("level", "name").agg(
        F.max(priority).alias("keeper"), F.count("*").alias("group_size")
    )
    return salted_join(content_ids, groups, ["level", "name"]).select(
        *_DOCUMENT_COLUMNS,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (priority == F.col("keeper")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one unchanged row for each document that ``find_exact_duplicates`` keeps."""
    return join_document_rows(
        docs,
        find_exact_duplicates(docs, block_bytes).filter("kept").select(*KEY_COLUMNS),
    ).select("row.*")


def compute_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's final id (``name``) and its ``level``. Both match if and only if texts are duplicates."""
    blocks = docs.select(
        *build_key_columns(),
        "doc_id",
        split_byte_blocks(ascii_lower(text_or_empty()), block_bytes).alias("blocks"),
    )
    block_ids = _assign_value_ids(
        blocks.select(
            *_DOCUMENT_COLUMNS,
            F.size("blocks").alias("width"),
            F.posexplode_outer("blocks").alias("place", "value"),
        )
    )
    max_blocks = block_ids.agg(F.max("width")).first()[0] or 1
    levels = [block_ids]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_value_ids(_pair_adjacent_ids(levels[-1].filter(F.col("width") > 1)))
        )
    final_ids = (
        level_ids.filter(F.col("width") == 1).select(
            *_DOCUMENT_COLUMNS, F.lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    )
    return reduce(DataFrame.union, final_ids).distinct()


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one ``value``. An unpaired last id is padded with 0, never a valid id."""
    pair_ids = [
        F.max(F.when(F.col("place") % 2 == parity, F.col("name")).otherwise(0))
        for parity in (0, 1)
    ]
    return block_ids.groupBy(
        *_DOCUMENT_COLUMNS,
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("place", 1).alias("place"),
    ).agg(
        F.struct(pair_ids[0].alias("left"), pair_ids[1].alias("right")).alias("value")
    )


def _assign_value_ids(df: DataFrame) -> DataFrame:
    """Replace ``value`` with an id (``name``) that encodes its hash bucket and its dense rank within that bucket.

    Skewed buckets are salted into parts that are sorted in parallel. Each part keeps one representative
    (``witness``) per distinct value, and ranking the representatives maps part-local ranks to bucket-wide ranks.
    """
    bucketed = df.withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(_BUCKETS)))
    skewed_buckets = (
        bucketed.groupBy("bucket").count().filter(F.col("count") > _ROWS_PER_PART)
    )
    buckets_to_salt = skewed_buckets.orderBy(F.desc("count"), "bucket").limit(
        _MAX_SPLIT_BUCKETS
    )
    part_count = F.least(
        F.ceil(F.coalesce("count", F.lit(1)) / _ROWS_PER_PART), F.lit(_MAX_PARTS)
    )
    salt = F.pmod(F.xxhash64(*KEY_COLUMNS, "place", F.spark_partition_id()), part_count)
    salted = bucketed.join(F.broadcast(buckets_to_salt), "bucket", "left").withColumn(
        "part", salt
    )

    part_window = Window.partitionBy("bucket", "part").orderBy("value")
    is_representative = F.col("count").isNotNull() & (
        F.row_number().over(part_window) == F.rank().over(part_window)
    )
    ranked = stage(
        salted.withColumns(
            {
                "rank": F.dense_rank().over(part_window),
                "witness": F.when(is_representative, F.col("value")),
            }
        ).drop("value", "count")
    )
    bucket_rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("witness"))
    rank_corrections = (
        ranked.filter(F.col("witness").isNotNull())
        .select("bucket", "part", "rank", bucket_rank.alias("bucket_rank"))
        .filter(F.col("rank") != F.col("bucket_rank"))
    )
    value_id = F.coalesce("bucket_rank", "rank").cast("long") * _BUCKETS + F.col(
        "bucket"
    )
    corrected = join_lookup_table(
        ranked, rank_corrections, ["bucket", "part", "rank"], "left"
    )
    return corrected.select(
        *_DOCUMENT_COLUMNS, "width", "place", value_id.alias("name")
    )
