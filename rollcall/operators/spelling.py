"""Fuzzy matching of strings within edit distance 1, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.columns import union_all
from rollcall.operators.joins import repartition_for_fanout, salted_join
from rollcall.runtime import materialize

# These joins are many-to-many and fan out every left row, so salt buckets must be small.
_ROWS_PER_SALT = 200


def find_pairs_within_one_edit(
    df: DataFrame, id_col: str, text_col: str, scope_col: str
) -> DataFrame:
    """Find pairs of ids with the same ``scope_col`` whose non-empty strings are equal or one edit apart.

    Returns ``first_id``, ``second_id`` and ``distance``. Each distinct spelling is indexed by its
    deletion variants, formed by removing one code point. Two spellings are one edit apart if and only
    if one is a deletion variant of the other, or they share a variant at the same position. The only
    false positives are therefore hash collisions, which the final check removes.
    """
    entries = materialize(
        df.select(
            F.col(id_col).alias("id"),
            F.col(text_col).alias("text"),
            F.col(scope_col).alias("scope"),
        )
        .distinct()
        .withColumn("spelling", F.xxhash64("scope", "text"))
    )
    entry = F.struct("id", "text", "scope")
    left = entries.join(_find_similar_spellings(entries), "spelling").select(
        "close", entry.alias("one")
    )
    right = entries.select(F.col("spelling").alias("close"), entry.alias("other"))
    pairs = salted_join(
        materialize(repartition_for_fanout(left, "one.id")),
        right,
        ["close"],
        rows_per_salt=_ROWS_PER_SALT,
    )
    return (
        pairs.filter(
            (F.col("one.id") != F.col("other.id"))
            & (F.col("one.scope") == F.col("other.scope"))
        )
        .select(
            F.least("one.id", "other.id").alias("first_id"),
            F.greatest("one.id", "other.id").alias("second_id"),
            F.levenshtein("one.text", "other.text", threshold=1).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _find_similar_spellings(entries: DataFrame) -> DataFrame:
    """Return candidate pairs of hashes as ``spelling`` and ``close``, in one direction only."""
    spellings = entries.groupBy("spelling", "scope", "text").count()
    deletion_positions = spellings.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.length("text")))
    )
    variants = deletion_positions.select(
        "spelling",
        "cut",
        F.xxhash64("scope", F.overlay("text", F.lit(""), "cut", 1)).alias("rest"),
    )

    exact_matches = spellings.filter(F.col("count") > 1).select(
        "spelling", F.col("spelling").alias("close")
    )
    insertions = variants.select(
        F.col("rest").alias("spelling"), F.col("spelling").alias("close")
    )
    other_variants = variants.withColumnRenamed("spelling", "close")
    variant_matches = salted_join(
        variants, other_variants, ["cut", "rest"], rows_per_salt=_ROWS_PER_SALT
    )
    substitutions = variant_matches.filter(F.col("spelling") < F.col("close")).select(
        "spelling", "close"
    )
    return union_all(exact_matches, insertions, substitutions)
