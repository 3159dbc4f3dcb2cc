"""Build document keys and join operator results back to the documents.

Operators work on narrow rows that carry a document's key. The text is shuffled only when their results are applied.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.columns import quoted_col

KEY_COLUMNS = ["key_id", "key_hash"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def build_key_columns(*extra_cols: str) -> list[Column]:
    """Build a row's non-null ``KEY_COLUMNS``. The hash only disambiguates rows with duplicate or null ids."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key_id"),
        F.xxhash64("doc_id", text_or_empty(), *extra_cols).alias("key_hash"),
    ]


def join_document_rows(
    docs: DataFrame, selected: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each row of ``selected`` to one full row of its document, added as the struct ``row``.

    Spark partially deduplicates rows within each task before the shuffle.
    """
    # Break ties on a single hash. Ordering by many columns would make planning time exponential in the column count.
    tiebreak_cols = [
        quoted_col(name)
        for name, dtype in docs.dtypes
        if name != "text" and not re.search("map<|variant", dtype)
    ]
    keyed = docs.select(
        *build_key_columns(*extra_cols),
        F.xxhash64(*tiebreak_cols).alias("variant"),
        F.struct("*").alias("row"),
    )
    ranked = keyed.withColumn(
        "repeat",
        F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy("variant")),
    )
    return (
        ranked.filter(F.col("repeat") == 1)
        .select(*KEY_COLUMNS, "row")
        .join(selected, KEY_COLUMNS)
    )


def unpack_rows_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the struct ``row``, replacing ``text`` and recomputing ``n_chars`` if that column is present."""
    field_names = df.schema["row"].dataType.names
    unpacked = df.select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in field_names
        )
    )
    if "n_chars" not in field_names:
        return unpacked
    return unpacked.withColumn("n_chars", F.length("text").cast("long"))
