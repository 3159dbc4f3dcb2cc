"""Convert rows to search index documents with ``_index``, ``_id`` and the row data in ``_source``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.counting import wide_row_to_map
from rollcall.operators.ordered import with_row_number
from rollcall.sources.schemas import LONG, TEXT, struct_of

# ``_source`` is a JSON string when documents are read back or sent to a sink.
DOCUMENT_SCHEMA = struct_of(_index=TEXT, _id=LONG, _source=TEXT)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# By default, Spark omits null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT}


def to_documents(
    df: DataFrame, index_name: str, doc_id: Column, source: Column | None = None
) -> DataFrame:
    """Convert each row to a document. ``source`` defaults to a struct of all columns."""
    return df.select(
        F.lit(index_name).alias("_index"),
        doc_id.cast("long").alias("_id"),
        (F.struct("*") if source is None else source).alias("_source"),
    )


def to_numbered_documents(
    df: DataFrame,
    index_name: str,
    order_by: Sequence[Column | str],
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Convert each row to a document, assigning sequential ids from 0 in the given sort order."""
    numbered = with_row_number(df, order_by, "_place", start=0)
    return to_documents(
        numbered, index_name, F.col("_place"), F.struct(*(fields or df.columns))
    )


def wide_row_to_document(wide_df: DataFrame, index_name: str) -> DataFrame:
    """Convert a wide row of counts to a document with id 0. Uses a map because empty structs cannot be written."""
    return to_documents(wide_row_to_map(wide_df), index_name, F.lit(0), F.col("cells"))


def with_json_source(documents: DataFrame) -> DataFrame:
    """Conform documents to ``DOCUMENT_SCHEMA``, serializing ``_source`` to JSON if needed."""
    is_serialized = documents.schema["_source"].dataType == TEXT
    source = F.col("_source") if is_serialized else F.to_json("_source", JSON_OPTIONS)
    return documents.select("_index", "_id", source.alias("_source"))


def explode_document_fields(documents: DataFrame) -> DataFrame:
    """Explode each document into one row per field, with the value as a string."""
    return with_json_source(documents).select(
        F.col("_index").alias("index_name"),
        F.col("_id").alias("doc_id"),
        F.explode(F.from_json("_source", "map<string,string>")).alias("field", "value"),
    )
