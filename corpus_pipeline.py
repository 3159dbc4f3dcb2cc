"""Pipeline that turns raw documents into packed training sequences.

Quality rules run first so that boilerplate causes neither false negatives nor false positives in deduplication. PII is
masked after deduplication, which would otherwise merge texts that differ only in PII. Each stage is written as Parquet
to the cluster's shared storage and read back by the next, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.audits import build_packing_plan, read_documents
from rollcall.llm.exact_dedup import drop_exact_duplicates
from rollcall.llm.jaccard_join import drop_near_duplicates
from rollcall.llm.pii import mask_personal_data
from rollcall.llm.quality_rules import clean_documents
from rollcall.runtime import stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop short, repetitive or boilerplate-heavy documents."""
    return clean_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII without dropping any documents."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 4096 tokens, ready for ``assemble_sequences``."""
    return build_packing_plan(docs, keep_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mask_pii", mask_pii),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
