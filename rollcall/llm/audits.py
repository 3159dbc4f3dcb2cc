"""Audits that run each operator on an input directory and reduce its large outputs to counts and digests.

The digests allow row-by-row comparison of two runs or implementations without storing texts or token ids twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.byte_bpe import decode_documents, encode_documents
from rollcall.llm.chat_format import (
    format_transcripts,
    parse_turns,
    extract_trained_text,
)
from rollcall.llm.corpus import KEY_COLUMNS, build_key_columns, text_or_empty
from rollcall.llm.exact_dedup import find_exact_duplicates
from rollcall.llm.expressions import ascii_lower
from rollcall.llm.jaccard_join import cluster_near_duplicates
from rollcall.llm.language_id import identify_languages, train_language_identifier
from rollcall.llm.packing import PackingConfig, pack_pieces
from rollcall.llm.pii import find_personal_data
from rollcall.llm.pii_labelers import DETERMINISTIC_KINDS
from rollcall.llm.quality_rules import STATISTIC_COLUMNS, evaluate_document_quality
from rollcall.llm.secret_scan import GENERIC_RULES, scan_secrets
from rollcall.llm.spans import listed
from rollcall.llm.token_ids import TOKEN_ID_DTYPE
from rollcall.llm.token_pieces import tokenize_into_pieces

_END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format linear transcripts, then hash the turns and the training text parsed back from the output."""
    formatted = F.col("formatted")
    parsed = format_transcripts(turns).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        extract_trained_text(formatted, F.col("loss_mask")).alias("trained"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the deterministic kinds."""
    return _summarize_spans(
        find_personal_data(read_documents(spark, source)),
        [kind.name for kind in DETERMINISTIC_KINDS],
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for those matched by the generic rules."""
    return _summarize_spans(
        scan_secrets(read_documents(spark, source)),
        [rule.kind for rule in GENERIC_RULES],
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` split (about 25%) from training."""
    docs = read_documents(spark, source)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def token_round_trips(
    spark: SparkSession, source: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks_path = ranks_path or _tokenizer_path("byte_bpe_50k.tiktoken")
    return decode_documents(
        encode_documents(read_documents(spark, source), ranks_path), ranks_path
    ).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (5-word shingles, Jaccard threshold 0.8)."""
    return cluster_near_duplicates(read_documents(spark, source)).drop(*KEY_COLUMNS)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality statistics and filter result, using its source as the host."""
    removed_line_count = F.size("removed_lines").cast("long").alias("n_removed_lines")
    results = evaluate_document_quality(read_documents(spark, source))
    return results.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        removed_line_count,
        "removed_words",
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, with a digest of its normalized text."""
    docs = read_documents(spark, source)
    digests = docs.select(
        *build_key_columns(),
        F.sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256"),
    ).distinct()
    return find_exact_duplicates(docs).join(digests, KEY_COLUMNS).drop(*KEY_COLUMNS)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents in ``source``."""
    return build_packing_plan(read_documents(spark, source))


def build_packing_plan(
    docs: DataFrame, tokenizer_path: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Return each piece's position in 4096-token sequences, a checksum of its ids and, if ``keep_ids``, the ``ids``.

    The tokenizer must support word-by-word encoding; see ``tokenize_into_pieces``.
    """
    config = PackingConfig()
    tokenizer_path = tokenizer_path or _tokenizer_path("word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, _END_OF_DOCUMENT_ID, config.longest_piece, by_word=True
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(checksummed if keep_ids else checksummed.drop("ids"), config)


def _summarize_spans(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*selected_kinds: str):
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return detections.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(filter_spans(*kinds)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
