"""Document quality filtering based on text statistics and per-host boilerplate detection.

Texts are scanned once to compute statistics and line hashes. All later steps operate on those results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    KEY_COLUMNS,
    join_document_rows,
    build_key_columns,
    unpack_rows_with_text,
    text_or_empty,
)
from rollcall.llm.expressions import let_bind, total
from rollcall.operators.joins import join_lookup_table
from rollcall.runtime import stage

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are in duplicate n-grams of length ``window_words``. A line is boilerplate if it appears in more than
    ``max_line_documents`` of a host's documents and in more than ``max_line_share`` of them. A document is also
    rejected if boilerplate removal leaves fewer than ``min_words`` words, or less than ``min_remaining_share`` of
    the original word count.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_remaining_share: float = 0.25


def evaluate_document_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``doc_id``, ``STATISTIC_COLUMNS`` and the quality results for each input row.

    ``base_failed`` flags texts that fail before boilerplate removal. ``removed_lines`` lists the zero-based numbers
    of boilerplate lines, and ``removed_words`` counts their words. ``kept`` is true if the text passes the base
    checks and enough words remain after removal.

    Lines are compared after normalising case, whitespace and numbers. Documents with identical lines count once, so
    heavily duplicated text is left for deduplication rather than removed as boilerplate. Null hosts are grouped
    together. Null or empty text has no words and fails.
    """
    text = text_or_empty()
    profiles = stage(
        docs.select(
            *build_key_columns(host_col),
            "doc_id",
            F.xxhash64(host_col).alias("host"),
            _compute_text_statistics(text, limits.window_words).alias("statistics"),
            _hash_lines(text).alias("lines"),
        )
    )
    lines = profiles.select(*KEY_COLUMNS, "host", F.inline("lines"))
    removals = (
        join_lookup_table(
            lines,
            _find_boilerplate_lines(profiles, limits),
            ["host", "line_hash"],
            "left_semi",
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("line_number", "line_words"))).alias(
                "removed"
            )
        )
    )
    metrics = profiles.join(stage(removals), KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        "doc_id",
        "statistics.*",
        F.coalesce("removed.line_number", F.array()).alias("removed_lines"),
        F.zeroifnull(total(F.col("removed.line_words"))).alias("removed_words"),
    )
    word_count = F.col("n_words")
    remaining_count = F.col("n_words") - F.col("removed_words")
    base_failed = (word_count < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * word_count
    )
    too_few_remaining = (remaining_count < limits.min_words) | (
        remaining_count < limits.min_remaining_share * word_count
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~too_few_remaining}
    )


def clean_documents(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per document that passes ``evaluate_document_quality``, with boilerplate lines removed."""
    accepted_docs = (
        evaluate_document_quality(docs, host_col, limits)
        .filter("kept")
        .select(*KEY_COLUMNS, "removed_lines")
        .distinct()
    )

    def remove_boilerplate(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    return unpack_rows_with_text(
        join_document_rows(docs, accepted_docs, host_col),
        let_bind(F.split("row.text", "\n"), remove_boilerplate),
    )


def _find_boilerplate_lines(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    content_hashes = profiles.select(
        "host", F.xxhash64("lines.line_hash").alias("content"), "lines.line_hash"
    )
    host_counts = content_hashes.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    repeated_lines = (
        content_hashes.withColumn("line_hash", F.explode("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count_distinct("content").alias("documents"))
        .filter(F.col("documents") > limits.max_line_documents)
    )
    line_counts = join_lookup_table(
        repeated_lines,
        host_counts.filter(F.col("host_documents") > limits.max_line_documents),
        ["host"],
    )
    exceeds_max_share = F.col("documents") > limits.max_line_share * F.col(
        "host_documents"
    )
    return line_counts.filter(exceeds_max_share).select("host", "line_hash")


def _hash_lines(text: Column) -> Column:
    """Return the line number, hash and word count of each non-blank line."""

    def profile_line(untrimmed_line: Column, line_number: Column) -> Column:
        line = F.trim(untrimmed_line)
        word_count = (
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
        )
        fields = (
            line_number.alias("line_number"),
            F.xxhash64(line).alias("line_hash"),
            word_count.alias("line_words"),
        )
        return F.when(line != "", F.struct(*fields))

    normalised_text = F.regexp_replace(
        F.lower(text), r"[ \t\x0B-\r]{2,}|[\t\x0B-\r]", " "
    )
    lines = F.split(F.regexp_replace(normalised_text, "[0-9]+", "0"), "\n")
    return F.array_compact(F.transform(lines, profile_line))


def _compute_text_statistics(text: Column, ngram_size: int) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_statistics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let_bind(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            F.when(
                F.size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTIC_COLUMNS, values, strict=True)
            )
        )

    return let_bind(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), build_statistics
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams. Sorting is skipped for texts without duplicates."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, i - 1)
            next_entry = F.get(sorted_ngrams, i + 1)
            return (entry["run"] == prev_entry["run"]) | (
                entry["run"] == next_entry["run"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams,
                lambda ngram, start: F.struct(ngram.alias("run"), start.alias("start")),
            )
        )
        all_unique = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_unique, 0).otherwise(
            let_bind(
                let_bind(sorted_ngrams, find_duplicate_starts), count_covered_words
            )
        )

    ngram_starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    return let_bind(
        F.transform(
            ngram_starts,
            lambda start: F.concat_ws(" ", F.slice(words, start, ngram_size)),
        ),
        count_from_ngrams,
    )
