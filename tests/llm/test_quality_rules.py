"""Test quality metrics against a brute-force reference, and boilerplate removal by line frequency."""

import re
from collections import Counter

import pytest

from rollcall.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityThresholds,
    clean_documents,
    evaluate_document_quality,
)
from rollcall.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    frame,
    generate_text,
    load_sample_documents,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string"


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_quality_metrics_match_reference(spark, data_dir):
    passage = generate_text(1, 15)
    boundary_texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        "x " * 8,
        "x " * 9,
        "a\na\n \n \na \n<|>",
    ]
    boundary_texts += [
        f"{passage} {generate_text(3, filler_words)}\n{passage}"
        for filler_words in (69, 70, 100_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(row["text"] for row in load_sample_documents(data_dir)),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, passage, "a")
    ] * 2
    quality_df = evaluate_document_quality(frame(spark, rows, SCHEMA))
    assert to_multiset(
        quality_df.select("doc_id", *STATISTIC_COLUMNS, "base_failed")
    ) == to_multiset(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text, _ in rows
    )
    assert_no_python_udfs(quality_df)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    banner = generate_text(0, 70)
    above_threshold = [
        (n, f"Page {n}  of\tthe SHOP \n{generate_text(n, 30)}\n\n{banner}", "shop")
        for n in range(8, 14)
    ]
    null_host = [(n, f"{generate_text(n, 30)}\nsign in", None) for n in range(20, 26)]
    at_threshold = [
        (n, f"{generate_text(n, 30)}\n{banner}", "blog") for n in range(30, 35)
    ]
    duplicates = [(n, generate_text(40, 30), "shop") for n in range(40, 60)]
    rejected = [
        (60, f"{banner}\n{generate_text(60, 19)}", "shop"),
        (61, f"{banner}\n{generate_text(61, 22)}", "shop"),
    ]
    rejected.append((62, None, None))
    docs_df = frame(
        spark,
        above_threshold
        + above_threshold[:1]
        + null_host
        + at_threshold
        + duplicates
        + rejected,
        SCHEMA,
    )
    docs_df = docs_df.withColumn("n_chars", docs_df.doc_id)

    cleaned_df = clean_documents(docs_df)

    expected = [(n, generate_text(n, 30) + "\n") for n, *_ in above_threshold] + [
        (n, generate_text(n, 30)) for n, *_ in null_host
    ]
    expected += [row[:2] for row in at_threshold + duplicates]
    assert cleaned_df.dtypes == docs_df.dtypes
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (n, text, len(text)) for n, text in expected
    )


def test_boilerplate_on_large_host_must_also_exceed_max_line_share(spark):
    rows = [
        (n, generate_text(n, 25) + "\nrare" * (n < 10) + "\ncommon" * (n < 11), "big")
        for n in range(40)
    ]
    quality_df = evaluate_document_quality(
        frame(spark, rows, SCHEMA), limits=QualityThresholds(max_line_share=0.25)
    )
    removed_lines = {
        row.doc_id: row.removed_lines
        for row in quality_df.filter("removed_words > 0").collect()
    }
    assert removed_lines == {n: [2] for n in range(10)} | {10: [1]}
