"""Test block-based exact deduplication against a reference that groups by the full text."""

import re
from collections import defaultdict

import duckdb
import pytest

from rollcall.definitions import get_sql_definition
from rollcall.llm import exact_dedup
from rollcall.llm.audits import exact_duplicate_groups
from rollcall.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    frame,
    generate_text,
)
from tests.support import to_multiset


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        groups[re.sub("[A-Z]", lambda match: match[0].lower(), text)].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def run_exact_dedup(docs, **options):
    return find_exact_duplicates(docs, **options).select(
        "doc_id", "keep_id", "group_size", "kept"
    )


def test_handles_edge_case_and_long_texts_null_ids_and_duplicate_rows(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Émile",
        "émile",
        "ÉMILE",
        "k",
        "\u212a",
        long_text,
        long_text.upper(),
        long_text + "x",
        "x" + long_text[1:],
    ]
    rows = [
        *enumerate(texts),
        (3, "another text under a used id"),
        (None, "A"),
        (None, "alone"),
        (4, "a"),
        (4, "A"),
    ]
    result = run_exact_dedup(frame(spark, rows), block_bytes=150_000)
    assert to_multiset(result) == to_multiset(reference_exact_duplicates(rows))
    assert_no_python_udfs(result)


@pytest.mark.usefixtures("like_a_cluster")
def test_dedup_is_exact_with_hash_collisions_and_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 2)
    monkeypatch.setattr(exact_dedup, "_ROWS_PER_PART", 7)
    texts = [
        format(number, "b").replace("1", "aB").replace("0", "c") for number in range(40)
    ]
    rows = list(
        enumerate(texts + [text.upper() for text in texts[::3]] + ["abcab"] * 30)
    )
    assert to_multiset(
        run_exact_dedup(frame(spark, rows), block_bytes=2)
    ) == to_multiset(reference_exact_duplicates(rows))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = frame(spark, [(1, "Same"), (2, "same"), (2, "same"), (3, None), (0, "")])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text", "row")) == to_multiset(
        [(2, "same", "extra"), (3, None, "extra")]
    )


def test_audit_matches_sql_definition(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = connection.sql(get_sql_definition(exact_duplicate_groups)).fetchall()
    assert to_multiset(exact_duplicate_groups(spark, small)) == to_multiset(expected)
