"""Secret scanning using a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the posting lists yields candidate documents,
and the regex runs only on those. Rules with no required trigrams fall back to a full scan.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import KEY_COLUMNS, build_key_columns, text_or_empty
from rollcall.llm.expressions import split_byte_blocks
from rollcall.llm.spans import find_matches, sort_spans
from rollcall.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query
from rollcall.operators.joins import join_lookup_table

_BLOCK_BYTES = 1024


class SecretRule(NamedTuple):
    """A secret detection regex. Its ``group`` (default: the whole match) needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return a posting (``trigram`` and ``KEY_COLUMNS``) for each distinct byte trigram in each lowercased text.

    Store the index sorted by ``trigram`` to reuse it with new rules. If it is not materialised, Spark pushes the
    rules' trigram filter below the shuffle, so unused postings are never written.
    """
    blocks = docs.select(
        *build_key_columns(),
        F.explode(split_byte_blocks(F.lower(text_or_empty()), _BLOCK_BYTES, 2)).alias(
            "block"
        ),
    )
    last_start = F.length("block") - 2
    positions = blocks.filter(last_start >= 1).withColumn(
        "at", F.explode(F.sequence(F.lit(1), last_start))
    )
    return positions.select(
        F.substring("block", F.col("at"), 3).alias("trigram"), *KEY_COLUMNS
    ).distinct()


def find_candidate_documents(
    index: DataFrame, queries: dict[str, TrigramQuery]
) -> DataFrame:
    """Return the ``KEY_COLUMNS`` of documents matching any query, with a Boolean column named after each query."""
    query_trigrams = sorted(
        {trigram.encode() for query in queries.values() for trigram in query.trigrams()}
    )
    doc_trigrams = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("trigram").alias("held"))
    )
    query_results = doc_trigrams.select(
        *KEY_COLUMNS,
        *(_term_to_predicate(query).alias(name) for name, query in queries.items()),
    )
    return query_results.filter(reduce(operator.or_, map(F.col, queries)))


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` in text order for each input row. Secret values are not included.

    Each rule yields its leftmost non-overlapping matches, excluding those below its minimum length. Spans from
    different rules may overlap. Null or empty text has no spans. ``index`` may be the stored output of
    ``build_trigram_index`` for the same documents.
    """
    rules_by_name = {f"rule_{i}": rule for i, rule in enumerate(rules)}
    queries = {
        name: query
        for name, rule in rules_by_name.items()
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    texts = docs.select(*build_key_columns(), "doc_id", text_or_empty().alias("text"))
    if queries:
        texts = join_lookup_table(
            texts,
            find_candidate_documents(
                build_trigram_index(docs) if index is None else index, queries
            ),
            KEY_COLUMNS,
            "left",
        )

    searches = [
        (name, rule.pattern, F.col(name) if name in queries else F.lit(True))
        for name, rule in rules_by_name.items()
    ]

    def validate_match(match: Column) -> Column:
        kinds = (
            F.when(
                (match["kind"] == name) & _meets_min_length(match["value"], rule),
                rule.kind,
            )
            for name, rule in rules_by_name.items()
        )
        return F.struct(
            F.coalesce(*kinds).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        )

    spans = F.filter(
        F.transform(find_matches(F.col("text"), searches), validate_match),
        lambda s: s["kind"].isNotNull(),
    )
    return texts.select(
        "doc_id", sort_spans(spans, [rule.kind for rule in rules]).alias("spans")
    )


def _term_to_predicate(term: str | TrigramQuery) -> Column:
    if isinstance(term, str):
        return F.array_contains("held", F.lit(term.encode()))
    return reduce(
        operator.and_ if term.needs_all else operator.or_,
        map(_term_to_predicate, term.terms),
    )


def _meets_min_length(value: Column, rule: SecretRule) -> Column:
    secret_value = (
        F.regexp_extract(value, rule.pattern, rule.group) if rule.group else value
    )
    return F.length(secret_value) >= rule.min_length
