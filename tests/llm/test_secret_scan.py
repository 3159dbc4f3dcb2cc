"""Test trigram-indexed secret scans against plain regex matching. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.audits import secret_spans
from rollcall.llm.secret_scan import (
    RULES,
    SecretRule,
    find_candidate_documents,
    scan_secrets,
    build_trigram_index,
)
from rollcall.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    frame,
    load_sample_documents,
    span_summary,
    write_documents,
)
from tests.support import to_multiset

REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
ACCESS_KEY = "AKIA" + "MADEUP" * 3


def reference_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(holds(term, text) for term in query.terms)


def test_generic_rules_match_full_regex_scan(spark, data_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "token",
        ": ",
        *'=" 🙂İ',
        "AKIA",
        "0123abcd",
        "XY7",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in load_sample_documents(data_dir)),
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += ["." * offset + ACCESS_KEY for offset in range(1019, 1026)] + [
        f"é {ACCESS_KEY} " * 5000,
        "a" * 300_000,
    ]
    spans_df = secret_spans(spark, write_documents(tmp_path, texts))
    assert to_multiset(spans_df.drop("spans")) == to_multiset(
        (doc_id, *span_summary(reference_matches(text or ""), list(REFERENCE_RULES)))
        for doc_id, text in enumerate(texts)
    )
    assert_no_python_udfs(spans_df)


def test_detects_known_formats_with_and_without_persisted_index(spark, tmp_path):
    rows = [
        (1, "use ghp_" + "Z" * 36),
        (1, "db://user:made-up@host"),
        *[(None, ACCESS_KEY)] * 2,
        (2, None),
    ]
    docs_df = frame(spark, rows)
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    expected = [
        (1, ("github_token", 4, 44)),
        (1, ("url_password", 2, 18)),
        *[(None, ("access", 0, 22))] * 2,
        (2,),
    ]
    for index_df in (None, spark.read.parquet(str(tmp_path / "index"))):
        assert to_multiset(
            (row.doc_id, *row.spans)
            for row in scan_secrets(docs_df, index=index_df).collect()
        ) == to_multiset(expected)


def test_candidates_contain_all_required_trigrams(spark):
    docs_df = frame(spark, [(1, "akia"), (2, "kia aki"), (3, "aki"), (4, "")])
    candidates_df = find_candidate_documents(
        build_trigram_index(docs_df), {"access": build_trigram_query("AKIA.+")}
    )
    assert to_multiset(candidates_df.select("key_id")) == to_multiset([(1,), (2,)])


def test_falls_back_to_full_scan_without_trigrams_and_handles_empty_input(spark):
    assert scan_secrets(
        frame(spark, [(1, "pin 1234")]), [SecretRule("pin", r"\d{4}")]
    ).first().spans == [("pin", 4, 8)]
    assert scan_secrets(frame(spark, [])).collect() == []


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cde", "[a-z&&b]cde", "[^a]bc", "ab.cd"],
)
def test_query_is_match_all_for_java_only_syntax_or_no_required_trigrams(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "bC", "abc", "[ab]", "[a-c]", "[^a]", ".", "é"]),
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "(?:{}|{})",
                "(?:{})?{}",
                "(?:{})+{}",
                "{}(?:{})*",
                "{}(?:{}){{2}}",
                "({}){{2,4}}{}",
            ]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(REGEX_STRATEGY, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert holds(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcCé-")),
    )
