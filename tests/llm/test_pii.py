"""Test rule-based PII detection against reference regexes, and weakly supervised detection on known cases.

All data is synthetic.
"""

import random
import re

import numpy as np
import pytest

from rollcall.llm.audits import personal_data_spans
from rollcall.llm.pii import (
    find_personal_data,
    mask_personal_data,
    train_span_classifier,
)
from rollcall.llm.weak_supervision import estimate_reliabilities, fit_logistic, logistic
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    frame,
    load_sample_documents,
    span_summary,
    write_documents,
)
from tests.support import to_multiset


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = (
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}

PII_CASES = {
    "Please ask Dr. Zorba Quill today": "Please ask Dr. [NAME] today",
    "a letter for Mary Smith arrived": "a letter for [NAME] arrived",
    "call (212) 555-0147 now": "call [LOCAL_PHONE] now",
    "ssn: 219-09-9999.": "ssn: [NATIONAL_ID].",
    "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [IBAN] soon",
    "was born on 1984-02-29 in town": "was born on [BIRTH_DATE] in town",
    "lives at 12 Maple Grove Street now": "lives at [ADDRESS] now",
    "write ann [at] example [dot] org": "write [SPELLED_EMAIL]",
    "from 2001:db8::8a2e:7334 again": "from [IPV6] again",
    "\ufeff🙂 +1 (212) 555-0147 and a@b.example": "\ufeff🙂 [PHONE] and [EMAIL]",
    "joined +1 (212) 555-0147 4111111111111111 up": "joined [LOCAL_PHONE] [GROUPED_CARD] up",
    "x@10.0.0.1 overlaps": "[EMAIL] overlaps",
}
NON_PII_TEXTS = [
    "The Apache License applies in New York",
    "Thorin Thorin Thorin and Zorba Quill",
    "released on 2021-03-04 at 10:30:15",
    "order 1234-5678-9012-3456 has 3 Blue Widgets",
    "version 1.2.3.400",
    *EDGE_CASE_TEXTS,
]


def reference_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_based_detection_matches_reference_regexes(spark, data_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a_@..- +(🙂1",
        "255",
        "256",
        "0007",
        "b.c",
        "4111111111111111",
        "5550147",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *PII_CASES,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "é a@b.co 1.1.1.1 " * 1000,
    ]
    texts += [row["text"] for row in load_sample_documents(data_dir)]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    pathological_texts = ["1" * 200_000, "a" * 200_000 + " @", "+1" + " " * 200_000]
    result = personal_data_spans(
        spark, write_documents(tmp_path, texts + pathological_texts)
    )
    expected = [reference_matches(text or "") for text in texts] + [[]] * len(
        pathological_texts
    )
    assert to_multiset(result.drop("spans")) == to_multiset(
        (doc_id, *span_summary(matches, list(REFERENCE_RULES)))
        for doc_id, matches in enumerate(expected)
    )
    assert_no_python_udfs(result)


@pytest.mark.parametrize("trained_on", ["the cases", "another corpus"])
def test_masks_pii_and_preserves_non_pii(spark, large, trained_on):
    cases = [*PII_CASES.items(), *((text, text) for text in NON_PII_TEXTS)]
    docs = frame(spark, [(None, original) for original, _ in cases] * 2)
    training_df = (
        docs
        if trained_on == "the cases"
        else spark.read.parquet(f"{large}/documents.parquet")
    )
    masked_df = mask_personal_data(docs, train_span_classifier(training_df))
    assert masked_df.dtypes == docs.dtypes
    assert to_multiset(masked_df.select("text")) == to_multiset(
        [(expected,) for _, expected in cases] * 2
    )


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(frame(spark, [])).collect() == []


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, labels, -labels) * (
        rng.random((40_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(50, 3))
    weights = np.array([2.0, -1.0, 0.5])
    fitted = fit_logistic(
        features,
        logistic(features @ weights),
        np.full(50, 1e9),
        prior=np.array([-9.0, 9.0, 9.0]),
    )
    assert fitted == pytest.approx(weights, abs=1e-4)
