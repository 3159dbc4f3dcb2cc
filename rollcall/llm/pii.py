"""PII detection and masking using weak supervision.

Regex, gazetteer and context labelers vote on every candidate span. Spark counts the vote patterns across the
corpus, expectation-maximisation estimates labeler accuracies and probabilistic labels from the counts, and a span
classifier is trained on the result. Inference runs as a column expression, so text is never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import unpack_rows_with_text, text_or_empty
from rollcall.llm.expressions import let_bind
from rollcall.llm.pii_labelers import (
    DETERMINISTIC_KINDS,
    KINDS,
    LABELERS,
    TRAITS,
    passes_check,
)
from rollcall.llm.spans import find_matches, sort_spans, mask_spans
from rollcall.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    log_odds,
    logistic,
)

MIN_PROBABILITY = 0.7

_KIND_NAMES = [kind.name for kind in KINDS]
# Sample weight for training examples with one labeler family's votes masked.
_MASKED_FAMILY_WEIGHT = 0.1


class SpanClassifier(NamedTuple):
    """Estimated labeler accuracies and logistic regression weights for votes, traits and PII kinds."""

    reliabilities: dict[str, float]
    evidence_weights: list[float]
    kind_weights: list[float]

    def probability(self, span: Column) -> Column:
        terms = F.zip_with(
            _extract_features(span),
            F.lit(self.evidence_weights),
            lambda value, weight: value * weight,
        )
        bias = F.element_at(
            F.lit(self.kind_weights),
            F.array_position(F.lit(_KIND_NAMES), span["kind"]).cast("int"),
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, bias, lambda score, term: score + term))
        )


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train a classifier on all candidate spans in ``docs``. Without candidates, all labelers get equal weight.

    One row per distinct feature pattern is collected to the driver: at most 320,000 for the current kinds, labelers
    and traits, regardless of corpus size. Each pattern is augmented with copies that mask one labeler family, so the
    classifier learns weights for kinds and traits and can score spans on which the labelers abstain.
    """
    spans = docs.select(F.explode(_find_candidate_spans(text_or_empty())).alias("span"))
    span_features = spans.select(
        "span.kind", _extract_features(F.col("span")).alias("evidence")
    )
    patterns = sorted(span_features.groupBy("kind", "evidence").count().collect())
    evidence = np.array([row["evidence"] for row in patterns], float).reshape(
        -1, len(LABELERS) + len(TRAITS)
    )
    one_hot_kinds = np.eye(len(KINDS))[
        [_KIND_NAMES.index(row["kind"]) for row in patterns]
    ]
    counts = np.array([row["count"] for row in patterns], float)
    votes, traits = np.hsplit(evidence, [len(LABELERS)])

    accuracy = estimate_reliabilities(votes, counts)
    labels = logistic(votes @ log_odds(accuracy))

    families = np.array([labeler.family for labeler in LABELERS])
    augmented_votes = [
        votes,
        *(votes * (families != family) for family in np.unique(families)),
    ]
    weights = fit_logistic(
        features=np.vstack(
            [
                np.hstack([vote_matrix, traits, one_hot_kinds])
                for vote_matrix in augmented_votes
            ]
        ),
        targets=np.tile(labels, len(augmented_votes)),
        counts=np.concatenate(
            [counts, np.tile(counts * _MASKED_FAMILY_WEIGHT, len(augmented_votes) - 1)]
        ),
        prior=np.concatenate([log_odds(accuracy), np.zeros(len(TRAITS) + len(KINDS))]),
    ).tolist()
    reliabilities = {
        labeler.name: float(value)
        for labeler, value in zip(LABELERS, accuracy, strict=True)
    }
    return SpanClassifier(reliabilities, weights[: -len(KINDS)], weights[-len(KINDS) :])


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each input row. Spans are in text order and have a ``probability``.

    Email addresses are always detected with probability 1, as are IP addresses, card numbers and international
    phone numbers that pass validation. Other kinds are detected by ``classifier``, which is trained on ``docs`` if
    omitted. Null or empty text has no spans, and duplicate rows get identical spans.
    """
    spans = _detect_pii_spans(
        text_or_empty(), classifier or train_span_classifier(docs), min_probability
    )
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return all rows of ``docs`` with PII replaced by ``[EMAIL]``, ``[NAME]``, etc. Null text stays null."""
    text = F.col("row.text")
    spans = _detect_pii_spans(
        text, classifier or train_span_classifier(docs), min_probability
    )
    return unpack_rows_with_text(
        docs.select(F.struct("*").alias("row")), mask_spans(text, spans)
    )


def _find_candidate_spans(text: Column) -> Column:
    def search(has_digit: Column) -> Column:
        prefilters = (
            has_digit if kind.needs == "0" else text.contains(kind.needs)
            for kind in KINDS
        )
        return find_matches(
            text,
            zip(_KIND_NAMES, (kind.pattern for kind in KINDS), prefilters, strict=True),
        )

    return let_bind(text.rlike("[0-9]"), search)


def _extract_features(span: Column) -> Column:
    traits = (
        span[field].rlike(pattern).cast("int") for field, pattern in TRAITS.values()
    )
    return F.array(*(labeler.vote(span) for labeler in LABELERS), *traits)


def _detect_pii_spans(
    text: Column, classifier: SpanClassifier, min_probability: float
) -> Column:
    def is_deterministic(span: Column) -> Column:
        return span["kind"].isin([kind.name for kind in DETERMINISTIC_KINDS])

    def score_span(span: Column) -> Column:
        probability = F.when(
            is_deterministic(span), F.when(passes_check(span), 1.0)
        ).otherwise(classifier.probability(span))
        span_fields = (span[field].alias(field) for field in ("kind", "start", "end"))
        return F.struct(*span_fields, probability.alias("probability"))

    def drop_nested_spans(spans: Column) -> Column:
        """Drop classifier-detected spans that are contained in the preceding span."""
        return F.filter(
            spans,
            lambda span, i: is_deterministic(span)
            | (span["end"] > F.zeroifnull(F.get(spans, i - 1)["end"])),
        )

    accepted_spans = F.filter(
        F.transform(_find_candidate_spans(text), score_span),
        lambda span: span["probability"] >= min_probability,
    )
    return let_bind(sort_spans(accepted_spans, _KIND_NAMES), drop_nested_spans)
