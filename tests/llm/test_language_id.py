"""Test Kneser-Ney models against a recursive reference, and language identification on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from rollcall.llm.audits import predicted_languages
from rollcall.llm.character_models import (
    _compute_probabilities,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
)
from rollcall.llm.language_id import identify_languages, train_language_identifier
from tests.llm.corpora import frame, generate_text, load_sample_documents

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_TEXTS = ["The cat, the hat.", "that  other Éclair", generate_text(1, 60)]


def trigrams(text):
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / 65_536
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture
def counts(spark):
    ngrams, frequencies = count_ngrams(TRAINING_TEXTS, 3)
    return frame(
        spark,
        zip(["xx"] * len(ngrams), ngrams, frequencies, strict=True),
        "lang string, gram string, count long",
    )


def test_cross_entropies_match_reference(counts):
    texts = ["the cat", "?! Chat 42 éclairs", "z"]
    ngram_counts = Counter(ngram for text in TRAINING_TEXTS for ngram in trigrams(text))
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(ngram, ngram_counts))
                for ngram in trigrams(text)
            ]
        )
        for text in texts
    ]
    entropies, lengths = compute_cross_entropies(
        [estimate_models(counts, 3, 10_000)["xx"]], ["", *texts, "12"], 3
    )
    assert entropies[:, 0] == pytest.approx([0, *expected, 0])
    assert lengths.tolist() == [0, 8, 13, 2, 0]


def test_pruning_warns_and_probabilities_sum_to_one(counts):
    with pytest.warns(UserWarning, match="Pruning"):
        model = estimate_models(counts, 3, max_ngrams=60)["xx"]
    assert len(model.discounted.hashes) == 60
    th_trigrams = np.column_stack(
        [np.full(65_536, ord("t")), np.full(65_536, ord("h")), np.arange(65_536)]
    )
    assert _compute_probabilities([model], th_trigrams.astype("<u4"))[
        0
    ].sum() == pytest.approx(1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in load_sample_documents(data_dir, "sf0.01")
    }
    rows = (
        predicted_languages(spark, str(data_dir / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in rows])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)
    assert np.mean([row.rejected for row in rows]) <= 0.06


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, data_dir):
    sample_docs = load_sample_documents(data_dir)
    training_rows = [(None, row["text"], row["lang"]) for row in sample_docs]
    training_rows += [(1, None, "xx"), (2, "123", "yy"), (3, "abc", None)]
    identifier = train_language_identifier(frame(spark, training_rows, LABELLED_SCHEMA))
    english = " ".join(row["text"] for row in sample_docs if row["lang"] == "en")
    texts = [
        None,
        "",
        "12 🙂 \u0301",
        "Это совсем другой язык",
        "Szybki brązowy lis przeskakuje przez płot",
        english * 3,
    ]
    rows = sorted(
        identify_languages(
            frame(spark, [*enumerate(texts), (0, None)]), identifier
        ).collect()
    )

    assert set(identifier.models) == {row["lang"] for row in sample_docs}
    assert [row[1:] for row in rows[:4]] == [("und", 0.0, None, True)] * 4
    assert [
        (row.lang_pred in identifier.models, row.rejected) for row in rows[4:6]
    ] == [(True, True)] * 2
    assert (rows[6].lang_pred, rows[6].rejected) == ("en", False)


def test_empty_training_set_yields_undetermined_language(spark):
    identifier = train_language_identifier(frame(spark, [], LABELLED_SCHEMA))
    assert identify_languages(frame(spark, [(None, "text")]), identifier).collect() == [
        (None, "und", 0.0, None, True)
    ]
    assert identify_languages(frame(spark, []), identifier).collect() == []
