"""Language identification by selecting the character n-gram model with the lowest per-character cross-entropy.

A tenth of the labelled texts is held out and scored by models trained on the rest. These scores calibrate the
prediction confidence and the rejection threshold. The final models are then trained on all texts.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_batches
from rollcall.llm.character_models import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
)
from rollcall.llm.corpus import text_or_empty
from rollcall.runtime import stage

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-10, 7)]
# Variance floor: even very long texts in one language vary in entropy about as much as samples of this length.
_LENGTH_SATURATION_CHARS = 500


class LanguageIdentifier(NamedTuple):
    """Trained per-language models and their calibration parameters.

    ``usual_bits`` is the median cross-entropy of each language's own texts. ``max_excess`` is the rejection
    threshold on a text's length-normalised excess over that median.
    """

    models: dict[str, CharacterModel]
    order: int
    usual_bits: dict[str, float]
    sharpness: float = 1.0
    max_excess: float = float("inf")


def train_language_identifier(
    labelled_docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.01,
    max_ngrams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train and calibrate a language identifier on the ``text`` and ``lang`` columns.

    Rows with no language or no letters are skipped. Duplicate rows are counted each time they occur.

    About ``false_rejection_rate`` of the texts in a known language will be rejected; a language without calibration
    texts rejects none. ``max_ngrams`` limits the data collected and broadcast (see ``estimate_models``).
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    counts = stage(
        _count_ngrams_by_language(valid_docs.withColumn("held_back", is_holdout), order)
    )
    uncalibrated = LanguageIdentifier(
        estimate_models(counts.filter(~F.col("held_back")), order, max_ngrams),
        order,
        {},
    )
    calibrated = _calibrate(
        uncalibrated,
        valid_docs.filter(is_holdout & F.col("lang").isin(list(uncalibrated.models))),
        false_rejection_rate,
    )
    return calibrated._replace(models=estimate_models(counts, order, max_ngrams))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of each document.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

    ``lang_pred`` is the best-fitting language, with ties broken alphabetically, and ``score`` is its probability
    among the known languages. ``rejected`` flags texts for which even the best fit is unusually poor, such as those
    in an unknown language. Null texts and texts without letters are labelled ``und`` and rejected with score 0, as
    are all texts if the identifier has no models.
    """
    has_prediction = F.col("cross_entropy").isNotNull()
    return _score_languages(
        docs.select(F.col("doc_id").cast("long"), "text"), identifier
    ).select(
        "doc_id",
        F.coalesce("lang_pred", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.when(has_prediction, _confidence(F.lit(identifier.sharpness)))
        .otherwise(0.0)
        .alias("score"),
        "cross_entropy",
        F.coalesce(
            _excess_cross_entropy(identifier.usual_bits) > identifier.max_excess,
            ~has_prediction,
        ).alias("rejected"),
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _count_ngrams_by_language(texts: DataFrame, order: int) -> DataFrame:
    def count_batch_ngrams(batch: pa.RecordBatch) -> dict:
        groups = defaultdict(list)
        columns = defaultdict(list)
        for row in batch.to_pylist():
            groups[row["lang"], row["held_back"]].append(row["text"])
        for (lang, is_holdout), group_texts in groups.items():
            ngrams, counts = count_ngrams(group_texts, order)
            for name, value in {
                "lang": lang,
                "held_back": is_holdout,
                "gram": ngrams,
                "count": counts,
            }.items():
                columns[name].append(value)
        return columns

    partial_counts = map_batches(
        texts,
        count_batch_ngrams,
        "lang string, held_back boolean, gram array<string>, count array<long>",
    )
    exploded = partial_counts.select(
        "lang", "held_back", F.inline(F.arrays_zip("gram", "count"))
    )
    return exploded.groupBy("lang", "held_back", "gram").agg(
        F.sum("count").alias("count")
    )


def _score_languages(texts: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Score ``text`` against every language model, passing the first input column through unchanged."""
    (passthrough_col, passthrough_type), order = texts.dtypes[0], identifier.order
    languages = sorted(identifier.models)
    broadcast_models = texts.sparkSession.sparkContext.broadcast(
        [identifier.models[lang] for lang in languages]
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        cross_entropies, lengths = compute_cross_entropies(
            broadcast_models.value, batch["text"].to_pylist(), order
        )
        return {
            passthrough_col: batch[passthrough_col],
            "bits": cross_entropies.tolist(),
            "chars": lengths,
        }

    inputs = texts.select(
        passthrough_col,
        F.when(_has_letter(), F.col("text")).otherwise("").alias("text"),
    )
    scored = map_batches(
        inputs,
        score_batch,
        f"{passthrough_col} {passthrough_type}, bits array<double>, chars long",
    )
    min_cross_entropy = F.when(F.col("chars") > 0, F.array_min("bits"))
    predicted_lang = F.get(
        F.lit(languages).cast("array<string>"),
        F.array_position("bits", min_cross_entropy).cast("int") - 1,
    )
    return scored.withColumns(
        {"cross_entropy": min_cross_entropy, "lang_pred": predicted_lang}
    )


def _confidence(sharpness: Column) -> Column:
    """Return the softmax probability of the predicted language.

    Characters are not independent, so the logits scale with the square root of the text length.
    """
    scale = sharpness * F.sqrt("chars")
    return 1 / F.aggregate(
        "bits",
        F.lit(0.0),
        lambda acc, bits: acc + F.exp((F.col("cross_entropy") - bits) * scale),
    )


def _excess_cross_entropy(median_bits: dict[str, float]) -> Column:
    median_map = F.create_map(
        *(F.lit(item) for pair in median_bits.items() for item in pair)
    ).cast("map<string,double>")
    length_scale = F.sqrt(
        1 / F.greatest("chars", F.lit(1)) + 1 / _LENGTH_SATURATION_CHARS
    )
    return F.round(
        (F.col("cross_entropy") - median_map[F.col("lang_pred")]) / length_scale, 2
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    scored = stage(_score_languages(holdout, identifier))
    is_correct = F.col("lang_pred") == F.col("lang")
    correct_predictions = scored.filter(is_correct)
    # An exact percentile keeps one counter per distinct value, so round to bound memory use.
    medians = (
        correct_predictions.groupBy("lang")
        .agg(F.median(F.round("cross_entropy", 3)), F.count("*"))
        .collect()
    )
    if not medians:
        return identifier
    median_bits = {lang: median for lang, median, _ in medians}
    max_excess = correct_predictions.agg(
        F.percentile(_excess_cross_entropy(median_bits), 1 - false_rejection_rate)
    ).first()[0]

    # Platt's target smoothing prevents overconfidence when the calibration set has no errors.
    target = F.when(
        is_correct, 1 - 1 / (sum(count for *_, count in medians) + 2)
    ).otherwise(0.0)
    grid = scored.withColumn("sharpness", F.explode(F.lit(_SHARPNESS_GRID)))
    losses = (
        grid.groupBy("sharpness")
        .agg(F.avg((_confidence(F.col("sharpness")) - target) ** 2))
        .collect()
    )
    _, sharpness = min((round(loss, 12), sharpness) for sharpness, loss in losses)
    return identifier._replace(
        usual_bits=median_bits, sharpness=sharpness, max_excess=max_excess
    )
