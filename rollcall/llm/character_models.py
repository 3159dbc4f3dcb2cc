"""Interpolated Kneser-Ney character models, one per language (Chen and Goodman, 1998).

Spark counts the n-grams and derives the continuation counts and discounts. A trained model consists of two sorted
hash arrays and their values, which allows vectorized lookups over batches of text.
"""

from __future__ import annotations

import sys
import unicodedata
import warnings
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.runtime import stage

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# In every model, unigrams back off to a uniform distribution over characters.
_UNIFORM_PROBABILITY = 1 / 65_536


class NgramHashTable(NamedTuple):
    """Lookup table from n-gram hash to value, sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, query_hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, query_hashes).clip(
            max=len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


class CharacterModel(NamedTuple):
    """P(n-gram) = ``discounted``[n-gram] + ``backoff``[its context] * P(n-gram without its first character)."""

    discounted: NgramHashTable
    backoff: NgramHashTable


def count_ngrams(texts: Sequence[str], order: int) -> tuple[list[str], np.ndarray]:
    """Return the distinct n-grams in a batch of texts and their counts."""
    windows, valid_mask, _ = _extract_ngrams(texts, order)
    ngrams, inverse = _deduplicate_ngrams(windows)
    counts = np.bincount(inverse[valid_mask], minlength=len(ngrams))
    return ngrams[counts > 0].view(f"<U{order}").ravel().tolist(), counts[counts > 0]


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> tuple[np.ndarray, ...]:
    """Return bits per character for each text (row) and model (column), and each text's normalized length."""
    windows, valid_mask, lengths = _extract_ngrams(texts, order)
    ngrams, inverse = _deduplicate_ngrams(windows)
    inverse = inverse[valid_mask]
    non_empty = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[non_empty]
    entropies = np.zeros((len(texts), len(models)))
    for model_idx, probabilities in enumerate(_compute_probabilities(models, ngrams)):
        entropies[non_empty, model_idx] = (
            np.add.reduceat((-np.log2(probabilities)).take(inverse), starts)
            / lengths[non_empty]
        )
    return entropies, lengths


def estimate_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Estimate one model per language from highest-order n-gram counts (``lang``, ``gram``, ``count``).

    Counts and discounts are always computed over all rows. If the models exceed ``max_ngrams`` n-grams in total,
    the rarest are pruned with a warning and their probability mass moves to their context's backoff weight.
    Probabilities still sum to one, and pruned n-grams back off to their lower-order suffixes.
    """
    exploded = counts.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(order))))
    ngrams = exploded.groupBy(
        "lang", "n", F.right("gram", F.col("n")).alias("gram")
    ).agg(
        F.sum("count").alias("occurrences"),
        F.count_distinct(F.substring("gram", order - F.col("n"), 1)).alias(
            "predecessors"
        ),
    )
    adjusted_count = F.when(F.col("n") == order, F.col("occurrences")).otherwise(
        F.col("predecessors")
    )
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy("lang", F.left("gram", F.col("n") - 1))
    ngram_stats = stage(
        ngrams.withColumn("adjusted", adjusted_count).withColumn(
            "total", F.sum("adjusted").over(context_window)
        )
    )

    n1, n2 = (F.count_if(F.col("adjusted") == frequency) + 1 for frequency in (1, 2))
    discounts = ngram_stats.groupBy("lang", "n").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    discounted_prob = (F.col("adjusted") - F.col("discount")) / F.col("total")
    entries = ngram_stats.join(discounts, ["lang", "n"]).withColumn(
        "share", discounted_prob
    )
    if (ngram_count := ngram_stats.count()) > max_ngrams:
        warnings.warn(
            f"Pruning the language models from {ngram_count} to {max_ngrams} n-grams",
            stacklevel=2,
        )
        entries = entries.orderBy(
            F.col("n") > 1, F.desc("occurrences"), "n", "lang", "gram"
        ).limit(max_ngrams)
    collected = entries.select("lang", "n", "gram", "share").toArrow().to_pandas()
    return {lang: _build_hashed_model(rows) for lang, rows in collected.groupby("lang")}


def _build_hashed_model(entries) -> CharacterModel:
    arrays_by_order = []
    for n, rows in entries.groupby("n"):
        ngrams = _to_code_points("".join(rows["gram"])).reshape(-1, n)
        arrays_by_order.append(
            (
                _hash_ngrams(ngrams),
                _hash_ngrams(ngrams[:, :-1]),
                rows["share"].to_numpy(),
            )
        )
    hashes, context_hashes, discounted_probs = map(
        np.concatenate, zip(*arrays_by_order, strict=True)
    )
    sort_idx = np.argsort(hashes)
    unique_contexts, inverse = np.unique(context_hashes[sort_idx], return_inverse=True)
    backoff_weights = (1 - np.bincount(inverse, discounted_probs[sort_idx])).clip(
        min=np.finfo(float).eps
    )
    return CharacterModel(
        NgramHashTable(hashes[sort_idx], discounted_probs[sort_idx]),
        NgramHashTable(unique_contexts, backoff_weights),
    )


def _compute_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> list[np.ndarray]:
    if ngrams.shape[1] == 0:
        return [np.full(len(ngrams), _UNIFORM_PROBABILITY)] * len(models)
    suffixes, inverse = _deduplicate_ngrams(ngrams[:, 1:])
    hashes = _hash_ngrams(ngrams)
    context_hashes = _hash_ngrams(ngrams[:, :-1])
    return [
        model.discounted.get(hashes, 0.0)
        + model.backoff.get(context_hashes, 1.0) * lower_order_probs[inverse]
        for model, lower_order_probs in zip(
            models, _compute_probabilities(models, suffixes), strict=True
        )
    ]


def _extract_ngrams(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-grams of the padded, concatenated texts, a mask of those ending in a text, and the text lengths.

    Texts are normalized first: letters are lowercased and each run of other characters collapses to one space.
    """
    code_points = _build_normalization_table().take(
        _to_code_points(" ".join(texts) + " ")
    )
    is_letter = code_points != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    raw_lengths = np.fromiter(map(len, texts), np.int64) + 1
    lengths = np.add.reduceat(
        keep_mask, np.cumsum(raw_lengths) - raw_lengths, dtype=np.int64
    )
    pad_positions = np.repeat(np.cumsum(lengths) - lengths, order)
    padded = np.insert(code_points[keep_mask], pad_positions, _SPACE)
    valid_mask = np.ones(len(padded), bool)
    valid_mask[pad_positions + np.arange(len(pad_positions))] = False
    return sliding_window_view(padded, order), valid_mask[order - 1 :], lengths


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``ngrams`` and the inverse indices that map each input row to one of them."""
    encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[inverse] = np.arange(len(inverse))
    return ngrams[unique_idx], inverse


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += code_points
    return hashes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, "<u4")
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table
