"""Detect each file's licence from its own header, falling back to the licence file in the nearest ancestor folder.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors of word unigrams and
bigrams. A header may appear anywhere in a text: it is any run of lines or sentences whose first has a licence keyword.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_batches
from rollcall.llm.corpus import text_or_empty
from rollcall.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from rollcall.operators.joins import join_lookup_table
from rollcall.runtime import stage

UNKNOWN_LICENSE = "NOASSERTION"

KEYWORD_PATTERN = "licen[cs]e|released|reserved|redistribut|permission|creative commons"

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.[0-9]+)?)?(?:\.(?:txt|md|rst|lesser))?$"
_WORD_REGEX = re.compile(r"[^\W_]+")
# Also split before a notice's verb, so that its subject ("this code is ...") does not affect the match.
_SEGMENT_END_REGEX = re.compile(r"\n|[.:;!?] | (?=licen[cs]ed|released)")


class TemplateIndex:
    """Inverted index over the L2-normalised TF-IDF vectors of licence templates.

    Terms used by fewer licences have higher weights. Out-of-vocabulary terms have the highest weight, so unrelated
    text lowers the cosine similarity.
    """

    def __init__(
        self, templates: Sequence[tuple[str, str]], keyword_pattern: str
    ) -> None:
        tokenized = [
            (name, _WORD_REGEX.findall(text.lower())) for name, text in templates
        ]
        doc_freqs = Counter(
            term
            for _, term in {
                (name, term)
                for name, words in tokenized
                for term in _unigrams_and_bigrams(words)
            }
        )
        self._keywords = re.compile(keyword_pattern)
        self._templates = [(name, len(words)) for name, words in tokenized]
        self._rarest = 1 + math.log(1 + len(dict(tokenized)))
        self._idf = {
            term: self._rarest - math.log(1 + count)
            for term, count in doc_freqs.items()
        }
        postings = defaultdict(list)
        for template_id, (_, words) in enumerate(tokenized):
            vector = {
                term: count * self._idf[term]
                for term, count in Counter(_unigrams_and_bigrams(words)).items()
            }
            norm = math.hypot(*vector.values())
            for term, weight in vector.items():
                postings[term].append((template_id, self._idf[term] * weight / norm))
        # Maps each term to rows of (template id, dot product contribution per occurrence in a text).
        self._postings = {term: np.array(entries) for term, entries in postings.items()}

    def best_match(
        self, text: str, min_cosine: float
    ) -> tuple[str | None, float | None]:
        """Return the licence and cosine similarity of the best-matching header.

        Any licence grant takes precedence over "all rights reserved". Ties go to the longer template.
        """
        segments = list(
            filter(_WORD_REGEX.search, _SEGMENT_END_REGEX.split(text.lower()))
        )
        starts = (
            i for i, segment in enumerate(segments) if self._keywords.search(segment)
        )
        max_cosines = np.zeros(len(self._templates))
        for cosines in chain.from_iterable(
            self._cosines(segments, start) for start in starts
        ):
            max_cosines = np.maximum(max_cosines, cosines)
        matches = (
            (name != ALL_RIGHTS_RESERVED, cosine, num_words, name)
            for (name, num_words), cosine in zip(
                self._templates, max_cosines.round(9).tolist(), strict=True
            )
            if cosine >= min_cosine
        )
        _, cosine, _, name = max(matches, default=(None,) * 4)
        return name, cosine

    def _cosines(self, segments: list[str], start: int) -> Iterator[np.ndarray]:
        """Extend a header one segment at a time, yielding its cosine similarity to every template.

        Stops once the header reaches twice the length of the longest template.
        """
        word_budget = 2 * max(num_words for _, num_words in self._templates)
        term_counts = defaultdict(int)
        dot_products = np.zeros(len(self._templates))
        squared_norm = 0.0
        last_word = []
        for i in range(start, len(segments)):
            words = _WORD_REGEX.findall(segments[i])
            terms = [*words, *pairwise(last_word + words)]
            for term in terms:
                squared_norm += (2 * term_counts[term] + 1) * self._idf.get(
                    term, self._rarest
                ) ** 2
                term_counts[term] += 1
            if postings := [
                self._postings[term] for term in terms if term in self._postings
            ]:
                template_ids, contributions = np.concatenate(postings).T
                dot_products += np.bincount(
                    template_ids.astype(int), contributions, len(dot_products)
                )
                yield dot_products / math.sqrt(squared_norm)
            last_word = words[-1:]
            word_budget = word_budget - len(words)
            if word_budget <= 0:
                return


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
    keyword_pattern: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Return the ``license`` and ``cosine`` for each input row (``doc_id``, ``path``, ``text``).

    ``origin`` is ``own`` or ``inherited``, and ``license_path`` is the file in which the licence was found. All four
    columns are null if no licence applies. Paths are split on slashes and should start with the repository name.

    A licence file that matches no template, even an empty one, yields ``NOASSERTION`` and overrides those in parent
    folders. If a folder has several, the best match is inherited, with ties going to the path that sorts last. A file
    with a null path inherits nothing, one with a null text can only inherit, and duplicate rows get the same result.
    """
    scanned = stage(
        _detect_file_licenses(
            files,
            TemplateIndex(templates, keyword_pattern),
            min_cosine,
            keyword_pattern,
        )
    )
    folder_licenses = (
        scanned.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max(F.struct("cosine", "path", "license")).alias("best"))
        .select(
            "ancestor",
            *(
                F.col("best")[name].alias(f"above_{name}")
                for name in ("cosine", "path", "license")
            ),
        )
    )
    folders = (
        scanned.select("folder")
        .distinct()
        .withColumn("depth", F.regexp_count("folder", F.lit("/")))
    )
    ancestors = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), "depth"))
    ).withColumn("ancestor", F.expr("substring_index(folder, '/', depth + 1)"))
    inherited_licenses = (
        join_lookup_table(ancestors, folder_licenses, ["ancestor"])
        .groupBy("folder")
        .agg(F.max_by(F.struct(*folder_licenses.columns[1:]), "depth").alias("nearest"))
        .select("folder", "nearest.*")
    )
    has_own_license = F.col("license").isNotNull()
    return join_lookup_table(scanned, inherited_licenses, ["folder"], "left").select(
        "doc_id",
        "path",
        F.coalesce("license", "above_license").alias("license"),
        F.when(has_own_license, F.col("cosine"))
        .otherwise(F.col("above_cosine"))
        .alias("cosine"),
        F.when(has_own_license, "own")
        .when(F.col("above_license").isNotNull(), "inherited")
        .alias("origin"),
        F.when(has_own_license, F.col("path"))
        .otherwise(F.col("above_path"))
        .alias("license_path"),
    )


def _detect_file_licenses(
    files: DataFrame, index: TemplateIndex, min_cosine: float, keyword_pattern: str
) -> DataFrame:
    def match_batch(batch: pa.RecordBatch) -> dict:
        matches = [
            index.best_match(text, min_cosine) if text else (None, None)
            for text in batch["text"].to_pylist()
        ]
        names, cosines = zip(*matches, strict=True)
        return {
            "doc_id": batch["doc_id"],
            "path": batch["path"],
            "license": names,
            "cosine": cosines,
        }

    # Texts without a keyword have no header, so null them out in the JVM to avoid serialising them to Python.
    candidate_text = F.when(
        F.lower(text_or_empty()).rlike(keyword_pattern), F.col("text")
    )
    inputs = files.select(
        F.col("doc_id").cast("long"), "path", candidate_text.alias("text")
    )
    matched = map_batches(
        inputs, match_batch, "doc_id long, path string, license string, cosine double"
    )

    absolute_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/(?:\.?/)++", "/")
    is_license_file = F.coalesce(
        F.substring_index("path", "/", -1).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    return matched.withColumns(
        {
            "folder": F.regexp_replace(absolute_path, r"/[^/]*\z", ""),
            "is_license_file": is_license_file,
            "license": F.coalesce("license", F.when(is_license_file, UNKNOWN_LICENSE)),
        }
    )


def _unigrams_and_bigrams(words: list[str]) -> list:
    return [*words, *pairwise(words)]
