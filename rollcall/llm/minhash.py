"""MinHash signatures of word shingles, Bayesian candidate pruning, and exact Jaccard similarity within a tile.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import xxhash

# Each band has four 16-bit values. Accidental collisions are negligibly rare and only delay pruning a pair.
SIGNATURE_DTYPE = np.dtype("<u2")
VALUES_PER_BAND = 4

_VALUES_PER_PRUNING_STEP = 16
_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, LSH and pruning parameters for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    A pair becomes a candidate if it matches in any of the ``bands`` bands, and is pruned once its posterior
    probability of reaching the threshold falls below ``tolerance``. With the defaults, the false negative rate is
    about one in a million at a similarity of exactly 0.8, and far lower above it. Lower thresholds need more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    tolerance: float = 1e-7

    @property
    def values(self) -> int:
        return self.bands * VALUES_PER_BAND

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map the number of signature values compared to the minimum matches needed to survive pruning.

        Under a uniform prior, m matches in n values give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass
        above the threshold t is the probability of at most m successes in n + 1 trials of probability t.
        """
        t, min_matches = self.threshold, {}
        for n in [
            *range(_VALUES_PER_PRUNING_STEP, self.values, _VALUES_PER_PRUNING_STEP),
            self.values,
        ]:
            posteriors = accumulate(
                comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(posterior < self.tolerance for posterior in posteriors)
        return min_matches

    @cached_property
    def _permutations(self) -> np.ndarray:
        odd_multipliers = [
            xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.values)
        ]
        return np.array(odd_multipliers, np.uint32)[:, None]

    def signature(self, words: Sequence[bytes]) -> bytes:
        """Compute the minimum shingle hash under each permutation. Short texts are padded to one full shingle."""
        word_hashes = np.zeros(max(len(words), self.shingle_words), np.uint64)
        word_hashes[: len(words)] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes64 = np.zeros(len(word_hashes) - self.shingle_words + 1, np.uint64)
        for offset in range(self.shingle_words):
            hashes64 += word_hashes[offset : offset + len(hashes64)]
            hashes64 *= _HASH_MULTIPLIER
        shingle_hashes = (hashes64 >> np.uint64(32)).astype(np.uint32)
        batches = (
            shingle_hashes[i : i + _SHINGLE_BATCH_SIZE]
            for i in range(0, len(shingle_hashes), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = np.minimum.reduce(
            [(self._permutations * batch).min(axis=1) for batch in batches]
        )
        return min_hashes.astype(SIGNATURE_DTYPE).tobytes()

    def surviving_pairs(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index pairs, with ``left`` < ``right``, that survive every pruning step."""
        (num_compared, min_matches), *remaining_steps = self.least_matches.items()
        initial_matches = np.zeros((len(left), len(right)), np.uint8)
        for left_values, right_values in zip(
            signatures[left, :num_compared].T,
            signatures[right, :num_compared].T.copy(),
            strict=True,
        ):
            initial_matches += left_values[:, None] == right_values
        rows, columns = np.nonzero(
            (initial_matches >= min_matches) & (left[:, None] < right)
        )
        src = left[rows]
        dst = right[columns]
        matches = initial_matches[rows, columns].astype(np.int64)
        for end, min_matches in remaining_steps:
            values = np.ascontiguousarray(signatures[:, num_compared:end])
            matches += np.count_nonzero(
                values.take(src, axis=0) == values.take(dst, axis=0), axis=1
            )
            keep_mask = matches >= min_matches
            src = src[keep_mask]
            dst = dst[keep_mask]
            matches = matches[keep_mask]
            num_compared = end
        return src, dst

    def reach_threshold(
        self, texts: Sequence[str], src: np.ndarray, dst: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold.

        ``src`` must be sorted in ascending order.
        """
        vocabulary: dict[bytes, int] = {}
        shingle_ids = {}
        sizes = np.zeros(len(texts), np.int64)
        for row in np.union1d(src, dst).tolist():
            words = words_of(texts[row])
            starts = range(max(len(words) - self.shingle_words, 0) + 1)
            shingles = {
                b" ".join(words[start : start + self.shingle_words]) for start in starts
            }
            shingle_ids[row] = np.array(
                [
                    vocabulary.setdefault(shingle, len(vocabulary))
                    for shingle in shingles
                ]
            )
            sizes[row] = len(shingles)

        intersection_sizes = np.zeros(len(src), np.int64)
        in_src = np.zeros(len(vocabulary), bool)
        for row, offset, count in zip(
            *np.unique(src, return_index=True, return_counts=True), strict=True
        ):
            candidates = dst[offset : offset + count]
            in_src[shingle_ids[row]] = True
            hits = in_src.take(
                np.concatenate(
                    [shingle_ids[candidate] for candidate in candidates.tolist()]
                )
            )
            starts = np.cumsum(sizes[candidates]) - sizes[candidates]
            intersection_sizes[offset : offset + count] = np.add.reduceat(
                hits, starts, dtype=np.int64
            )
            in_src[shingle_ids[row]] = False
        return (
            intersection_sizes / (sizes[src] + sizes[dst] - intersection_sizes)
            >= self.threshold
        )


def words_of(text: str) -> list[bytes]:
    """Lowercase the text and split it on ASCII whitespace."""
    return text.lower().encode().split()


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
