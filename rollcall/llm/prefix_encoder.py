"""Byte-pair encoding (BPE) by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that re-encoding
the pair's bytes yields the same two tokens. Each prefix of a piece therefore has exactly one valid last token:
the one compatible with the last token of the preceding bytes. A table of last tokens gives the encoding of every
prefix and remains valid when bytes are appended.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import cache, lru_cache

_PAIR_CACHE_SIZE = 200_000


class PrefixEncoder:
    """BPE encoder loaded from a file with a base64 token and its rank on each line. Ranks must follow merge order."""

    def __init__(self, rank_file: bytes) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._endings = {
            token[start:] for token in self.ranks for start in range(len(token))
        }
        self._halves = cache(self._find_halves)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def last_tokens(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix of ``piece``, resuming from ``prefix_table`` for its leading bytes."""
        table = list(prefix_table)
        for end in range(len(table) + 1, len(piece) + 1):
            min_start = end - 1
            while min_start and piece[min_start - 1 : end] in self._endings:
                min_start -= 1
            for start in range(min_start, end):
                token = self.ranks.get(piece[start:end])
                if token is None or self._halves(token) is None:
                    continue
                if start == 0 or self._may_follow(table[start - 1], token):
                    table.append(token)
                    break
            else:
                raise ValueError(
                    "The vocabulary lacks a single byte, or its ranks are not in the order of its merges"
                )
        # A piece found in the vocabulary is encoded as one token, even if no merge sequence produces it.
        if piece in self.ranks:
            table[-1] = self.ranks[piece]
        return table

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover token ids by backtracking through a last-token table, or several concatenated tables."""
        reversed_ids, end = [], len(table)
        while end:
            reversed_ids.append(table[end - 1])
            end -= len(self.tokens[reversed_ids[-1]])
        return reversed_ids[::-1]

    def _find_halves(self, token: int) -> tuple[int, ...] | None:
        """Return the pair that merges into ``token``, ``()`` for a single byte, or None if no merge produces it."""
        token_bytes = self.tokens[token]
        if len(token_bytes) == 1:
            return ()
        for split in range(1, len(token_bytes)):
            pair = self.ranks.get(token_bytes[:split]), self.ranks.get(
                token_bytes[split:]
            )
            merged_earlier = all(
                t is not None
                and self._made_at(t) < token
                and self._halves(t) is not None
                for t in pair
            )
            if merged_earlier and self._stay_apart(*pair, until=token):
                return pair
        return None

    def _made_at(self, token: int) -> int:
        return token if len(self.tokens[token]) > 1 else -1

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Check that no merge ranked below ``until`` crosses the boundary between two tokens as they are built.

        Merges are undone in reverse order. After each step, the pair at the boundary must not merge earlier
        than the merge just undone. When ranks are equal, the leftmost merge is applied first.
        """
        while self.ranks.get(self.tokens[left] + self.tokens[right], until) >= until:
            left_rank = self._made_at(left)
            right_rank = self._made_at(right)
            if left_rank > right_rank:
                until, left = left, self._halves(left)[1]
            elif right_rank >= 0:
                until, right = right + 1, self._halves(right)[0]
            else:
                return True
        return False
