"""Pack token ids in the training file format: contiguous little-endian unsigned 32-bit integers."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence

import numpy as np

TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenIdCache(dict):
    """Cache of packed token ids keyed by text. Encodes on a miss, stores only short texts and clears when full."""

    def __init__(self, encode: Callable[..., Sequence[int]]) -> None:
        self._encode = encode

    def __missing__(self, text: str | bytes) -> bytes:
        ids = pack_ids(self._encode(text))
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(text) <= MAX_CACHED_WORD_LENGTH:
            self[text] = ids
        return ids
