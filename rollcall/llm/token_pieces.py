"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from rollcall.llm.batches import map_batches
from rollcall.llm.corpus import text_or_empty
from rollcall.llm.token_ids import (
    MAX_CACHED_WORD_LENGTH,
    MAX_CACHED_WORDS,
    TOKEN_ID_DTYPE,
    pack_ids,
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per token chunk: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and binary ``ids``.

    Each document is encoded with the given tokenizer file, without special tokens, and terminated with ``end_id``.
    Null or empty text yields only ``end_id``. Only documents longer than ``max_tokens`` are split, and only their
    last chunk may be shorter than that. Duplicate rows produce duplicate chunks.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently. The token IDs are the
    same, but each worker tokenizes a distinct word only once, which is several times faster.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    end_bytes = pack_ids([end_id])
    id_size = TOKEN_ID_DTYPE.itemsize

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        encoded = (
            ids + end_bytes
            for ids in _get_encoder(definition.value, by_word)(batch["text"])
        )
        chunks = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            for chunk_index, start in enumerate(
                range(0, len(ids) // id_size, max_tokens)
            ):
                chunk_bytes = ids[start * id_size : (start + max_tokens) * id_size]
                chunks.append(
                    (
                        doc_id,
                        chunk_index,
                        start,
                        len(chunk_bytes) // id_size,
                        chunk_bytes,
                    )
                )
        return dict(
            zip(
                ("doc_id", "piece", "start", "length", "ids"),
                zip(*chunks, strict=True),
                strict=True,
            )
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts as packed token IDs, cached per worker across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        return _WordEncoder(tokenizer).encode
    return lambda texts: [
        pack_ids(_encode_text(tokenizer, text)) for text in texts.to_pylist()
    ]


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _WordEncoder:
    """Tokenizes a batch's uncached words in one call, using a dedicated separator token, and caches short words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self._tokenizer = tokenizer
        self._gap = tokenizer.token_to_id(" ")
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        indexed = word_lists.values.dictionary_encode()
        words = indexed.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        if len(self._known) >= MAX_CACHED_WORDS:
            self._known.clear()
        for index, ids in zip(
            cache_misses,
            self._tokenize([words[index] for index in cache_misses]),
            strict=True,
        ):
            packed[index] = ids
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = ids
        text_ids = type(word_lists).from_arrays(
            word_lists.offsets, pa.array(packed, pa.binary()).take(indexed.indices)
        )
        return pc.binary_join(text_ids, b"").to_pylist()

    def _tokenize(self, words: list[str]) -> list[bytes]:
        ids = np.array(
            _encode_text(self._tokenizer, " ".join(["", *words, ""])), TOKEN_ID_DTYPE
        )
        data = ids.tobytes()
        separator_offsets = (
            np.flatnonzero(ids == self._gap) * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        return [
            data[start + TOKEN_ID_DTYPE.itemsize : end]
            for start, end in pairwise(separator_offsets)
        ]
