"""Byte-level BPE over a corpus: encoding, decoding and incremental re-encoding after edits.

Each public function takes the path of a tiktoken rank file, reads it once and ships it in the task closure. Token
ids use the binary format described in ``token_ids``. Special-token strings are encoded as ordinary text.
"""

from __future__ import annotations

from functools import lru_cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_batches
from rollcall.llm.corpus import text_or_empty
from rollcall.llm.prefix_encoder import PrefixEncoder
from rollcall.llm.token_ids import TOKEN_ID_DTYPE, TokenIdCache, pack_ids

# Pre-tokenization pattern for GPT-2-style vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Whitespace after non-whitespace always marks a piece boundary, so the two sides can be encoded independently.
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"
_NEXT_SEAM = regex.compile(_WORD_END_PATTERN)
_LAST_SEAM = regex.compile(_WORD_END_PATTERN, regex.REVERSE)


def encode_documents(
    docs: DataFrame, ranks_path: str | PathLike, editable: bool = False
) -> DataFrame:
    """Tokenize each input row, returning ``doc_id`` and ``ids``. Null or empty text produces no token ids.

    If ``editable``, also return ``last_tokens``, the last token of each byte prefix, which ``apply_edits`` requires.
    """
    rank_file = Path(ranks_path).read_bytes()
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    if editable:
        initial_edit = {
            "last_tokens": F.lit(b""),
            "start": F.lit(0),
            "end": F.lit(0),
            "replacement": F.col("text"),
        }
        return apply_edits(texts.withColumns(initial_edit), ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        get_piece_ids = _get_piece_id_cache(rank_file).__getitem__
        ids = [
            b"".join(map(get_piece_ids, _SPLIT_REGEX.findall(text, concurrent=False)))
            for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "ids": ids}

    return map_batches(texts, encode_batch, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str | PathLike) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ``ids`` decode as empty; unknown ids fail the job."""
    tokens = PrefixEncoder(Path(ranks_path).read_bytes()).tokens
    vocab = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())

    def decode_batch(batch: pa.RecordBatch) -> dict:
        ids = pa.array(
            [
                np.frombuffer(row or b"", TOKEN_ID_DTYPE)
                for row in batch["ids"].to_pylist()
            ],
            pa.list_(pa.uint32()),
        )
        token_bytes = vocab.take(ids.values)
        if token_bytes.null_count:
            raise ValueError("An id is not in the vocabulary")
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, token_bytes), b""
        )
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    rows = encoded.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(rows, decode_batch, "doc_id long, ids binary, decoded binary")


def apply_edits(edits: DataFrame, ranks_path: str | PathLike) -> DataFrame:
    """Replace code points ``start`` to ``end`` with ``replacement`` in texts encoded as ``last_tokens``.

    Returns ``doc_id``, ``ids`` and ``last_tokens``, identical to a full encoding of the edited text. Only affected
    words are re-encoded, and the first only from the edit position onward. A null ``start`` appends, a null ``end``
    inserts and a null ``replacement`` deletes. Out-of-range positions are clamped to the text bounds.
    """
    rank_file = Path(ranks_path).read_bytes()

    def edit_batch(batch: pa.RecordBatch) -> dict:
        encoder = _get_encoder(rank_file)
        columns = {"doc_id": batch["doc_id"], "ids": [], "last_tokens": []}
        for row in batch.to_pylist():
            old_table = np.frombuffer(
                row["last_tokens"] or b"", TOKEN_ID_DTYPE
            ).tolist()
            new_table = _apply_edit_to_table(
                encoder, old_table, row["start"], row["end"], row["replacement"] or ""
            )
            columns["ids"].append(pack_ids(encoder.ids(new_table)))
            columns["last_tokens"].append(pack_ids(new_table))
        return columns

    rows = edits.select(
        F.col("doc_id").cast("long"), "last_tokens", "start", "end", "replacement"
    )
    return map_batches(rows, edit_batch, "doc_id long, ids binary, last_tokens binary")


def _apply_edit_to_table(
    encoder: PrefixEncoder,
    table: list[int],
    start: int | None,
    end: int | None,
    replacement: str,
) -> list[int]:
    text = b"".join(map(encoder.tokens.get, encoder.ids(table))).decode()
    start = len(text) if start is None else max(start, 0)
    prefix = text[:start]
    suffix = text[max(start, end or 0) :]
    prefix_boundary = match.start() if (match := _LAST_SEAM.search(prefix)) else 0
    suffix_boundary = (
        match.start() if (match := _NEXT_SEAM.search(suffix)) else len(suffix)
    )

    new_table = table[: len(prefix[:prefix_boundary].encode())]
    edit_offset = len(prefix.encode())
    # A piece at the same offset as an old piece reuses its table entries up to the edit, except its final entry.
    reusable_until, offset = {}, len(new_table)
    for piece in _SPLIT_REGEX.findall(
        text[prefix_boundary : len(text) - len(suffix) + suffix_boundary]
    ):
        reusable_until[offset] = min(edit_offset, offset + len(piece.encode()) - 1)
        offset += len(piece.encode())
    for piece in map(
        str.encode,
        _SPLIT_REGEX.findall(
            prefix[prefix_boundary:] + replacement + suffix[:suffix_boundary]
        ),
    ):
        offset = len(new_table)
        new_table += encoder.last_tokens(
            piece,
            table[
                offset : min(reusable_until.get(offset, offset), offset + len(piece))
            ],
        )
    return new_table + table[len(table) - len(suffix[suffix_boundary:].encode()) :]


@lru_cache(maxsize=1)
def _get_encoder(rank_file: bytes) -> PrefixEncoder:
    return PrefixEncoder(rank_file)


@lru_cache(maxsize=1)
def _get_piece_id_cache(rank_file: bytes) -> TokenIdCache:
    encoder = _get_encoder(rank_file)
    return TokenIdCache(lambda piece: encoder.ids(encoder.last_tokens(piece.encode())))
