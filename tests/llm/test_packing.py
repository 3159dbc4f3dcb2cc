"""Test token chunking against the tokenizer, and sequence packing against capacity limits and the lower bound."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollcall.llm.audits import build_packing_plan
from rollcall.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from rollcall.llm.token_ids import pack_ids
from rollcall.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    load_sample_documents,
    tokenizer_file,
)
from tests.support import to_multiset

PIECE_SCHEMA = "doc_id long, piece int, length long"


def validate_sequences(rows, config):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    for lengths in sequences.values():
        assert (
            [sum(lengths), len(lengths), sum(n * n for n in lengths)] <= config.capacity
        ).all()
    return sequences


def test_pieces_match_tokenizer_and_packing_is_near_optimal(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = [
        *EDGE_CASE_TEXTS,
        "x<|endoftext|> ΟΔΟΣ \u0301it's\x0b'll",
        "a " * 4095,
        "a " * 4096,
        "a " * 20_000,
    ]
    texts += [row["text"] for row in load_sample_documents(data_dir, "sf0.01")]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = [
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        ]
        expected += [
            (doc_id, n, start, len(piece), zlib.crc32(pack_ids(piece)))
            for n, (start, piece) in enumerate(pieces)
        ]

    rows = build_packing_plan(frame(spark, enumerate(texts))).collect()

    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert (
        len(validate_sequences(rows, PackingConfig()))
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


@pytest.mark.parametrize("choice", ["norm", "dot"])
def test_packing_respects_capacity_and_is_independent_of_partitioning(spark, choice):
    rng = random.Random(1)
    config = PackingConfig(100, 4, 4000, (1, 1, 1), choice)
    pieces = frame(
        spark, [(n, 0, rng.randint(1, 63)) for n in range(500)], PIECE_SCHEMA
    )
    rows = pack_pieces(pieces, config, pieces_per_shard=100).collect()
    validate_sequences(rows, config)
    assert sorted(row.doc_id for row in rows) == list(range(500))
    assert to_multiset(rows) == to_multiset(
        pack_pieces(pieces.repartition(5), config, pieces_per_shard=100)
    )


@pytest.mark.parametrize("choice", ["norm", "dot"])
@pytest.mark.parametrize(("weights", "chosen"), [((1, 0, 0), 0), ((0, 1, 0), 1)])
def test_weights_select_between_feasible_sequences(choice, weights, chosen):
    sequence_ids, _ = pack_best_fit(
        np.array([8, 3, 3, 1]), PackingConfig(10, 5, None, weights, choice)
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


def test_oversized_piece_raises_value_error():
    with pytest.raises(ValueError, match="cut at 5"):
        pack_best_fit(np.array([6]), PackingConfig(10, max_attention=30))


def test_distributes_duplicate_rows_across_shards_and_handles_nulls(spark):
    config = PackingConfig(10)
    rows = pack_pieces(
        frame(spark, [(None, 0, 5)] * 400 + [(1, None, None)], PIECE_SCHEMA), config, 50
    ).collect()
    assert len(rows) == 401
    assert (
        len({sequence_id >> 24 for sequence_id in validate_sequences(rows, config)}) > 4
    )


def test_assembled_sequences_preserve_piece_order(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = tokenize_into_pieces(
        frame(spark, [(1, "two  words"), (2, None)]), path, end_id=7, max_tokens=8
    )
    ids = Tokenizer.from_file(path).encode("two  words").ids
    assert assemble_sequences(pack_pieces(pieces, PackingConfig(8))).collect() == [
        (0, pack_ids([*ids, 7, 7]), [1, 2], [0, len(ids) + 1])
    ]
