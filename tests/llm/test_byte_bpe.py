"""Test prefix encoding against tiktoken, and incremental edits against full re-encoding."""

import base64
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException

from rollcall.llm.audits import token_round_trips
from rollcall.llm.byte_bpe import (
    SPLIT_PATTERN,
    apply_edits,
    decode_documents,
    encode_documents,
)
from rollcall.llm.prefix_encoder import PrefixEncoder
from rollcall.llm.token_ids import pack_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    load_sample_documents,
    sha256,
    tokenizer_file,
    write_documents,
)
from tests.support import to_multiset

TEXT_FRAGMENTS = [*"al0 \n'-=é中🙂\x1c\xa0", "aa", "the", "ing", "  ", "'s", "'l", "00"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def build_reference_encoder(path, pattern=SPLIT_PATTERN):
    lines = Path(path).read_bytes().splitlines()
    token_ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=token_ranks, special_tokens={}
    ).encode_ordinary


def generate_random_text(rng, max_fragments):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def test_token_ids_match_tiktoken_and_round_trip(spark, data_dir, ranks, tmp_path):
    rng = random.Random(1)
    encode = build_reference_encoder(ranks)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 30_001,
        "=" * 1000 + " " * 1000,
        *(generate_random_text(rng, 40) for _ in range(500)),
    ]
    texts += [row["text"] for row in load_sample_documents(data_dir)]
    expected = [(encode(text or ""), text or "") for text in texts]
    assert to_multiset(
        token_round_trips(spark, write_documents(tmp_path, texts))
    ) == to_multiset(
        (doc_id, len(ids), sha256(pack_ids(ids)), sha256(text))
        for doc_id, (ids, text) in enumerate(expected)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_last_token_table_encodes_every_prefix(name):
    rng, path = random.Random(1), tokenizer_file(name)
    encoder = PrefixEncoder(Path(path).read_bytes())
    encode_unsplit = build_reference_encoder(path, r"(?s).+")
    ascii_tokens = [token for token in encoder.ranks if token.isascii()]
    for piece in (
        b"".join(rng.choices(ascii_tokens[: rng.choice([300, 50_000])], k=6))
        for _ in range(300)
    ):
        last_tokens = encoder.last_tokens(piece)
        for end in range(len(piece) + 1):
            assert encoder.ids(last_tokens[:end]) == encode_unsplit(
                piece[:end].decode()
            )


def test_edits_and_appends_match_full_reencoding(spark, ranks):
    rng = random.Random(1)
    encode = build_reference_encoder(ranks)
    texts = [generate_random_text(rng, 14) for _ in range(2000)]
    edit_spans = [sorted(rng.choices(range(len(text) + 2), k=2)) for text in texts]
    edits = [
        (n, start, end, generate_random_text(rng, 3))
        for n, (start, end) in enumerate(edit_spans)
    ]
    expected_texts = [
        text[:start] + new + text[end:]
        for text, (_, start, end, new) in zip(texts, edits, strict=True)
    ]
    texts += [None, "we'", "abc", "abc"]
    edits += [
        (2000, None, None, "new"),
        (2001, None, None, "ll"),
        (2002, -5, 1, None),
        (2003, 1, None, "x"),
    ]
    expected_texts += ["new", "we'll", "bc", "axbc"]

    encoded_df = encode_documents(
        frame(spark, enumerate(texts)), ranks, editable=True
    ).drop("ids")
    edits_df = frame(
        spark, edits, "doc_id long, start int, end int, replacement string"
    )
    edited_rows = sorted(
        apply_edits(encoded_df.join(edits_df, "doc_id"), ranks).collect()
    )

    assert [row.ids for row in edited_rows] == [
        pack_ids(encode(text)) for text in expected_texts
    ]
    assert edited_rows == sorted(
        encode_documents(
            frame(spark, enumerate(expected_texts)), ranks, editable=True
        ).collect()
    )


def test_null_ids_duplicate_rows_empty_input_and_unknown_token_ids(spark, ranks):
    assert (
        encode_documents(frame(spark, [(None, "!")] * 2), ranks).collect()
        == [(None, pack_ids([0]))] * 2
    )
    assert (
        decode_documents(encode_documents(frame(spark, []), ranks), ranks).collect()
        == []
    )
    assert (
        decode_documents(frame(spark, [(1, None)], "doc_id long, ids binary"), ranks)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        decode_documents(
            frame(spark, [(1, pack_ids([60_000]))], "doc_id long, ids binary"), ranks
        ).collect()
