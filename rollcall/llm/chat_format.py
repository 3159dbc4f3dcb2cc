r"""Format conversations for training and parse them back into turns.

A turn is serialized as ``<turn>role<text>content</turn>`` followed by a newline. Markers inside a role or text are
escaped with a backslash after the ``<``: ``</turn>`` becomes ``<\/turn>``, and ``<\/turn>`` becomes ``<\\/turn>``.
Escaping leaves other text unchanged, prevents turn injection and is reversed by removing one backslash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.expressions import offsets, with_slicer
from rollcall.llm.reply_trees import select_best_branches, build_transcript_branches

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def format_chats(
    messages: DataFrame,
    max_branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each branch from ``select_best_branches``, keeping ``conv_id``, ``leaf_id``, ``rank`` and ``score``.

    ``formatted`` holds the full conversation. ``loss_mask`` lists the ``start`` and ``end`` code point offsets of
    text from the ``trained_roles``. A null role or text is rendered as empty, and empty text has an empty span.
    """
    return _format_branches(select_best_branches(messages, max_branches), trained_roles)


def format_transcripts(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format linear transcripts like ``format_chats``, treating each as a single-branch tree (see ``chain_turns``)."""
    return _format_branches(build_transcript_branches(turns), trained_roles)


def _format_branches(branches: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = F.concat(F.lit(TURN_START), escape(turn["role"]), F.lit(TEXT_START))
        is_trained = turn["role"].isin(list(trained_roles))
        return F.struct(
            header.alias("head"),
            escape(turn["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    def build_loss_span(turn: Column, offset: Column) -> Column:
        start = offset + F.length(turn["head"])
        return F.when(
            turn["trained"],
            F.struct(
                start.alias("start"), (start + F.length(turn["body"])).alias("end")
            ),
        )

    rendered = branches.withColumn("turns", F.transform("turns", render_turn))
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    )
    loss_mask = F.array_compact(
        F.zip_with(
            "turns", offsets(F.transform(serialized_turns, F.length)), build_loss_span
        )
    )
    return rendered.withColumns(
        {"formatted": F.concat_ws("", serialized_turns), "loss_mask": loss_mask}
    ).drop("turns")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(serialized_turn: Column) -> Column:
        role = F.substr(
            F.substring_index(serialized_turn, TEXT_START, 1),
            F.lit(len(TURN_START) + 1),
        )
        text = F.substring_index(serialized_turn, TEXT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text of all loss mask spans, unescaped and concatenated without a separator."""
    return with_slicer(
        formatted,
        lambda slice_text: F.concat_ws(
            "",
            F.transform(
                loss_mask, lambda s: unescape(slice_text(s["start"], s["end"]))
            ),
        ),
    )
