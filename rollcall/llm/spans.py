"""Find, format and mask text spans using built-in Spark functions.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.expressions import let_bind, offsets, with_slicer

CONTEXT_CHARS = 40


def find_matches(text: Column, searches: Iterable[tuple[str, str, Column]]) -> Column:
    """Find the leftmost non-overlapping matches of each ``(kind, pattern, prefilter)`` where ``prefilter`` is true.

    Each span also includes its ``value`` and up to ``CONTEXT_CHARS`` of context ``before`` and ``after`` it, bounded
    by adjacent matches of the same kind. Spark does not return match offsets, so they are computed from the
    cumulative lengths of the matches and the gaps between them. Patterns must not match the empty string.
    """

    def search(kind: str, pattern: str, prefilter: Column) -> Column:
        def attach_gaps(values: Column) -> Column:
            matches = F.struct(
                F.lit(kind).alias("kind"),
                values.alias("values"),
                F.split(text, pattern).alias("gaps"),
            )
            return F.when(F.size(values) > 0, matches)

        return F.when(
            prefilter,
            let_bind(F.regexp_extract_all(text, F.lit(pattern), 0), attach_gaps),
        )

    def locate_matches(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]

        def build_span(gap_start: Column, i: Column) -> Column:
            start = gap_start + F.length(gaps[i])
            return F.struct(
                matches["kind"].alias("kind"),
                start.alias("start"),
                (start + F.length(values[i])).alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(offsets(strides), build_span)

    return F.flatten(
        F.transform(
            F.array_compact(F.array(*(search(*spec) for spec in searches))),
            locate_matches,
        )
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(F.lit(list(kinds)), span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``. Spans must be in text order; overlapping spans share one mask."""

    def replace_spans(bound_spans: Column, ends: Column) -> Column:
        def build_masked_text(slice_text) -> Column:
            # Starts and ends are sorted independently, so unmasked text lies between an end and the next start.
            def build_segment(span: Column, i: Column) -> Column:
                gap_start = F.zeroifnull(F.get(ends, i - 1))
                mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                return F.when(
                    span["start"] >= gap_start,
                    F.concat(slice_text(gap_start, span["start"]), mask),
                )

            return F.concat_ws(
                "",
                F.transform(bound_spans, build_segment),
                slice_text(F.element_at(ends, -1), F.length(text)),
            )

        return with_slicer(text, build_masked_text)

    def apply_masks(bound_spans: Column) -> Column:
        masked_text = let_bind(
            F.sort_array(bound_spans["end"]),
            lambda ends: replace_spans(bound_spans, ends),
        )
        return F.when(F.size(bound_spans) > 0, masked_text).otherwise(text)

    return let_bind(spans, apply_masks)
