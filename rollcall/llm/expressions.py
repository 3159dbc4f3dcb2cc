"""String and array column expressions whose cost scales linearly with input length."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUMS_PER_CHUNK = 128
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def offsets(lengths: Column) -> Column:
    """Return the exclusive prefix sums of an array.

    Appending to an array copies it, so the sums are computed in small chunks, each seeded with its own offset.
    """

    def compute_prefix_sums(numbers: Column, start: Column) -> Column:
        sums = F.aggregate(
            numbers,
            F.array(start),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )
        return F.slice(sums, 1, F.size(numbers))

    def split_into_chunks(numbers: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_SUMS_PER_CHUNK)
        )
        return F.transform(
            starts, lambda start: F.slice(numbers, start, _SUMS_PER_CHUNK)
        )

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_offsets = let_bind(
            F.transform(chunks, total),
            lambda totals: compute_prefix_sums(totals, F.lit(0).cast("long")),
        )
        return F.flatten(F.zip_with(chunks, chunk_offsets, compute_prefix_sums))

    return let_bind(let_bind(lengths, split_into_chunks), accumulate_chunks)


def split_byte_blocks(text: Column, size: int, overlap: int = 0) -> Column:
    """Split text into blocks of ``size`` UTF-8 bytes plus ``overlap`` bytes of the next. Empty text gives one block."""

    def split_into_blocks(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(size))
        return F.transform(
            starts, lambda start: F.substring(data, start, size + overlap)
        )

    return let_bind(text.cast("binary"), split_into_blocks)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` slices the text by zero-based code point offsets.

    ``substring`` scans a string from the start on every call, so the text is encoded once as fixed-width UTF-32.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_bytes,
                (start * 4 + 1).cast("int"),
                ((end - start) * 4).cast("int"),
            )
            # The decoder strips one leading BOM, so prepend one to preserve a BOM that is part of the text.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return body(slice_text)

    return let_bind(F.encode(text, "UTF-32"), apply_body)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
