"""Column expressions over arrays of spans: structs with ``start``, ``end`` and an optional ``kind``."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1))), items, scan_step
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def sort_bounds(items: Column) -> Column:
        return F.struct(
            F.sort_array(items["start"]).alias("starts"),
            F.sort_array(items["end"]).alias("ends"),
        )

    return let(
        let(spans, sort_bounds),
        lambda bounds: merge_sorted_bounds(bounds["starts"], bounds["ends"]),
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""
    return F.aggregate(
        merge_spans(spans),
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each merged span in ``text`` with ``replacement``. Text without spans is returned unchanged."""

    def extract_gaps(merged_spans: Column, utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            slice_bytes = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        length = (F.length(utf32_text) / 4).cast("int")
        return F.zip_with(
            F.concat(F.array(F.lit(0)), merged_spans["end"]),
            F.concat(merged_spans["start"], F.array(length)),
            decode_slice,
        )

    def apply_replacement(merged_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan from the start of the text.
        gaps = let(
            F.encode(text, "UTF-32"),
            lambda utf32_text: extract_gaps(merged_spans, utf32_text),
        )
        return F.when(
            F.size(merged_spans) > 0, F.array_join(gaps, replacement)
        ).otherwise(text)

    return let(merge_spans(spans), apply_replacement)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
