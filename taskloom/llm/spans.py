"""Column expressions that find, slice and replace text spans without a shuffle.

A span is a struct of zero-based code point offsets, `start` (inclusive) and `end` (exclusive).
A text with n spans takes O(length + n log n) time, so long texts and dense matches scale well.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reference it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-negative integer array by stride doubling."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(acc, lambda x, i: combine(x, _get_or_zero(acc, i - stride)))

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)


def _get_or_zero(values: Column, index: Column) -> Column:
    return F.coalesce(F.get(values, index), F.lit(0))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as spans with their `value`.

    The pattern must not match the empty string. Spark does not report match offsets, so they are
    computed as a cumulative sum of the lengths of the matches and the gaps between them.
    """

    def to_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), to_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_slicer(text: Column, body: Callable[[Callable], Column]) -> Column:
    """Return `body(slicer)`, where `slicer(start, end)` is a substring clamped to the text bounds.

    `substring` scans a UTF-8 string from the beginning on every call. Encoding the text once as
    fixed-width UTF-32 makes the cost of each slice proportional to its own length.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        start = F.greatest(start, F.lit(0))
        slice_bytes = F.substring(encoded, 4 * start + 1, 4 * (end - start))
        # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        utf32_text,
        lambda encoded: body(lambda start, end: slice_utf32(encoded, start, end)),
    )


def prefix_max_ends(spans: Column) -> Column:
    """Return the maximum `end` before each span, followed by the overall maximum.

    The spans must be sorted by `start`.
    """
    ends = F.transform(spans, lambda span: span["end"])
    return prefix_scan(F.concat(F.array(F.lit(0)), ends), F.greatest)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its `kind`, such as `[EMAIL]`.

    Overlapping spans are merged and use the kind of the first span.
    """

    def replace_spans(ordered: Column, slicer: Callable) -> Column:
        def build_segment(prev_end: Column, span: Column) -> Column:
            label = F.format_string("[%s]", F.upper(span["kind"]))
            tail = F.when(span.isNull(), slicer(prev_end, F.length(text)))
            return tail.when(
                span["start"] >= prev_end,
                F.concat(slicer(prev_end, span["start"]), label),
            )

        return F.array_join(
            F.zip_with(prefix_max_ends(ordered), ordered, build_segment), ""
        )

    def to_sort_key(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    sorted_spans = F.sort_array(F.transform(spans, to_sort_key))
    masked = let(
        sorted_spans,
        lambda ordered: with_slicer(
            text, lambda slicer: replace_spans(ordered, slicer)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans that have a `kind` as a single string, such as `email:4:19,ip:30:38`."""
    labels = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(labels, ",")
