"""Utilities for merging half-open spans and removing them from text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.frames import evaluate_once, with_row_key, restore_columns

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(ranges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent ranges into sorted ``spans`` per ``key``, and compute any ``extra_aggs``.

    With ``start`` and ``end`` values sorted separately, there is a gap wherever a start exceeds the
    previous end. Rows with a null end contribute no span.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    span = F.when(F.isnotnull("end"), F.struct("start", "end"))
    spans_by_key = ranges.groupBy("key").agg(
        F.collect_set(span).alias("spans"), *extra_aggs
    )
    sorted_bounds = F.array(F.sort_array("spans.start"), F.sort_array("spans.end"))
    return spans_by_key.withColumn(
        "spans", evaluate_once(sorted_bounds, merge_sorted_bounds)
    )


def spans_or_empty() -> Column:
    """Return the ``spans`` column, replacing nulls from an outer join with an empty array."""
    return F.coalesce("spans", F.array().cast(SPANS_SCHEMA))


def sum_span_lengths(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def _iter_remaining_parts(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, text_spans in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            None,
        ]
        yield (
            None
            if text is None
            else [text[start:end] for start, end in zip(starts, ends)]
        )


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (b"".join(parts or ()) for parts in _iter_remaining_parts(texts, spans)),
        pa.binary(),
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = (
        parts and "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_remaining_parts(texts, spans)
    )
    return pa.array(cleaned_texts, pa.string())


def remove_byte_spans(docs: DataFrame, spans_by_key: DataFrame) -> DataFrame:
    """Remove the UTF-8 byte ``spans`` in ``spans_by_key`` from each document, joining on ``key``.

    Adds those ``spans``, the original ``n_bytes``, ``n_removed`` and the exact ``kept_bytes``. The new
    ``text`` is those bytes minus any characters split by a span boundary. Null texts stay null.
    """
    spans = spans_or_empty()
    return restore_columns(
        with_row_key(docs).join(spans_by_key, "key", "left"),
        docs,
        text=F.arrow_udf(_remove_spans_as_text, "string")("text", spans),
        spans=spans,
        n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        n_removed=sum_span_lengths(spans),
        kept_bytes=F.arrow_udf(_remove_spans_as_bytes, "binary")("text", spans),
    )
