"""Exact deduplication of long substrings using a bucketed suffix sort.

A window is the first ``min_bytes`` of a suffix, and its anchor (minimizer) is its substring with the
lowest hash. Equal windows have equal anchors, so anchors partition the corpus's suffixes into buckets
that can be sorted independently. Adjacent windows usually share an anchor and are shuffled as one text
segment. An anchor that occurs only once cannot be part of a duplicate, so its text is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    GOLDEN,
    Texts,
    mark_run_starts,
    mix64,
    concat_ranges,
    run_offsets,
    split_batches,
)
from wardlake.llm.frames import compute_num_partitions, row_key, materialize_to_scratch
from wardlake.llm.spans import remove_byte_spans, merge_spans
from wardlake.llm.suffix_sort import mark_repeated_windows
from wardlake.operators import lookup
from wardlake.sources import release

BUCKET_BYTES = 1 << 19

# Anchors are computed in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Periodic text can keep the same anchor indefinitely, so cap segments at about this many windows.
_MAX_SEGMENT_LENGTH = 4096
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to ``width`` by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window offsets at which the anchor position changes, with the hashes of the new anchors."""
    for block_start in range(0, len(data) - window_bytes + 1, _BLOCK_SIZE):
        base = max(block_start - 1, 0)
        hashes = (
            data[base : block_start + _BLOCK_SIZE + window_bytes - 1].astype(np.uint64)
            * GOLDEN
        )
        for step in _doubling_steps(anchor_bytes):
            hashes = (
                hashes[:-step] * np.uint64(pow(int(GOLDEN), step, 2**64))
                + hashes[step:]
            )
        minimizers = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        change_offsets = np.flatnonzero(mark_run_starts(minimizers))[
            block_start - base :
        ]
        yield base + change_offsets, mix64(
            hashes[minimizers[change_offsets] & _LOW_32_BITS_MASK]
        )


def _segment_batch(
    batch: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch of texts into segments, each with its anchor's occurrence count in ``places``."""
    texts = Texts.of(batch["data"])
    if len(texts.data) < window_bytes:
        return
    change_offsets, anchors = map(
        np.concatenate,
        zip(*_find_anchor_changes(texts.data, window_bytes, anchor_bytes)),
    )
    limits = np.maximum(texts.offsets[1:] - window_bytes + 1, texts.offsets[:-1])
    boundaries = np.unique(np.concatenate((change_offsets, texts.offsets, limits)))
    text_idx = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[text_idx]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = anchors[np.searchsorted(change_offsets, starts, "right") - 1]
    relative_starts = starts - texts.offsets[text_idx]
    runs = run_offsets(text_idx, anchors, relative_starts // _MAX_SEGMENT_LENGTH)
    first, last = runs[:-1], runs[1:] - 1
    yield pa.record_batch(
        {
            "key": batch["key"].take(text_idx[first]),
            "start": relative_starts[first].astype(np.int32),
            "size": (ends[last] - starts[first] + window_bytes - 1).astype(np.int32),
            "anchor": anchors[first].view(np.int64),
            "places": np.diff(runs) * batch["copies"].to_numpy()[text_idx[first]],
        }
    )


def _find_shared_segments(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their ``data`` and its ``digest``."""

    def extract_segment_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            yield from _segment_batch(batch, window_bytes, anchor_bytes)

    key_type = texts.schema["key"].dataType.simpleString()
    segment_metadata = materialize_to_scratch(
        texts.mapInArrow(
            extract_segment_metadata,
            f"key {key_type}, start int, size int, anchor long, places long",
        )
    )
    shared_anchors = (
        segment_metadata.groupBy("anchor")
        .agg(F.sum("places").alias("places"))
        .filter("places > 1")
        .select("anchor")
    )
    candidates = lookup(segment_metadata, shared_anchors, "anchor", "left_semi")
    segments_by_key = candidates.groupBy("key").agg(
        F.collect_set(F.struct("start", "size", "anchor")).alias("segments")
    )
    with_full_text = texts.join(segments_by_key, "key").select(
        "key", "copies", "data", F.inline("segments")
    )
    sliced = with_full_text.withColumn(
        "data", F.substring("data", F.col("start") + 1, F.col("size"))
    )
    segments = materialize_to_scratch(
        sliced.withColumn("digest", F.unhex(F.substring(F.sha2("data", 256), 1, 32)))
    )
    release(segment_metadata)
    return segments


def _sort_buckets(segments: DataFrame, window_bytes: int, n_buckets: int) -> DataFrame:
    """Return the byte ranges covered by repeated windows in each distinct segment, with its digest as ``key``."""

    def find_repeated_ranges(bucket: pa.Table) -> pa.Table:
        texts = Texts.of(bucket["data"])
        n_windows = np.diff(texts.offsets) - window_bytes + 1
        positions = concat_ranges(texts.offsets[:-1], n_windows)
        segment_idx = np.repeat(np.arange(len(bucket)), n_windows)
        is_repeated = (
            mark_repeated_windows(texts.data, positions, window_bytes)
            | (bucket["copies"].to_numpy() > 1)[segment_idx]
        )
        runs = run_offsets(segment_idx, is_repeated)
        is_repeated_run = is_repeated[runs[:-1]]
        first = runs[:-1][is_repeated_run]
        size = np.diff(runs)[is_repeated_run] + window_bytes - 1
        start = positions[first] - texts.offsets[segment_idx[first]]
        key = bucket["digest"].take(segment_idx[first])
        return pa.table(
            {
                "key": key,
                "start": start.astype(np.int32),
                "end": (start + size).astype(np.int32),
            }
        )

    bucketed = segments.withColumn(
        "bucket", F.pmod("anchor", F.lit(n_buckets))
    ).groupBy("bucket")
    return bucketed.applyInArrow(find_repeated_ranges, "key binary, start int, end int")


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, anchor_lengths: list[int], bucket_bytes: int
) -> DataFrame:
    """Return the ``spans`` of repeated windows per ``key``, counting each row as ``copies`` occurrences of ``data``.

    An anchor in a very common passage can be skewed, with more distinct segments than fit in a bucket.
    Those segments are processed recursively as separate texts, using a longer anchor. The longest anchor
    is the whole window, so different windows never share it.
    """
    segments = _find_shared_segments(texts, window_bytes, anchor_lengths[0])
    segment_sizes = segments.select("anchor", "digest", "size").distinct()
    bytes_per_anchor = materialize_to_scratch(
        segment_sizes.groupBy("anchor").agg(F.sum("size").alias("size"))
    )
    skewed_anchors = materialize_to_scratch(
        bytes_per_anchor.filter(F.col("size") > bucket_bytes).select("anchor")
    )
    distinct_segments = segments.groupBy("anchor", "digest", "data").agg(
        F.sum("copies").alias("copies")
    )
    n_buckets = compute_num_partitions(bytes_per_anchor, "size", bucket_bytes)
    to_release = [segments, bytes_per_anchor, skewed_anchors]
    if len(anchor_lengths) == 1 or skewed_anchors.isEmpty():
        repeated_ranges = _sort_buckets(distinct_segments, window_bytes, n_buckets)
    else:
        skewed_segments = materialize_to_scratch(
            distinct_segments.join(skewed_anchors, "anchor", "left_semi").selectExpr(
                "digest AS key", "data", "copies"
            )
        )
        skewed_spans = _find_repeated_spans(
            skewed_segments, window_bytes, anchor_lengths[1:], bucket_bytes
        )
        repeated_ranges = _sort_buckets(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti"),
            window_bytes,
            n_buckets,
        )
        repeated_ranges = repeated_ranges.union(
            skewed_spans.select("key", F.inline("spans"))
        )
        to_release += [skewed_segments, skewed_spans]
    occurrences = lookup(
        segments.select("key", "start", "digest"),
        repeated_ranges.toDF("digest", "first", "beyond"),
        "digest",
    )
    spans = materialize_to_scratch(
        merge_spans(
            occurrences.selectExpr(
                "key", "start + first AS start", "start + beyond AS end"
            )
        )
    )
    release(*to_release)
    return spans


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but
    never span documents. Duplicates are detected in the input, not in the text left after removal.
    ``bucket_bytes`` is the amount of text sorted together; it affects memory use but not the result.
    Adds the same columns as ``remove_byte_spans``.

    Null, empty and shorter texts are unchanged, and long texts are searched in full. Ids are ignored and
    may be null. Duplicate rows count as repeated occurrences.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    anchor_lengths = sorted(
        {max(min_bytes // 6, 1), min_bytes - min_bytes // 16, min_bytes}
    )
    texts = docs.select(
        row_key(), F.col("text").cast("binary"), F.lit(1).cast("long")
    ).toDF("key", "data", "copies")
    return remove_byte_spans(
        docs, _find_repeated_spans(texts, min_bytes, anchor_lengths, bucket_bytes)
    )
