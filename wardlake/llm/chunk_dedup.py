"""Substring deduplication using content-defined chunking.

A Gear rolling hash determines chunk boundaries. A boundary depends only on the few preceding bytes, so a
passage is split the same way regardless of its position, and an insertion affects only nearby chunks.
Chunks are then deduplicated by digest.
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
    split_batches,
)
from wardlake.llm.frames import KEY, row_key, materialize_to_scratch
from wardlake.llm.spans import remove_byte_spans, merge_spans
from wardlake.operators import lookup
from wardlake.sources import release

# The rolling hash is 16 bits wide, so each byte is shifted out after 16 more bytes.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN).astype(np.uint16)

_MAX_ID = 2**63 - 1


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window on each pass."""
    hashes = GEAR_TABLE[data]
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes


def find_chunk_offsets(texts: Texts, chunk_bytes: int) -> np.ndarray:
    """Return the offsets of chunks that average about ``chunk_bytes`` and never exceed three times that size.

    A hash below the threshold marks a candidate boundary, which is skipped if it closely follows another
    candidate. Candidates near the start of a text are also skipped, because the hash there still includes
    bytes from the previous text.
    """
    min_gap = chunk_bytes // 4
    max_chunk_bytes = 3 * chunk_bytes
    candidates = (
        np.flatnonzero(compute_gear_hashes(texts.data) < 1.4 * 2**16 // chunk_bytes) + 1
    )
    offsets_in_text = (
        candidates - texts.offsets[np.searchsorted(texts.offsets, candidates) - 1]
    )
    boundaries = np.union1d(
        candidates[
            (np.diff(candidates, prepend=0) >= min_gap)
            & (offsets_in_text >= 16 + min_gap)
        ],
        texts.offsets,
    )
    chunk_counts = -(-np.diff(boundaries) // max_chunk_bytes)
    return np.append(
        np.repeat(boundaries[:-1], chunk_counts)
        + max_chunk_bytes * concat_ranges(0, chunk_counts),
        len(texts.data),
    )


def _chunk_documents(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk. ``echo`` flags chunks that also occur earlier in the same document."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = Texts.of(batch["text"])
            offsets = find_chunk_offsets(texts, chunk_bytes)
            text_indices = np.searchsorted(texts.offsets, offsets[:-1], "right") - 1
            digests = texts.hashes(offsets[:-1], offsets[1:])
            order = np.argsort(digests, kind="stable")
            is_repeat = np.empty(len(order), bool)
            is_repeat[order] = ~mark_run_starts(digests[order], text_indices[order])
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "start": (offsets[:-1] - texts.offsets[text_indices]).astype(
                        np.int32
                    ),
                    "size": np.diff(offsets).astype(np.int32),
                    "digest": digests.view(np.int64),
                    "echo": is_repeat,
                }
            )

    schema = f"{KEY}, start int, size int, digest long, echo boolean"
    return docs.select(row_key().alias("key"), "text").mapInArrow(chunk_batches, schema)


def remove_repeated_chunks(
    docs: DataFrame, *, chunk_bytes: int = 32, min_span_bytes: int = 128
) -> DataFrame:
    """Remove every span of at least ``min_span_bytes`` whose chunks all occur earlier in the corpus.

    Earlier means in a document with a lower ``doc_id``, or at a lower offset in the same text, so the
    first occurrence of a passage is kept. Later occurrences may leave a chunk or two at either end. A
    span is always longer than a chunk, so neither a common phrase nor a chance collision of 64-bit
    digests removes anything. Adds the same columns as ``remove_byte_spans``.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last. Rows with
    the same id, such as duplicate rows, are not deduplicated against each other.
    """
    if not 4 <= chunk_bytes < min_span_bytes / 3:
        raise ValueError(
            "chunk_bytes must be at least 4, and less than a third of min_span_bytes"
        )
    chunks = materialize_to_scratch(_chunk_documents(docs, chunk_bytes))
    doc_order = F.coalesce("key.id", F.lit(_MAX_ID))
    digest_stats = chunks.groupBy("digest").agg(
        F.min(doc_order).alias("first_place"), F.count("*").alias("count")
    )
    duplicate_digests = materialize_to_scratch(
        digest_stats.filter("count > 1").drop("count")
    )
    duplicate_chunks = lookup(chunks, duplicate_digests, "digest").filter(
        F.col("echo") | (doc_order > F.col("first_place"))
    )
    merged_spans = merge_spans(
        duplicate_chunks.withColumn("end", F.col("start") + F.col("size"))
    )
    long_spans = merged_spans.withColumn(
        "spans", F.filter("spans", lambda span: span.end - span.start >= min_span_bytes)
    )
    spans_to_remove = materialize_to_scratch(long_spans.filter(F.size("spans") > 0))
    release(chunks, duplicate_digests)
    return remove_byte_spans(docs, spans_to_remove)
