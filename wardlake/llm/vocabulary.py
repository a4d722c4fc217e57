"""Exact word counts, split into a head that is small enough to broadcast and a tail that is joined.

The head holds the most frequent words, so the tail join has no hot keys and processes few of the tokens.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import Texts, split_batches

HEAD_BYTES = 16 << 20
# Per-word overhead in the head: offsets plus a count or a few ids.
ENTRY_BYTES = 24
# Each distinct word is processed once per slice, so these slices are larger than usual.
LOOKUP_BYTES = 1 << 20
# Bytes of text that a task pre-aggregates before returning partial counts to Spark.
_COUNT_BATCH_BYTES = 16 << 20

# Splits texts into a flat binary array of words and the offsets of each text's words in that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_words(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
            slice_counts = [
                splitter(part["text"])[0].value_counts()
                for part in split_batches([batch], "text", LOOKUP_BYTES)
            ]
            counts = pa.table(
                pa.concat_arrays(slice_counts).flatten(), ["word", "count"]
            )
            totals = counts.group_by("word", use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from totals.rename_columns({"count_sum": "count"}).select(
                ["word", "count"]
            ).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _hash_words(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    texts = Texts.of(words)
    non_empty = np.diff(texts.offsets) > 0
    hashes = np.zeros(len(words), np.uint64)
    hashes[non_empty] = texts.hashes(
        texts.offsets[:-1][non_empty], texts.offsets[1:][non_empty]
    )
    return hashes


def look_up_words(words: pa.Array, head: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the ``head`` row for each distinct word (all null if unmatched) and each word's index into those rows."""
    encoded = words.dictionary_encode()
    row_indices = np.searchsorted(
        head["hash"].to_numpy(), _hash_words(encoded.dictionary)
    )
    row_indices = pa.array(row_indices, mask=row_indices == len(head))
    matches = head.take(
        pc.if_else(
            pc.equal(head["word"].take(row_indices), encoded.dictionary),
            row_indices,
            None,
        )
    )
    return matches, encoded.indices.to_numpy()


def split_head(vocabulary: DataFrame, max_bytes: int) -> tuple[Broadcast, DataFrame]:
    """Return the most frequent words that fit in ``max_bytes``, broadcast for ``look_up_words``, and the remaining rows.

    The cutoff comes from a histogram of at most 256 log-scale frequency buckets, which avoids a global sort.
    """
    frequency_bucket = F.floor(F.log2("count") * 4)
    bucket_sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(F.octet_length("word") + ENTRY_BYTES))
        .collect()
    )
    remaining_bytes, cutoff = max_bytes, -1
    for bucket, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            cutoff = bucket
            break
    head = vocabulary.filter(frequency_bucket > cutoff).toArrow()
    head = (
        head.append_column("hash", pa.array(_hash_words(head["word"])))
        .sort_by("hash")
        .combine_chunks()
    )
    return vocabulary.sparkSession.sparkContext.broadcast(head), vocabulary.filter(
        frequency_bucket <= cutoff
    )
