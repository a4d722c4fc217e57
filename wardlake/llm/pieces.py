"""SentencePiece encoding and decoding, with the encoding lattice built from relational operations.

Each distinct word in the corpus is encoded once. Its substrings are joined to the piece table, the
matches are grouped into the edges of its lattice, and a Viterbi fold selects the best path.

A BPE model has ranks instead of probabilities, so a path is weighted by the merges that build its pieces:
of two paths, the one with the earliest merge that the other lacks scores higher. BPE always applies the
earliest available merge, so the best path matches SentencePiece's encoding exactly. The weight is a
64-bit mask, with one bit for each candidate merge in the word.
"""

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from wardlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    sum_segments,
)
from wardlake.llm.frames import (
    KEY,
    with_row_key,
    restore_columns,
    materialize_to_scratch,
    text_function,
)
from wardlake.llm.piece_model import MAX_WORD_BYTES, PieceModel
from wardlake.llm.vocabulary import (
    HEAD_BYTES,
    LOOKUP_BYTES,
    count_words,
    look_up_words,
    split_head,
)
from wardlake.sources import release

# Target words per task, small enough to aggregate edges in memory without falling back to sort-based aggregation.
_WORDS_PER_TASK = 10_000
_IN_MEMORY_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        2 * _WORDS_PER_TASK
    )
}
_PATH_BITS, _ID_BITS = 63, 24


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def _substring(start: Column, end: Column) -> Column:
    return F.substring(F.col("word").cast("binary"), start + 1, end - start)


def _explode_end_positions(words: DataFrame) -> DataFrame:
    return words.withColumn(
        "end", F.explode_outer(F.sequence(F.lit(1), F.octet_length("word")))
    )


def _build_lattice(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return each word with its edge end positions (``ends``) and sorted candidate merges (``ranked``).

    ``edges`` lists the multi-byte edges, each bit-packed as end, start and id.
    """
    max_piece_bytes = pieces.agg(F.max(F.octet_length("piece"))).first()[0]
    start, end = F.col("start"), F.col("end")
    spans = _explode_end_positions(words).withColumn(
        "start",
        F.explode(F.sequence(F.greatest(end - max_piece_bytes, F.lit(0)), end - 1)),
    )
    matches = spans.withColumn("piece", _substring(start, end)).join(
        F.broadcast(pieces), "piece"
    )
    edge = F.shiftleft((F.shiftleft(end, 8) + start).cast("long"), _ID_BITS) + F.col(
        "id"
    )
    list_columns = {
        "ends": end,
        "ranked": F.try_element_at("merges", F.lit(-1)) - end,
        "edges": F.when(end - start > 1, edge),
    }
    aggregations = [
        F.sort_array(F.collect_list(value)).alias(name)
        for name, value in list_columns.items()
    ]
    return matches.groupBy("word", "count").agg(*aggregations)


def _with_edge_weights(lattices: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return each word's multi-byte edges as ``steps``, sorted by end position. Single-byte edges have zero weight.

    A step's ``weight`` has a high bit for each of its merges and a low bit for each byte boundary it spans.
    ``after`` is the number of steps that end at or before its start.
    """
    edge = F.col("edge")
    end = F.shiftright(edge, _ID_BITS + 8).cast("int")
    start = (F.shiftright(edge, _ID_BITS) % 256).cast("int")
    edges = lattices.withColumn("edge", F.explode_outer("edges")).withColumns(
        {
            "id": (edge % (1 << _ID_BITS)).cast("int"),
            "after": F.array_position("ends", start + 1) - 1 - start,
        }
    )
    merges = edges.join(F.broadcast(pieces), "id", "left").withColumn(
        "merge", F.explode_outer("merges")
    )
    bit_position = (
        F.array_position("ranked", F.col("merge") - end) - 1 + F.octet_length("word")
    )
    weight = F.bit_or(_bit(bit_position)).bitwiseOR(_bit(end) - _bit(start + 1))
    step = F.struct(
        edge, F.min("after").cast("int").alias("after"), weight.alias("weight")
    )
    per_edge = merges.groupBy("word", "count", "edge").agg(
        F.when(edge.isNotNull(), step).alias("step")
    )
    return per_edge.groupBy("word", "count").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )


def _viterbi() -> Column:
    """Return the weight of a word's best path. The accumulator holds the best weight after each step, latest first."""

    def relax(best_weights: Column, step: Column) -> Column:
        candidate_weight = F.element_at(
            best_weights, F.bitwise_not(step.after)
        ).bitwiseOR(step.weight)
        return F.array_prepend(
            best_weights, F.greatest(best_weights[0], candidate_weight)
        )

    return F.aggregate(
        "steps",
        F.array(F.lit(0)).cast("array<long>"),
        relax,
        lambda best_weights: best_weights[0],
    )


def _encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each distinct ``word`` as ``ids``, or null if its merges and bytes overflow the weight bitmask.

    Spark interprets the lambdas of a fold, which is slow. Everything else therefore uses explode and
    groupBy, which run in generated code and need no additional shuffle.
    """
    pieces = materialize_to_scratch(
        words.sparkSession.createDataFrame(model.pieces()).coalesce(1)
    )
    # Cast to string because Spark copies binary keys on every comparison.
    string_words = words.withColumn("word", F.col("word").cast("string"))
    lattices = _build_lattice(
        string_words.repartition(words.count() // _WORDS_PER_TASK + 1, "word"), pieces
    )
    fits_in_mask = F.size("steps") + F.octet_length("word") <= _PATH_BITS
    merged_mask = F.when(fits_in_mask, _viterbi() % _bit(F.octet_length("word")))
    ends = _explode_end_positions(
        _with_edge_weights(lattices, pieces).withColumn("joined", merged_mask)
    )

    # Each piece on the best path runs from one unmerged boundary to the next.
    end = F.col("end")
    boundary_mask = F.bitwise_not("joined")
    piece = _substring(
        F.length(F.bin(boundary_mask.bitwiseAND(_bit(end) - 1))) - 1, end
    )
    path_pieces = ends.filter(~F.getbit(boundary_mask, end).eqNullSafe(0)).withColumn(
        "piece", piece
    )
    ids = F.sort_array(
        F.collect_list(F.when(F.isnotnull("id"), F.struct("end", "id")))
    )["id"]
    encoded = (
        path_pieces.join(F.broadcast(pieces), "piece", "left")
        .groupBy("word", "count")
        .agg(ids.alias("ids"))
    )
    columns = {
        "word": F.col("word").cast("binary"),
        "ids": F.when(F.size("ids") > 0, F.col("ids")),
    }
    return materialize_to_scratch(encoded.withColumns(columns), _IN_MEMORY_AGG_CONF)


def _look_up_head_ids(
    words: pa.Array, head: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the ids in ``head`` for the distinct words, each word's index into them, and a mask of tail words."""
    entries, indices = look_up_words(words, head)
    is_rare = entries["word"].is_null().to_numpy()[indices] & (
        pc.binary_length(words).to_numpy() <= MAX_WORD_BYTES
    )
    return (
        entries["ids"].combine_chunks().cast(pa.list_(pa.int32())),
        indices.copy(),
        is_rare,
    )


def _compress(texts: pa.Array) -> pa.Array:
    codec = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [text and codec.compress(text) for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )


def _decompress(compressed: pa.Array) -> pa.Array:
    codec = zstandard.ZstdDecompressor()
    return pa.array(
        [text and codec.decompress(text) for text in compressed.to_pylist()],
        pa.binary(),
    ).cast(pa.string())


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Add ``piece_ids``, the SentencePiece ids of the full text, without BOS or EOS tokens.

    ``round_trip`` indicates whether decoding the ids reproduces the text. Encodings of the most frequent
    words, up to ``head_bytes``, are broadcast. The remaining encodings are joined to their documents,
    which takes one shuffle of the compressed texts.

    Null texts get null ids and empty texts get an empty array. Invalid UTF-8 bytes become U+FFFD. Texts
    and words may have any length. Identical texts get identical ids, regardless of other columns.
    """
    keyed_docs = with_row_key(docs).withColumn("text", F.make_valid_utf8("text"))
    vocabulary = materialize_to_scratch(
        count_words(keyed_docs, model.split_words).filter(
            F.octet_length("word") <= MAX_WORD_BYTES
        )
    )
    word_encodings = _encode_words(vocabulary, model)
    head, tail = split_head(word_encodings, head_bytes)

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", LOOKUP_BYTES):
            words, offsets = model.split_words(batch["text"])
            _, _, is_rare = _look_up_head_ids(words, head.value)
            word_lists = to_list_array(
                words.filter(is_rare),
                lengths_to_offsets(sum_segments(is_rare, offsets)),
            )
            yield pa.record_batch({"key": batch["key"], "words": word_lists})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = model.library()
        for batch in split_batches(batches, "size", LOOKUP_BYTES):
            texts = _decompress(batch["packed"])
            words, offsets = model.split_words(texts)
            head_ids, indices, is_rare = _look_up_head_ids(words, head.value)
            known_ids = pa.concat_arrays(
                [head_ids, batch["rare_ids"].flatten().cast(head_ids.type)]
            )
            indices[is_rare] = np.arange(len(head_ids), len(known_ids))
            needs_fallback = known_ids.is_null().to_numpy(zero_copy_only=False)[indices]
            fallback_ids = [
                processor.encode(word.decode())
                for word in words.filter(needs_fallback).to_pylist()
            ]
            indices[needs_fallback] = len(known_ids) + np.arange(len(fallback_ids))
            ids_per_word = pa.concat_arrays(
                [known_ids, pa.array(fallback_ids, known_ids.type)]
            ).take(indices)
            text_offsets = ids_per_word.offsets.take(offsets)
            ids = pa.ListArray.from_arrays(
                text_offsets, ids_per_word.values, mask=texts.is_null()
            )
            verified = pc.equal(model.decode(ids), texts.cast(pa.binary())).fill_null(
                True
            )
            passthrough = batch.drop_columns(["packed", "rare_ids"])
            yield pa.record_batch(
                [*passthrough.columns, texts, ids, verified],
                [*passthrough.column_names, *output_types],
            )

    rare_word_lists = keyed_docs.select("key", "text").mapInArrow(
        extract_rare_words, f"{KEY}, words array<binary>"
    )
    rare_words = rare_word_lists.distinct().select(
        "key", F.posexplode("words").alias("place", "word")
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    rare_ids = materialize_to_scratch(
        rare_words.join(tail, "word").groupBy("key").agg(ordered_ids.alias("rare_ids"))
    )
    release(vocabulary, word_encodings)

    compression_columns = {
        "size": F.octet_length("text"),
        "packed": text_function(_compress, "binary")("text"),
    }
    # Use a sort-merge join: a broadcast would put compression and encoding in one task, holding two Python workers at once.
    with_rare_ids = (
        keyed_docs.withColumns(compression_columns)
        .drop("text")
        .join(rare_ids.hint("merge"), "key", "left")
        .drop("key")
    )
    output_types = {
        "text": StringType(),
        "ids": ArrayType(IntegerType()),
        "verified": BooleanType(),
    }
    schema = StructType(
        [
            *with_rare_ids.drop("packed", "rare_ids").schema,
            *starmap(StructField, output_types.items()),
        ]
    )
    return restore_columns(
        with_rare_ids.mapInArrow(encode_batches, schema),
        docs,
        piece_ids=F.col("ids"),
        round_trip=F.col("verified"),
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of ids to text. A null array gives null; null and out-of-range ids are skipped.

    This is the inverse of ``encode_pieces``, except that U+2581, SentencePiece's space marker, decodes to a space.
    """
    return F.make_valid_utf8(
        F.arrow_udf(lambda id_lists: model.decode(id_lists), "binary")(ids).cast(
            "string"
        )
    )
