"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every training n-gram is counted, including rare ones, so the filter grows with the corpus.
A filter within the size limit is broadcast, and texts are scored map-side. A larger filter stays
sharded, and lookups are shuffled to the shards.

Probabilities are smoothed with a Dirichlet prior (MacKay and Peto, 1995), which needs only counts:
``p(word | context) = (count(context, word) + prior * p(word | shorter context)) / (count(context) + prior)``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    GOLDEN,
    Texts,
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
    split_batches,
    sum_segments,
)
from wardlake.llm.frames import (
    KEY,
    with_row_key,
    compute_num_partitions,
    restore_columns,
    row_key,
    materialize_to_scratch,
    text_function,
)
from wardlake.llm.frequency_filter import (
    FrequencyFilter,
    compute_addresses,
    build_shard,
    dequantize_counts,
)
from wardlake.llm.vocabulary import (
    HEAD_BYTES,
    LOOKUP_BYTES,
    count_words,
    look_up_words,
    split_head,
)
from wardlake.sources import release

NGRAMS_PER_SHARD = 1 << 20
MAX_BROADCAST_BYTES = 256 << 20

_START, _END = np.uint64(1), np.uint64(2)
_COUNTED_BYTES, _BLOCK_BYTES = 1 << 20, 4 << 20
# Tasks process 1 MB of text at a time. Larger batches would only be buffered, in several copies, alongside the model.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def split_tokens(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize on ASCII whitespace, lowercasing A-Z and appending an empty end token to each text."""
    texts = Texts.of(column).lowered()
    words = texts.words()
    lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)
    tokens = Texts(texts.data[texts.in_word()], lengths_to_offsets(lengths))
    return tokens.to_arrow(), words.offsets + np.arange(len(words.offsets))


class Ngrams(NamedTuple):
    """The n-grams of a batch of texts, each wrapped in start and end tokens.

    ``places[n - 1]`` maps the n-gram ending at each position to its index in the sorted,
    distinct ``addresses``.
    """

    addresses: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    def by_shard(self, **extra_columns: np.ndarray) -> dict[str, pa.Array]:
        """Return columns with one row per shard, listing its fingerprints and any extra per-address values."""
        shard_offsets = run_offsets(self.addresses >> 32)
        flat_columns = {"fingerprints": self.addresses, **extra_columns}
        columns = {
            name: to_list_array(values.astype(np.int32), shard_offsets)
            for name, values in flat_columns.items()
        }
        return {"shard": pa.array(self.addresses[shard_offsets[:-1]] >> 32), **columns}


class ModelMetadata(NamedTuple):
    """Model parameters and corpus statistics that tasks need in addition to the filter."""

    order: int
    shards: int
    prior: float
    n_tokens: int
    n_types: int

    def ngrams(self, column: pa.Array | pa.ChunkedArray) -> Ngrams:
        texts = Texts.of(column).lowered()
        words = texts.words()
        boundary_tokens = np.tile([_START, _END], len(column))
        tokens = np.insert(
            texts.hashes(words.starts, words.ends),
            np.repeat(words.offsets, 2)[1:-1],
            boundary_tokens,
        )
        offsets = words.offsets + 2 * np.arange(len(words.offsets))
        keys = [mix64(tokens)]
        for length in range(1, self.order):
            context = np.roll(keys[-1], 1)
            context[offsets[:-1]] = length
            keys.append(mix64(context * GOLDEN + tokens))
        addresses, inverse_indices = np.unique(
            compute_addresses(np.concatenate(keys), self.shards), return_inverse=True
        )
        return Ngrams(addresses, inverse_indices.reshape(self.order, -1), offsets)

    def log_probabilities(self, ngrams: Ngrams, levels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given the filter's level for each distinct n-gram."""
        ngram_counts, *higher_order_counts = dequantize_counts(levels)[ngrams.places]
        probability = (ngram_counts + 1) / (self.n_tokens + self.n_types + 1)
        for raw_counts in higher_order_counts:
            context_counts = np.roll(ngram_counts, 1)
            # An n-gram cannot be more frequent than its prefix or suffix, so clamping removes most false positives.
            ngram_counts = np.minimum(
                raw_counts, np.minimum(context_counts, ngram_counts)
            )
            probability = (ngram_counts + self.prior * probability) / (
                context_counts + self.prior
            )
        probability[ngrams.offsets[:-1]] = 1
        return np.add.reduceat(
            np.log10(np.minimum(probability, 1)), ngrams.offsets[:-1]
        )


class LanguageModel(NamedTuple):
    """A trained model: its metadata, the filter ``bits`` per ``shard``, and the exact ``count`` per ``word``."""

    shape: ModelMetadata
    shards: DataFrame
    vocabulary: DataFrame


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 2,
    prior: float = 1000.0,
    shard_ngrams: int = NGRAMS_PER_SHARD,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in ``docs``.

    ``prior`` is the count at which a context has the same weight as the next shorter context.
    Counts are pre-aggregated in each task and sharded by the hash of the whole n-gram, so frequent
    words do not cause skew. Null and empty texts consist of one end token, and duplicate rows are
    counted each time. A model trained on no documents assigns every text probability 1.
    """
    if order < 1 or prior <= 0:
        raise ValueError("The order and the prior must be positive")
    vocabulary = materialize_to_scratch(count_words(docs, split_tokens))
    n_tokens, n_types = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    metadata = ModelMetadata(
        order, order * n_tokens // shard_ngrams + 1, prior, n_tokens, n_types
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _COUNTED_BYTES):
            ngrams = metadata.ngrams(batch["text"])
            yield pa.record_batch(
                ngrams.by_shard(counts=np.bincount(ngrams.places.ravel()))
            )

    def build_filter_shard(shard: pa.Table) -> pa.Table:
        bitset = build_shard(
            *[
                pc.list_flatten(shard[name]).to_numpy()
                for name in ("fingerprints", "counts")
            ]
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "size": [bitset.nbytes],
                "bits": [bitset.tobytes()],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "shard long, fingerprints array<int>, counts array<int>"
    )
    shards = materialize_to_scratch(
        partial_counts.groupBy("shard").applyInArrow(
            build_filter_shard, "shard long, size long, bits binary"
        ),
        _SMALL_BATCH_CONF,
    )
    return LanguageModel(metadata, shards, vocabulary)


def _score_by_broadcast(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the ``score`` for each ``key`` by broadcasting the whole filter to every worker."""
    metadata = model.shape
    shard_sizes = dict(model.shards.select("shard", "size").collect())
    offsets = lengths_to_offsets(
        [shard_sizes.get(shard, 8) // 8 for shard in range(metadata.shards)]
    )
    bitset = np.zeros(offsets[-1], np.uint64)
    for shard, bits in model.shards.select("shard", "bits").toLocalIterator():
        bitset[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, np.uint64)
    broadcast_filter = model.shards.sparkSession.sparkContext.broadcast(
        (bitset, offsets)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        ngrams = metadata.ngrams(texts)
        return pa.array(
            metadata.log_probabilities(
                ngrams,
                FrequencyFilter(*broadcast_filter.value).levels(ngrams.addresses),
            )
        )

    scored = docs.select(
        row_key().alias("key"),
        text_function(score_texts, "double")("text").alias("score"),
    )
    return scored.groupBy("key").agg(F.max("score").alias("score"))


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the ``score`` for each ``key`` by shuffling each text block's distinct n-grams to the filter shards."""
    metadata = model.shape

    def build_requests(block: pa.Table) -> pa.Table:
        requests = metadata.ngrams(block["text"]).by_shard()
        return pa.table(
            {**requests, "asker": pa.repeat(block["block"][0], len(requests["shard"]))}
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        bitset = np.frombuffer(
            shard["bits"][0].as_py() if len(shard) else bytes(8), np.uint64
        )
        fingerprint_lists = requests["fingerprints"].combine_chunks()
        fingerprints = (
            fingerprint_lists.flatten().to_numpy().view(np.uint32).astype(np.int64)
        )
        levels = FrequencyFilter(bitset, np.array([0, len(bitset)])).levels(
            fingerprints
        )
        level_lists = to_list_array(
            levels, lengths_to_offsets(fingerprint_lists.value_lengths().to_numpy())
        )
        return requests.select(["asker", "shard"]).append_column("levels", level_lists)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = pc.list_flatten(responses.sort_by("shard")["levels"]).to_numpy()
        return pa.table(
            {
                "key": block["key"],
                "score": metadata.log_probabilities(
                    metadata.ngrams(block["text"]), levels
                ),
            }
        )

    texts = docs.select(
        row_key().alias("key"),
        "text",
        (F.nvl(F.octet_length("text"), F.lit(0)) + 16).alias("size"),
    )
    block_id = F.pmod(
        F.xxhash64("key"), F.lit(compute_num_partitions(texts, "size", _BLOCK_BYTES))
    )
    blocks = texts.distinct().withColumn("block", block_id).groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "shard long, fingerprints array<int>, asker long"
    ).groupBy("shard")
    cogrouped = requests.cogroup(model.shards.groupBy("shard"))
    responses = cogrouped.applyInArrow(
        probe_shard, "asker long, shard long, levels array<byte>"
    )
    output_schema = texts.select("key").schema.add("score", "double")
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        score_block, output_schema
    )


def score_language_model(
    docs: DataFrame,
    model: LanguageModel,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text, including its end token.

    Scores are the same whether or not the filter fits in ``max_broadcast_bytes``. Null text is treated
    as empty. Identical texts get the same score, regardless of their ids and other columns.
    """
    if (model.shards.agg(F.sum("size")).first()[0] or 0) <= max_broadcast_bytes:
        scores = _score_by_broadcast(docs, model)
    else:
        scores = _score_by_shuffle(docs, model)
    return restore_columns(
        with_row_key(docs).join(
            materialize_to_scratch(scores, _SMALL_BATCH_CONF), "key"
        ),
        docs,
        score=F.col("score"),
    )


def score_unigram_baseline(
    docs: DataFrame, model: LanguageModel, *, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``, a baseline for ``score``.

    ``base_score`` is the log10 probability under exact word counts with add-one smoothing. Edge cases
    such as null texts and duplicate rows are handled as in ``score_language_model``.
    """
    head, tail = split_head(model.vocabulary, head_bytes)

    def score_head_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", LOOKUP_BYTES):
            tokens, offsets = split_tokens(batch["text"])
            vocab_entries, entry_indices = look_up_words(tokens, head.value)
            counts = vocab_entries["count"].fill_null(0).to_numpy()[entry_indices]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "tokens": np.diff(offsets),
                    "logs": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
                    "rare": to_list_array(
                        tokens.filter(counts == 0),
                        lengths_to_offsets(sum_segments(counts == 0, offsets)),
                    ),
                }
            )

    schema = f"{KEY}, tokens long, logs double, rare array<binary>"
    head_scores = materialize_to_scratch(
        docs.select(row_key().alias("key"), "text").mapInArrow(
            score_head_tokens, schema
        ),
        _SMALL_BATCH_CONF,
    )
    # An out-of-vocabulary word may be frequent here, so this join relies on Spark's skew handling.
    tail_matches = (
        head_scores.select("key", F.explode("rare").alias("word"))
        .join(tail, "word")
        .groupBy("key")
    )
    tail_stats = tail_matches.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    head_stats = head_scores.groupBy("key").agg(
        F.count("*"), F.max("tokens"), F.max(F.size("rare")), F.max("logs")
    )
    combined_stats = (
        head_stats.toDF("key", "copies", "tokens", "n_rare", "logs")
        .join(tail_stats, "key", "left")
        .fillna(0)
    )
    known_expr = "tokens - n_rare + rare_known div copies AS known"
    logs_expr = "logs + rare_logs / copies AS logs"
    totals = materialize_to_scratch(
        combined_stats.selectExpr("key", "tokens", known_expr, logs_expr)
    )
    release(head_scores)
    base_score = F.col("logs") - F.col("tokens") * F.log10(
        F.lit(model.shape.n_tokens + model.shape.n_types + 1)
    )
    joined = with_row_key(docs).join(totals, "key")
    return restore_columns(
        joined,
        docs,
        n_tokens=F.col("tokens"),
        n_known=F.col("known"),
        base_score=base_score,
    )
