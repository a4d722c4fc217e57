"""A multiple-instance quality classifier that treats each document as a bag of passages.

Passages are encoded and pooled with gated attention, and the pooled encoding is scored. The attention
weights are learned from document-level labels and show which passage drove the prediction.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    GOLDEN,
    Texts,
    to_list_array,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from wardlake.llm.attention import AttentionNetwork, Bags, fit_network
from wardlake.llm.frames import restore_columns, alias_extra_columns, text_function

PASSAGE_WORDS = 64

# Each character group is counted separately. All other bytes form one additional group.
_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_GROUP = np.array(
    [
        next((i for i, group in enumerate(_BYTE_GROUPS, 1) if chr(byte) in group), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS, _WORD_BUCKETS = 12, 32
N_FEATURES = len(_BYTE_GROUPS) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 4


def extract_passage_features(column: pa.Array) -> Bags:
    """Split texts evenly into passages of at most ``PASSAGE_WORDS`` words and compute features for each.

    The features are based on normalized histograms of byte groups, word lengths and word hashes; word and
    bigram repetition rates; and length relative to a full passage. A text without words yields one passage.
    """
    texts = Texts.of(column)
    words = texts.words()
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(n_passages)
    total_passages = offsets[-1]
    text_idx = offsets_to_parent_indices(offsets)
    first_word = (
        words.offsets[text_idx]
        + concat_ranges(0, n_passages) * n_words[text_idx] // n_passages[text_idx]
    )
    first_byte = np.append(words.starts, 0)[first_word]
    first_byte[offsets[:-1]] = texts.offsets[:-1]
    passage_idx = offsets_to_parent_indices(np.append(first_word, len(words.starts)))
    passage_lengths = np.bincount(passage_idx, minlength=total_passages)

    def compute_frequencies(
        passages: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passages * n_bins + bins, minlength=total_passages * n_bins
        ).reshape(total_passages, n_bins)
        return counts / np.maximum(counts.sum(1, keepdims=True), 1)

    def compute_repetition_rate(hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(passage_idx << 32 | (hashes >> 32).astype(np.int64))
        return np.bincount(
            passage_idx[~mark_run_starts(sorted_keys)], minlength=total_passages
        ) / np.maximum(passage_lengths, 1)

    hashes = texts.lowered().hashes(words.starts, words.ends)
    prev_hashes = np.where(
        mark_run_starts(passage_idx), np.uint64(0), np.roll(hashes, 1)
    )
    features = (
        compute_frequencies(
            offsets_to_parent_indices(np.append(first_byte, len(texts.data))),
            _BYTE_TO_GROUP[texts.data],
            len(_BYTE_GROUPS) + 1,
        ),
        compute_frequencies(
            passage_idx,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        compute_frequencies(
            passage_idx, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        compute_frequencies(passage_idx, hashes == prev_hashes, 2)[:, 1],
        compute_repetition_rate(hashes),
        compute_repetition_rate(mix64(prev_hashes * GOLDEN + hashes)),
        passage_lengths / PASSAGE_WORDS,
    )
    return Bags(np.sqrt(np.column_stack(features)), offsets)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_documents: int = 8_000,
    max_passages: int = 32,
) -> AttentionNetwork:
    """Train on documents joined to binary (0 or 1) ``labels`` by ``doc_id``. Text is the only model input.

    The network is fitted on a deterministic sample of at most ``max_documents``, each represented by at
    most ``max_passages`` evenly spaced passages. This limits the sample to about 85 MB. Null ids and
    labels are skipped, documents are deduplicated, and conflicting labels are averaged.
    With no labelled documents, the network scores everything 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        bag_sizes = np.diff(bags.offsets)
        sample_sizes = np.minimum(bag_sizes, max_passages)
        bag_idx = offsets_to_parent_indices(lengths_to_offsets(sample_sizes))
        sampled_features = bags.features[
            bags.offsets[bag_idx]
            + concat_ranges(0, sample_sizes)
            * bag_sizes[bag_idx]
            // sample_sizes[bag_idx]
        ]
        return to_list_array(
            sampled_features.astype(np.float32).ravel(),
            lengths_to_offsets(sample_sizes) * N_FEATURES,
        )

    targets = labels.select(
        "doc_id", F.col(label).cast("double").alias("target")
    ).dropna()
    mean_targets = targets.groupBy("doc_id").agg(F.avg("target").alias("target"))
    sample = mean_targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "target").agg(F.max("text").alias("text"))
    featurized = deduplicated.select(
        "doc_id",
        "target",
        text_function(featurize, "array<float>")("text").alias("features"),
    )

    examples = featurized.toArrow().sort_by("doc_id")
    features = examples["features"].combine_chunks()
    offsets = lengths_to_offsets(features.value_lengths().to_numpy() // N_FEATURES)
    bags = Bags(features.flatten().to_numpy().reshape(-1, N_FEATURES), offsets)
    return fit_network(bags, examples["target"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Add each document's positive-class ``score``, from 0 to 1, and its per-passage ``attention`` weights.

    Long texts are not truncated, and no shuffle is needed. Null texts are scored as empty texts.
    Identical texts get the same score, regardless of other columns.
    """

    def predict(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        output = model.forward(bags)
        return pa.StructArray.from_arrays(
            [output.score, to_list_array(output.attention, bags.offsets)],
            ["score", "attention"],
        )

    prediction = text_function(predict, "score double, attention array<double>")("text")
    scored = alias_extra_columns(docs).withColumn("verdict", prediction)
    return restore_columns(
        scored, docs, score=F.col("verdict.score"), attention=F.col("verdict.attention")
    )
