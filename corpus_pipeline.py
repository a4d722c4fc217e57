"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All stages
except the last return documents with the same columns as their input. Each result is materialized as
Parquet on shared storage, so losing an executor never forces an earlier stage to be recomputed.

Every stage accepts an empty DataFrame and passes extra columns through unchanged. See the operators'
docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import (
    decontaminate,
    drop_near_duplicates,
    remove_repeated_substrings,
    score_quality,
)
from wardlake.llm.frames import (
    read_table,
    restore_columns,
    alias_extra_columns,
    materialize_to_scratch,
)
from wardlake.llm.jobs import MIN_QUALITY, encode_and_verify, quality_model
from wardlake.sources import release

# About fifty short words.
MIN_REPEAT_BYTES = 250


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``. Null text is scored as empty text."""
    scored_df = score_quality(alias_extra_columns(docs), quality_model(docs, sf_dir))
    return restore_columns(scored_df.filter(F.col("score") >= MIN_QUALITY), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Clusters use a Jaccard threshold of 0.8 on five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings and recompute ``n_chars``.

    Documents left empty by the removal are dropped. Unmodified documents are kept, even if empty.
    """
    deduplicated_df = remove_repeated_substrings(
        alias_extra_columns(docs), min_bytes=MIN_REPEAT_BYTES
    )
    remaining_df = deduplicated_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    updated_columns = (
        {"n_chars": F.char_length("text").cast("long")}
        if "n_chars" in docs.columns
        else {}
    )
    return restore_columns(remaining_df, docs, **updated_columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with ``benchmark``. Documents with no words are always kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids (null for null text) and whether they decode to the original."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = materialize_to_scratch(stage_fn(spark, docs, sf_dir))
        release(previous_docs)
    return docs
