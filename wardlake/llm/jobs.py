"""Jobs for the corpus operators. Each takes a SparkSession and a folder of tables and returns a per-row report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.attention import AttentionNetwork
from wardlake.llm.chunk_dedup import remove_repeated_chunks
from wardlake.llm.decontamination import find_contamination
from wardlake.llm.embedding_dedup import link_embeddings
from wardlake.llm.frames import in_fold, read_table
from wardlake.llm.jaccard import jaccard_components
from wardlake.llm.language_model import (
    score_language_model,
    score_unigram_baseline,
    train_language_model,
)
from wardlake.llm.licences import UNKNOWN, scan_licences, train_licence_model
from wardlake.llm.piece_model import PieceModel
from wardlake.llm.pieces import encode_pieces
from wardlake.llm.quality import score_quality, train_quality_model
from wardlake.llm.suffix_dedup import remove_repeated_substrings

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY = 0.3


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _build_removal_report(deduplicated: DataFrame) -> DataFrame:
    n_spans = F.size("spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def quality_model(docs: DataFrame, folder: str) -> AttentionNetwork:
    """Train the quality classifier on the folder's ``labels`` table, holding out 20% of ids for evaluation."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~in_fold(5, 0))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, its predicted class, and whether its label was held out."""
    docs = _read_documents(spark, folder)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    scored = score_quality(docs, quality_model(docs, folder))
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", predicted.alias("predicted")
    )


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ids, their count, and whether they decode to the original text."""
    encoded = encode_pieces(docs.select("doc_id", "text"), PieceModel.load(model_path))
    n_pieces = F.zeroifnull(F.array_size("piece_ids")).cast("long")
    return encoded.select(
        "doc_id", "piece_ids", n_pieces.alias("n_pieces"), "round_trip"
    )


def document_pieces(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and verify the round trip."""
    return encode_and_verify(_read_documents(spark, folder), model_path)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its component, and whether it is kept."""
    return link_embeddings(read_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document match benchmark text, with a digest of the matching item ids."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's confirmed licence families (comma-separated, or unknown) and the supporting notices."""
    scanned = scan_licences(_read_documents(spark, folder), train_licence_model(spark))
    has_licence = F.size("licences") > 0
    return scanned.select(
        "doc_id",
        has_licence.alias("has_licence"),
        F.when(has_licence, F.array_join("licences", ","))
        .otherwise(UNKNOWN)
        .alias("licence"),
        F.size("notices").cast("long").alias("n_notices"),
        "notices",
    )


def repeated_chunk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier chunks, with a digest of the remaining bytes."""
    return _build_removal_report(remove_repeated_chunks(_read_documents(spark, folder)))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus, and a unigram baseline."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_unigram_baseline(score_language_model(docs, model), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.shape.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in repeated 400-byte substrings, with a digest of the remaining bytes."""
    return _build_removal_report(
        remove_repeated_substrings(_read_documents(spark, folder))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_components(
        _read_documents(spark, folder), shingle_words=4, threshold=0.85
    ).drop("text")
