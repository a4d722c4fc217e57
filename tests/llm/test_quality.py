"""Tests for the quality classifier and its attention network."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from tests.support import collect_rows
from wardlake.llm import score_quality, train_quality_model
from wardlake.llm.attention import AttentionNetwork, Bags
from wardlake.llm.frames import read_table
from wardlake.llm.jobs import quality_scores
from wardlake.llm.quality import PASSAGE_WORDS, extract_passage_features


def make_four_passage_text(seed: int, spam_index: int | None) -> str:
    # Synthetic text, deliberately corrupted for the test.
    spam = " ".join(["$$$ BUY!!"] * (PASSAGE_WORDS // 2))
    return " ".join(
        spam if index == spam_index else generate_text(4 * seed + index, PASSAGE_WORDS)
        for index in range(4)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (i, make_four_passage_text(i, i % 4 if i % 3 == 0 else None)) for i in range(90)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(90)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (9001, 1),
        (9008, 1),
        (77777, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return train_quality_model(
        create_documents_df(spark, docs + make_edge_case_documents()), labels_df
    )


def test_attention_locates_low_quality_passage_from_document_labels(spark, model):
    unseen_docs = [
        (i, make_four_passage_text(100 + i, i if i < 4 else None)) for i in range(8)
    ]
    scored_df = score_quality(create_documents_df(spark, unseen_docs), model)
    for doc_id, score, attention in outcome(scored_df, "doc_id", "score", "attention"):
        assert sum(attention) == pytest.approx(1)
        assert (
            (score < 0.1 and np.argmax(attention) == doc_id)
            if doc_id < 4
            else score > 0.9
        )


def test_edge_case_documents_are_scored_on_full_text(spark, model):
    rows = outcome(
        score_quality(create_documents_df(spark, make_edge_case_documents()), model),
        "doc_id",
        "score",
        "attention",
    )
    scores = {doc_id: score for doc_id, score, _ in rows}
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[9001] == pytest.approx(scores[9002])
    assert max(len(attention) for _, _, attention in rows) == 200_000 // PASSAGE_WORDS


def test_score_is_one_half_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    model = train_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert outcome(score_quality(empty_df, model)) == []
    assert outcome(
        score_quality(create_documents_df(spark, [(1, "Some text")]), model), "score"
    ) == [(0.5,)]


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        generate_text(1, 130),
        None,
        " lead",
        "",
        "tail ",
        " ",
        generate_text(2, 64),
    ]
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string())).features
        for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts)).features, np.vstack(per_text_features)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentionNetwork.untrained(5, rng)
    network.output[:] = rng.normal(size=len(network.output))
    bags = Bags(rng.normal(size=(9, 5)), np.array([0, 1, 4, 9]))
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.forward(bags).score)).mean()

    for weights, gradient in zip(network, network.gradient(bags, labels)):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out_df = quality_scores(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    rows = collect_rows(labelled_df)
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            >= 0.9
        )
