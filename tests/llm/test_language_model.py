"""Test the language model against exact n-gram counts."""

import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from tests.support import collect_tuples
from wardlake.llm import (
    score_language_model,
    score_unigram_baseline,
    train_language_model,
)
from wardlake.llm.frequency_filter import FrequencyFilter, build_shard
from wardlake.llm.jobs import language_model_scores

TRAINING_ROWS = [
    *((i, generate_text(i % 40, 200)) for i in range(60)),
    *make_edge_case_documents(),
]
ROWS = [
    *TRAINING_ROWS,
    (100, generate_text(100, 300)),
    (101, "never seen words"),
    (102, " ".join(reversed(generate_text(1, 200).split()))),
]
PRIOR = 5.0


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def extract_trigrams(text: str | None) -> list[tuple]:
    padded = [None, None, None, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(spark, TRAINING_ROWS),
        order=3,
        prior=PRIOR,
        shard_ngrams=50_000,
    )


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    counts = np.random.default_rng(0).zipf(1.7, 50_000)
    shard = build_shard(
        np.tile(np.arange(50_000), 2), np.concatenate((counts - 1, np.ones(50_000)))
    )
    levels = FrequencyFilter(shard, np.array([0, len(shard)])).levels(
        np.arange(100_000)
    )
    level_errors = levels - np.array(
        [int(count).bit_length() for count in counts] + [0] * 50_000
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015


def test_scores_match_quantised_counts_with_and_without_broadcast(distributed, model):
    counts = Counter(
        ngram[-n:]
        for _, text in TRAINING_ROWS
        for ngram in extract_trigrams(text)
        for n in (1, 2, 3)
    )

    def get_quantised_count(ngram: tuple) -> float:
        upper_bound = 2 ** counts[ngram].bit_length()
        return math.sqrt(upper_bound / 2 * (upper_bound - 1))

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (get_quantised_count(ngram) + 1) / (
                model.shape.n_tokens + model.shape.n_types + 1
            )
        return (get_quantised_count(ngram) + PRIOR * compute_probability(ngram[1:])) / (
            get_quantised_count(ngram[:-1]) + PRIOR
        )

    docs = create_documents_df(distributed, ROWS)
    broadcast_scores = outcome(score_language_model(docs, model), "text", "score")
    shuffle_scores = outcome(
        score_language_model(docs, model, max_broadcast_bytes=0), "text", "score"
    )
    assert len(broadcast_scores) == len(shuffle_scores) == len(ROWS) and dict(
        shuffle_scores
    ) == pytest.approx(dict(broadcast_scores))
    for text, score in broadcast_scores:
        assert score == pytest.approx(
            sum(
                math.log10(compute_probability(ngram))
                for ngram in extract_trigrams(text)[1:]
            ),
            rel=0.02,
        )
    assert (
        dict(broadcast_scores)[generate_text(1, 200)]
        > dict(broadcast_scores)[ROWS[-1][1]] / 2
    )


def test_unigram_baseline_is_exact_for_broadcast_and_joined_tokens(distributed, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    assert (model.shape.n_tokens, model.shape.n_types) == (counts.total(), len(counts))
    scored_df = score_unigram_baseline(
        create_documents_df(distributed, ROWS), model, head_bytes=3000
    )
    rows = outcome(scored_df, "text", "n_tokens", "n_known", "base_score")
    denominator = counts.total() + len(counts) + 1
    assert len(rows) == len(ROWS)
    for text, *actual in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        assert actual == [
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score),
        ]


def test_scoring_udf_batch_size_is_bounded(spark, model):
    def measure_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(float(texts.nbytes), len(texts))

    docs = spark.range(3000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(concat(id, ' '), 1000) AS text"
    )
    with mock.patch(
        "wardlake.llm.language_model.text_function",
        return_value=F.arrow_udf(measure_batch_bytes, "double"),
    ):
        batch_sizes = [
            size
            for (size,) in collect_tuples(
                score_language_model(docs, model).select("score")
            )
        ]
    assert len(batch_sizes) == 3000 and max(batch_sizes) < 3 << 20


def test_handles_empty_inputs(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "two words")])
    model = train_language_model(empty_df)
    assert (
        outcome(score_unigram_baseline(score_language_model(empty_df, model), model))
        == []
    )
    scored_df = score_unigram_baseline(
        score_language_model(single_doc_df, model), model
    )
    assert outcome(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0, 0)
    ]


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    [(score, base_score)] = collect_tuples(
        held_out_df.groupBy().sum("score", "base_score")
    )
    assert base_score < score < 0
