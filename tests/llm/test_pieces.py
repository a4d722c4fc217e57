"""Tests that lattice encoding matches the SentencePiece library's ids and round-trips through decoding."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    make_edge_case_documents,
    outcome,
)
from tests.support import get_query_plan, collect_tuples
from wardlake.llm import PieceModel, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def make_edge_case_texts(model: PieceModel) -> list[str]:
    """Build texts covering runs with tied merges, out-of-vocabulary characters and randomly concatenated pieces."""
    rng = random.Random(0)
    pieces = [
        surface.decode() for surface in model.surfaces[model.first_byte_id + 256 :]
    ]
    runs = [
        unit * repeats + suffix
        for unit in (*" a=.", "ab")
        for repeats in range(1, 40)
        for suffix in ("", "b")
    ]
    concatenated = [
        "".join(rng.choices(pieces[:6000] if i % 2 else pieces, k=40))
        for i in range(300)
    ]
    return [
        *runs,
        *concatenated,
        "<s> </s> <unk> <0x41>",
        "🫠\U0010ffff\x7f",
        "a▁b",
        " " * 500 + "end",
        "\n\n\tx = 1;\r\n",
    ]


def test_encoding_matches_sentencepiece_and_round_trips(distributed, model):
    reference_tokenizer = SentencePieceProcessor(model_proto=model.content)
    rows = [*enumerate(make_edge_case_texts(model)), *make_edge_case_documents()]
    encoded_df = encode_pieces(
        create_documents_df(distributed, rows), model, head_bytes=20_000
    )
    decoded_df = encoded_df.withColumn("decoded", decode_pieces("piece_ids", model))
    expected = [
        (
            doc_id,
            text,
            None if text is None else reference_tokenizer.encode(text),
            text and text.replace("▁", " "),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        outcome(decoded_df, "doc_id", "text", "piece_ids", "decoded"), expected
    )


def test_encoding_uses_sort_merge_join_even_with_few_rare_words(spark, model):
    plan = get_query_plan(
        encode_pieces(create_documents_df(spark, [(1, "one two two")]), model)
    )
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_empty_input_returns_no_rows(spark, model):
    assert outcome(encode_pieces(create_documents_df(spark, []), model)) == []


def test_decoding_skips_control_and_unknown_ids_and_replaces_invalid_utf8(spark, model):
    hello_ids = SentencePieceProcessor(model_proto=model.content).encode("Hello")
    ids = F.lit([1, *hello_ids, None, -1, 99_999, model.first_byte_id + 0xC3, 2])
    assert collect_tuples(
        spark.range(1).select(decode_pieces(ids, model).alias("text"))
    ) == [("Hello�",)]
