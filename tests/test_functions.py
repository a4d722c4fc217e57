"""Edge case tests for column expressions. Malformed payloads and literals are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import settings, collect_tuples
from wardlake.functions import (
    fold,
    has_code,
    has_prefix,
    month_label,
    month_range,
    seconds_between,
)
from wardlake.functions.literals import (
    get_literal_error,
    get_literal,
    parse_payload_literals,
    parse_literal,
)
from wardlake.schema.clinic import DATE, FLAG, MONEY, READING, TEXT, TIMESTAMP

MALFORMED = "malformed"
BAD, RANGE = "BAD_FORMAT", "OUT_OF_RANGE"


def evaluate(spark, texts, *expressions) -> dict:
    df = (
        spark.range(1)
        .select(F.explode(F.lit(list(texts))).alias("text"))
        .select("text", *expressions)
    )
    return {
        text: values
        for text, *values in collect_tuples(df.toDF(*map(str, range(len(df.columns)))))
    }


def test_payload_parsing(spark):
    expected = {
        '{"a": "1", "a": "2"}': "2",
        '{"a": "1", "a": null}': None,
        '{"A": "1"}': None,
        ' {"\\u0061": "\\"\\n"}\n': '"\n',
        '{"a": 12345678.90}': "12345678.90",
        '{"b": {"c": 1.0}, "d": [2], "e": -1, "a":1e3}': "1e3",
        '{"a": ": 5, \\": 6,"}': ': 5, ": 6,',
        '{"a": {"b":1}}': '{"b":1}',
        '{"a": true}': "true",
        '{"b": "' + '\\"x' * 50_000 + '", "a": 0.10}': "0.10",
    }
    invalid = [
        None,
        "",
        "{",
        "[]",
        "null",
        "7",
        "{'a': '1'}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1.}',
        "{a: 1}",
    ]
    invalid += [
        '{"a": "1"} x',
        '{"a": "1"}{}',
        '{"a": "1"},{}',
        '{"a": "1"},{"seal": "0"}]',
        '{"a": "1",}',
        "[{}]",
    ]
    literals = parse_payload_literals(F.col("text"))
    result_col = F.when(literals.isNull(), MALFORMED).otherwise(
        get_literal(literals, "a")
    )
    actual = evaluate(spark, [*expected, *invalid], result_col)
    assert {
        text: value for text, (value,) in actual.items()
    } == expected | dict.fromkeys(invalid, MALFORMED)


@pytest.mark.parametrize(
    ("dtype", "wanted"),
    [
        (
            READING,
            {
                "-32768": -32768,
                "007": 7,
                "32768": RANGE,
                "9" * 50: RANGE,
                "1.5": BAD,
                "+1": BAD,
                "1\n": BAD,
            },
        ),
        (
            MONEY,
            {
                "41.605": Decimal("41.61"),
                "-0.005": Decimal("-0.01"),
                "12": 12,
                "99999999.995": RANGE,
            },
        ),
        (
            MONEY,
            {
                "9" * 50: RANGE,
                "0." + "4" * 60: Decimal("0.44"),
                "12,50": BAD,
                "": BAD,
                ".5": BAD,
                "1e3": BAD,
            },
        ),
        (
            DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-29": BAD,
                "2025-2-1": BAD,
                "2025-02-01 00:00": BAD,
            },
        ),
        (
            TIMESTAMP,
            {
                "2025-03-30 02:30": datetime(2025, 3, 30, 2, 30),
                "2025-03-30": datetime(2025, 3, 30),
            },
        ),
        (
            TIMESTAMP,
            {
                "2025-03-30T02:30": BAD,
                "2025-03-30 24:00": BAD,
                "2025-03-30 23:59:60": BAD,
                "0000-01-01": BAD,
            },
        ),
        (
            FLAG,
            {
                "tRuE": True,
                "FALSE": False,
                "yes": BAD,
                "1": BAD,
                "truefalse": BAD,
                None: None,
            },
        ),
        (TEXT, {"😀😀😀": "😀😀😀", "": "", "abc ": "TOO_LONG"}),
    ],
)
def test_literal_parsing(spark, dtype, wanted):
    text_col = F.col("text")
    actual = evaluate(
        spark,
        wanted,
        get_literal_error(text_col, dtype, 3),
        parse_literal(text_col, dtype),
    )
    assert {
        literal: error or value for literal, (error, value) in actual.items()
    } == wanted


def test_codes_and_keys_ignore_case_and_accents_but_not_whitespace(spark):
    matching = ["TELE", "tele", "TÉLÉ", "te\u0301lè"]
    non_matching = [
        "TELE ",
        " TELE",
        "TE LE",
        "TELE\t",
        "TEL",
        "",
        "TELE\x1f",
        "TELE\u200b",
        "ＴELE",
    ]
    actual = evaluate(
        spark, matching + non_matching, has_code("text", "TELE"), fold("text") == "TELE"
    )
    assert actual == dict.fromkeys(matching, [True, True]) | dict.fromkeys(
        non_matching, [False, False]
    )


def test_non_decomposable_letters_stay_distinct_in_codes_and_keys(spark):
    expressions = has_code("text", "O", "SS"), has_prefix("text", "ø"), fold("text")
    assert evaluate(spark, ["Ø", "ß"], *expressions) == {
        "Ø": [False, True, "Ø"],
        "ß": [False, False, "ß"],
    }


def test_fold_supports_non_latin_scripts(spark):
    assert evaluate(spark, ["άς", "ёж", "ấ漢😀"], fold("text")) == {
        "άς": ["ΑΣ"],
        "ёж": ["ЕЖ"],
        "ấ漢😀": ["A漢😀"],
    }


def test_timestamps_use_wall_clock_time_across_dst_transition(spark):
    timestamp = F.col("text").cast("timestamp_ntz")
    before_dst = F.expr("TIMESTAMP_NTZ '2025-03-30 01:30'")
    inputs = ["2025-03-30 02:30", "2025-03-31 23:30"]
    actual = evaluate(
        spark, inputs, seconds_between(before_dst, timestamp), month_label(timestamp)
    )
    assert list(actual.values()) == [[3600, "2025-03"], [46 * 3600, "2025-03"]]


def test_month_range_handles_dst_transition_at_month_start(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        actual = evaluate(
            spark, ["2023-10-01"], month_range("text", F.lit(date(2023, 12, 1)))
        )
    assert actual == {"2023-10-01": [[date(2023, month, 1) for month in (10, 11, 12)]]}
