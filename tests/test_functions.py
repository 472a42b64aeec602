"""Tests for column expressions. The malformed timestamps and JSON are synthetic."""

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from revmatch.functions import json_text
from revmatch.functions.money import divide_and_round, to_money
from revmatch.functions.times import (
    HOUR,
    minutes_between,
    parse_iso_time,
    slot_of,
    slot_start,
)
from revmatch.sources.tables import small_table
from tests.support import at

hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, schema, rows):
    return [
        row[0] for row in small_table(spark, rows, schema).select(expression).collect()
    ]


def apply_to_strings(spark, column_fn, texts):
    return evaluate_expression(
        spark, column_fn(col("text")), "text string", [(text,) for text in texts]
    )


def test_to_money_rounds_half_away_from_zero(spark):
    amounts = [(59.970000000000006,), (1.005,), (-1.005,), (0.004,), (None,)]
    assert evaluate_expression(spark, to_money("x"), "x double", amounts) == [
        Decimal("59.97"),
        Decimal("1.01"),
        Decimal("-1.01"),
        0,
        None,
    ]


def test_divide_and_round_avoids_double_rounding(spark):
    just_under_half_a_cent = (Decimal("49999.99"), 10_000_000)
    cases = [
        just_under_half_a_cent,
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal(1), 0),
    ]
    quotient = divide_and_round(col("total"), col("n"))
    assert evaluate_expression(
        spark, quotient, "total decimal(28, 2), n long", cases
    ) == [
        0,
        Decimal("0.01"),
        Decimal("-0.01"),
        None,
    ]


@hypothesis_settings
@given(
    st.lists(st.tuples(st.decimals(-(10**12), 10**12, places=2), st.integers(1, 10**9)))
)
def test_divide_and_round_matches_python_decimal(spark, cases):
    quotient = divide_and_round(col("total"), col("n"))
    assert evaluate_expression(
        spark, quotient, "total decimal(38, 2), n long", cases
    ) == [(total / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for total, n in cases]


def test_minutes_between_counts_minute_boundaries(spark):
    expected_lags = {
        ("10:00:59", "10:01:00"): 1,
        ("10:00:50", "10:00:10"): 0,
        ("10:01:00", "10:00:59.999999"): -1,
        ("2025-03-09 01:30", "2025-03-09 02:30"): 60,
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00"): 1,
    }
    pairs = [(at(start), at(end)) for start, end in expected_lags]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_expression(spark, minutes_between("a", "b"), schema, pairs) == list(
        expected_lags.values()
    )


def test_hourly_bucketing_ignores_session_timezone_dst_gap(spark):
    dst_gap_rows = [(at("2025-03-09 02:30:00.000001"),)]
    hour_start = slot_start(slot_of("t", HOUR), HOUR)
    assert evaluate_expression(spark, hour_start, "t timestamp_ntz", dst_gap_rows) == [
        at("2025-03-09 02:00")
    ]


def test_parse_iso_time_normalizes_to_utc(spark):
    cases = {
        "2024-03-02T23:30:00-02:00": datetime(2024, 3, 3, 1, 30),
        "2024-03-01T00:10:00.25+05:30": datetime(2024, 2, 29, 18, 40, 0, 250000),
        "2024-03-01T00:10:00-00:30": datetime(2024, 3, 1, 0, 40),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-11-02T06:30:00.123456Z": datetime(2025, 11, 2, 6, 30, 0, 123456),
    }
    assert apply_to_strings(spark, parse_iso_time, cases) == list(cases.values())


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    invalid_timestamps = [
        "2025-02-29T10:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T23:59:60Z",
        "2025-03-01T10:00:00+24:00",
        "2025-03-01T10:00:00Z\n",
        "2025-03-01 10:00:00",
        "2025-03-01T10:00",
        "2025-03-01",
        "0000-01-01T00:00:00",
        "",
        None,
    ]
    assert apply_to_strings(spark, parse_iso_time, invalid_timestamps) == [None] * len(
        invalid_timestamps
    )


def is_standard_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_if_json_accepts_only_a_single_standard_json_value(spark):
    valid = ["[]", ' {"a": 1, "a": 2}\n', '"x"', "-1.5e3", "null", "true"]
    invalid = [
        "",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "[Infinity]",
        "01",
        "[1] x",
        "1, 2",
        "1]",
        "[1],[2]]",
    ]
    invalid += ["[1] // note", '"tab\there"', None]
    assert apply_to_strings(spark, json_text.if_json, valid + invalid) == valid + [
        None
    ] * len(invalid)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*'[]{},: "1-', '"a"', '"a":', "null"]), max_size=7)
    )
)
def test_json_validation_matches_standard_library(spark, token_lists):
    texts = ["".join(tokens) for tokens in token_lists]
    expected = [text if is_standard_json(text) else None for text in texts]
    assert apply_to_strings(spark, json_text.if_json, texts) == expected


def test_is_object_rejects_string_encoded_objects(spark):
    json_array = r'[{"k": "{"}, "{\"k\": 1}", "{}", null, [{}]]'
    (elements,) = apply_to_strings(spark, json_text.array_elements, [json_array])
    assert elements[0] == '{"k":"{"}'
    assert apply_to_strings(spark, json_text.is_object, elements) == [
        True,
        False,
        False,
        False,
        False,
    ]
