"""Edge case tests for column expressions."""

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsieve.functions import csv_fields, numbers, times
from flowsieve.settings import LoadClock


def evaluate(spark, expression, values, data_type="double"):
    df = spark.createDataFrame(pa.table({"x": values}), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_rounds_half_away_from_zero_without_negative_zero(spark):
    cases = {
        0.25: 0.3,
        -0.25: -0.3,
        0.15: 0.2,
        0.44999999999999996: 0.4,
        -0.04: 0.0,
        -0.0: 0.0,
    }
    actual = evaluate(spark, numbers.round_half_away("x", 1), list(cases))
    assert list(map(repr, actual)) == list(map(repr, cases.values()))


@pytest.mark.parametrize("decimals", [0, 1, 3])
def test_round_half_away_matches_builtin_round(spark, decimals):
    ties = (np.arange(-3000, 3000) + 0.5) / 10**decimals
    wide_range = np.random.default_rng(1).normal(size=5000) * 10.0 ** np.linspace(
        -3, 20, 5000
    )
    special_values = [1e308, -1e308, 5e-324, math.inf, math.nan]
    near_ties = np.nextafter(ties, 0), np.nextafter(ties, 2 * ties)
    values = np.concatenate([ties, *near_ties, wide_range, special_values])
    matches_builtin = numbers.round_half_away("x", decimals).eqNullSafe(
        F.round("x", decimals)
    )
    assert all(evaluate(spark, matches_builtin, values))


def test_floor_to_multiple_rounds_towards_negative_infinity_at_any_magnitude(spark):
    cases = {
        0.3: 0.25,
        -0.01: -0.25,
        -0.25: -0.25,
        -0.0: 0.0,
        1e300: 1e300,
        -1e-300: -0.25,
    }
    actual = evaluate(spark, numbers.floor_to_multiple("x", 0.25), list(cases))
    assert list(map(repr, actual)) == list(map(repr, cases.values()))


def test_null_and_non_finite_values_become_zero_or_null(spark):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.finite_or_zero("x"), values) == [1.5, 0, 0, 0, 0]
    assert evaluate(spark, numbers.finite_or_null("x"), values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_ratio_is_zero_for_zero_or_null_denominator(spark):
    assert evaluate(spark, numbers.ratio(F.lit(1), "x"), [4.0, 0.0, None]) == [
        0.25,
        0,
        0,
    ]


def test_floor_time_handles_window_boundaries_dst_and_pre_epoch_timestamps(spark):
    cases = {
        datetime(2024, 1, 1, 0, 4, 59, 999_999): datetime(2024, 1, 1),
        datetime(2024, 1, 1, 0, 5): datetime(2024, 1, 1, 0, 5),
        datetime(2024, 3, 10, 2, 32, 10): datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1969, 12, 31, 23, 55),
    }
    actual = evaluate(spark, times.floor_time("x", 300), list(cases), "timestamp_ntz")
    assert actual == list(cases.values())


def test_epoch_hour_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [datetime(1970, 1, 2, 5, 59), datetime(1969, 12, 31, 23, 1)]
    assert evaluate(spark, times.epoch_hour("x"), timestamps, "timestamp_ntz") == [
        29,
        -1,
    ]
    assert evaluate(spark, times.epoch_hour("x", 24), timestamps, "timestamp_ntz") == [
        24,
        -24,
    ]


def test_seconds_between_ignores_dst_transition(spark):
    timestamps = [datetime(2024, 3, 10, 3, 0, 0, 250_000), datetime(2024, 3, 9)]
    elapsed = times.seconds_between(times.time_literal("2024-03-10 01:00:00"), "x")
    assert evaluate(spark, elapsed, timestamps, "timestamp_ntz") == [7200.25, -90_000]


def test_synthetic_timestamp_supports_ids_beyond_32_bits(spark):
    timestamp = times.synthetic_timestamp("x", LoadClock("2000-01-01 00:00:00", 2))
    actual = evaluate(spark, timestamp, [1, 3, 2**32 + 1], "long")
    assert actual[:2] == [datetime(2000, 1, 1), datetime(2000, 1, 1, 0, 0, 4)]
    assert (actual[2] - actual[0]).total_seconds() == 2**33


def test_split_fields_ignores_quoted_commas(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"1,5",2': ['"1,5"', "2"],
        'x"a,b"y,': ['x"a,b"y', ""],
        '1,"never, closed': ["1", '"never, closed'],
        '"",' * 50_000: ['""'] * 50_000 + [""],
        '""' * 50_000: ['""' * 50_000],
    }
    actual = evaluate(spark, csv_fields.split_fields("x"), list(cases), "string")
    assert actual == list(cases.values())


def test_parses_only_plain_decimal_numbers(spark):
    valid = {
        "1": 1,
        "-1.5": -1.5,
        "+.5": 0.5,
        "7.": 7,
        "1E+2": 100,
        " 2 ": 2,
        '" 3 "': 3,
    }
    # Synthetic malformed fields.
    invalid = [
        "",
        ".",
        "1e",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1 2",
        "٣",
        "\t1",
        ' "1"',
        '"1',
        "1_0",
    ]
    actual = evaluate(
        spark, csv_fields.parse_numeric_field(F.col("x")), [*valid, *invalid], "string"
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]

    lines = [f'"a,b",,{field}' for field in [*valid, *invalid]]
    third_field = numbers.finite_or_null(csv_fields.parse_numeric_fields("x")[2])
    assert evaluate(spark, third_field, lines, "string") == actual


def test_plain_numeric_line_requires_unquoted_unpadded_finite_numbers(spark):
    plain_lines = ["1", "-1.5,+2e-7,3.", "9" * 99 + "e99", "1," * 50_000 + "1"]
    # Synthetic malformed lines.
    other_lines = ["", "1,", "1, 2", '"1"', "1d", "1e999", "9" * 400, "NaN", "٣", "1\n"]
    actual = evaluate(
        spark,
        csv_fields.is_plain_numeric_line("x"),
        plain_lines + other_lines,
        "string",
    )
    assert actual == [True] * len(plain_lines) + [False] * len(other_lines)
