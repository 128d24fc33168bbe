"""Tests for the column expression helpers."""

from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.functions import clock, formatting, money, numbers
from tests.comparing import collect_rows

NAN, INFINITY = float("nan"), float("inf")


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [value for (value,) in df.select(expression).collect()]


def test_to_cents_is_exact_and_returns_null_for_non_finite_values(spark):
    amounts = [0.07, 19.99, -4.35, -0.0, NAN, INFINITY, None]
    assert evaluate(spark, amounts, "double", money.to_cents("x")) == [
        7,
        1999,
        -435,
        0,
        *[None] * 3,
    ]


def test_round_fare_matches_numpy(spark):
    half_cent_fares = [n / 1000 for n in range(5, 3000, 10)]
    rounded = evaluate(spark, half_cent_fares, "double", money.round_fare(F.col("x")))
    assert rounded == np.round(half_cent_fares, 2).tolist()


@pytest.mark.parametrize(
    "format_value, kind, value, text",
    [
        (formatting.format_count, "long", 1234567, "1 234 567"),
        (formatting.format_count, "long", 0, "0"),
        (formatting.format_money, "double", 1234567.891, "1 234 567.89"),
        (formatting.format_money, "double", 0.5, "0.50"),
        (formatting.baseline_label, "double", 1234.125, "Moyenne : 1234.12 $"),
        (formatting.baseline_label, "double", 2.675, "Moyenne : 2.67 $"),
    ],
)
def test_formats_values_for_display(spark, format_value, kind, value, text):
    assert evaluate(spark, [value], kind, format_value(F.col("x"))) == [text]


def test_json_record_keeps_nulls(spark):
    assert evaluate(spark, [None], "string", formatting.json_record(["x"])) == [
        '{"x":null}'
    ]


def test_bigint_cast_returns_null_for_unrepresentable_values(spark):
    values = [3.0, -(2.0**63), 2.0**63, 2.5, NAN, -INFINITY, 1e30, None]
    result = evaluate(spark, values, "double", numbers.to_bigint_or_null(F.col("x")))
    assert result == [3, -(2**63), *[None] * 6]


def test_exact_ratio_key_orders_ratios_beyond_double_precision(spark):
    n = 10**12
    ratios = [
        (2000 * n + 1, n),
        (2000 * (n + 1) + 1, n + 1),
        (6000, 3),
        (2000, 1),
        (1, 3),
        (2, 6),
    ]
    df = spark.createDataFrame(ratios, "a long, b long")
    keys = [
        key for (key,) in collect_rows(df.select(numbers.exact_ratio_key(df.a, df.b)))
    ]
    assert ratios[0][0] / ratios[0][1] == ratios[1][0] / ratios[1][1]
    for key, ratio in zip(keys, ratios):
        assert [key < other for other in keys] == [
            Fraction(*ratio) < Fraction(*r) for r in ratios
        ]


def test_timestamp_arithmetic_ignores_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    three_am = clock.at_hour(F.to_date("x"), F.lit(3))
    expression = F.struct(
        clock.seconds_between(F.col("x"), three_am),
        clock.at_hour(F.to_date("x"), F.lit(2)),
        clock.time_bucket(three_am, 3600) - clock.time_bucket(F.col("x"), 3600),
    )
    (result,) = evaluate(spark, [dst_gap_time], "timestamp_ntz", expression)
    assert tuple(result) == (1799.75, datetime(2024, 3, 10, 2), 1)
