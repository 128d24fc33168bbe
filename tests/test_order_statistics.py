"""Tests for exact medians and order statistics against pure-Python reference results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from farelake.operators.order_statistics import (
    compute_exact_medians,
    value_counts,
    get_values_at_ranks,
)
from tests.comparing import assert_same_rows

_rng = random.Random(3)
GROUPS = {
    "single": [4.0],
    "far apart": [1e-9, 1e12],
    "two crowds": [1 + n * 1e-9 for n in range(30)] + [1e6 + n for n in range(30)],
    "all alike": [7.25] * 200,
    "mostly alike": [7.25] * 90 + [_rng.uniform(7, 8) for _ in range(91)],
    "neighbouring doubles": [1 + n * 2**-52 for n in range(60)] + [1.05],
    "spread": [_rng.lognormvariate(0, 3) for _ in range(500)],
    "either sign": [0.0, -0.0, *(_rng.uniform(-50, 20) for _ in range(99))],
    None: [1.0, 2.0, 4.0, 8.0],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(name, value) for name, group in GROUPS.items() for value in (*group, None)]
    return spark.createDataFrame(rows, "name string, x double")


@pytest.mark.parametrize("max_values_per_task", [1, 1_000_000])
def test_medians_are_exact_regardless_of_bucket_splits(values, max_values_per_task):
    medians_df = compute_exact_medians(
        values, ["name"], F.col("x"), max_values_per_task
    )
    expected = {
        name: (len(group), statistics.median(group)) for name, group in GROUPS.items()
    }
    assert {
        name: (size, median) for name, size, median in medians_df.collect()
    } == expected


@pytest.mark.parametrize("max_values_per_task", [1, 1_000_000])
def test_values_at_ranks(values, max_values_per_task):
    ranks = {
        "least": F.lit(1),
        "middle": F.ceil(F.col("size") / 2),
        "greatest": F.col("size"),
    }
    counts_df = value_counts(values, ["name"], F.col("x"))
    expected = [
        (name, len(group), min(group), statistics.median_low(group), max(group))
        for name, group in GROUPS.items()
    ]
    assert_same_rows(
        get_values_at_ranks(counts_df, ["name"], ranks, max_values_per_task), expected
    )
