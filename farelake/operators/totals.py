"""Exact, additive fare totals, from which every mean and revenue figure is derived.

Totals are partially aggregated before the shuffle, so a skewed zone shuffles only one row per
task. Totals at a fine grain roll up to a coarser one without rescanning the trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import to_cents, to_dollars, sum_cents

# NaN and infinite fares count towards ``total_trips``, but not ``priced_trips`` or ``fare_cents``.
TOTAL_COLUMNS = ("total_trips", "priced_trips", "fare_cents")


def fare_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute ``TOTAL_COLUMNS`` from trips."""
    fare_cents = to_cents("fare_amount")
    return [
        F.count("*").alias("total_trips"),
        F.count(fare_cents).alias("priced_trips"),
        F.sum(fare_cents).alias("fare_cents"),
    ]


def rollup_aggs() -> list[Column]:
    """Return the aggregate expressions that sum finer-grained ``TOTAL_COLUMNS``."""
    return [F.sum(column).alias(column) for column in TOTAL_COLUMNS]


def aggregate_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate trips into ``TOTAL_COLUMNS`` per key."""
    return trips.groupBy(*keys).agg(*fare_total_aggs())


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up finer-grained ``TOTAL_COLUMNS`` to the given keys."""
    return totals.groupBy(*keys).agg(*rollup_aggs())


def revenue() -> Column:
    """Return revenue in dollars from the totals. Tips, tolls and surcharges are excluded."""
    return to_dollars(F.col("fare_cents"))


def mean_fare() -> Column:
    """Return the mean fare from the totals."""
    return F.try_divide(revenue(), F.col("priced_trips"))


def fare_measures() -> list[Column]:
    """Return ``total_trips``, ``avg_fare`` and ``total_revenue`` from the totals."""
    return [
        F.col("total_trips"),
        mean_fare().alias("avg_fare"),
        revenue().alias("total_revenue"),
    ]


def compute_control_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute row count and fare cents per key. Both must be preserved when files are rewritten."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("row_count"), sum_cents("fare_amount").alias("fare_cents")
    )
