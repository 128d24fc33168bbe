"""Demand time series per borough. Hours and days without trips are zero-filled."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import (
    DAYS_PER_WEEK,
    explode_date_range,
    explode_hours,
    explode_weekdays,
    iso_weekday,
)
from farelake.operators.quality import get_distinct_keys
from farelake.operators.summaries import daily_borough_trips

BASELINE_WEEKS = 4
MIN_ANOMALY_TRIPS = 5
MIN_ANOMALY_RATIO = 0.5


def weekday_hour_demand(silver: DataFrame, zones: DataFrame, year: int) -> DataFrame:
    """Compute total and mean pickups per borough for each of the 168 hours of the week."""
    start, end = _year_bounds(year)
    keys = ["pickup_borough", "pickup_weekday", "pickup_hour"]
    counts = (
        silver.where(F.col("pickup_date").between(start, end))
        .withColumn("pickup_weekday", iso_weekday("pickup_date"))
        .groupBy(*keys)
        .agg(F.count("*").alias("total_trips"))
    )
    weekdays = Counter(
        (start + timedelta(n)).isoweekday() for n in range((end - start).days + 1)
    )
    occurrences = F.lit([weekdays[weekday] for weekday in sorted(weekdays)])
    return (
        _distinct_boroughs(zones)
        .withColumn("pickup_weekday", explode_weekdays())
        .withColumn("pickup_hour", explode_hours())
        .join(counts, keys, "left")
        .fillna({"total_trips": 0})
        .withColumn(
            "avg_trips", F.col("total_trips") / occurrences[F.col("pickup_weekday") - 1]
        )
    )


def daily_demand_trend(silver: DataFrame, zones: DataFrame, year: int) -> DataFrame:
    """Count daily trips per borough for a year, with a 7-day moving average and a running total."""
    by_date = Window.partitionBy("pickup_borough").orderBy("pickup_date")
    trailing_week = by_date.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    return _build_daily_series(silver, zones, year).withColumns(
        {
            "avg_7_days": F.avg("nb_courses").over(trailing_week),
            "year_to_date": F.sum("nb_courses").over(by_date),
        }
    )


def unusual_demand_days(
    silver: DataFrame,
    zones: DataFrame,
    year: int,
    min_trips: int = MIN_ANOMALY_TRIPS,
    min_share: float = MIN_ANOMALY_RATIO,
) -> DataFrame:
    """Detect days that deviate from the same weekday's mean over the previous four weeks.

    The absolute deviation must reach both ``min_trips`` and ``min_share`` of that mean. The first
    four weeks of the year have no baseline and are excluded.
    """
    by_date = Window.partitionBy("pickup_borough").orderBy("pickup_date")
    lagged_counts = (
        F.lag("nb_courses", weeks * DAYS_PER_WEEK).over(by_date)
        for weeks in range(1, BASELINE_WEEKS + 1)
    )
    residual = F.col("nb_courses") - F.col("expected_trips")
    return (
        _build_daily_series(silver, zones, year)
        .withColumn("expected_trips", sum(lagged_counts) / BASELINE_WEEKS)
        .where(
            F.abs(residual)
            >= F.greatest(F.lit(min_trips), min_share * F.col("expected_trips"))
        )
        .withColumn("direction", F.when(residual > 0, "high").otherwise("low"))
    )


def _build_daily_series(silver: DataFrame, zones: DataFrame, year: int) -> DataFrame:
    start, end = _year_bounds(year)
    counts = daily_borough_trips(silver.where(F.col("pickup_date").between(start, end)))
    return (
        _distinct_boroughs(zones)
        .withColumn("pickup_date", explode_date_range(start, end))
        .join(counts, ["pickup_borough", "pickup_date"], "left")
        .fillna({"nb_courses": 0})
    )


def _distinct_boroughs(zones: DataFrame) -> DataFrame:
    return get_distinct_keys(zones, "borough").toDF("pickup_borough")


def _year_bounds(year: int) -> tuple[date, date]:
    return date(year, 1, 1), date(year, 12, 31)
