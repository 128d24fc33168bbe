"""Hourly pickup demand forecast per zone."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import (
    DAYS_PER_WEEK,
    SATURDAY,
    at_hour,
    explode_date_range,
    explode_hours,
    explode_weekdays,
    iso_weekday,
)

FORECAST_DAYS = 14
HALF_LIFE_DAYS = 120

_ZONE_WEEK_HOUR_KEYS = ["locationid", "weekday", "pickup_hour"]

# (Grouping keys, prior trips), coarse to fine. At the prior trip count, a factor gets half weight.
_SEASONAL_FACTORS = (
    (("weekday", "pickup_hour"), 5),
    (("borough", "service_zone", "weekend", "pickup_hour"), 20),
    (("locationid", "pickup_hour"), 5),
    (("locationid", "weekend", "pickup_hour"), 20),
    (("locationid", "weekday", "pickup_hour"), 100),
)


def estimate_weekly_rates(
    silver: DataFrame,
    zones: DataFrame,
    first_day: date,
    last_day: date,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Estimate the pickup ``rate`` per zone and hour of the week from the given date range.

    Rates start at the zone's exponentially weighted mean. Each seasonal factor then scales them by
    the ratio of observed to expected trips, shrunk towards 1 for small samples. Low-volume zones
    therefore follow area and citywide seasonality, while high-volume zones follow their own.
    """
    decay = 0.5 ** (1 / half_life_days)
    exposures = [0.0] * DAYS_PER_WEEK
    for age_days in range((last_day - first_day).days + 1):
        exposures[(last_day - timedelta(age_days)).weekday()] += decay**age_days
    weighted_counts = (
        _filter_pickups_between(silver, first_day, last_day)
        .groupBy(*_ZONE_WEEK_HOUR_KEYS)
        .agg(
            F.sum(F.pow(decay, F.datediff(F.lit(last_day), "pickup_date"))).alias(
                "seen"
            )
        )
    )
    zone_window = Window.partitionBy("locationid")
    rates = (
        zones.withColumn("weekday", explode_weekdays())
        .withColumn("pickup_hour", explode_hours())
        .join(weighted_counts, _ZONE_WEEK_HOUR_KEYS, "left")
        .fillna({"seen": 0.0})
        .withColumn("weekend", F.col("weekday") >= SATURDAY)
        .withColumn("exposure", F.lit(exposures)[F.col("weekday") - 1])
        .withColumn(
            "rate",
            F.sum("seen").over(zone_window) / F.sum("exposure").over(zone_window),
        )
    )
    for keys, prior_trips in _SEASONAL_FACTORS:
        factor_window = Window.partitionBy(*keys)
        expected = F.sum(F.col("rate") * F.col("exposure")).over(factor_window)
        correction = (F.sum("seen").over(factor_window) + prior_trips) / (
            expected + prior_trips
        )
        rates = rates.withColumn("rate", F.col("rate") * correction)
    return rates.select(*_ZONE_WEEK_HOUR_KEYS, "rate")


def forecast_zone_demand(
    silver: DataFrame,
    zones: DataFrame,
    first_day: date,
    last_day: date,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Train on the given date range and return forecast and actual trips for the next ``days``."""
    if last_day < first_day or days < 1:
        raise ValueError(
            "Both the training period and the forecast need at least one day"
        )
    start = last_day + timedelta(1)
    end = last_day + timedelta(days)
    hour_keys = ["locationid", "pickup_date", "pickup_hour"]
    actuals = _filter_pickups_between(silver, start, end).groupBy(*hour_keys).count()
    return (
        estimate_weekly_rates(silver, zones, first_day, last_day)
        .withColumn("pickup_date", explode_date_range(start, end))
        .where(iso_weekday("pickup_date") == F.col("weekday"))
        .join(actuals, hour_keys, "left")
        .select(
            "locationid",
            at_hour(F.col("pickup_date"), F.col("pickup_hour")).alias("hour_start"),
            F.coalesce("count", F.lit(0)).alias("actual_trips"),
            F.col("rate").alias("forecast_trips"),
        )
    )


def _filter_pickups_between(
    silver: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    return silver.where(F.col("pickup_date").between(first_day, last_day)).select(
        F.col("pulocationid").alias("locationid"),
        iso_weekday("pickup_date").alias("weekday"),
        "pickup_date",
        "pickup_hour",
    )
