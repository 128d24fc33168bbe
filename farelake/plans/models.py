"""Queries that fit a model on the input trips and return its estimates or predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.models import cash, clustering, duration, forecast, suspicion, tariff
from farelake.plans.inputs import read_silver, read_silver_and_zones

FIRST_SCORED_DAY = date(2024, 11, 1)


def fit_meter_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each rate code."""
    return tariff.fit_meter_tariff(read_silver(spark, data_dir))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on trips before ``first_day``; return predicted and actual minutes for the rest."""
    return duration.predict_trip_duration(
        *read_silver_and_zones(spark, data_dir), first_day
    )


def predict_cash_payment(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on trips before ``first_day``; predict the cash payment probability for the rest."""
    return cash.predict_cash_payment(*read_silver_and_zones(spark, data_dir), first_day)


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 1),
) -> DataFrame:
    """Return forecast and actual hourly zone pickups for two weeks after the training period."""
    return forecast.forecast_zone_demand(
        *read_silver_and_zones(spark, data_dir), first_day, last_day
    )


def cluster_zones_by_hour_profile(
    spark: SparkSession, data_dir: str, clusters: int = clustering.NUM_CLUSTERS
) -> DataFrame:
    """Cluster zones by their hourly pickup profile, for shift planning."""
    return clustering.cluster_zones_by_hour_profile(
        read_silver(spark, data_dir), clusters
    )


def score_suspicious_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cleaned trips by a joint anomaly score over fare, distance, duration and charges."""
    return suspicion.score_suspicious_trips(read_silver(spark, data_dir))
