"""Approximate reports with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import estimates
from farelake.operators.enrich import build_silver_trips
from farelake.plans.inputs import read_silver, read_trips_and_zones
from farelake.session import new_scratch_path
from farelake.sources.datasets import read_dataset, write_dataset


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of fare and trip duration per borough and hour."""
    return estimates.approx_fare_quantiles(read_silver(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per borough and month using only stored daily sketches."""
    path = new_scratch_path(spark, "route-sketches")
    write_dataset(
        estimates.build_daily_route_sketches(read_silver(spark, data_dir)), path
    )
    return estimates.approx_distinct_routes(read_dataset(spark, path))


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, share: float = estimates.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter routes, using ``share`` of all trips as the threshold."""
    return estimates.approx_heavy_routes(read_silver(spark, data_dir), share)


def sampled_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    rate: float = estimates.SAMPLE_RATE,
) -> DataFrame:
    """Estimate the hourly mart from a sample of trips, with a margin of error."""
    trips, zones = read_trips_and_zones(spark, data_dir)
    sample = build_silver_trips(
        estimates.sample_parquet_rows(trips, data_dir, seed, rate), zones
    )
    return estimates.estimate_hourly_demand(sample, rate)
