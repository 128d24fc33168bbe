"""Approximate aggregations with known error bounds, using fixed-size sketches or sampling."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import explode_hours, month_start, trip_minutes
from farelake.functions.numbers import Z_95
from farelake.operators.totals import mean_fare, aggregate_totals
from farelake.schema import ROUTE_KEYS
from farelake.session import truncate_lineage, temporary_settings
from farelake.sources.files import to_uri_path

FARE_PERCENTILES = (50, 90, 99)
MINUTE_PERCENTILES = (50, 90)
RANK_ERROR = 0.001

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
ROUTE_SKETCH_BITS = 14

HEAVY_HITTER_SHARE = 0.002
ROUTE_SHARDS = 16

SAMPLE_RATE = 0.1

# A frequent-items sketch that tracks k items has an error below 3.5 / k of its input count.
_SKETCH_ERROR_FACTOR = 3.5
_SAMPLING_BUCKETS = 2**32

# Above this many sketches (128 by default), a task falls back to sort-based aggregation.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def approx_fare_quantiles(
    silver: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate fare and duration percentiles per borough and hour, within ``rank_error``."""

    def percentile_agg(value: Column, percentiles: tuple[int, ...]) -> Column:
        return F.percentile_approx(
            value, [p / 100 for p in percentiles], round(1 / rank_error)
        )

    quantiles = silver.groupBy("pickup_borough", "pickup_hour").agg(
        F.count("*").alias("total_trips"),
        percentile_agg(F.col("fare_amount"), FARE_PERCENTILES).alias("fare"),
        percentile_agg(trip_minutes(), MINUTE_PERCENTILES).alias("minutes"),
    )
    return _materialize_sketches(quantiles).select(
        "pickup_borough",
        "pickup_hour",
        "total_trips",
        *(F.col("fare")[i].alias(f"p{p}_fare") for i, p in enumerate(FARE_PERCENTILES)),
        *(
            F.col("minutes")[i].alias(f"p{p}_minutes")
            for i, p in enumerate(MINUTE_PERCENTILES)
        ),
    )


def build_daily_route_sketches(
    silver: DataFrame, precision: int = ROUTE_SKETCH_BITS
) -> DataFrame:
    """Build trip counts and HyperLogLog route sketches per borough and day, for storage."""
    daily_sketches = silver.groupBy("pickup_borough", "pickup_date").agg(
        F.count("*").alias("total_trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), precision).alias("routes"),
    )
    return _materialize_sketches(daily_sketches)


def _materialize_sketches(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a sketch aggregation, keeping all of a task's sketches in memory."""
    with temporary_settings(df.sparkSession, _SKETCH_AGG_CONF):
        return truncate_lineage(df)


def approx_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per borough and month. A null month marks the borough total."""
    borough, month = "pickup_borough", "pickup_month"
    return (
        sketches.withColumn(month, month_start("pickup_date"))
        .groupingSets([[borough, month], [borough]], borough, month)
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def approx_heavy_routes(
    silver: DataFrame, share: float = HEAVY_HITTER_SHARE, shards: int = ROUTE_SHARDS
) -> DataFrame:
    """Find heavy hitters: all routes with at least ``share`` of trips, none with under half that.

    The count error is below a quarter of ``share`` of all trips. Routes are hash-partitioned across
    several frequent-items sketches, so the merge does not run in a single task.
    """
    capacity = math.ceil(_SKETCH_ERROR_FACTOR / (share / 4))
    route = F.concat_ws(" ", *ROUTE_KEYS)
    sketches = silver.groupBy(F.pmod(F.hash(*ROUTE_KEYS), F.lit(shards))).agg(
        F.count("*").alias("shard_trips"),
        F.call_function(
            "approx_top_k", route, F.lit(math.ceil(2 / share)), F.lit(capacity)
        ).alias("commonest"),
    )
    zone_ids = F.split("item", " ")
    return (
        sketches.withColumn(
            "all_trips", F.sum("shard_trips").over(Window.partitionBy())
        )
        .select(F.inline("commonest"), "all_trips")
        .where(F.col("count") >= 0.75 * share * F.col("all_trips"))
        .select(
            *(
                zone_ids[i].cast("long").alias(name)
                for i, name in enumerate(ROUTE_KEYS)
            ),
            F.col("count").alias("estimated_trips"),
            "all_trips",
        )
    )


def sample_parquet_rows(
    scan: DataFrame, root: str, seed: int, rate: float = SAMPLE_RATE
) -> DataFrame:
    """Sample each row of a Parquet scan under the ``root`` directory with probability ``rate``.

    Sampling hashes the row index and the file path relative to ``root``, since file names repeat
    across partitions. Unlike ``DataFrame.sample``, the result does not depend on input splits or
    the directory's location, and duplicate rows are still sampled independently.
    """
    root_path = to_uri_path(scan.sparkSession, root)
    relative_path = F.substring_index("_metadata.file_path", f"{root_path}/", -1)
    row_hash = F.xxhash64(F.lit(seed), relative_path, "_metadata.row_index")
    return scan.where(
        F.pmod(row_hash, F.lit(_SAMPLING_BUCKETS)) < rate * _SAMPLING_BUCKETS
    )


def estimate_hourly_demand(sample: DataFrame, rate: float = SAMPLE_RATE) -> DataFrame:
    """Estimate trips, their 95% margin and mean fare for all 24 hours from sampled clean trips."""
    hours = sample.sparkSession.range(1, numPartitions=1).select(
        explode_hours().alias("pickup_hour")
    )
    sample_count = F.coalesce("total_trips", F.lit(0))
    return hours.join(
        aggregate_totals(sample, "pickup_hour"), "pickup_hour", "left"
    ).select(
        "pickup_hour",
        sample_count.alias("sampled_trips"),
        F.rint(sample_count / rate).cast("long").alias("estimated_trips"),
        (Z_95 / rate * F.sqrt((1 - rate) * sample_count)).alias("trips_margin"),
        mean_fare().alias("estimated_avg_fare"),
    )
