"""Streaming demand aggregations over wall-clock time windows, updated as late trips arrive.

State has one entry per location and window, so it grows with the time range, not with trip volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.clock import SECONDS_PER_HOUR, interval_seconds
from farelake.operators.enrich import build_silver_trips
from farelake.operators.quality import get_accepted_trips
from farelake.operators.totals import revenue, aggregate_totals
from farelake.schema import PICKUP_TIME
from farelake.sources.changelog import ChangeLog
from farelake.streaming.inbox import foreach_update_batch

MIN_SURGE_TRIPS = 3
PRIOR_HOURS = 3


def stream_zone_hours(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain trip counts and revenue per pickup zone in one-hour tumbling windows."""
    hourly_df = aggregate_totals(
        get_accepted_trips(trips, zones),
        F.window(PICKUP_TIME, "1 hour"),
        "pulocationid",
    )
    output_df = hourly_df.select(
        F.col("window.start").alias("window_start"),
        "pulocationid",
        "total_trips",
        revenue().alias("total_revenue"),
    )
    return foreach_update_batch(
        output_df,
        _zone_hour_change_log(trips.sparkSession, path).commit,
        checkpoint,
        every,
    )


def stream_borough_demand(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain trip and passenger counts per borough in one-hour windows sliding by 15 minutes."""
    demand_df = (
        build_silver_trips(trips, zones)
        .groupBy(F.window(PICKUP_TIME, "60 minutes", "15 minutes"), "pickup_borough")
        .agg(
            F.count("*").alias("total_trips"),
            F.sum("passenger_count").alias("passengers"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "pickup_borough",
            "total_trips",
            "passengers",
        )
    )
    change_log = _borough_window_change_log(trips.sparkSession, path)
    return foreach_update_batch(demand_df, change_log.commit, checkpoint, every)


def stream_surge_alerts(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    min_trips: int = MIN_SURGE_TRIPS,
) -> StreamingQuery:
    """Maintain alerts for hours when a zone has more pickups than in the previous three combined.

    Each window covers the evaluated hour and the preceding hours, so a late trip updates every
    affected hour and any alert it invalidates is retracted. Counts only increase, so an hour still
    below ``min_trips`` has never had an alert and is not written.
    """
    hour_start = F.col("window.end") - interval_seconds(SECONDS_PER_HOUR)
    hourly_df = (
        get_accepted_trips(trips, zones)
        .select(
            "pulocationid",
            PICKUP_TIME,
            F.window(PICKUP_TIME, f"{PRIOR_HOURS + 1} hours", "1 hour"),
        )
        .groupBy("pulocationid", hour_start.alias("window_start"))
        .agg(
            F.count_if(F.col(PICKUP_TIME) >= hour_start).alias("total_trips"),
            F.count_if(F.col(PICKUP_TIME) < hour_start).alias("prior_trips"),
        )
        .where(F.col("total_trips") >= min_trips)
    )
    change_log = _zone_hour_change_log(trips.sparkSession, path)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        change_log.commit(
            batch_df, batch_id, deleted=F.col("total_trips") <= F.col("prior_trips")
        )

    return foreach_update_batch(hourly_df, update_alerts, checkpoint, every)


def read_zone_hours(spark: SparkSession, path: str) -> DataFrame:
    """Read the current output of ``stream_zone_hours`` or ``stream_surge_alerts``."""
    return _zone_hour_change_log(spark, path).read()


def read_borough_demand(spark: SparkSession, path: str) -> DataFrame:
    """Read the current output of ``stream_borough_demand``."""
    return _borough_window_change_log(spark, path).read()


def _zone_hour_change_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, ["pulocationid", "window_start"])


def _borough_window_change_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, ["pickup_borough", "window_start"])
