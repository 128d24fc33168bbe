"""Daily trip counts by borough, finalized after a two-day grace period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.enrich import build_silver_trips
from farelake.session import run_concurrently
from farelake.sources.files import read_json_metadata, write_json_metadata
from farelake.streaming.inbox import foreach_update_batch, read_batches, write_batch

GRACE_DAYS = 2

_DAY_BOROUGH_KEYS = ("pickup_date", "pickup_borough")


def stream_daily_close(
    trips: DataFrame,
    zones: DataFrame,
    year: int,
    path: str,
    checkpoint: str,
    every: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> StreamingQuery:
    """Count the cleaned trips of ``year`` by day and borough, writing late arrivals separately.

    A custom watermark tracks the latest pickup date across all previous batches. A day closes once
    ``grace_days`` full days lie between it and the watermark, and any further trips for it are
    late. Only trips in the reporting year advance the watermark, so a faulty timestamp in another
    year cannot close days prematurely.
    """
    spark = trips.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        saved_watermark = read_json_metadata(
            spark, f"{checkpoint}/marks/{batch_id}.json"
        )
        watermark = (
            date.fromisoformat(saved_watermark) if saved_watermark else date(year, 1, 1)
        )
        is_late = F.col("pickup_date") < watermark - timedelta(grace_days)
        counts_df = batch_df.groupBy(*_DAY_BOROUGH_KEYS).agg(
            F.count_if(~is_late).alias("nb_courses"),
            F.count_if(is_late).alias("late_trips"),
        )
        max_pickup_date, _, _ = run_concurrently(
            spark,
            [
                lambda: batch_df.agg(F.max("pickup_date")).first()[0],
                lambda: write_batch(counts_df, batch_id, f"{path}/counts"),
                lambda: write_batch(batch_df.where(is_late), batch_id, f"{path}/late"),
            ],
        )
        next_watermark = max(watermark, max_pickup_date or watermark)
        write_json_metadata(
            spark, f"{checkpoint}/marks/{batch_id + 1}.json", next_watermark.isoformat()
        )

    year_trips_df = build_silver_trips(trips, zones).where(
        F.year("pickup_date") == year
    )
    return foreach_update_batch(year_trips_df, process_batch, checkpoint, every)


def read_daily_close(spark: SparkSession, path: str) -> DataFrame:
    """Return on-time and late trip counts by day and borough."""
    return (
        read_batches(spark, f"{path}/counts")
        .groupBy(*_DAY_BOROUGH_KEYS)
        .agg(
            F.sum("nb_courses").alias("nb_courses"),
            F.sum("late_trips").alias("late_trips"),
        )
    )


def read_late_trips(spark: SparkSession, path: str) -> DataFrame:
    """Return late-arriving trips, each with the ``batch`` it arrived in."""
    return read_batches(spark, f"{path}/late")
