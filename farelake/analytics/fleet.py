"""Fleet utilization: net flow per zone, peak concurrency, wait times and ride pooling.

The last three compare trips that are close in time without a self-join. Rows are pre-aggregated by
timestamp and partitioned into short time buckets, and each bucket is processed independently. This
avoids task skew from hot zones or large numbers of duplicate rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import (
    SECONDS_PER_HOUR,
    explode_hours,
    interval_seconds,
    seconds_between,
    time_bucket,
)
from farelake.functions.money import sum_cents
from farelake.operators.enrich import join_pickup_zone
from farelake.operators.quality import MAX_PASSENGERS
from farelake.schema import DROPOFF_TIME, PICKUP_TIME, PICKUP_NAME_COLUMNS, ROUTE_KEYS

MAX_WAIT_SECONDS = 3600
POOLING_SECONDS = 300

_SWEEP_SLOT_SECONDS = 300


def compute_zone_flows(silver: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per observed ``locationid`` and ``hour_of_day`` pair."""
    return (
        _explode_trip_events(silver)
        .groupBy("locationid", F.hour("time").alias("hour_of_day"))
        .agg(*_event_count_aggs())
    )


def zone_net_flow(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total from midnight."""
    since_midnight = Window.partitionBy("locationid").orderBy("hour_of_day")
    return (
        zones.select(
            "locationid", explode_hours().alias("hour_of_day"), "borough", "zone"
        )
        .join(compute_zone_flows(silver), ["locationid", "hour_of_day"], "left")
        .fillna({"pickups": 0, "dropoffs": 0})
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_net", F.sum("net_arrivals").over(since_midnight))
    )


def peak_concurrent_trips(silver: DataFrame) -> DataFrame:
    """Find each day's peak trip concurrency, measured at pickups, and when it first occurred.

    The running count is computed hierarchically, from timestamps to buckets to days. Only the daily
    aggregates, one row per day, need a global sort.
    """
    delta = F.col("pickups") - F.col("dropoffs")
    event_counts = (
        _explode_trip_events(silver)
        .groupBy("time")
        .agg(*_event_count_aggs())
        .select(
            "time",
            "pickups",
            delta.alias("change"),
            F.when(F.col("pickups") > 0, delta).alias("peak"),
            F.col("time").alias("peak_at"),
        )
    )
    bucket_stats = _merge_spans(
        event_counts, time_bucket(F.col("time"), _SWEEP_SLOT_SECONDS)
    )
    daily_stats = _merge_spans(bucket_stats, F.to_date("time"))
    offset = F.sum("change").over(Window.orderBy("time")) - F.col("change")
    return daily_stats.select(
        F.to_date("time").alias("pickup_date"),
        F.col("pickups").alias("total_trips"),
        (offset + F.col("peak")).alias("peak_trips"),
        "peak_at",
    ).where(F.col("total_trips") > 0)


def wait_for_next_pickup(
    silver: DataFrame, max_wait: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Count dropoffs followed by a same-zone pickup, and the mean wait, per zone and hour.

    A pickup matches if it occurs within ``max_wait`` seconds, which is also the time bucket size.
    The match is therefore either in the dropoff's bucket or the first pickup of the next, so each
    bucket needs only that one lookahead row.
    """

    def make_event(
        zone_col: str, bucket: Column, time: Column, pickup: Column
    ) -> Column:
        fields = {
            "dolocationid": F.col(zone_col),
            "slot": bucket,
            "time": time,
            "pickup": pickup,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    null_ts = F.lit(None).cast("timestamp_ntz")
    events = F.array(
        make_event(
            "dolocationid",
            time_bucket(F.col(DROPOFF_TIME), max_wait),
            F.col(DROPOFF_TIME),
            null_ts,
        ),
        make_event(
            "pulocationid", F.col("pickup_slot"), F.col(PICKUP_TIME), F.col(PICKUP_TIME)
        ),
        make_event(
            "pulocationid", F.col("pickup_slot") - 1, null_ts, F.col(PICKUP_TIME)
        ),
    )
    event_counts = (
        silver.withColumn("pickup_slot", time_bucket(F.col(PICKUP_TIME), max_wait))
        .select(F.inline(events))
        .groupBy("dolocationid", "slot", "time")
        .agg(
            F.min("pickup").alias("pickup"),
            F.count_if(F.isnull("pickup")).alias("dropoffs"),
        )
    )
    lookahead_window = (
        Window.partitionBy("dolocationid", "slot")
        .orderBy(F.desc_nulls_first("time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_seconds = seconds_between(
        F.col("time"), F.min("pickup").over(lookahead_window)
    )
    matched = F.when(F.col("wait") <= max_wait, F.col("dropoffs")).otherwise(0)
    return (
        event_counts.withColumn("wait", wait_seconds)
        .where(F.col("dropoffs") > 0)
        .groupBy("dolocationid", F.hour("time").alias("dropoff_hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum(matched).alias("matched_dropoffs"),
            F.try_divide(F.sum(matched * F.col("wait")), F.sum(matched)).alias(
                "avg_wait_seconds"
            ),
        )
    )


def poolable_trips(
    silver: DataFrame,
    zones: DataFrame,
    within: int = POOLING_SECONDS,
    seats: int = MAX_PASSENGERS,
) -> DataFrame:
    """Count trips per zone that could have been pooled with another trip on the same route.

    Two trips match if they start at most ``within`` seconds apart and their passengers fit in
    ``seats``. Only the nearest earlier and later trips that fit need checking. Trips near a time
    bucket boundary are replicated to the adjacent bucket as match candidates only.
    """
    max_gap = interval_seconds(within)
    bucket_seconds = max(SECONDS_PER_HOUR, 2 * within)
    buckets = F.sequence(
        time_bucket(F.col(PICKUP_TIME) - max_gap, bucket_seconds),
        time_bucket(F.col(PICKUP_TIME) + max_gap, bucket_seconds),
    )
    candidates = (
        silver.groupBy(*ROUTE_KEYS, PICKUP_TIME, "passenger_count")
        .agg(F.count("*").alias("trips"), sum_cents("fare_amount").alias("fare_cents"))
        .withColumn("slot", F.explode(buckets))
    )
    by_time = Window.partitionBy(*ROUTE_KEYS, "slot").orderBy(
        PICKUP_TIME, "passenger_count"
    )
    free_seats = seats - F.col("passenger_count")
    has_match = (F.col("trips") > 1) & (F.col("passenger_count") <= free_seats)
    for size in range(1, seats):
        candidate_time_sql = f"IF(passenger_count <= {size}, {PICKUP_TIME}, NULL)"
        prev_pickup = F.expr(f"lag({candidate_time_sql}) IGNORE NULLS").over(by_time)
        next_pickup = F.expr(f"lead({candidate_time_sql}) IGNORE NULLS").over(by_time)
        nearest_gap = F.least(
            F.col(PICKUP_TIME) - prev_pickup, next_pickup - F.col(PICKUP_TIME)
        )
        has_match |= (free_seats == size) & (nearest_gap <= max_gap)
    return (
        candidates.withColumn("pooled", F.when(has_match, 1).otherwise(0))
        .where(F.col("slot") == time_bucket(F.col(PICKUP_TIME), bucket_seconds))
        .transform(join_pickup_zone, zones)
        .groupBy(*PICKUP_NAME_COLUMNS)
        .agg(
            F.sum("trips").alias("total_trips"),
            F.sum(F.col("pooled") * F.col("trips")).alias("poolable_trips"),
            (F.sum(F.col("pooled") * F.col("trips")) / F.sum("trips")).alias(
                "poolable_share"
            ),
            F.sum(F.col("pooled") * F.col("fare_cents")).alias("poolable_cents"),
        )
    )


def _explode_trip_events(silver: DataFrame) -> DataFrame:
    """Emit two events per trip in a single scan: ``locationid``, ``time`` and ``is_pickup``."""
    pickup = (F.col("pulocationid"), F.col(PICKUP_TIME), F.lit(True))
    dropoff = (F.col("dolocationid"), F.col(DROPOFF_TIME), F.lit(False))
    return silver.select(
        F.stack(F.lit(2), *pickup, *dropoff).alias("locationid", "time", "is_pickup")
    )


def _event_count_aggs() -> list[Column]:
    return [
        F.count_if("is_pickup").alias("pickups"),
        F.count_if(~F.col("is_pickup")).alias("dropoffs"),
    ]


def _merge_spans(spans: DataFrame, parent_key: Column) -> DataFrame:
    """Merge consecutive time spans into one per ``parent_key``.

    Each span holds the net ``change`` in active trips and the ``peak`` concurrency at any of its
    pickups, relative to the start of the span.
    """
    by_parent = Window.partitionBy("parent")
    offset = F.sum("change").over(by_parent.orderBy("time")) - F.col("change")
    return (
        spans.withColumn("parent", parent_key)
        .withColumn("peak", offset + F.col("peak"))
        .withColumn("highest", F.max("peak").over(by_parent))
        .groupBy("parent")
        .agg(
            F.min("time").alias("time"),
            F.sum("pickups").alias("pickups"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min(F.when(F.col("peak") == F.col("highest"), F.col("peak_at"))).alias(
                "peak_at"
            ),
        )
    )
