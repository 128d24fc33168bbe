"""Sessionize pickups into busy spells: runs of pickups in a zone at most a given gap apart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.clock import interval_seconds, time_bucket
from farelake.functions.money import sum_cents
from farelake.operators.quality import get_accepted_trips
from farelake.operators.totals import revenue
from farelake.schema import PICKUP_TIME
from farelake.session import persisted
from farelake.sources.changelog import ChangeLog
from farelake.sources.files import read_json_metadata, write_json_metadata
from farelake.streaming.inbox import foreach_update_batch

MAX_GAP_SECONDS = 600

_ZONE_DAY = ("pickup_date", "pulocationid")
_SPAN = ("first_pickup", "last_pickup")
_GAP_NOTE = "_max_gap.json"


def stream_busy_spells(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    max_gap: int = MAX_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain busy spells per zone. A late-arriving trip may extend a stored spell or merge two.

    Spark's session windows would require a watermark and sort a hot zone's trips in a single task.
    Instead, each batch is pre-aggregated into buckets of ``max_gap`` seconds, which cannot contain a
    gap between spells, and these partial spells are merged with the stored ones. A zone has at most
    one of each per bucket. Stored spells are split at midnight, so a batch shuffles only the spells
    for the dates it affects.
    """
    spark = trips.sparkSession
    change_log = _spell_change_log(trips.sparkSession, path)
    if (stored_gap := read_json_metadata(spark, f"{path}/{_GAP_NOTE}")) is None:
        write_json_metadata(spark, f"{path}/{_GAP_NOTE}", max_gap)
    elif stored_gap != max_gap:
        raise ValueError(
            f"The spells at {path} were made with a gap of {stored_gap} seconds"
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(
            _aggregate_partial_spells(batch_df, max_gap)
        ) as partial_spells_df:
            parts = partial_spells_df.withColumn("is_stored", F.lit(False))
            if (stored_df := change_log.read_before(batch_id)) is not None:
                days = [
                    day
                    for (day,) in partial_spells_df.select("pickup_date")
                    .distinct()
                    .collect()
                ]
                affected_df = stored_df.where(F.col("pickup_date").isin(days))
                parts = parts.unionByName(
                    affected_df.withColumn("is_stored", F.lit(True))
                )
            change_log.commit(
                _changes(parts, max_gap), batch_id, deleted=F.isnull("total_trips")
            )

    return foreach_update_batch(
        get_accepted_trips(trips, zones), merge_batch, checkpoint, every
    )


def read_busy_spells(spark: SparkSession, path: str) -> DataFrame:
    """Read the current spells with their trip counts and revenue, merging across midnight.

    Only spells near midnight can span dates, and each zone has at most two of those per day.
    """
    daily_df = _spell_change_log(spark, path).read()
    max_gap = read_json_metadata(spark, f"{path}/{_GAP_NOTE}")
    gap = interval_seconds(max_gap)
    near_midnight = F.to_date(F.col("first_pickup") - gap) != F.to_date(
        F.col("last_pickup") + gap
    )
    merged_df = (
        _assign_spell_numbers(daily_df.where(near_midnight), ["pulocationid"], max_gap)
        .groupBy("pulocationid", "spell_no")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *_sum_totals(),
        )
    )
    spells_df = daily_df.where(~near_midnight).unionByName(
        merged_df, allowMissingColumns=True
    )
    return spells_df.select(
        "pulocationid", *_SPAN, "total_trips", revenue().alias("total_revenue")
    )


def _spell_change_log(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, (*_ZONE_DAY, *_SPAN))


def _aggregate_partial_spells(trips: DataFrame, max_gap: int) -> DataFrame:
    return (
        trips.withColumn("pickup_date", F.to_date(PICKUP_TIME))
        .groupBy(*_ZONE_DAY, time_bucket(F.col(PICKUP_TIME), max_gap).alias("slot"))
        .agg(
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
            F.count("*").alias("total_trips"),
            sum_cents("fare_amount").alias("fare_cents"),
        )
        .drop("slot")
    )


def _sum_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_trips", "fare_cents")]


def _assign_spell_numbers(
    parts: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``spell_no``, which identifies each row's spell within its ``keys`` partition."""
    ordered_window = Window.partitionBy(*keys).orderBy("first_pickup")
    latest_prior_pickup = F.max("last_pickup").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = parts.withColumn(
        "breaks",
        F.col("first_pickup") > latest_prior_pickup + interval_seconds(max_gap),
    )
    return flagged_df.withColumn("spell_no", F.count_if("breaks").over(ordered_window))


def _changes(parts: DataFrame, max_gap: int) -> DataFrame:
    """Return new and updated spells, plus tombstones (null totals) for superseded stored spells."""
    spell_window = Window.partitionBy(*_ZONE_DAY, "spell_no")
    merged = F.struct(
        F.min("first_pickup").over(spell_window).alias("first_pickup"),
        F.max("last_pickup").over(spell_window).alias("last_pickup"),
        F.col("total_trips"),
        F.col("fare_cents"),
    )
    null_total = F.lit(None).cast("long")
    tombstone = F.struct(
        "first_pickup",
        "last_pickup",
        null_total.alias("total_trips"),
        null_total.alias("fare_cents"),
    )
    entries = F.when(F.col("is_stored"), F.array(merged, tombstone)).otherwise(
        F.array(merged)
    )
    return (
        _assign_spell_numbers(parts, _ZONE_DAY, max_gap)
        .withColumns(
            {"entries": entries, "unchanged": F.every("is_stored").over(spell_window)}
        )
        .where(~F.col("unchanged"))
        .select(*_ZONE_DAY, F.inline("entries"))
        .groupBy(*_ZONE_DAY, *_SPAN)
        .agg(*_sum_totals())
    )
