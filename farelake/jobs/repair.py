"""Detect and rebuild silver partitions that have drifted from bronze.

Drift occurs when bronze or its zone lookup is overwritten independently, or when files are lost.
Both sides are aggregated to daily counts and checksums, so the comparison shuffles no trip rows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.jobs.bronze import read_bronze_trips, read_bronze_zones
from farelake.jobs.silver import (
    DAILY_COUNTS,
    TRIPS_CLEANED,
    DatePartitionedTables,
    build_clean_trips,
    write_zone_hour_ranks,
)
from farelake.operators.enrich import build_silver_trips
from farelake.schema import DATE_PART_COLUMNS
from farelake.sources.databases import CatalogDatabase
from farelake.sources.datasets import read_dataset


def reconcile_days(root: str, database: CatalogDatabase) -> DataFrame:
    """Compare the trip counts expected from bronze with silver's trips and daily counts, by date.

    A date is ``in_step`` if all three counts match and the stored trips have the expected checksum.
    """
    expected = build_clean_trips(database.spark, root)
    # Read by path, since the catalog may still list deleted files.
    actual = read_dataset(database.spark, database.path(TRIPS_CLEANED))
    daily_counts = read_dataset(database.spark, database.path(DAILY_COUNTS))
    summaries = (
        _compute_checksums(expected, "expected"),
        _compute_checksums(actual.select(*expected.columns), "stored"),
        daily_counts.groupBy("pickup_date").agg(
            F.sum("nb_courses").alias("counted_trips")
        ),
    )
    count_columns = ["expected_trips", "stored_trips", "counted_trips"]
    checksums_match = F.col("expected_checksum").eqNullSafe(F.col("stored_checksum"))
    in_sync = checksums_match & (F.least(*count_columns) == F.greatest(*count_columns))
    joined = reduce(
        lambda left, right: left.join(right, "pickup_date", "full"), summaries
    )
    return joined.fillna(0, count_columns).select(
        "pickup_date", *count_columns, in_sync.alias("in_step")
    )


def repair_silver(root: str, database: CatalogDatabase) -> set[str]:
    """Rebuild out-of-sync partitions and the zone-hour ranking; return the rebuilt partitions."""
    spark = database.spark
    tables = DatePartitionedTables(database)
    partitions = tables.trips.partitions_of(
        reconcile_days(root, database).where("NOT in_step")
    )
    bronze_trips = read_bronze_trips(spark, root).withColumn(
        "pickup_date", F.make_date(*DATE_PART_COLUMNS)
    )
    affected_trips = bronze_trips.where(tables.trips.lies_in(partitions)).drop(
        "pickup_date"
    )
    rebuilt_trips = build_silver_trips(affected_trips, read_bronze_zones(spark, root))
    tables.recount(partitions, rebuilt_trips)
    tables.trips.rewrite(partitions, rebuilt_trips)
    tables.sync_catalog()
    write_zone_hour_ranks(database.read(TRIPS_CLEANED), database)
    return partitions


def _compute_checksums(trips: DataFrame, prefix: str) -> DataFrame:
    """Return the row count and checksum for each pickup date.

    The checksum is a sum of row hashes, so it ignores row order but is sensitive to duplicates.
    Spark's hash skips nulls, so each column's null indicator is hashed as well.
    """
    row_hash = F.xxhash64(*trips.columns, *map(F.isnull, trips.columns))
    return trips.groupBy("pickup_date").agg(
        F.count("*").alias(f"{prefix}_trips"),
        F.sum(row_hash.cast("decimal(38, 0)")).alias(f"{prefix}_checksum"),
    )
