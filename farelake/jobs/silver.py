"""Silver layer: write cleaned, enriched trips and two aggregates as partitioned tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs.bronze import (
    read_bronze_deliveries,
    read_bronze_trips,
    read_bronze_zones,
)
from farelake.operators.enrich import build_silver_trips
from farelake.operators.summaries import (
    DAY_BOROUGH_KEYS,
    daily_borough_trips,
    rank_hours_in_zone,
    zone_hour_fare,
    compute_zone_hour_and_daily_totals,
)
from farelake.session import run_concurrently
from farelake.sources.arrangements import (
    PartitionStrategy,
    in_place,
    salted,
    spread_partitions,
)
from farelake.sources.databases import CatalogDatabase
from farelake.sources.ledger import record_deliveries
from farelake.sources.partitions import PartitionedDataset

TRIPS_CLEANED = "trips_cleaned"
ZONE_HOUR_RANKS = "revenue_par_zone_heure"
DAILY_COUNTS = "courses_par_jour_borough"


def run_silver(root: str, database: CatalogDatabase) -> None:
    """Rebuild the three silver tables from the bronze datasets under ``root``.

    Bronze is already partitioned by day, so the trips are not shuffled. The summaries share one
    scan of the few columns they need. This is cheaper than caching all the enriched trips, and
    allows the three tables to be written concurrently.
    """
    trips_df = build_clean_trips(database.spark, root)
    run_concurrently(
        database.spark,
        [
            lambda: rebuild_trips_cleaned(trips_df, root, database),
            lambda: write_summaries(trips_df, database),
        ],
    )


def build_clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Build cleaned, enriched trips from the bronze datasets under ``root``."""
    return build_silver_trips(
        read_bronze_trips(spark, root), read_bronze_zones(spark, root)
    )


def rebuild_trips_cleaned(
    trips_df: DataFrame, root: str, database: CatalogDatabase
) -> None:
    """Overwrite the cleaned trips table with the output of ``build_clean_trips`` for ``root``.

    The table inherits bronze's delivery ledger, so an older delivery cannot overwrite newer data.
    """
    write_trips_cleaned(trips_df, database, in_place)
    if (deliveries := read_bronze_deliveries(database.spark, root)) is not None:
        record_deliveries(deliveries, database.path(TRIPS_CLEANED))


def write_trips_cleaned(
    trips_df: DataFrame,
    database: CatalogDatabase,
    partition_strategy: PartitionStrategy = salted,
) -> None:
    """Overwrite the cleaned trips table."""
    database.write(TRIPS_CLEANED, trips_df, ["pickup_date"], partition_strategy)


def write_summaries(trips_df: DataFrame, database: CatalogDatabase) -> None:
    """Overwrite the zone-hour ranks and daily counts using one scan of the cleaned trips."""
    zone_hour_df, daily_counts_df = compute_zone_hour_and_daily_totals(trips_df)
    run_concurrently(
        database.spark,
        [
            lambda: write_ranks_from_totals(zone_hour_df, database),
            lambda: _write_daily_trips(daily_counts_df, database),
        ],
    )


def write_zone_hour_ranks(trips_df: DataFrame, database: CatalogDatabase) -> None:
    """Overwrite the table that ranks each zone's hours by mean fare."""
    write_ranks_from_totals(zone_hour_fare(trips_df), database)


def write_ranks_from_totals(zone_hour_df: DataFrame, database: CatalogDatabase) -> None:
    """Overwrite the zone-hour ranks from precomputed totals per zone name and hour."""
    ranks_df = rank_hours_in_zone(zone_hour_df)
    database.write(ZONE_HOUR_RANKS, ranks_df, ["pickup_zone"], spread_partitions)


def write_daily_counts(trips_df: DataFrame, database: CatalogDatabase) -> None:
    """Overwrite the table of trip counts per day and borough."""
    _write_daily_trips(daily_borough_trips(trips_df), database)


def _write_daily_trips(daily_counts_df: DataFrame, database: CatalogDatabase) -> None:
    database.write(DAILY_COUNTS, daily_counts_df, ["pickup_date"], spread_partitions)


class DatePartitionedTables:
    """The two date-partitioned silver tables, with support for partition-level overwrites."""

    def __init__(self, database: CatalogDatabase):
        self.database = database
        self.trips = PartitionedDataset(database.spark, database.path(TRIPS_CLEANED))
        self.counts = PartitionedDataset(database.spark, database.path(DAILY_COUNTS))

    def recount(
        self, days: Collection[str], trips_df: DataFrame, tally: DataFrame | None = None
    ) -> None:
        """Recompute and overwrite the daily counts for the given partitions.

        Each cleaned trip in those partitions must be either a row of ``trips_df`` or included in a
        pre-aggregated ``count`` in ``tally``.
        """
        daily_df = daily_borough_trips(trips_df)
        if tally is not None:
            combined_df = daily_df.unionByName(
                tally.select(*DAY_BOROUGH_KEYS, "count").toDF(*daily_df.columns)
            )
            daily_df = combined_df.groupBy(*DAY_BOROUGH_KEYS).agg(
                F.sum("nb_courses").alias("nb_courses")
            )
        self.counts.rewrite(days, daily_df, spread_partitions)

    def sync_catalog(self) -> None:
        """Sync both tables' partition metadata to the catalog."""
        sync_tasks = (
            partial(self.database.sync_partitions, t)
            for t in (DAILY_COUNTS, TRIPS_CLEANED)
        )
        run_concurrently(self.database.spark, sync_tasks)
