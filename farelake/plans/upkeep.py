"""Dry-run late-arriving files and lookup changes on a scratch copy in the shared directory.

Deliveries are replayed at the end to simulate a scheduler retry.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import bronze, silver
from farelake.jobs.incremental_mart import IncrementalMart
from farelake.jobs.merge import merge_into_bronze, refresh_silver
from farelake.jobs.repair import repair_silver
from farelake.jobs.zone_lookup import ZoneLookup, load_zone_snapshot
from farelake.operators import deliveries as delivery_operators
from farelake.operators.enrich import add_date_parts, build_silver_trips
from farelake.operators.joins import join_null_safe
from farelake.operators.marts import ZONE_MART
from farelake.operators.totals import compute_control_totals, revenue, aggregate_totals
from farelake.operators.zone_history import build_silver_trips_as_of_pickup
from farelake.plans.inputs import (
    CURRENT_TRIPS_SQL,
    DATE_PARTS_SQL,
    FARE_CENTS_SQL,
    FARE_MEASURES_SQL,
    WITH_CLEAN_SQL,
    create_scratch_database,
    read_trips_and_zones,
    build_clean_cte_sql,
)
from farelake.plans.marts import ZONE_PERFORMANCE_SQL
from farelake.schema import DATE_PART_COLUMNS, PICKUP_NAME_COLUMNS
from farelake.session import run_concurrently, new_scratch_path
from farelake.sources.partitions import partition_name
from farelake.sources.tables import read_table

MERGE_DELIVERIES_INTO_BRONZE_SQL = f"""
    SELECT source_file, {DATE_PARTS_SQL}, count(*) AS row_count, {FARE_CENTS_SQL} AS fare_cents
    FROM {CURRENT_TRIPS_SQL} GROUP BY ALL
"""


def merge_deliveries_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into bronze and return row counts and fare totals per file and day."""
    root = new_scratch_path(spark, "lake")
    deliveries = read_table(spark, data_dir, "trip_deliveries")
    bronze.write_bronze_trips(read_table(spark, data_dir, "trips"), root)
    merge_into_bronze(deliveries, root)
    merge_into_bronze(deliveries, root)
    return compute_control_totals(
        bronze.read_bronze_trips(spark, root), "source_file", *DATE_PART_COLUMNS
    )


REFRESH_SILVER_DAYS_SQL = f"""{build_clean_cte_sql(CURRENT_TRIPS_SQL)}
    SELECT pickup_date, pickup_borough, count(*) AS nb_courses, sum(cents) / 100 AS total_revenue
    FROM clean GROUP BY ALL
"""


def refresh_silver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver trips and daily counts, and return trips and revenue per day and borough."""
    database = create_scratch_database(spark, "silver")
    trips, zones = read_trips_and_zones(spark, data_dir)
    deliveries = read_table(spark, data_dir, "trip_deliveries")
    initial_trips = build_silver_trips(add_date_parts(trips), zones)
    run_concurrently(
        spark,
        [
            lambda: silver.write_trips_cleaned(initial_trips, database),
            lambda: silver.write_daily_counts(initial_trips, database),
        ],
    )
    refresh_silver(deliveries, zones, database)
    refresh_silver(deliveries, zones, database)
    group_keys = ["pickup_date", "pickup_borough"]
    totals = aggregate_totals(database.read(silver.TRIPS_CLEANED), *group_keys)
    return (
        database.read(silver.DAILY_COUNTS)
        .join(totals, group_keys, "full")
        .select(*group_keys, "nb_courses", revenue().alias("total_revenue"))
    )


REPAIR_SILVER_DAYS_SQL = f"""
    WITH old AS ({WITH_CLEAN_SQL} FROM silver),
    new AS ({build_clean_cte_sql(CURRENT_TRIPS_SQL)} FROM silver),
    changed AS ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old))
    SELECT pickup_date, count(*) AS row_count, {FARE_CENTS_SQL} AS fare_cents,
           pickup_date IN (SELECT pickup_date FROM changed) AS rebuilt
    FROM new GROUP BY pickup_date
"""


def repair_silver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a silver layer that missed deliveries and return daily row counts and fare totals."""
    root = new_scratch_path(spark, "lake")
    database = create_scratch_database(spark, "silver")
    bronze.land(*read_trips_and_zones(spark, data_dir), root)
    silver.run_silver(root, database)
    merge_into_bronze(read_table(spark, data_dir, "trip_deliveries"), root)
    rebuilt_partitions = repair_silver(root, database)
    daily_totals = compute_control_totals(
        database.read(silver.TRIPS_CLEANED), "pickup_date"
    )
    return daily_totals.withColumn(
        "rebuilt", partition_name(["pickup_date"]).isin(rebuilt_partitions)
    )


UPSERT_ZONE_MART_SQL = f"""
    SELECT after.*, after.total_trips - coalesce(before.total_trips, 0) AS trips_change
    FROM (
        {build_clean_cte_sql(CURRENT_TRIPS_SQL)}
        SELECT pickup_borough, pickup_zone, {FARE_MEASURES_SQL} FROM clean GROUP BY ALL
    ) AS after
    LEFT JOIN ({ZONE_PERFORMANCE_SQL}) AS before USING (pickup_borough, pickup_zone)
"""


def upsert_zone_mart(
    spark: SparkSession, data_dir: str, second_batch_from: date = date(2025, 2, 12)
) -> DataFrame:
    """Upsert two delivery batches and return the zone mart with each zone's trip count change."""
    mart = IncrementalMart(spark, new_scratch_path(spark, "zone-mart"), ZONE_MART)
    trips, zones = read_trips_and_zones(spark, data_dir)
    deliveries = read_table(spark, data_dir, "trip_deliveries")
    mart.start(trips, zones)
    baseline = mart.read().select(
        *PICKUP_NAME_COLUMNS, F.col("total_trips").alias("trips_before")
    )
    is_second_batch = F.to_date("delivered_at") >= second_batch_from
    for batch_filter in (~is_second_batch, is_second_batch, is_second_batch):
        mart.apply(deliveries.where(batch_filter), zones)
    trips_change = F.col("total_trips") - F.coalesce("trips_before", F.lit(0))
    joined = join_null_safe(mart.read(), baseline, PICKUP_NAME_COLUMNS, "left")
    return joined.select(*ZONE_MART.columns, trips_change.alias("trips_change"))


REDELIVERY_DIFF_SQL = f"""
    WITH new AS (SELECT * FROM {CURRENT_TRIPS_SQL}),
    kept AS (SELECT * FROM new INTERSECT ALL SELECT * FROM trips),
    added AS (SELECT * FROM new EXCEPT ALL SELECT * FROM trips),
    removed AS (SELECT * FROM trips EXCEPT ALL SELECT * FROM new),
    files AS (
        SELECT source_file AS name, count(DISTINCT delivered_at) AS deliveries,
               max(delivered_at) AS delivered_at
        FROM trip_deliveries GROUP BY ALL
    )
    SELECT name AS source_file, deliveries, delivered_at,
           (SELECT count(*) FROM kept WHERE source_file = name) AS rows_kept,
           (SELECT count(*) FROM added WHERE source_file = name) AS rows_added,
           (SELECT count(*) FROM removed WHERE source_file = name) AS rows_removed,
           (SELECT {FARE_CENTS_SQL} FROM new WHERE source_file = name)
           - (SELECT {FARE_CENTS_SQL} FROM trips WHERE source_file = name) AS fare_change_cents
    FROM files
"""


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from each late or corrected file without applying them."""
    return delivery_operators.redelivery_diff(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "trip_deliveries"),
    )


UPSERT_ZONE_LOOKUP_SQL = """
    SELECT *, NULL::BIGINT AS revision_id FROM zones ANTI JOIN zone_revisions USING (locationid)
    UNION ALL
    SELECT locationid, borough, zone, service_zone, revision_id FROM zone_revisions
    QUALIFY NOT retired AND
        row_number() OVER (PARTITION BY locationid ORDER BY valid_from DESC, revision_id DESC) = 1
"""


def upsert_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all revisions (renamed, moved, new and retired zones) and return the stored lookup."""
    lookup = ZoneLookup(spark, new_scratch_path(spark, "zone-lookup"))
    lookup.start(read_table(spark, data_dir, "zones"))
    lookup.apply(read_table(spark, data_dir, "zone_revisions"))
    return lookup.read()


ZONE_PERFORMANCE_AS_OF_PICKUP_SQL = """
    WITH versions AS (
        SELECT locationid, borough, zone, valid_from, retired FROM zone_revisions
        QUALIFY 1 = row_number() OVER (PARTITION BY locationid, valid_from ORDER BY -revision_id)
        UNION ALL
        SELECT locationid, borough, zone, '-infinity'::TIMESTAMP, false FROM zones
    )
    SELECT p.borough AS pickup_borough, p.zone AS pickup_zone, count(*) AS total_trips,
           avg(fare_amount) AS avg_fare, sum(fare_amount) AS total_revenue
    FROM trips
    ASOF JOIN versions p ON p.locationid = pulocationid AND p.valid_from <= tpep_pickup_datetime
    ASOF JOIN versions d ON d.locationid = dolocationid AND d.valid_from <= tpep_pickup_datetime
    WHERE NOT p.retired AND NOT d.retired AND fare_amount > 0 AND trip_distance > 0
      AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND passenger_count BETWEEN 1 AND 6 AND payment_type BETWEEN 1 AND 6
    GROUP BY ALL
"""


def zone_performance_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart using the zone names and IDs valid at each trip's pickup time."""
    revisions = read_table(spark, data_dir, "zone_revisions")
    return ZONE_MART.build(
        build_silver_trips_as_of_pickup(
            *read_trips_and_zones(spark, data_dir), revisions
        )
    )


def load_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the draft lookup from ``zone_csv_lines`` and return the load status of each line."""
    lines = read_table(spark, data_dir, "zone_csv_lines")
    return load_zone_snapshot(lines, new_scratch_path(spark, "zone-edition"))
