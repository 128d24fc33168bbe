"""Queries that run a layer's job in the shared scratch directory and read back its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs import bronze, gold, silver
from farelake.jobs.quarantine import QUARANTINE, run_quarantine
from farelake.operators.enrich import add_date_parts, build_silver_trips
from farelake.operators.marts import ZONE_MART, union_marts
from farelake.plans.inputs import (
    FARE_MEASURES_SQL,
    WITH_CLEAN_SQL,
    read_silver,
    create_scratch_database,
    read_trips_and_zones,
)
from farelake.plans.serving import STACKED_MARTS_SQL
from farelake.session import new_scratch_path
from farelake.sources.arrangements import in_blocks
from farelake.sources.databases import open_relational_database
from farelake.sources.datasets import read_dataset

REFINE_SILVER_SQL = f"{WITH_CLEAN_SQL} SELECT * FROM silver"


def refine_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inputs into bronze, build the three silver tables and return the cleaned trips."""
    lake_root = new_scratch_path(spark, "lake")
    database = create_scratch_database(spark, "silver")
    bronze.land(*read_trips_and_zones(spark, data_dir), lake_root)
    silver.run_silver(lake_root, database)
    return database.read(silver.TRIPS_CLEANED)


ZONE_HOUR_FARE_RANK_SQL = f"""{WITH_CLEAN_SQL}, hours AS (
        SELECT pickup_zone, pickup_hour, sum(cents) AS cents, count(*) AS n FROM clean GROUP BY ALL
    )
    SELECT pickup_zone, pickup_hour, cents / 100 / n AS revenu_moyen,
           (SELECT 1 + count(*) FROM hours o
            WHERE o.pickup_zone = h.pickup_zone AND o.cents * h.n > h.cents * o.n
           )::INT AS rang_rentabilite
    FROM hours h
"""


def zone_hour_fare_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone's hours by mean fare, write them partitioned by zone and read them back."""
    database = create_scratch_database(spark, "silver")
    silver.write_zone_hour_ranks(read_silver(spark, data_dir), database)
    ranks = database.read(silver.ZONE_HOUR_RANKS)
    return ranks.select(
        "pickup_zone", "pickup_hour", "revenu_moyen", "rang_rentabilite"
    )


PUBLISH_GOLD_SQL = STACKED_MARTS_SQL


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trips table, publish the three marts from it and return their union."""
    silver_db = create_scratch_database(spark, "silver")
    gold_db = create_scratch_database(spark, "gold")
    trips, zones = read_trips_and_zones(spark, data_dir)
    silver.write_trips_cleaned(
        build_silver_trips(add_date_parts(trips), zones), silver_db, in_blocks
    )
    gold.run_gold(silver_db, gold_db)
    return union_marts(gold.read_marts(gold_db))


EXPORT_MARTS_TO_DATABASE_SQL = f"""
    SELECT mart, count(row_no) AS row_count, coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
           sum(total_revenue) AS total_revenue
    FROM (VALUES ('dm_zone_performance'), ('dm_hourly_demand'), ('dm_payment_analysis')) t(mart)
    LEFT JOIN ({STACKED_MARTS_SQL}) USING (mart)
    GROUP BY mart
"""


def export_marts_to_database(
    spark: SparkSession, data_dir: str, address: str = "sqlite::memory:"
) -> DataFrame:
    """Load the marts into a relational database and summarize the loaded tables.

    ``address`` is a JDBC URL or ``sqlite:<file>``. The load runs twice to verify that the
    database supports overwriting existing tables.
    """
    database = open_relational_database(spark, address)
    marts = gold.build_marts(read_silver(spark, data_dir))
    gold.publish_marts(marts, database)
    gold.publish_marts(marts, database)
    return gold.describe_marts(gold.read_marts(database))


ZONE_PERFORMANCE_FOR_PERIOD_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, pickup_zone, {FARE_MEASURES_SQL}
    FROM clean WHERE pickup_date BETWEEN '2024-02-20' AND '2024-04-10' GROUP BY ALL
"""


def zone_performance_for_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 20),
    last_day: date = date(2024, 4, 10),
) -> DataFrame:
    """Ingest trips into bronze and build the zone mart for a date range using partition pruning."""
    lake_root = new_scratch_path(spark, "lake")
    trips, zones = read_trips_and_zones(spark, data_dir)
    bronze.write_bronze_trips(trips, lake_root)
    period_trips = bronze.read_bronze_trips_between(
        spark, lake_root, first_day, last_day
    )
    return ZONE_MART.build(build_silver_trips(period_trips, zones))


BROKEN_RULES_SQL = """
    SELECT *, [
        (fare_amount > 0) IS NOT TRUE,
        (trip_distance > 0) IS NOT TRUE,
        (tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE,
        (passenger_count BETWEEN 1 AND 6) IS NOT TRUE,
        (pulocationid IN (SELECT locationid FROM zones)
         AND dolocationid IN (SELECT locationid FROM zones)) IS NOT TRUE,
        (payment_type BETWEEN 1 AND 6) IS NOT TRUE
    ] AS broken, ['fare', 'distance', 'time_order', 'passengers', 'zones', 'payment'] AS rules
    FROM trips
"""

QUARANTINE_REJECTED_TRIPS_SQL = f"""
    SELECT * EXCLUDE (broken, rules), array_to_string(list_where(rules, broken), ',') failed_rules
    FROM ({BROKEN_RULES_SQL}) WHERE list_bool_or(broken)
"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected trips separately; return rejected trips with their failed rules."""
    output_dir = new_scratch_path(spark, "screened")
    run_quarantine(*read_trips_and_zones(spark, data_dir), output_dir)
    return read_dataset(spark, f"{output_dir}/{QUARANTINE}")
