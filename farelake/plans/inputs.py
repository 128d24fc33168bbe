"""Shared Spark readers and SQL fragments for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.enrich import build_silver_trips
from farelake.session import new_scratch_path
from farelake.sources.databases import CatalogDatabase
from farelake.sources.tables import read_table

REPORTING_YEAR = 2024

PAYMENT_LABEL_SQL = """
    ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][payment_type]
"""

DATE_PARTS_SQL = """
    year(tpep_pickup_datetime)::INT AS year,
    month(tpep_pickup_datetime)::INT AS month,
    day(tpep_pickup_datetime)::INT AS day
"""

FARE_CENTS_SQL = "coalesce(sum(round(fare_amount * 100)::BIGINT), 0)::BIGINT"

FARE_MEASURES_SQL = """
    count(*) AS total_trips,
    sum(cents) / 100 / count(*) AS avg_fare,
    sum(cents) / 100 AS total_revenue
"""

CURRENT_TRIPS_SQL = """(
    SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM trip_deliveries)
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivered_at) FROM trip_deliveries
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
)"""


def build_clean_cte_sql(trips_sql: str) -> str:
    """Build a WITH clause over the table name or subquery in ``trips_sql``.

    The ``silver`` CTE holds the cleaned, enriched trips. The ``clean`` CTE adds the fare in cents,
    the duration in minutes and the pickup month.
    """
    return f"""
    WITH RECURSIVE silver AS (
        SELECT t.*, {DATE_PARTS_SQL},
               p.locationid AS pu_locid, p.borough AS pickup_borough, p.zone AS pickup_zone,
               d.locationid AS do_locid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
               payment_type AS payment_id, {PAYMENT_LABEL_SQL} AS payment_method,
               hour(tpep_pickup_datetime)::INT AS pickup_hour,
               tpep_pickup_datetime::DATE AS pickup_date
        FROM {trips_sql} t
        JOIN zones p ON p.locationid = pulocationid
        JOIN zones d ON d.locationid = dolocationid
        WHERE fare_amount > 0 AND trip_distance > 0
          AND tpep_dropoff_datetime > tpep_pickup_datetime
          AND passenger_count BETWEEN 1 AND 6 AND payment_type BETWEEN 1 AND 6
    ), clean AS (
        SELECT *, round(fare_amount * 100)::BIGINT AS cents,
               (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes,
               date_trunc('month', pickup_date)::DATE AS pickup_month
        FROM silver
    )"""


WITH_CLEAN_SQL = build_clean_cte_sql("trips")


def read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw trips and the zone lookup from ``data_dir``."""
    return read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")


def read_silver_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Lazily clean and enrich the trips in ``data_dir`` and return them with the zone lookup."""
    trips, zones = read_trips_and_zones(spark, data_dir)
    return build_silver_trips(trips, zones), zones


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily clean and enrich the trips in ``data_dir``."""
    return build_silver_trips(*read_trips_and_zones(spark, data_dir))


def create_scratch_database(spark: SparkSession, label: str) -> CatalogDatabase:
    """Create an empty database in the shared scratch directory for queries that write tables."""
    location = new_scratch_path(spark, label)
    return CatalogDatabase(
        spark, location.rpartition("/")[2].replace("-", "_"), location
    )
