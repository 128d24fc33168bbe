"""Plans that apply each cleaning and enrichment step to the raw trips in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import enrich, quality
from farelake.plans.inputs import (
    DATE_PARTS_SQL,
    PAYMENT_LABEL_SQL,
    read_trips_and_zones,
)
from farelake.sources.tables import read_table

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM trips"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips before any cleaning."""
    return read_table(spark, data_dir, "trips").agg(F.count("*").alias("row_count"))


FILTER_FARE_SQL = "SELECT * FROM trips WHERE fare_amount > 0"


def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive fare."""
    return quality.filter_fare(read_table(spark, data_dir, "trips"))


FILTER_DISTANCE_SQL = "SELECT * FROM trips WHERE trip_distance > 0"


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive distance."""
    return quality.filter_distance(read_table(spark, data_dir, "trips"))


FILTER_TIME_ORDER_SQL = (
    "SELECT * FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime"
)


def filter_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose dropoff time is after their pickup time."""
    return quality.filter_time_order(read_table(spark, data_dir, "trips"))


FILTER_PASSENGERS_SQL = "SELECT * FROM trips WHERE passenger_count BETWEEN 1 AND 6"


def filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with one to six passengers."""
    return quality.filter_passengers(read_table(spark, data_dir, "trips"))


FILTER_KNOWN_ZONES_SQL = """
    SELECT * FROM trips
    WHERE pulocationid IN (SELECT locationid FROM zones)
      AND dolocationid IN (SELECT locationid FROM zones)
"""


def filter_known_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose pickup and dropoff zones both exist in the zone lookup."""
    return quality.filter_known_zones(*read_trips_and_zones(spark, data_dir))


CLEAN_TRIPS_SQL = f"""{FILTER_KNOWN_ZONES_SQL}
      AND fare_amount > 0 AND trip_distance > 0 AND passenger_count BETWEEN 1 AND 6
      AND tpep_dropoff_datetime > tpep_pickup_datetime
"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass all five filters. Unknown payment codes are not yet removed."""
    return quality.clean_trips(*read_trips_and_zones(spark, data_dir))


ADD_DATE_PARTS_SQL = f"SELECT *, {DATE_PARTS_SQL} FROM trips"


def add_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pickup year, month and day to each trip."""
    return enrich.add_date_parts(read_table(spark, data_dir, "trips"))


ADD_PICKUP_TIME_SQL = """
    SELECT *, hour(tpep_pickup_datetime)::INT AS pickup_hour,
           tpep_pickup_datetime::DATE AS pickup_date
    FROM trips
"""


def add_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pickup hour and date to each trip."""
    return enrich.add_pickup_time(read_table(spark, data_dir, "trips"))


JOIN_PICKUP_ZONE_SQL = """
    SELECT trips.*, locationid AS pu_locid, borough AS pickup_borough, zone AS pickup_zone
    FROM trips JOIN zones ON locationid = pulocationid
"""


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to their pickup borough and zone names, dropping unmatched trips."""
    return enrich.join_pickup_zone(*read_trips_and_zones(spark, data_dir))


JOIN_DROPOFF_ZONE_SQL = """
    SELECT trips.*, locationid AS do_locid, borough AS dropoff_borough, zone AS dropoff_zone
    FROM trips JOIN zones ON locationid = dolocationid
"""


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to their dropoff borough and zone names, dropping unmatched trips."""
    return enrich.join_dropoff_zone(*read_trips_and_zones(spark, data_dir))


JOIN_PAYMENT_SQL = f"""
    SELECT *, payment_type AS payment_id, {PAYMENT_LABEL_SQL} AS payment_method
    FROM trips WHERE payment_type BETWEEN 1 AND 6
"""


def join_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to their payment method labels, dropping unmatched trips."""
    return enrich.join_payment(
        read_table(spark, data_dir, "trips"), enrich.build_payment_lookup(spark)
    )
