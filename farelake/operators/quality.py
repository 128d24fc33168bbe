"""Data quality rules for trips.

The rules are deliberately minimal: implausible dates, outlier fares and duplicates all pass. A
null in a validated column fails the corresponding rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small
from farelake.schema import DROPOFF_TIME, PAYMENT_METHODS, PICKUP_TIME, ROUTE_KEYS

MIN_PASSENGERS = 1
MAX_PASSENGERS = 6

KNOWN_ZONE_FLAGS = {column: f"{column}_known" for column in ROUTE_KEYS}


def _has_fare() -> Column:
    return F.col("fare_amount") > 0


def _has_distance() -> Column:
    return F.col("trip_distance") > 0


def _has_valid_time_order() -> Column:
    return F.col(DROPOFF_TIME) > F.col(PICKUP_TIME)


def _has_valid_passenger_count(
    min_count: int = MIN_PASSENGERS, max_count: int = MAX_PASSENGERS
) -> Column:
    return F.col("passenger_count").between(min_count, max_count)


def filter_fare(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare."""
    return trips.where(_has_fare())


def filter_distance(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive distance."""
    return trips.where(_has_distance())


def filter_time_order(trips: DataFrame) -> DataFrame:
    """Keep trips whose dropoff time is strictly after the pickup time."""
    return trips.where(_has_valid_time_order())


def filter_passengers(
    trips: DataFrame, min_count: int = MIN_PASSENGERS, max_count: int = MAX_PASSENGERS
) -> DataFrame:
    """Keep trips whose passenger count is within the inclusive bounds."""
    return trips.where(_has_valid_passenger_count(min_count, max_count))


def filter_meter_readings(trips: DataFrame) -> DataFrame:
    """Keep trips that pass the four rules that need no lookup table."""
    return trips.where(
        _has_fare()
        & _has_distance()
        & _has_valid_time_order()
        & _has_valid_passenger_count()
    )


def get_distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column."""
    return df.select(column).distinct()


def filter_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff zones both exist in the zone lookup."""
    zone_ids = broadcast_if_small(zones.select(F.col("locationid").alias("_zone_id")))
    for column in ROUTE_KEYS:
        trips = trips.join(zone_ids, F.col(column) == F.col("_zone_id"), "left_semi")
    return trips


def clean_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips with valid meter readings and known zones. Payment codes are not validated."""
    return filter_known_zones(filter_meter_readings(trips), zones)


def flag_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``KNOWN_ZONE_FLAGS``, marking whether the pickup and dropoff zones are in the lookup."""
    zone_ids = broadcast_if_small(
        get_distinct_keys(zones, "locationid").toDF("_zone_id")
    )
    for column, flag in KNOWN_ZONE_FLAGS.items():
        trips = (
            trips.join(zone_ids, F.col(column) == F.col("_zone_id"), "left")
            .withColumn(flag, F.col("_zone_id").isNotNull())
            .drop("_zone_id")
        )
    return trips


def rule_violations() -> dict[str, Column]:
    """Return a non-null violation flag per rule, in order. Requires ``flag_known_zones`` output."""
    pickup_known, dropoff_known = map(F.col, KNOWN_ZONE_FLAGS.values())
    rules = {
        "fare": _has_fare(),
        "distance": _has_distance(),
        "time_order": _has_valid_time_order(),
        "passengers": _has_valid_passenger_count(),
        "zones": pickup_known & dropoff_known,
        "payment": F.col("payment_type").isin(*PAYMENT_METHODS),
    }
    return {name: ~F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}


def violates_any_rule() -> Column:
    """Return a predicate for rows excluded from silver. Requires ``flag_known_zones`` output."""
    return F.greatest(*rule_violations().values())


def get_accepted_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trips that pass all six rules, unmodified."""
    return clean_trips(trips, zones).where(F.col("payment_type").isin(*PAYMENT_METHODS))


def get_rejected_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trips that fail any rule, with all violations listed in ``failed_rules``."""
    reasons = [
        F.when(is_violated, name) for name, is_violated in rule_violations().items()
    ]
    return (
        flag_known_zones(trips, zones)
        .where(violates_any_rule())
        .withColumn("failed_rules", F.concat_ws(",", *reasons))
        .drop(*KNOWN_ZONE_FLAGS.values())
    )
