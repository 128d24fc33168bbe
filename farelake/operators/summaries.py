"""The two summary tables stored alongside the clean trips in the silver layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import exact_ratio_key
from farelake.operators.totals import (
    TOTAL_COLUMNS,
    fare_total_aggs,
    mean_fare,
    aggregate_totals,
)
from farelake.session import truncate_lineage

ZONE_HOUR_KEYS = ("pickup_zone", "pickup_hour")
DAY_BOROUGH_KEYS = ("pickup_date", "pickup_borough")


def zone_hour_fare(silver: DataFrame) -> DataFrame:
    """Compute totals and mean fare (``revenu_moyen``) per zone name and hour of the day.

    Zone ids with the same name are grouped together, even across boroughs.
    """
    return aggregate_totals(silver, *ZONE_HOUR_KEYS).withColumn(
        "revenu_moyen", mean_fare()
    )


def rank_hours_in_zone(zone_hour_totals: DataFrame) -> DataFrame:
    """Rank each zone's hourly totals by descending mean fare. Ties share a rank (1, 1, 3)."""
    exact_mean = exact_ratio_key(F.col("fare_cents"), F.col("priced_trips"))
    rank_window = Window.partitionBy("pickup_zone").orderBy(exact_mean.desc())
    return zone_hour_totals.select(
        *ZONE_HOUR_KEYS,
        mean_fare().alias("revenu_moyen"),
        F.rank().over(rank_window).alias("rang_rentabilite"),
    )


def daily_borough_trips(silver: DataFrame) -> DataFrame:
    """Count trips (``nb_courses``) per pickup date and borough."""
    return silver.groupBy(*DAY_BOROUGH_KEYS).agg(F.count("*").alias("nb_courses"))


def compute_zone_hour_and_daily_totals(
    silver: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Eagerly compute totals per zone name and hour, and ``daily_borough_trips``, in one pass."""
    grouped = silver.groupingSets(
        [ZONE_HOUR_KEYS, DAY_BOROUGH_KEYS], *ZONE_HOUR_KEYS, *DAY_BOROUGH_KEYS
    )
    is_daily = (F.grouping("pickup_date") == 0).alias("daily")
    totals = truncate_lineage(grouped.agg(is_daily, *fare_total_aggs()))
    return (
        totals.where("NOT daily").select(*ZONE_HOUR_KEYS, *TOTAL_COLUMNS),
        totals.where("daily").select(
            *DAY_BOROUGH_KEYS, F.col("total_trips").alias("nb_courses")
        ),
    )
