"""Marts, silver summaries and dashboard views computed directly from the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import summaries, views
from farelake.operators.marts import HOURLY_MART, PAYMENT_MART, ZONE_MART
from farelake.plans.inputs import FARE_MEASURES_SQL, WITH_CLEAN_SQL, read_silver

ZONE_PERFORMANCE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, pickup_zone, {FARE_MEASURES_SQL}
    FROM clean GROUP BY ALL ORDER BY total_revenue DESC, pickup_borough, pickup_zone
"""


def zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pickup zones earn the most: trips, mean fare and revenue, richest first."""
    return ZONE_MART.report(read_silver(spark, data_dir))


HOURLY_DEMAND_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_hour, count(*) AS total_trips, sum(cents) / 100 / count(*) AS avg_fare
    FROM clean GROUP BY ALL ORDER BY pickup_hour
"""


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean fare per pickup hour."""
    return HOURLY_MART.report(read_silver(spark, data_dir))


PAYMENT_ANALYSIS_SQL = f"""{WITH_CLEAN_SQL}
    SELECT payment_method, {FARE_MEASURES_SQL}
    FROM clean GROUP BY ALL ORDER BY total_trips DESC, payment_method
"""


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, mean fare and revenue per payment method, by descending trip count."""
    return PAYMENT_MART.report(read_silver(spark, data_dir))


DAILY_BOROUGH_TRIPS_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_date, pickup_borough, count(*) AS nb_courses FROM clean GROUP BY ALL
"""


def daily_borough_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day and pickup borough."""
    return summaries.daily_borough_trips(read_silver(spark, data_dir))


ZONE_HOUR_FARE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_zone, pickup_hour, avg(fare_amount) AS revenu_moyen FROM clean GROUP BY ALL
"""


def zone_hour_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare per zone name and pickup hour."""
    zone_hour_fares = summaries.zone_hour_fare(read_silver(spark, data_dir))
    return zone_hour_fares.select("pickup_zone", "pickup_hour", "revenu_moyen")


DEMAND_CURVE_SQL = f"""
    SELECT pickup_hour AS heures, total_trips AS nombre_de_courses FROM ({HOURLY_DEMAND_SQL})
"""


def demand_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard view of trip counts per pickup hour."""
    return views.demand_curve(HOURLY_MART.build(read_silver(spark, data_dir)))


PAYMENT_MIX_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_trips DESC, payment_method)::INT AS row_no,
           payment_method AS type_de_paiement, total_trips AS nombre_de_courses
    FROM ({PAYMENT_ANALYSIS_SQL})
"""


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard view of trip counts per payment method."""
    return views.payment_mix(PAYMENT_MART.build(read_silver(spark, data_dir)))


TOP_ZONES_SQL = f"{ZONE_PERFORMANCE_SQL} LIMIT 10"


def top_zones(
    spark: SparkSession, data_dir: str, count: int = views.NUM_TOP_ZONES
) -> DataFrame:
    """Return the top ``count`` rows of the zone mart by revenue."""
    return views.top_zones(ZONE_MART.build(read_silver(spark, data_dir)), count)


TOP_ZONES_REPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_revenue DESC, pickup_borough, pickup_zone)::INT
               AS row_no,
           replace(format('{{:,.2f}}', total_revenue), ',', ' ') AS revenus_totaux,
           pickup_zone AS zone_de_depart,
           replace(format('{{:,}}', total_trips), ',', ' ') AS nb_courses
    FROM ({TOP_ZONES_SQL})
"""


def top_zones_report(
    spark: SparkSession, data_dir: str, count: int = views.NUM_TOP_ZONES
) -> DataFrame:
    """Build the dashboard view of the top zones by revenue, formatted for display."""
    return views.top_zones_report(ZONE_MART.build(read_silver(spark, data_dir)), count)


HOURLY_FARE_BASELINE_SQL = f"""
    SELECT sum(round_even(avg_fare * 100, 0)) / 100 / count(*) AS moyenne FROM ({HOURLY_DEMAND_SQL})
"""


def hourly_fare_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted average of the hourly mean fares, each rounded to the nearest cent."""
    return views.hourly_fare_baseline(HOURLY_MART.build(read_silver(spark, data_dir)))


FARE_PROFILE_SQL = f"""
    SELECT *, format('Moyenne : {{:.2f}} $', moyenne) AS moyenne_label
    FROM (
        SELECT pickup_hour AS heures, round_even(avg_fare * 100, 0) / 100 AS tarif_moyen,
               ({HOURLY_FARE_BASELINE_SQL}) AS moyenne
        FROM ({HOURLY_DEMAND_SQL})
    )
"""


def fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard view comparing each hour's mean fare with the all-hours baseline."""
    return views.fare_profile(HOURLY_MART.build(read_silver(spark, data_dir)))
