"""Reports on demand over a calendar year."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import demand
from farelake.plans.inputs import REPORTING_YEAR, WITH_CLEAN_SQL, read_silver_and_zones

WITH_DAILY_SERIES_SQL = f"""{WITH_CLEAN_SQL}, calendar AS (
        SELECT DISTINCT borough AS pickup_borough,
               unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE pickup_date
        FROM zones
    ), series AS (
        SELECT pickup_borough, pickup_date, count(pu_locid) AS nb_courses
        FROM calendar LEFT JOIN clean USING (pickup_borough, pickup_date) GROUP BY ALL
    )
"""

WEEKDAY_HOUR_DEMAND_SQL = f"""{WITH_DAILY_SERIES_SQL}
    SELECT pickup_borough, isodow(pickup_date)::INT AS pickup_weekday, pickup_hour,
           count(pu_locid) AS total_trips, count(pu_locid) / count(DISTINCT pickup_date) avg_trips
    FROM (SELECT *, unnest(range(24))::INT AS pickup_hour FROM calendar)
    LEFT JOIN clean USING (pickup_borough, pickup_date, pickup_hour)
    GROUP BY ALL
"""


def weekday_hour_demand(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return average demand by borough, weekday and hour, including hours with no trips."""
    return demand.weekday_hour_demand(*read_silver_and_zones(spark, data_dir), year)


DAILY_DEMAND_TREND_SQL = f"""{WITH_DAILY_SERIES_SQL}
    SELECT *, avg(nb_courses) OVER (by_date ROWS 6 PRECEDING) AS avg_7_days,
           sum(nb_courses) OVER by_date::BIGINT AS year_to_date
    FROM series WINDOW by_date AS (PARTITION BY pickup_borough ORDER BY pickup_date)
"""


def daily_demand_trend(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return zero-filled daily trips per borough, with a 7-day moving average and running total."""
    return demand.daily_demand_trend(*read_silver_and_zones(spark, data_dir), year)


UNUSUAL_DEMAND_DAYS_SQL = f"""{WITH_DAILY_SERIES_SQL}
    SELECT *, if(nb_courses > expected_trips, 'high', 'low') AS direction
    FROM (
        SELECT d.*, avg(e.nb_courses) AS expected_trips
        FROM series d JOIN series e USING (pickup_borough)
        WHERE d.pickup_date >= '2024-01-29' AND d.pickup_date - e.pickup_date IN (7, 14, 21, 28)
        GROUP BY ALL
    )
    WHERE abs(nb_courses - expected_trips) >= greatest(5, expected_trips / 2)
"""


def unusual_demand_days(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Detect days with anomalously high or low demand in each borough."""
    return demand.unusual_demand_days(*read_silver_and_zones(spark, data_dir), year)
