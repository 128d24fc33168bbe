"""Reports on trip fares, earnings and payment methods."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import fares
from farelake.plans.inputs import WITH_CLEAN_SQL, read_silver, read_silver_and_zones

PAYMENT_SHARES_BY_ZONE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT borough AS pickup_borough, zone AS pickup_zone, count(pu_locid) AS total_trips,
           avg((payment_type = 1)::INT) AS credit_card_share,
           avg((payment_type = 2)::INT) AS cash_share,
           avg((payment_type = 3)::INT) AS no_charge_share,
           avg((payment_type = 4)::INT) AS dispute_share,
           avg((payment_type = 5)::INT) AS unknown_share,
           avg((payment_type = 6)::INT) AS voided_share
    FROM zones LEFT JOIN clean ON pu_locid = locationid GROUP BY borough, zone
"""


def payment_shares_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's share of trips per pickup zone."""
    return fares.payment_shares_by_zone(*read_silver_and_zones(spark, data_dir))


CARD_TIP_RATES_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, pickup_hour, count(*) AS card_trips,
           avg((tip_amount > 0)::INT) AS tipped_share, avg(tip_amount) AS avg_tip,
           sum(tip_amount) / sum(fare_amount) AS tip_rate
    FROM clean WHERE payment_type = 1 AND tip_amount >= 0 GROUP BY ALL
"""


def card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip rates for card payments per borough and hour."""
    return fares.card_tip_rates(read_silver(spark, data_dir))


FARE_BY_DISTANCE_BAND_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, from_miles, count(*) AS total_trips,
           count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS trip_share,
           avg(fare_amount) AS avg_fare, sum(fare_amount) / sum(minutes) AS fare_per_minute
    FROM clean
    ASOF JOIN (VALUES (0), (1), (2), (5), (10), (20)) t(from_miles) ON trip_distance >= from_miles
    GROUP BY pickup_borough, from_miles
"""


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fare metrics by borough and distance band."""
    return fares.fare_by_distance_band(read_silver(spark, data_dir))


EARNINGS_PER_MINUTE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, pickup_zone, pickup_hour, count(*) AS total_trips,
           sum(fare_amount) / sum(minutes) AS fare_per_minute,
           sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
           median(fare_amount / minutes) AS median_fare_per_minute,
           median(trip_distance / minutes * 60) AS median_mph
    FROM clean GROUP BY ALL
"""


def earnings_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare per occupied minute, fare per mile and median speed by zone and hour."""
    return fares.earnings_per_minute(read_silver(spark, data_dir))


FARE_PERCENTILES_BY_ZONE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, pickup_zone, count(*) AS total_trips,
           quantile_cont(fare_amount, 0.25) AS p25_fare,
           quantile_cont(fare_amount, 0.5) AS p50_fare,
           quantile_cont(fare_amount, 0.75) AS p75_fare,
           quantile_cont(fare_amount, 0.9) AS p90_fare,
           quantile_cont(fare_amount, 0.99) AS p99_fare
    FROM clean GROUP BY ALL
"""


def fare_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fare percentiles per pickup zone, to cross-check means skewed by outliers."""
    return fares.fare_percentiles_by_zone(read_silver(spark, data_dir))


ZONE_HOUR_FARE_MARGINS_SQL = f"""{WITH_CLEAN_SQL}
    SELECT *, avg_fare - fare_margin > zone_avg_fare + 0.005 AS clearly_above,
           avg_fare + fare_margin < zone_avg_fare - 0.005 AS clearly_below
    FROM (
        SELECT pickup_zone, pickup_hour, count(*) AS total_trips, avg(cents) / 100 AS avg_fare,
               1.96 * stddev_samp(cents) / 100 / sqrt(count(*)) AS fare_margin
        FROM clean GROUP BY ALL
    )
    JOIN (SELECT pickup_zone, avg(cents) / 100 AS zone_avg_fare FROM clean GROUP BY ALL)
    USING (pickup_zone)
"""


def zone_hour_fare_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose mean fare differs significantly from the zone mean, at 95% confidence."""
    return fares.zone_hour_fare_margins(read_silver(spark, data_dir))


FARE_OUTLIERS_BY_ROUTE_SQL = f"""{WITH_CLEAN_SQL}, quartiles AS (
        SELECT pulocationid, dolocationid,
               list(cents ORDER BY cents)[ceil(count(*) / 4)::BIGINT] AS q1,
               list(cents ORDER BY cents)[ceil(count(*) * 3 / 4)::BIGINT] AS q3
        FROM clean GROUP BY ALL HAVING count(*) >= 5
    )
    SELECT pulocationid, dolocationid, tpep_pickup_datetime, trip_distance, fare_amount,
           q1 / 100 AS q1_fare, q3 / 100 AS q3_fare
    FROM clean JOIN quartiles USING (pulocationid, dolocationid)
    WHERE cents > q3 + 3 * (q3 - q1) OR cents < q1 - 3 * (q3 - q1)
"""


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers in the cleaned trips using each route's interquartile range."""
    return fares.fare_outliers_by_route(read_silver(spark, data_dir))
