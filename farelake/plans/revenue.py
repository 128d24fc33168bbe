"""Revenue reports by location and time."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import revenue
from farelake.operators.enrich import build_silver_trips
from farelake.plans.inputs import (
    FARE_MEASURES_SQL,
    WITH_CLEAN_SQL,
    read_silver,
    read_silver_and_zones,
    read_trips_and_zones,
    build_clean_cte_sql,
)
from farelake.sources.tables import read_table

ROUTE_PERFORMANCE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT *, rank() OVER (PARTITION BY pickup_borough, pickup_zone ORDER BY total_trips DESC)::INT
               AS destination_rank
    FROM (
        SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, {FARE_MEASURES_SQL},
               avg(trip_distance) AS avg_distance, avg(minutes) AS avg_minutes
        FROM clean GROUP BY ALL
    )
"""


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, distance and duration by route, ranking destinations per zone."""
    return revenue.route_performance(read_silver(spark, data_dir))


BEST_ZONES_PER_SLOT_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_weekday, pickup_hour,
           row_number() OVER (slot ORDER BY total_revenue DESC, pickup_borough, pickup_zone)::INT
               AS place,
           pickup_borough, pickup_zone, total_trips, total_revenue,
           total_revenue / sum(total_revenue) OVER slot AS revenue_share
    FROM (
        SELECT isodow(pickup_date)::INT AS pickup_weekday, pickup_hour, pickup_borough, pickup_zone,
               {FARE_MEASURES_SQL}
        FROM clean GROUP BY ALL
    )
    WINDOW slot AS (PARTITION BY pickup_weekday, pickup_hour)
    QUALIFY place <= 5
"""


def best_zones_per_slot(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` zones by revenue for each hour of the week."""
    return revenue.best_zones_per_slot(read_silver(spark, data_dir), places)


BEST_SHIFT_PER_ZONE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, pickup_zone, start_hour::INT AS start_hour, {FARE_MEASURES_SQL},
           sum(cents) / any_value(zone_cents) AS revenue_share
    FROM (
        SELECT *, sum(cents) OVER (PARTITION BY pickup_borough, pickup_zone) AS zone_cents,
               unnest(range(24)) AS start_hour
        FROM clean
    )
    WHERE (pickup_hour + 24 - start_hour) % 24 < 8
    GROUP BY pickup_borough, pickup_zone, start_hour
    QUALIFY 1 = row_number()
        OVER (PARTITION BY pickup_borough, pickup_zone ORDER BY sum(cents) DESC, start_hour)
"""


def best_shift_per_zone(
    spark: SparkSession, data_dir: str, hours: int = revenue.SHIFT_HOURS
) -> DataFrame:
    """Return the highest-revenue shift for each zone."""
    return revenue.best_shift_per_zone(read_silver(spark, data_dir), hours)


REVENUE_CUBE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_month, pickup_borough, pickup_hour, payment_method, {FARE_MEASURES_SQL}
    FROM clean GROUP BY CUBE (pickup_month, pickup_borough, pickup_hour, payment_method)
    HAVING count(*) > 0
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by month, borough, hour and payment method, with all subtotals."""
    return revenue.revenue_cube(read_silver(spark, data_dir))


REVENUE_CONCENTRATION_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, pickup_zone, pickup_hour, cents / 100 AS total_revenue,
           row_number() OVER richest::INT AS place,
           sum(cents) OVER richest / sum(cents) OVER () AS cumulative_share,
           (sum(cents) OVER richest - cents) * 5 < sum(cents) OVER () * 4 AS in_core
    FROM (SELECT pickup_borough, pickup_zone, pickup_hour, sum(cents) cents FROM clean GROUP BY ALL)
    WINDOW richest AS (ORDER BY cents DESC, pickup_borough, pickup_zone, pickup_hour)
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zone-hour pairs by revenue and flag the top pairs that make up 80% of the total."""
    return revenue.revenue_concentration(read_silver(spark, data_dir))


RECEIPTS_BY_SERVICE_ZONE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT p.service_zone AS pickup_service_zone, d.service_zone AS dropoff_service_zone,
           count(*) AS total_trips, sum(cents)::BIGINT AS fare_cents,
           sum(round(100 * coalesce(tip_amount, 0))::BIGINT)::BIGINT AS tip_cents,
           sum(round(100 * coalesce(tolls_amount, 0))::BIGINT)::BIGINT AS toll_cents,
           sum(round(100 * list_sum([
               0, extra, mta_tax, improvement_surcharge, congestion_surcharge, airport_fee
           ]))::BIGINT)::BIGINT AS surcharge_cents,
           sum(round(100 * coalesce(total_amount, 0))::BIGINT)::BIGINT AS billed_cents
    FROM clean JOIN zones p ON p.locationid = pu_locid JOIN zones d ON d.locationid = do_locid
    GROUP BY ALL
"""


def receipts_by_service_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares, tips, tolls and surcharges by pickup and dropoff service zone."""
    return revenue.receipts_by_service_zone(*read_silver_and_zones(spark, data_dir))


MONTHLY_ZONE_GROWTH_SQL = f"""{WITH_CLEAN_SQL}, ranked AS (
        SELECT pickup_month, pickup_borough, pickup_zone, sum(cents) / 100 AS total_revenue,
               rank() OVER (PARTITION BY pickup_month ORDER BY sum(cents) DESC)::INT AS revenue_rank
        FROM clean GROUP BY pickup_month, pickup_borough, pickup_zone
    )
    SELECT m.*, p.total_revenue AS previous_revenue, p.revenue_rank AS previous_rank,
           m.total_revenue / p.total_revenue AS revenue_ratio
    FROM ranked m
    LEFT JOIN ranked p ON p.pickup_borough = m.pickup_borough AND p.pickup_zone = m.pickup_zone
                      AND p.pickup_month = m.pickup_month - INTERVAL 1 MONTH
"""


def monthly_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's revenue and rank month over month."""
    return revenue.monthly_zone_growth(read_silver(spark, data_dir))


REVENUE_CHANGE_BY_CAUSE_SQL = f"""{WITH_CLEAN_SQL}, zone_months AS (
        SELECT pickup_month, pickup_borough, pickup_zone, {FARE_MEASURES_SQL}
        FROM clean GROUP BY ALL
    ), borough_months AS (
        SELECT pickup_month, pickup_borough, {FARE_MEASURES_SQL} FROM clean GROUP BY ALL
    )
    SELECT z.pickup_month, z.pickup_borough, round(sum(z.total_revenue), 2) AS total_revenue,
           round(sum(z.total_revenue) - b.total_revenue, 2) AS revenue_change,
           (sum(z.total_trips) - b.total_trips) * b.avg_fare AS volume_effect,
           sum(z.total_trips * (coalesce(old.avg_fare, z.avg_fare) - b.avg_fare)) AS mix_effect,
           coalesce(sum(z.total_trips * (z.avg_fare - old.avg_fare)), 0) AS fare_effect
    FROM zone_months z
    JOIN borough_months b
      ON b.pickup_borough = z.pickup_borough AND b.pickup_month = z.pickup_month - INTERVAL 1 MONTH
    LEFT JOIN zone_months old
      ON (old.pickup_month, old.pickup_borough, old.pickup_zone)
         = (b.pickup_month, z.pickup_borough, z.pickup_zone)
    GROUP BY z.pickup_month, z.pickup_borough, b.total_trips, b.avg_fare, b.total_revenue
"""


def revenue_change_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each borough's monthly revenue change into volume, zone mix and fare effects."""
    return revenue.revenue_change_by_cause(read_silver(spark, data_dir))


YEAR_OVER_YEAR_BY_BOROUGH_SQL = f"""
    {build_clean_cte_sql("(FROM trips UNION ALL BY NAME FROM archive_trips)")}, monthly AS (
        SELECT pickup_month, pickup_borough, count(*) total_trips, sum(cents) / 100 total_revenue
        FROM clean GROUP BY ALL
    )
    SELECT m.*, p.total_trips AS prior_trips, p.total_revenue AS prior_revenue,
           m.total_revenue / p.total_revenue AS revenue_ratio
    FROM monthly m
    JOIN monthly p ON p.pickup_borough = m.pickup_borough
                  AND p.pickup_month = m.pickup_month - INTERVAL 1 YEAR
"""


def year_over_year_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's monthly totals year over year, including archived trips."""
    trips, zones = read_trips_and_zones(spark, data_dir)
    archive_trips = read_table(spark, data_dir, "archive_trips")
    all_trips = trips.unionByName(archive_trips, allowMissingColumns=True)
    return revenue.year_over_year_by_borough(build_silver_trips(all_trips, zones))


NET_REVENUE_AFTER_REVERSALS_SQL = f"""{WITH_CLEAN_SQL}, numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                         dolocationid, fare_amount) AS copy_no
        FROM clean
    ), reversed AS (
        SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
               -fare_amount AS fare_amount, count(*) AS reversals
        FROM trips WHERE trips.fare_amount < 0 GROUP BY ALL
    )
    SELECT pickup_borough, pickup_zone, count(*) AS total_trips,
           count(*) FILTER (copy_no <= reversals) AS cancelled_trips,
           sum(cents)::BIGINT AS gross_cents,
           sum(if(copy_no <= reversals, 0, cents))::BIGINT AS net_cents
    FROM numbered LEFT JOIN reversed USING (
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        fare_amount)
    GROUP BY ALL
"""


def net_revenue_after_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per zone, net of reversed fares."""
    return revenue.net_revenue_after_reversals(*read_trips_and_zones(spark, data_dir))
