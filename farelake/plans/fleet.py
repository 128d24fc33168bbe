"""Fleet utilization reports."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import fleet
from farelake.plans.inputs import WITH_CLEAN_SQL, read_silver, read_silver_and_zones

ZONE_NET_FLOW_SQL = f"""{WITH_CLEAN_SQL}
    SELECT *, dropoffs - pickups AS net_arrivals,
           sum(dropoffs - pickups) OVER (PARTITION BY locationid ORDER BY hour_of_day)::BIGINT
               AS running_net
    FROM (
        SELECT locationid, hour_of_day, borough, zone,
               (SELECT count(*) FROM clean
                WHERE pulocationid = locationid AND pickup_hour = hour_of_day) AS pickups,
               (SELECT count(*) FROM clean
                WHERE dolocationid = locationid AND hour(tpep_dropoff_datetime) = hour_of_day
               ) AS dropoffs
        FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM zones)
    )
"""


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cab surplus or deficit (dropoffs minus pickups) per zone and hour."""
    return fleet.zone_net_flow(*read_silver_and_zones(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = f"""{WITH_CLEAN_SQL}, instants AS (
        SELECT instant, count(*) FILTER (change = 1) AS pickups,
               sum(sum(change)) OVER (ORDER BY instant) AS under_way
        FROM (
            SELECT tpep_pickup_datetime AS instant, 1 AS change FROM clean
            UNION ALL SELECT tpep_dropoff_datetime, -1 FROM clean
        ) GROUP BY instant
    )
    SELECT instant::DATE AS pickup_date, sum(pickups)::BIGINT AS total_trips,
           max(under_way)::BIGINT AS peak_trips,
           first(instant ORDER BY under_way DESC, instant) AS peak_at
    FROM instants WHERE pickups > 0 GROUP BY ALL
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, for fleet sizing."""
    return fleet.peak_concurrent_trips(read_silver(spark, data_dir))


WAIT_FOR_NEXT_PICKUP_SQL = f"""{WITH_CLEAN_SQL}
    SELECT dolocationid, dropoff_hour, count(*) AS dropoffs,
           count(*) FILTER (wait <= 3600) AS matched_dropoffs,
           avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
    FROM (
        SELECT d.dolocationid, hour(d.tpep_dropoff_datetime)::INT AS dropoff_hour,
               (epoch_us(p.tpep_pickup_datetime) - epoch_us(d.tpep_dropoff_datetime)) / 1e6 AS wait
        FROM clean d ASOF LEFT JOIN clean p
          ON p.pulocationid = d.dolocationid AND d.tpep_dropoff_datetime < p.tpep_pickup_datetime
    ) GROUP BY ALL
"""


def wait_for_next_pickup(
    spark: SparkSession, data_dir: str, max_wait: int = fleet.MAX_WAIT_SECONDS
) -> DataFrame:
    """Return the mean wait from a dropoff to the next pickup in the same zone, by zone and hour."""
    return fleet.wait_for_next_pickup(read_silver(spark, data_dir), max_wait)


POOLABLE_TRIPS_SQL = f"""{WITH_CLEAN_SQL}
    SELECT pickup_borough, pickup_zone, count(*) AS total_trips,
           count(*) FILTER (poolable) AS poolable_trips,
           count(*) FILTER (poolable) / count(*) AS poolable_share,
           sum(if(poolable, cents, 0))::BIGINT AS poolable_cents
    FROM (
        SELECT *, 6 >= passenger_count + min(passenger_count) OVER (
            PARTITION BY pulocationid, dolocationid ORDER BY tpep_pickup_datetime
            RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
            EXCLUDE CURRENT ROW) AS poolable
        FROM clean
    ) GROUP BY ALL
"""


def poolable_trips(
    spark: SparkSession, data_dir: str, within: int = fleet.POOLING_SECONDS
) -> DataFrame:
    """Count the trips per pickup zone that could have been pooled with another trip."""
    return fleet.poolable_trips(*read_silver_and_zones(spark, data_dir), within)
