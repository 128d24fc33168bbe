"""Graph analytics on the zone-to-zone trip network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import network, rebalancing
from farelake.plans.inputs import (
    REPORTING_YEAR,
    WITH_CLEAN_SQL,
    read_silver,
    read_silver_and_zones,
)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by their visit frequency in a random walk over the trip graph."""
    return network.zone_flow_rank(*read_silver_and_zones(spark, data_dir))


def zone_earning_value(
    spark: SparkSession, data_dir: str, trips_ahead: int = network.TRIPS_AHEAD
) -> DataFrame:
    """Return the expected earnings from each starting zone over the next ``trips_ahead`` trips.

    The lookahead accounts for high-fare trips that end in low-earning zones.
    """
    return network.zone_earning_value(
        *read_silver_and_zones(spark, data_dir), trips_ahead
    )


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest-path times between zones, including pairs with few or no direct trips."""
    return network.fastest_zone_paths(read_silver(spark, data_dir))


ZONE_CATCHMENTS_SQL = f"""{WITH_CLEAN_SQL}, main AS (
        SELECT pulocationid AS locationid, dolocationid AS main_destination
        FROM clean WHERE pulocationid <> dolocationid GROUP BY pulocationid, dolocationid
        QUALIFY 1 = row_number() OVER (PARTITION BY pulocationid ORDER BY -count(*), dolocationid)
    ), links(a, b) AS (
        FROM main UNION SELECT main_destination, locationid FROM main
    ), joined(locationid, member) AS (
        SELECT locationid, locationid FROM zones
        UNION SELECT locationid, b FROM joined JOIN links ON a = member
    )
    SELECT locationid, main_destination, min(member) AS catchment_id,
           count(*)::INT AS catchment_zones, coalesce(sum(n), 0)::BIGINT AS catchment_trips
    FROM joined
    LEFT JOIN main USING (locationid)
    LEFT JOIN (SELECT pulocationid, count(*) AS n FROM clean GROUP BY ALL) ON pulocationid = member
    GROUP BY ALL
"""


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service areas as connected components, linking each zone to its top destination."""
    return network.zone_catchments(*read_silver_and_zones(spark, data_dir))


def rebalance_empty_cabs(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Plan hourly empty-cab moves that minimize driving time on an average day of ``year``."""
    date_range = date(year, 1, 1), date(year, 12, 31)
    return rebalancing.rebalance_empty_cabs(read_silver(spark, data_dir), *date_range)
