"""Plans that publish the data marts and return paginated results from the published tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.gold import build_marts, publish_marts, read_marts
from farelake.operators.marts import HOURLY_MART, PAYMENT_MART, ZONE_MART, Mart
from farelake.operators.paging import (
    DEFAULT_PAGE_SIZE,
    get_mart_page,
    render_pages,
    serve_pages,
)
from farelake.plans.inputs import read_silver, create_scratch_database
from farelake.plans.marts import (
    HOURLY_DEMAND_SQL,
    PAYMENT_ANALYSIS_SQL,
    ZONE_PERFORMANCE_SQL,
)
from farelake.sources.tables import read_table

ZONE_PAGE_SQL = f"{ZONE_PERFORMANCE_SQL} LIMIT 10"


def zone_page(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of the zone mart."""
    return _publish_and_read_page(spark, data_dir, ZONE_MART, skip, limit)


HOURLY_PAGE_SQL = f"{HOURLY_DEMAND_SQL} LIMIT 10"


def hourly_page(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of the hourly mart."""
    return _publish_and_read_page(spark, data_dir, HOURLY_MART, skip, limit)


PAYMENT_PAGE_SQL = f"{PAYMENT_ANALYSIS_SQL} LIMIT 10"


def payment_page(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of the payment mart."""
    return _publish_and_read_page(spark, data_dir, PAYMENT_MART, skip, limit)


STACKED_MARTS_SQL = f"""
    SELECT mart, row_no::INT AS row_no, pickup_borough, pickup_zone, pickup_hour, payment_method,
           total_trips, avg_fare, total_revenue
    FROM (
        SELECT 'dm_zone_performance' AS mart, *,
               row_number() OVER (ORDER BY total_revenue DESC, pickup_borough, pickup_zone) row_no
        FROM ({ZONE_PERFORMANCE_SQL})
        UNION ALL BY NAME
        SELECT 'dm_hourly_demand' AS mart, *, row_number() OVER (ORDER BY pickup_hour) row_no
        FROM ({HOURLY_DEMAND_SQL})
        UNION ALL BY NAME
        SELECT 'dm_payment_analysis' AS mart, *,
               row_number() OVER (ORDER BY total_trips DESC, payment_method) row_no
        FROM ({PAYMENT_ANALYSIS_SQL})
    )
"""

SERVE_MART_PAGES_SQL = f"""
    SELECT request_id, m.* EXCLUDE (mart)
    FROM (
        SELECT request_id, mart, greatest(coalesce(skip_rows, 0), 0)::HUGEINT AS skipped,
               coalesce(limit_rows, 10) AS wanted
        FROM page_requests
    ) r
    JOIN ({STACKED_MARTS_SQL}) m ON m.mart = 'dm_' || r.mart
    WHERE row_no > skipped AND (wanted < 0 OR row_no <= skipped + wanted)
"""


def serve_mart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows for each request in ``page_requests``."""
    return serve_pages(
        read_table(spark, data_dir, "page_requests"),
        _publish_and_read_marts(spark, data_dir),
    )


def mart_pages_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status and JSON body for each request in ``page_requests``."""
    return render_pages(
        read_table(spark, data_dir, "page_requests"),
        _publish_and_read_marts(spark, data_dir),
    )


def _publish_and_read_marts(
    spark: SparkSession, data_dir: str
) -> dict[Mart, DataFrame]:
    gold_db = create_scratch_database(spark, "gold")
    publish_marts(build_marts(read_silver(spark, data_dir)), gold_db)
    return read_marts(gold_db)


def _publish_and_read_page(
    spark: SparkSession, data_dir: str, mart: Mart, skip: int, limit: int
) -> DataFrame:
    gold_db = create_scratch_database(spark, "gold")
    gold_db.write(mart.table, mart.build(read_silver(spark, data_dir)))
    return get_mart_page(mart, gold_db.read(mart.table), skip, limit)
