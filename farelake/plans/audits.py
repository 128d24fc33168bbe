"""Data quality reports on the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import audits
from farelake.plans.inputs import WITH_CLEAN_SQL, read_silver, read_trips_and_zones
from farelake.plans.layers import BROKEN_RULES_SQL
from farelake.schema import TRIP_SCHEMA
from farelake.sources.tables import read_table

QUALITY_FUNNEL_SQL = f"""
    WITH judged AS (
        SELECT broken, coalesce(list_position(broken, true), 7) AS first_broken,
               len(list_where(broken, broken)) AS rules_broken
        FROM ({BROKEN_RULES_SQL})
    )
    SELECT rule_no, rule_name,
           count(*) FILTER (first_broken >= rule_no) AS rows_in,
           count(*) FILTER (first_broken = rule_no) AS rows_dropped,
           count(*) FILTER (first_broken > rule_no) AS rows_out,
           count(*) FILTER (broken[rule_no]) AS rows_failing,
           count(*) FILTER (broken[rule_no] AND rules_broken = 1) AS rows_failing_alone
    FROM (
        VALUES (1, 'fare'), (2, 'distance'), (3, 'time_order'), (4, 'passengers'), (5, 'zones'),
               (6, 'payment')
    ) t(rule_no, rule_name)
    LEFT JOIN judged ON true
    GROUP BY ALL
"""


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips dropped by each data quality rule."""
    return audits.quality_funnel(*read_trips_and_zones(spark, data_dir))


VENDOR_QUALITY_SCORECARD_SQL = f"""
    SELECT vendorid, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           count(*) AS row_count,
           count(*) FILTER (list_bool_or(broken)) AS rejected_rows,
           avg(list_bool_or(broken)::INT) AS rejected_share,
           count(*) FILTER (total_amount IS NULL OR abs(total_amount - list_sum([
               0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
               congestion_surcharge, airport_fee])) > 0.005) AS bill_mismatch_rows
    FROM ({BROKEN_RULES_SQL}) GROUP BY ALL
"""


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected trips and billing total mismatches per meter vendor and month."""
    return audits.vendor_quality_scorecard(*read_trips_and_zones(spark, data_dir))


PROFILE_TRIP_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(DISTINCT v) AS distinct_count, min(n) AS min_number, max(n) AS max_number,
           min(t) AS min_time, max(t) AS max_time
    FROM (
        SELECT {name} AS v,
               CASE WHEN typeof(v) IN ('BIGINT', 'DOUBLE') THEN try_cast(v AS DOUBLE) END AS n,
               CASE WHEN typeof(v) = 'TIMESTAMP' THEN try_cast(v AS TIMESTAMP) END AS t
        FROM trips
    )""" for name in TRIP_SCHEMA.names)


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and min/max of each raw trip column."""
    return audits.profile_trip_columns(read_table(spark, data_dir, "trips"))


UNMATCHED_CODES_SQL = """
    SELECT column_name, code, count(*) AS row_count,
           sum(if(fare_amount > 0, round(fare_amount * 100), 0))::BIGINT AS fare_cents,
           min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
    FROM (
        SELECT 'pulocationid' AS column_name, pulocationid AS code, *
        FROM trips ANTI JOIN zones ON locationid = pulocationid
        UNION ALL
        SELECT 'dolocationid', dolocationid, *
        FROM trips ANTI JOIN zones ON locationid = dolocationid
        UNION ALL
        SELECT 'payment_type', payment_type, *
        FROM trips WHERE (payment_type BETWEEN 1 AND 6) IS NOT TRUE
    ) GROUP BY ALL
"""


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone IDs and payment codes missing from the lookups, with the affected fare totals."""
    return audits.unmatched_codes(*read_trips_and_zones(spark, data_dir))


REPEATED_TRIPS_SQL = """
    SELECT * EXCLUDE (source_file), count(*) AS copies, count(DISTINCT source_file) AS file_count,
           min(source_file) AS first_file
    FROM trips GROUP BY ALL HAVING copies > 1
"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records. The marts do not deduplicate them."""
    return audits.repeated_trips(read_table(spark, data_dir, "trips"))


FILE_DATE_AUDIT_SQL = """
    SELECT source_file, file_month, count(*) AS row_count,
           count(*) FILTER (pickup_month = file_month) AS rows_in_month,
           count(*) FILTER (pickup_month < file_month) AS rows_before,
           count(*) FILTER (pickup_month > file_month) AS rows_after,
           count(*) FILTER (pickup IS NULL) AS rows_undated,
           (day(last_day(file_month))
            - count(DISTINCT pickup::DATE) FILTER (pickup_month = file_month))::INT AS missing_days,
           min(pickup) AS first_pickup, max(pickup) AS last_pickup
    FROM (
        SELECT source_file, (source_file[10:16] || '-01')::DATE AS file_month,
               tpep_pickup_datetime AS pickup, date_trunc('month', pickup)::DATE AS pickup_month
        FROM trips
    ) GROUP BY source_file, file_month
"""


def file_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each monthly file for late-arriving rows, invalid timestamps and missing days."""
    return audits.file_date_audit(read_table(spark, data_dir, "trips"))


LATE_ARRIVAL_PROFILE_SQL = f"""{WITH_CLEAN_SQL}
    SELECT vendorid,
           date_diff('month', pickup_month, (source_file[10:16] || '-01')::DATE)::INT months_late,
           count(*) AS total_trips, sum(cents) / 100 AS total_revenue,
           sum(count(*)) OVER (PARTITION BY vendorid ORDER BY months_late)
           / sum(count(*)) OVER (PARTITION BY vendorid) AS share_arrived
    FROM clean GROUP BY vendorid, months_late
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each vendor's arrival lag in months, to help set a cutoff for late-arriving data."""
    return audits.late_arrival_profile(read_silver(spark, data_dir))
