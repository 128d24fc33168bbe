"""Data quality audits: rule violations, column profiles, duplicates and late-arriving trips."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from farelake.functions.clock import month_start
from farelake.functions.money import billing_discrepancy_cents, to_cents
from farelake.operators.quality import (
    KNOWN_ZONE_FLAGS,
    violates_any_rule,
    rule_violations,
    flag_known_zones,
)
from farelake.operators.totals import revenue, roll_up, aggregate_totals
from farelake.schema import PICKUP_TIME, RECORD_COLUMNS


def quality_funnel(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count input rows, dropped rows and total violations for each quality rule, in order.

    A single pass counts rows per bitmask of violated rules; the funnel is derived from the counts.
    """
    rules = rule_violations()
    mask_expr = sum(
        rule.cast("int") * 2**bit for bit, rule in enumerate(rules.values())
    )
    mask_counts = (
        flag_known_zones(trips, zones).groupBy(mask_expr.alias("broken")).count()
    )

    def count_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    mask, steps = F.col("broken"), []
    for bit, name in enumerate(rules):
        flag, prior_flags = 2**bit, 2**bit - 1
        steps.append(
            F.struct(
                F.lit(bit + 1).alias("rule_no"),
                F.lit(name).alias("rule_name"),
                count_rows(mask.bitwiseAND(prior_flags) == 0).alias("rows_in"),
                count_rows(mask.bitwiseAND(prior_flags | flag) == flag).alias(
                    "rows_dropped"
                ),
                count_rows(mask.bitwiseAND(prior_flags | flag) == 0).alias("rows_out"),
                count_rows(mask.bitwiseAND(flag) == flag).alias("rows_failing"),
                count_rows(mask == flag).alias("rows_failing_alone"),
            )
        )
    return mask_counts.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def vendor_quality_scorecard(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rejected rows and billing mismatches per vendor and month."""
    rejected_count = F.count_if(violates_any_rule())
    return (
        flag_known_zones(trips, zones)
        .groupBy("vendorid", month_start(PICKUP_TIME).alias("pickup_month"))
        .agg(
            F.count("*").alias("row_count"),
            rejected_count.alias("rejected_rows"),
            (rejected_count / F.count("*")).alias("rejected_share"),
            F.count_if(~billing_discrepancy_cents().eqNullSafe(0)).alias(
                "bill_mismatch_rows"
            ),
        )
    )


def profile_trip_columns(trips: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and min/max of each column.

    Columns of the same type are unpivoted and counted by value, so every column is read once and
    only its distinct values are shuffled.
    """
    columns_by_type = defaultdict(list)
    for field in trips.schema:
        columns_by_type[field.dataType].append(field.name)
    counts = reduce(
        DataFrame.unionByName,
        (_count_column_values(trips, *item) for item in columns_by_type.items()),
    )
    # A zero-count placeholder gives each column an output row even if the table is empty.
    placeholders = trips.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(trips.columns)).alias("column_name"),
        F.lit(True).alias("is_null"),
        F.lit(0).alias("count"),
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )


def unmatched_codes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Report zone ids and payment codes missing from the lookups, with row and fare totals."""
    unmatched = {column: ~F.col(flag) for column, flag in KNOWN_ZONE_FLAGS.items()}
    unmatched["payment_type"] = rule_violations()["payment"]
    stack_args = (
        expr
        for column, is_unmatched in unmatched.items()
        for expr in (F.lit(column), F.col(column), is_unmatched)
    )
    codes = F.stack(F.lit(len(unmatched)), *stack_args).alias(
        "column_name", "code", "is_unmatched"
    )
    return (
        flag_known_zones(trips, zones)
        .where(F.greatest(*unmatched.values()))
        .select(codes, "fare_amount", PICKUP_TIME)
        .where("is_unmatched")
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.greatest(to_cents("fare_amount"), F.lit(0))).alias("fare_cents"),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
        )
    )


def repeated_trips(trips: DataFrame) -> DataFrame:
    """Find duplicate records, with their occurrence and source file counts.

    The trips are scanned once, and partial aggregation combines duplicates before the shuffle.
    """
    return (
        trips.groupBy(*RECORD_COLUMNS, "source_file")
        .count()
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("file_count"),
            F.min("source_file").alias("first_file"),
        )
        .where(F.col("copies") > 1)
    )


def source_file_month() -> Column:
    """Parse the month start date from ``source_file``; null if the name has no valid month."""
    return F.regexp_extract("source_file", r"tripdata_(\d{4}-\d{2})", 1).try_cast(
        "date"
    )


def file_date_audit(trips: DataFrame) -> DataFrame:
    """Count in-month rows, out-of-month rows and missing days for each monthly file."""
    daily_counts = (
        trips.groupBy("source_file", F.to_date(PICKUP_TIME).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.min(PICKUP_TIME).alias("first"),
            F.max(PICKUP_TIME).alias("last"),
        )
        .withColumn("file_month", source_file_month())
    )

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    month = month_start("day")
    file_month = F.col("file_month")
    return daily_counts.groupBy("source_file", "file_month").agg(
        F.sum("rows").alias("row_count"),
        count_rows(month == file_month).alias("rows_in_month"),
        count_rows(month < file_month).alias("rows_before"),
        count_rows(month > file_month).alias("rows_after"),
        count_rows(month.isNull()).alias("rows_undated"),
        (F.day(F.last_day(file_month)) - F.count_if(month == file_month))
        .cast("int")
        .alias("missing_days"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
    )


def late_arrival_profile(silver: DataFrame) -> DataFrame:
    """Aggregate clean trips and fares by vendor and delay from pickup month to source file month.

    ``share_arrived`` is the cumulative share of the vendor's trips received by that delay, which
    shows how long to wait for late data. A negative delay means the meter's clock ran ahead.
    """
    daily_totals = aggregate_totals(silver, "vendorid", "source_file", "pickup_date")
    delay = F.months_between(source_file_month(), month_start("pickup_date")).cast(
        "int"
    )
    by_vendor = Window.partitionBy("vendorid")
    running_total = F.sum("total_trips").over(
        by_vendor.orderBy(F.asc_nulls_last("months_late"))
    )
    return roll_up(daily_totals, "vendorid", delay.alias("months_late")).select(
        "vendorid",
        "months_late",
        "total_trips",
        revenue().alias("total_revenue"),
        (running_total / F.sum("total_trips").over(by_vendor)).alias("share_arrived"),
    )


def _count_column_values(
    df: DataFrame, dtype: DataType, columns: list[str]
) -> DataFrame:
    value, null = F.col("value"), F.lit(None)
    return (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .select(
            "column_name",
            "count",
            value.isNull().alias("is_null"),
            (value if isinstance(dtype, NumericType) else null)
            .cast("double")
            .alias("number"),
            (value if dtype == TimestampNTZType() else null)
            .cast("timestamp_ntz")
            .alias("time"),
        )
    )
