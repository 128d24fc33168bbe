"""Revenue analytics by location and time.

Each analysis pre-aggregates the cleaned trips. Ranks, shares and subtotals are computed on those
aggregates, whose row count is bounded by the number of zones and time periods.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_MINUTE,
    iso_weekday,
    month_start,
    trip_seconds,
)
from farelake.functions.money import row_total_cents, to_cents, to_dollars, sum_cents
from farelake.operators.enrich import join_pickup_zone
from farelake.operators.joins import broadcast_if_small
from farelake.operators.quality import violates_any_rule, flag_known_zones
from farelake.operators.totals import (
    fare_measures,
    fare_total_aggs,
    mean_fare,
    revenue,
    roll_up,
    rollup_aggs,
    aggregate_totals,
)
from farelake.schema import (
    DROPOFF_TIME,
    DROPOFF_NAME_COLUMNS,
    PICKUP_TIME,
    PICKUP_NAME_COLUMNS,
    ROUTE_KEYS,
    SURCHARGE_COLUMNS,
)

MONTHS_PER_YEAR = 12
SHIFT_HOURS = 8


def route_performance(silver: DataFrame) -> DataFrame:
    """Aggregate trips, fares, distance and duration by route; rank destinations by trip count."""
    routes = silver.groupBy(*PICKUP_NAME_COLUMNS, *DROPOFF_NAME_COLUMNS).agg(
        *fare_total_aggs(),
        F.avg("trip_distance").alias("avg_distance"),
        (F.avg(trip_seconds()) / SECONDS_PER_MINUTE).alias("avg_minutes"),
    )
    rank_window = Window.partitionBy(*PICKUP_NAME_COLUMNS).orderBy(
        F.desc("total_trips")
    )
    return routes.select(
        *PICKUP_NAME_COLUMNS,
        *DROPOFF_NAME_COLUMNS,
        *fare_measures(),
        "avg_distance",
        "avg_minutes",
        F.rank().over(rank_window).alias("destination_rank"),
    )


def best_zones_per_slot(silver: DataFrame, places: int = 5) -> DataFrame:
    """Return the top zones by revenue for each hour of the week, with their revenue share."""
    weekday = iso_weekday("pickup_date").alias("pickup_weekday")
    slot_window = Window.partitionBy("pickup_weekday", "pickup_hour")
    rank_window = slot_window.orderBy(F.desc("fare_cents"), *PICKUP_NAME_COLUMNS)
    return (
        aggregate_totals(silver, weekday, "pickup_hour", *PICKUP_NAME_COLUMNS)
        .select(
            "pickup_weekday",
            "pickup_hour",
            F.row_number().over(rank_window).alias("place"),
            *PICKUP_NAME_COLUMNS,
            "total_trips",
            revenue().alias("total_revenue"),
            F.try_divide("fare_cents", F.sum("fare_cents").over(slot_window)).alias(
                "revenue_share"
            ),
        )
        .where(F.col("place") <= places)
    )


def best_shift_per_zone(silver: DataFrame, hours: int = SHIFT_HOURS) -> DataFrame:
    """Return each zone's highest-revenue shift of length ``hours``, with its revenue share.

    Shifts may span midnight. Ties are broken by the earliest start hour.
    """
    if not 1 <= hours <= HOURS_PER_DAY:
        raise ValueError(f"A shift lasts from 1 to {HOURS_PER_DAY} hours")
    start_hour = F.pmod(F.col("pickup_hour") - F.col("hours_in"), F.lit(HOURS_PER_DAY))
    hourly_totals = aggregate_totals(silver, *PICKUP_NAME_COLUMNS, "pickup_hour")
    exploded_hours = hourly_totals.withColumn(
        "hours_in", F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    )
    zone_window = Window.partitionBy(*PICKUP_NAME_COLUMNS)
    # Each hour is counted in ``hours`` overlapping shifts, so divide to recover the zone total.
    zone_cents = F.sum("fare_cents").over(zone_window) / hours
    return (
        roll_up(exploded_hours, *PICKUP_NAME_COLUMNS, start_hour.alias("start_hour"))
        .select(
            *PICKUP_NAME_COLUMNS,
            "start_hour",
            *fare_measures(),
            F.try_divide("fare_cents", zone_cents).alias("revenue_share"),
            F.row_number()
            .over(zone_window.orderBy(F.desc("fare_cents"), "start_hour"))
            .alias("place"),
        )
        .where(F.col("place") == 1)
        .drop("place")
    )


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Cube trips and fares by month, borough, hour and payment method; nulls mark subtotals.

    Trips are pre-aggregated to the finest grain to avoid expanding each into 16 grouping sets.
    """
    dimensions = ("pickup_month", "pickup_borough", "pickup_hour", "payment_method")
    base_totals = aggregate_totals(_with_month(silver), *dimensions)
    return (
        base_totals.cube(*dimensions)
        .agg(*rollup_aggs())
        .select(*dimensions, *fare_measures())
    )


def revenue_concentration(
    silver: DataFrame, core_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Rank zone-hours by descending revenue and flag those needed to reach ``core_share``."""
    keys = (*PICKUP_NAME_COLUMNS, "pickup_hour")
    # An unpartitioned window is safe here because there are at most 24 rows per zone.
    rank_window = Window.orderBy(F.desc("fare_cents"), *keys)
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum("fare_cents").over(rank_window)
    grand_total = F.sum("fare_cents").over(global_window)
    preceding_total = (running_total - F.col("fare_cents")).cast("decimal(19, 0)")
    scaled_threshold = grand_total.cast("decimal(19, 0)") * core_share.numerator
    return aggregate_totals(silver, *keys).select(
        *keys,
        revenue().alias("total_revenue"),
        F.row_number().over(rank_window).alias("place"),
        F.try_divide(running_total, grand_total).alias("cumulative_share"),
        (preceding_total * core_share.denominator < scaled_threshold).alias("in_core"),
    )


def receipts_by_service_zone(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum fares, tips, tolls, surcharges and billed totals in cents by service zone pair."""
    receipts = silver.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("total_trips"),
        sum_cents("fare_amount").alias("fare_cents"),
        sum_cents("tip_amount").alias("tip_cents"),
        sum_cents("tolls_amount").alias("toll_cents"),
        F.sum(row_total_cents(SURCHARGE_COLUMNS)).alias("surcharge_cents"),
        sum_cents("total_amount").alias("billed_cents"),
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in receipts.columns if name not in ROUTE_KEYS
    ]
    service_zone_columns = ("pickup_service_zone", "dropoff_service_zone")
    for join_key, service_zone_column in zip(ROUTE_KEYS, service_zone_columns):
        lookup = zones.select("locationid", "service_zone").toDF(
            join_key, service_zone_column
        )
        receipts = receipts.join(broadcast_if_small(lookup), join_key)
    return receipts.groupBy(*service_zone_columns).agg(*sum_aggs)


def monthly_zone_growth(silver: DataFrame) -> DataFrame:
    """Compare each zone's monthly revenue and rank with the previous calendar month."""
    rank_window = Window.partitionBy("pickup_month").orderBy(F.desc("fare_cents"))
    ranked = aggregate_totals(
        _with_month(silver), "pickup_month", *PICKUP_NAME_COLUMNS
    ).select(
        "pickup_month",
        *PICKUP_NAME_COLUMNS,
        revenue().alias("total_revenue"),
        F.rank().over(rank_window).alias("revenue_rank"),
    )
    return ranked.withColumns(
        {
            "previous_revenue": _lag_months("total_revenue", 1, *PICKUP_NAME_COLUMNS),
            "previous_rank": _lag_months("revenue_rank", 1, *PICKUP_NAME_COLUMNS),
        }
    ).withColumn("revenue_ratio", F.try_divide("total_revenue", "previous_revenue"))


def revenue_change_by_cause(silver: DataFrame) -> DataFrame:
    """Decompose each borough's month-over-month revenue change into price, volume and mix effects.

    ``volume_effect`` is the change in trips at the borough's previous mean fare. ``mix_effect`` is
    the shift in trips between zones at their previous mean fares; a zone with no trips that month
    uses its current mean. ``fare_effect`` comes from changes in each zone's mean fare. The effects
    sum to the total change. Rows are omitted if the borough had no trips in the previous month.
    """
    keys = ["pickup_month", "pickup_borough"]
    previous_zone_fare = F.coalesce(
        _lag_months("avg_fare", 1, *PICKUP_NAME_COLUMNS), "avg_fare"
    )
    trip_count = F.col("total_trips")
    borough_totals = (
        aggregate_totals(_with_month(silver), *keys, "pickup_zone")
        .withColumn("avg_fare", mean_fare())
        .withColumn("old_fare", previous_zone_fare)
        .groupBy(*keys)
        .agg(
            *rollup_aggs(),
            F.sum(trip_count * F.col("old_fare")).alias("at_old_fares"),
            F.sum(trip_count * (F.col("avg_fare") - F.col("old_fare"))).alias(
                "fare_effect"
            ),
        )
        .withColumn("old_trips", _lag_months("total_trips", 1, "pickup_borough"))
        .withColumn("old_cents", _lag_months("fare_cents", 1, "pickup_borough"))
        .where(F.col("old_trips").isNotNull())
    )
    previous_borough_fare = to_dollars(F.col("old_cents")) / F.col("old_trips")
    return borough_totals.select(
        *keys,
        revenue().alias("total_revenue"),
        to_dollars(F.col("fare_cents") - F.col("old_cents")).alias("revenue_change"),
        ((trip_count - F.col("old_trips")) * previous_borough_fare).alias(
            "volume_effect"
        ),
        (F.col("at_old_fares") - trip_count * previous_borough_fare).alias(
            "mix_effect"
        ),
        "fare_effect",
    )


def year_over_year_by_borough(silver: DataFrame) -> DataFrame:
    """Compare monthly trips and revenue per borough year over year, where both years have data."""
    monthly_totals = aggregate_totals(
        _with_month(silver), "pickup_month", "pickup_borough"
    ).select(
        "pickup_month",
        "pickup_borough",
        "total_trips",
        revenue().alias("total_revenue"),
    )
    return (
        monthly_totals.withColumns(
            {
                "prior_trips": _lag_months(
                    "total_trips", MONTHS_PER_YEAR, "pickup_borough"
                ),
                "prior_revenue": _lag_months(
                    "total_revenue", MONTHS_PER_YEAR, "pickup_borough"
                ),
            }
        )
        .where(F.col("prior_trips").isNotNull())
        .withColumn("revenue_ratio", F.try_divide("total_revenue", "prior_revenue"))
    )


def net_revenue_after_reversals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's gross revenue and its revenue net of fare reversals.

    Cleaning drops reversals (negative fares) but keeps the original charges. Here both are grouped
    by the same key in a single shuffle, and each reversal cancels at most one charge.
    """
    is_reversal = F.col("fare_amount") < 0
    charge_counts = (
        flag_known_zones(trips, zones)
        .where(~violates_any_rule() | (is_reversal & F.col("vendorid").isNotNull()))
        .groupBy(
            "vendorid",
            PICKUP_TIME,
            DROPOFF_TIME,
            *ROUTE_KEYS,
            F.abs(to_cents("fare_amount")).alias("fare"),
        )
        .agg(
            F.count_if(~is_reversal).alias("charges"),
            F.count_if(is_reversal).alias("reversals"),
        )
        .where(F.col("charges") > 0)
    )
    cancelled_count = F.least("charges", "reversals")
    return (
        join_pickup_zone(charge_counts, zones)
        .groupBy(*PICKUP_NAME_COLUMNS)
        .agg(
            F.sum("charges").alias("total_trips"),
            F.sum(cancelled_count).alias("cancelled_trips"),
            F.sum(F.col("charges") * F.col("fare")).alias("gross_cents"),
            F.sum((F.col("charges") - cancelled_count) * F.col("fare")).alias(
                "net_cents"
            ),
        )
    )


def _with_month(silver: DataFrame) -> DataFrame:
    return silver.withColumn("pickup_month", month_start("pickup_date"))


def _lag_months(column: str, months: int, *keys: str) -> Column:
    """Lag a column by exactly ``months`` calendar months; return null if that month has no row."""
    month_index = F.year("pickup_month") * MONTHS_PER_YEAR + F.month("pickup_month")
    lag_window = (
        Window.partitionBy(*keys).orderBy(month_index).rangeBetween(-months, -months)
    )
    return F.max(column).over(lag_window)
