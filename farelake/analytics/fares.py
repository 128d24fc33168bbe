"""Analyses of per-trip fares, earnings, tips and payment types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import SECONDS_PER_MINUTE, trip_minutes, trip_seconds
from farelake.functions.money import to_cents, to_dollars
from farelake.functions.numbers import Z_95, integer_divide
from farelake.operators.enrich import rename_for_role
from farelake.operators.joins import join_null_safe, measured
from farelake.operators.order_statistics import (
    compute_exact_medians,
    quartile_rank,
    value_counts,
    get_values_at_ranks,
)
from farelake.operators.totals import fare_total_aggs, mean_fare, revenue
from farelake.schema import CARD, PICKUP_TIME, PICKUP_NAME_COLUMNS, ROUTE_KEYS

DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)
PERCENTILES = (25, 50, 75, 90, 99)
MINUTES_PER_HOUR = 60

_HALF_A_CENT = 0.005
_SHARE_COLUMNS = {
    1: "credit_card_share",
    2: "cash_share",
    3: "no_charge_share",
    4: "dispute_share",
    5: "unknown_share",
    6: "voided_share",
}


def payment_shares_by_zone(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each payment type's share of trips per zone name; null for zones with no pickups."""
    shares = (
        (F.count_if(F.col("payment_type") == code) / F.count("*")).alias(name)
        for code, name in _SHARE_COLUMNS.items()
    )
    stats = silver.groupBy(*PICKUP_NAME_COLUMNS).agg(
        F.count("*").alias("total_trips"), *shares
    )
    zone_names = (
        rename_for_role(zones, "pickup").select(*PICKUP_NAME_COLUMNS).distinct()
    )
    return join_null_safe(zone_names, stats, PICKUP_NAME_COLUMNS, "left").fillna(
        {"total_trips": 0}
    )


def card_tip_rates(silver: DataFrame) -> DataFrame:
    """Compute tip metrics for card payments per borough and hour. Cash tips are not recorded."""
    tip_cents = F.sum(to_cents("tip_amount"))
    return (
        silver.where((F.col("payment_type") == CARD) & (F.col("tip_amount") >= 0))
        .groupBy("pickup_borough", "pickup_hour")
        .agg(
            F.count("*").alias("card_trips"),
            (F.count_if(F.col("tip_amount") > 0) / F.count("*")).alias("tipped_share"),
            (to_dollars(tip_cents) / F.count("*")).alias("avg_tip"),
            F.try_divide(tip_cents, F.sum(to_cents("fare_amount"))).alias("tip_rate"),
        )
    )


def fare_by_distance_band(
    silver: DataFrame, starts: Sequence[int] = DISTANCE_BANDS
) -> DataFrame:
    """Aggregate fares per borough and distance band. ``starts`` are the lower bounds in miles."""
    band_cases = (
        F.when(F.col("trip_distance") >= start, start) for start in sorted(starts)[::-1]
    )
    bands = silver.groupBy(
        "pickup_borough", F.coalesce(*band_cases).alias("from_miles")
    ).agg(*fare_total_aggs(), _total_minutes().alias("minutes"))
    borough_trips = F.sum("total_trips").over(Window.partitionBy("pickup_borough"))
    return bands.select(
        "pickup_borough",
        "from_miles",
        "total_trips",
        (F.col("total_trips") / borough_trips).alias("trip_share"),
        mean_fare().alias("avg_fare"),
        (revenue() / F.col("minutes")).alias("fare_per_minute"),
    )


def earnings_per_minute(silver: DataFrame) -> DataFrame:
    """Compute fare per occupied minute and mile by zone and hour, with outlier-robust medians."""
    keys = (*PICKUP_NAME_COLUMNS, "pickup_hour")
    totals = silver.groupBy(*keys).agg(
        *fare_total_aggs(),
        _total_minutes().alias("minutes"),
        F.sum("trip_distance").alias("miles"),
    )
    rates = {
        "median_fare_per_minute": F.col("fare_amount") / F.col("minutes"),
        "median_mph": F.col("trip_distance") * MINUTES_PER_HOUR / F.col("minutes"),
    }
    observations = silver.withColumn("minutes", trip_minutes()).select(
        *keys, F.posexplode(F.array(*rates.values())).alias("rate_no", "rate")
    )
    pivot_aggs = (
        F.max(F.when(F.col("rate_no") == index, F.col("median"))).alias(name)
        for index, name in enumerate(rates)
    )
    medians = compute_exact_medians(observations, (*keys, "rate_no"), F.col("rate"))
    return join_null_safe(totals, medians.groupBy(*keys).agg(*pivot_aggs), keys).select(
        *keys,
        "total_trips",
        (revenue() / F.col("minutes")).alias("fare_per_minute"),
        (revenue() / F.col("miles")).alias("fare_per_mile"),
        *rates,
    )


def fare_percentiles_by_zone(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact fare percentiles per zone, interpolating linearly between adjacent ranks."""
    ranks, percentile_cols = {}, []
    for percentile in percentiles:
        lower = f"below_{percentile}"
        upper = f"above_{percentile}"
        scaled_index = (F.col("size") - 1) * percentile
        ranks[lower] = integer_divide(scaled_index, 100) + 1
        ranks[upper] = integer_divide(scaled_index + 99, 100) + 1
        fare = F.col(lower) + (F.col(upper) - F.col(lower)) * (scaled_index % 100 / 100)
        percentile_cols.append(to_dollars(fare).alias(f"p{percentile}_fare"))
    fare_counts = value_counts(silver, PICKUP_NAME_COLUMNS, to_cents("fare_amount"))
    return get_values_at_ranks(fare_counts, PICKUP_NAME_COLUMNS, ranks).select(
        *PICKUP_NAME_COLUMNS, F.col("size").alias("total_trips"), *percentile_cols
    )


def zone_hour_fare_margins(silver: DataFrame) -> DataFrame:
    """Compute the mean fare and its 95% margin of error per zone and hour.

    An hour is ``clearly_above`` or ``clearly_below`` if its zone's overall mean lies outside the
    confidence interval by over half a cent. The margin and flags are null for single-trip hours.
    """
    hourly_stats = silver.groupBy("pickup_zone", "pickup_hour").agg(
        *fare_total_aggs(),
        to_dollars(F.stddev_samp(to_cents("fare_amount"))).alias("deviation"),
    )
    by_zone = Window.partitionBy("pickup_zone")
    zone_revenue = to_dollars(F.sum("fare_cents").over(by_zone))
    zone_trips = F.sum("priced_trips")
    fare_diff = F.col("avg_fare") - F.col("zone_avg_fare")
    margin = F.col("fare_margin")
    return hourly_stats.select(
        "pickup_zone",
        "pickup_hour",
        "total_trips",
        mean_fare().alias("avg_fare"),
        F.try_divide(Z_95 * F.col("deviation"), F.sqrt("priced_trips")).alias(
            "fare_margin"
        ),
        F.try_divide(zone_revenue, zone_trips.over(by_zone)).alias("zone_avg_fare"),
    ).withColumns(
        {
            "clearly_above": fare_diff > margin + _HALF_A_CENT,
            "clearly_below": -fare_diff > margin + _HALF_A_CENT,
        }
    )


def fare_outliers_by_route(
    silver: DataFrame, min_trips: int = 5, fence: int = 3
) -> DataFrame:
    """Find trips whose fare is more than ``fence`` IQRs below Q1 or above Q3 for their route."""
    fare = to_cents("fare_amount")
    ranks = {"q1": quartile_rank(1), "q3": quartile_rank(3)}
    quartiles = get_values_at_ranks(
        value_counts(silver, ROUTE_KEYS, fare), ROUTE_KEYS, ranks
    )
    tolerance = fence * (F.col("q3") - F.col("q1"))
    return (
        silver.join(
            measured(quartiles.where(F.col("size") >= min_trips)), list(ROUTE_KEYS)
        )
        .where(~fare.between(F.col("q1") - tolerance, F.col("q3") + tolerance))
        .select(
            *ROUTE_KEYS,
            PICKUP_TIME,
            "trip_distance",
            "fare_amount",
            to_dollars(F.col("q1")).alias("q1_fare"),
            to_dollars(F.col("q3")).alias("q3_fare"),
        )
    )


def _total_minutes() -> Column:
    return F.sum(trip_seconds()) / SECONDS_PER_MINUTE
