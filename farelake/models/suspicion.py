"""Peer-group anomaly scoring of clean trips, used to prioritize them for review."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import trip_minutes
from farelake.functions.money import (
    row_total_cents,
    billing_discrepancy_cents,
    to_dollars,
)
from farelake.operators.joins import measured
from farelake.operators.order_statistics import (
    quartile_rank,
    value_counts,
    get_values_at_ranks,
)
from farelake.schema import CHARGE_COLUMNS, DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS

# Prior weight, in trips, for shrinking a peer group's spread towards the citywide spread.
PRIOR_PEERS = 10

# The base fare, expressed as the distance that costs about the same.
_BASE_MILES = 1.5

# Signals are natural logarithms rounded to hundredths, so each bin is about one percent wide.
_BINS_PER_LOG_UNIT = 100
_IQR_PER_STDDEV = 1.349
_OUTPUT_COLUMNS = (
    "source_file",
    "vendorid",
    PICKUP_TIME,
    DROPOFF_TIME,
    *ROUTE_KEYS,
    "trip_distance",
    "fare_amount",
)


class _Signal(NamedTuple):
    """An anomaly signal: a positive metric, its peer group keys and its minimum spread."""

    reason: str
    quantity: Column
    peers: tuple[Column | str, ...]
    min_spread: int


def score_suspicious_trips(
    silver: DataFrame, prior_peers: int = PRIOR_PEERS
) -> DataFrame:
    """Return each trip with its ``suspicion_score``, ``main_reason`` and rank (1 = most anomalous).

    The score is the Euclidean norm of the signals' robust z-scores, measured from the peer group
    medians. Ranks are derived from counts per score to avoid a global sort of the trips.
    """
    signals = _build_signals()
    features = silver.select(
        *_OUTPUT_COLUMNS,
        "total_amount",
        *(F.xxhash64(*s.peers).alias(f"peers_{n}") for n, s in enumerate(signals)),
        *(_log_bin(s.quantity).alias(f"value_{n}") for n, s in enumerate(signals)),
    )
    baselines = measured(_compute_peer_baselines(features, signals, prior_peers))
    for n, signal in enumerate(signals):
        signal_baselines = baselines.where(F.col("signal") == n).select(
            F.col("peers").alias(f"peers_{n}"), "median", "spread"
        )
        abs_deviation = F.abs(F.col(f"value_{n}") - F.col("median"))
        z_score = abs_deviation / F.greatest("spread", F.lit(signal.min_spread))
        features = (
            features.join(signal_baselines, f"peers_{n}", "left")
            .withColumn(signal.reason, F.coalesce(z_score, F.lit(0.0)))
            .drop("median", "spread")
        )
    reasons = [signal.reason for signal in signals]
    l2_norm = F.sqrt(sum(F.col(reason) * F.col(reason) for reason in reasons))
    top_reasons = (
        F.when(F.col(reason) == F.greatest(*reasons), reason) for reason in reasons
    )
    scored = features.select(
        *_OUTPUT_COLUMNS,
        "total_amount",
        (F.rint(l2_norm * 100) / 100).alias("suspicion_score"),
        F.coalesce(*top_reasons).alias("main_reason"),
    )
    return scored.join(measured(_rank_scores(scored)), "suspicion_score").select(
        *scored.columns, "suspicion_rank"
    )


def _build_signals() -> list[_Signal]:
    """Build the anomaly signals.

    Fare and speed are not grouped by distance, so distance outliers cannot mask each other.
    """
    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    distance_bin = F.floor(3 * F.log2(miles))
    extras = to_dollars(
        row_total_cents(charge for charge in CHARGE_COLUMNS if charge != "fare_amount")
    )
    discrepancy = F.abs(to_dollars(billing_discrepancy_cents()))
    return [
        _Signal("fare_for_distance", fare / (_BASE_MILES + miles), ("ratecodeid",), 10),
        _Signal(
            "speed", miles / trip_minutes(), ("pickup_borough", "dropoff_borough"), 20
        ),
        _Signal("distance_for_route", miles, ROUTE_KEYS, 20),
        _Signal(
            "tips_and_charges",
            1 + F.abs(extras) / fare,
            ("payment_type", distance_bin),
            15,
        ),
        _Signal("bill_mismatch", 1 + discrepancy / fare, ("vendorid",), 10),
    ]


def _log_bin(quantity: Column) -> Column:
    return F.rint(F.log(quantity) * _BINS_PER_LOG_UNIT).try_cast("long")


def _compute_peer_baselines(
    features: DataFrame, signals: list[_Signal], prior_peers: int
) -> DataFrame:
    """Compute each signal's median and spread per peer group, shrunk towards the citywide values.

    Smaller groups are shrunk more. Medians are precision-weighted, so when the citywide spread is
    large, as it is for distance, even a small peer group outweighs the citywide median.
    """
    stack_args = (
        arg
        for n in range(len(signals))
        for arg in (F.lit(n), F.col(f"peers_{n}"), F.col(f"value_{n}"))
    )
    keys = ["signal", "peers"]
    group_size = F.col("size")
    unpivoted = features.select(
        F.stack(F.lit(len(signals)), *stack_args).alias(*keys, "steps")
    )
    counts = (
        value_counts(unpivoted, keys, F.col("steps"))
        .groupingSets([[*keys, "value"], ["signal", "value"]], *keys, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    quartiles = {f"q{n}": quartile_rank(n) for n in (1, 2, 3)}
    group_stats = F.struct(
        F.col("q2").alias("median"),
        ((F.col("q3") - F.col("q1")) / _IQR_PER_STDDEV).alias("spread"),
    )
    city_stats = F.max(F.when(F.isnull("peers"), group_stats)).over(
        Window.partitionBy("signal")
    )
    min_spread = F.lit([signal.min_spread for signal in signals])[F.col("signal")]

    def weighted_mean(
        statistic: str, group_weight: Column, city_weight: Column | int
    ) -> Column:
        total = group_weight * F.col(f"own.{statistic}") + city_weight * F.col(
            f"city.{statistic}"
        )
        return (total / (group_weight + city_weight)).alias(statistic)

    return (
        get_values_at_ranks(counts, keys, quartiles)
        .withColumns({"own": group_stats, "city": city_stats})
        .select(
            *keys,
            weighted_mean(
                "median", group_size * F.col("city.spread") ** 2, min_spread**2
            ),
            weighted_mean("spread", group_size, prior_peers),
        )
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank the distinct scores. Cardinality is low, as they are log-scale and rounded to 0.01."""
    higher_count = F.sum("count").over(
        Window.orderBy(F.desc("suspicion_score"))
    ) - F.col("count")
    counts = scored.groupBy("suspicion_score").count()
    return counts.select("suspicion_score", (higher_count + 1).alias("suspicion_rank"))
