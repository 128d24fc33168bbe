"""Estimate the base fare, per-mile rate and per-minute rate of each rate code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import trip_minutes
from farelake.operators.joins import join_null_safe, measured

MAX_MILES = 100
MAX_MINUTES = 180
MIN_FITTED_TRIPS = 10
ZERO_TOLERANCE = 1e-6

# Treat distance and duration as collinear when 1 - r^2 is within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12
_COEFFICIENTS = ("base_fare", "per_mile", "per_minute")


def filter_plausible_trips(silver: DataFrame) -> DataFrame:
    """Add ``minutes`` and keep the trips within the distance and duration limits."""
    trips = silver.withColumn("minutes", trip_minutes())
    return trips.where(
        (F.col("trip_distance") <= MAX_MILES) & (F.col("minutes") <= MAX_MINUTES)
    )


def fit_meter_tariff(silver: DataFrame, min_trips: int = MIN_FITTED_TRIPS) -> DataFrame:
    """Fit a least-squares tariff per rate code. Coefficients are null if there is no unique fit.

    The first pass solves for the coefficients in closed form from means and covariances. A second
    computes the residuals, because subtracting variances loses precision for a near-perfect fit.
    """
    trips = filter_plausible_trips(silver).withColumnsRenamed(
        {"trip_distance": "miles", "fare_amount": "fare"}
    )
    miles_var = F.var_pop("miles")
    minutes_var = F.var_pop("minutes")
    feature_cov = F.covar_pop("miles", "minutes")
    miles_fare_cov = F.covar_pop("miles", "fare")
    minutes_fare_cov = F.covar_pop("minutes", "fare")
    determinant = miles_var * minutes_var - feature_cov * feature_cov
    is_solvable = (
        (F.count("*") >= min_trips)
        & (F.min("miles") < F.max("miles"))
        & (F.min("minutes") < F.max("minutes"))
        & (determinant > _COLLINEARITY_TOLERANCE * miles_var * minutes_var)
    )
    per_mile = F.when(
        is_solvable,
        (miles_fare_cov * minutes_var - minutes_fare_cov * feature_cov) / determinant,
    )
    per_minute = F.when(
        is_solvable,
        (minutes_fare_cov * miles_var - miles_fare_cov * feature_cov) / determinant,
    )
    base_fare = (
        F.avg("fare") - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
    )
    tariffs = trips.groupBy("ratecodeid").agg(
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
    )
    variable_fare = F.col("per_mile") * F.col("miles") + F.col("per_minute") * F.col(
        "minutes"
    )
    residual = F.col("fare") - F.col("base_fare") - variable_fare
    return (
        join_null_safe(trips, measured(tariffs), ["ratecodeid"])
        .groupBy("ratecodeid", *_COEFFICIENTS)
        .agg(
            F.count("*").alias("fitted_trips"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .select(
            "ratecodeid",
            "fitted_trips",
            *map(_zero_if_negligible, (*_COEFFICIENTS, "rmse"))
        )
    )


def _zero_if_negligible(name: str) -> Column:
    return F.when(F.abs(name) < ZERO_TOLERANCE, 0.0).otherwise(F.col(name)).alias(name)
