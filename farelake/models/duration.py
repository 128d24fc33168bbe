"""Predict trip duration from route, distance and pickup time."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import trip_minutes
from farelake.models.effects import (
    TRIP_INPUT_COLUMNS,
    TripEffects,
    aggregate_training_cells,
)
from farelake.session import truncate_lineage

DEFAULT_DURATION_MINUTES = 15.0

# L2 regularization: shrink each coefficient towards 0 as if this many trips had shown no effect.
_PRIOR_TRIPS = 5

# A trip this many times faster or slower than the median pace gets a sample weight of 0.5.
_HALF_WEIGHT_PACE = 4.5


def fit_duration_model(silver: DataFrame, zones: DataFrame) -> TripEffects:
    """Fit a ridge regression on log minutes, giving multiplicative effects and positive durations.

    No trips are dropped, but each is downweighted as its pace deviates from the median. This keeps
    outliers, such as a meter that ran for seconds or for days, from skewing the fit.
    """
    training_df = truncate_lineage(
        aggregate_training_cells(silver, F.log(trip_minutes()), _pace_weight(silver))
    )
    (total_weight,) = training_df.agg(F.sum("weight")).first()
    if not total_weight:
        return TripEffects(math.log(DEFAULT_DURATION_MINUTES))
    estimator = LinearRegression(
        weightCol="weight", regParam=_PRIOR_TRIPS / total_weight, standardization=False
    )
    return TripEffects.fit(training_df, zones, estimator)


def _pace_weight(silver: DataFrame) -> Column:
    """Return a positive sample weight. The median uses rounded log pace to keep cardinality low."""
    log_pace = F.log(trip_minutes()) - F.log("trip_distance")
    (median_log_pace,) = silver.agg(F.median(F.rint(log_pace * 100) / 100)).first()
    return 1 / (
        1 + F.pow((log_pace - F.lit(median_log_pace)) / math.log(_HALF_WEIGHT_PACE), 4)
    )


def add_predicted_minutes(
    trips: DataFrame, zones: DataFrame, model: TripEffects
) -> DataFrame:
    """Score trips and add a ``predicted_minutes`` column."""
    scored_df = model.add_score(trips, zones)
    return scored_df.select(*trips.columns, F.exp("score").alias("predicted_minutes"))


def predict_trip_duration(
    silver: DataFrame, zones: DataFrame, first_day: date
) -> DataFrame:
    """Train on trips before ``first_day`` and return predicted and actual minutes for the rest."""
    is_holdout = F.col("pickup_date") >= first_day
    holdout_df = silver.where(is_holdout).select(
        *TRIP_INPUT_COLUMNS, trip_minutes().alias("actual_minutes")
    )
    return add_predicted_minutes(
        holdout_df, zones, fit_duration_model(silver.where(~is_holdout), zones)
    )
