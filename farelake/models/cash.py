"""Predict whether a trip will be paid in cash rather than by card."""

import math
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.models.effects import (
    TRIP_INPUT_COLUMNS,
    TripEffects,
    aggregate_training_cells,
)
from farelake.schema import CARD, CASH
from farelake.session import truncate_lineage

# L2 regularization: shrink each coefficient towards 0 as if this many trips had shown no effect.
_PRIOR_TRIPS = 30
_LOG_ODDS_TOLERANCE = 1e-3


def fit_cash_model(silver: DataFrame, zones: DataFrame) -> TripEffects:
    """Fit a logistic regression on card and cash trips, ignoring tips to avoid target leakage.

    If either class is missing, return an intercept-only model of the smoothed cash share.
    """
    training_df = truncate_lineage(
        aggregate_training_cells(
            _label_cash_payments(silver), F.col("paid_cash").cast("int")
        )
    )
    weight = F.col("weight")
    cash_share = F.col("label")
    num_cash, num_card = training_df.agg(
        F.sum(weight * cash_share), F.sum(weight * (1 - cash_share))
    ).first()
    if not num_cash or not num_card:
        return TripEffects(math.log1p(num_cash or 0) - math.log1p(num_card or 0))
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_TRIPS / (num_cash + num_card),
        tol=_LOG_ODDS_TOLERANCE,
    )
    return TripEffects.fit(training_df, zones, estimator)


def add_cash_probability(
    trips: DataFrame, zones: DataFrame, model: TripEffects
) -> DataFrame:
    """Score trips and add a ``cash_probability`` column."""
    probability = (1 / (1 + F.exp(-F.col("score")))).alias("cash_probability")
    return model.add_score(trips, zones).select(*trips.columns, probability)


def predict_cash_payment(
    silver: DataFrame, zones: DataFrame, first_day: date
) -> DataFrame:
    """Train on trips before ``first_day`` and return predictions and actual labels for the rest."""
    is_holdout = F.col("pickup_date") >= first_day
    holdout_df = _label_cash_payments(silver.where(is_holdout))
    return add_cash_probability(
        holdout_df, zones, fit_cash_model(silver.where(~is_holdout), zones)
    )


def _label_cash_payments(silver: DataFrame) -> DataFrame:
    paid_df = silver.where(F.col("payment_type").isin(CARD, CASH))
    return paid_df.select(
        *TRIP_INPUT_COLUMNS, (F.col("payment_type") == CASH).alias("paid_cash")
    )
