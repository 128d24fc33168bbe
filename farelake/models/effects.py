"""Additive models over a trip's pickup time, route and distance.

Models are fitted with MLlib on aggregated trips. Coefficients are stored as plain numbers, one per
factor level, so a model can be inspected, saved as a small file, and scored with joins and a sum.
"""

from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.ml import Predictor
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import HOURS_PER_DAY, SATURDAY, iso_weekday
from farelake.operators.joins import broadcast_if_small
from farelake.schema import PICKUP_TIME, ROUTE_KEYS
from farelake.session import persisted
from farelake.sources.files import read_json_metadata, write_json_metadata

TRIP_INPUT_COLUMNS = (PICKUP_TIME, *ROUTE_KEYS, "trip_distance")

_BANDS_PER_DOUBLING = 2

_CELL_KEYS = (*ROUTE_KEYS, "day_part", "distance_band")
_AREA_COLUMNS = ("pickup_area", "dropoff_area")
_FEATURE_COLUMNS = (*_CELL_KEYS, *_AREA_COLUMNS, "area_pair")


@dataclass(frozen=True)
class TripEffects:
    """A linear model with an intercept (``base``), a log2 distance slope and factor-level effects.

    Each zone is encoded both by its id and by its area (borough and service zone). Levels unseen
    in training contribute 0, so an unseen zone falls back to the effect of its area.
    """

    base: float
    per_doubling: float = 0.0
    factors: dict[str, dict[str, float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, cells_df: DataFrame, zones: DataFrame, estimator: Predictor
    ) -> "TripEffects":
        """Fit a linear ``estimator`` to one-hot encoded ``aggregate_training_cells`` output."""
        name_exprs = (
            F.concat_ws("=", F.lit(factor), factor) for factor in _FEATURE_COLUMNS
        )
        cells_df = _add_area_features(cells_df, zones).withColumn(
            "levels", F.array(*name_exprs)
        )
        # Safe to collect: cardinality is bounded by zones, hours and bands, regardless of trip count.
        vocab = sorted(
            level
            for (level,) in cells_df.select(F.explode("levels")).distinct().collect()
        )
        vectorizer = CountVectorizerModel.from_vocabulary(vocab, "levels", "indicators")
        assembler = VectorAssembler(
            inputCols=["log_miles", "indicators"], outputCol="features"
        )
        features_df = assembler.transform(vectorizer.transform(cells_df))
        with persisted(
            features_df.select("features", "label", "weight")
        ) as training_df:
            model = estimator.fit(training_df)
        distance_slope, *effects = model.coefficients.toArray().tolist()
        factors = {factor: {} for factor in _FEATURE_COLUMNS}
        for feature_name, effect in zip(vocab, effects):
            factor, level = feature_name.split("=", 1)
            factors[factor][level] = effect
        return cls(model.intercept, distance_slope, factors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TripEffects":
        """Load a model written by ``save``."""
        if (params := read_json_metadata(spark, path)) is None:
            raise FileNotFoundError(f"There is no model at {path}")
        return cls(**params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        write_json_metadata(spark, path, asdict(self))

    def add_score(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Add ``score``, the sum of each trip's effects, using broadcast joins to avoid a shuffle."""
        scored_df = _add_area_features(_add_trip_features(trips), zones)
        score = self.base + self.per_doubling * F.col("log_miles")
        dtypes = dict(scored_df.dtypes)
        for factor, effects in self.factors.items():
            effects_table = pa.table(
                {"level": list(effects), "effect": list(effects.values())}
            )
            lookup_df = trips.sparkSession.createDataFrame(effects_table).select(
                F.col("level").cast(dtypes[factor]).alias(factor),
                F.col("effect").alias(f"{factor}_effect"),
            )
            scored_df = scored_df.join(broadcast_if_small(lookup_df), factor, "left")
            score += F.coalesce(f"{factor}_effect", F.lit(0.0))
        return scored_df.select(*trips.columns, score.alias("score"))


def aggregate_training_cells(
    trips: DataFrame, target: Column, weight: Column | float = 1.0
) -> DataFrame:
    """Aggregate trips into cells with a total ``weight`` and the weighted mean target as ``label``.

    There is one cell per route, weekday or weekend hour, and distance band, so the size of the
    training table is bounded regardless of trip count.
    """
    weight = F.lit(weight)
    return (
        _add_trip_features(trips)
        .groupBy(*_CELL_KEYS)
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight * F.col("log_miles")) / F.sum(weight)).alias("log_miles"),
            (F.sum(weight * target) / F.sum(weight)).alias("label"),
        )
    )


def _add_trip_features(trips: DataFrame) -> DataFrame:
    """Add the weekday or weekend hour, log2 distance and distance band features."""
    log_miles = F.log2("trip_distance")
    is_weekend = (iso_weekday(PICKUP_TIME) >= SATURDAY).cast("int")
    return trips.withColumns(
        {
            "day_part": is_weekend * HOURS_PER_DAY + F.hour(PICKUP_TIME),
            "log_miles": log_miles,
            "distance_band": F.floor(log_miles * _BANDS_PER_DOUBLING),
        }
    )


def _add_area_features(df: DataFrame, zones: DataFrame) -> DataFrame:
    areas_df = zones.select("locationid", F.concat_ws("/", "borough", "service_zone"))
    for join_key, area_col in zip(ROUTE_KEYS, _AREA_COLUMNS):
        df = df.join(
            broadcast_if_small(areas_df.toDF(join_key, area_col)), join_key, "left"
        )
    return df.withColumn("area_pair", F.concat_ws(">", *_AREA_COLUMNS))
