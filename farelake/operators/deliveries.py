"""Handle late-arriving and corrected trip files.

A delivery is the set of rows with the same ``source_file`` and ``delivered_at``. It supersedes
all earlier rows for that source file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import row_total_cents
from farelake.operators.joins import measured, split_by_keys

DELIVERY_KEYS = ("source_file", "delivered_at")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery timestamp for each source file."""
    return deliveries.groupBy("source_file").agg(
        F.max("delivered_at").alias("delivered_at")
    )


def get_pending_deliveries(
    deliveries: DataFrame, applied: DataFrame | None
) -> DataFrame:
    """Return each file's latest delivery, unless it or a later one is already in ``applied``."""
    latest = get_latest_deliveries(deliveries)
    if applied is not None:
        applied_keys = applied.select(*DELIVERY_KEYS).toDF("seen_file", "seen_at")
        is_superseded = (F.col("source_file") == F.col("seen_file")) & (
            F.col("delivered_at") <= F.col("seen_at")
        )
        latest = latest.join(applied_keys, is_superseded, "left_anti")
    return measured(latest)


def get_delivered_trips(deliveries: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the rows of the selected deliveries, using the trips schema."""
    return deliveries.join(selected_keys, list(DELIVERY_KEYS), "left_semi").drop(
        "delivered_at"
    )


def get_current_trips(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows of each file's latest delivery, falling back to its rows in ``trips``."""
    latest = measured(get_latest_deliveries(deliveries))
    _, unchanged_trips = split_by_keys(trips, latest.select("source_file"))
    return unchanged_trips.unionByName(get_delivered_trips(deliveries, latest))


def redelivery_diff(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return kept, added and removed row counts and the fare change per file's latest delivery.

    Rows are compared on all columns and duplicates are counted, so a corrected row appears as one
    removal and one addition.
    """
    latest = measured(
        deliveries.groupBy("source_file").agg(
            F.count_distinct("delivered_at").alias("deliveries"),
            F.max("delivered_at").alias("delivered_at"),
        )
    )
    old_trips, _ = split_by_keys(trips, latest.select("source_file"))
    new_trips = get_delivered_trips(deliveries, latest)
    row_counts = (
        old_trips.withColumn("is_new", F.lit(False))
        .unionByName(new_trips.withColumn("is_new", F.lit(True)))
        .groupBy(*trips.columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    unchanged_count = F.least("old", "new")
    count_delta = F.col("new") - F.col("old")
    changes = row_counts.groupBy("source_file").agg(
        F.sum(unchanged_count).alias("rows_kept"),
        F.sum(F.col("new") - unchanged_count).alias("rows_added"),
        F.sum(F.col("old") - unchanged_count).alias("rows_removed"),
        F.sum(count_delta * row_total_cents(["fare_amount"])).alias(
            "fare_change_cents"
        ),
    )
    return latest.join(changes, "source_file")
