"""The four dashboard views. Each is built from a mart, so none scans the trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.formatting import baseline_label, format_count, format_money
from farelake.functions.money import to_cents, to_dollars, round_fare
from farelake.operators.marts import PAYMENT_MART, ZONE_MART
from farelake.operators.paging import get_mart_page

NUM_TOP_ZONES = 10

# Dashboard display labels, keyed by view column name.
DISPLAY_LABELS = {
    "heures": "Heures",
    "nombre_de_courses": "Nombre de courses",
    "type_de_paiement": "Type de Paiement",
    "revenus_totaux": "Revenus Totaux (en $)",
    "zone_de_depart": "Zone de Depart",
    "nb_courses": "Nb Courses",
    "tarif_moyen": "Tarif moyen ($)",
}


def select_and_label(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``labels``, in order, and alias each to its label."""
    return df.select(*(F.col(column).alias(label) for column, label in labels.items()))


def with_display_labels(view: DataFrame) -> DataFrame:
    """Rename a view's columns to their dashboard display labels."""
    return view.withColumnsRenamed(DISPLAY_LABELS)


def demand_curve(hourly_mart: DataFrame) -> DataFrame:
    """Return the trip count per pickup hour."""
    labels = {"pickup_hour": "heures", "total_trips": "nombre_de_courses"}
    return select_and_label(hourly_mart, labels).orderBy("heures")


def payment_mix(payment_mart: DataFrame) -> DataFrame:
    """Return the trip count per payment method, in descending order."""
    labels = {
        "row_no": "row_no",
        "payment_method": "type_de_paiement",
        "total_trips": "nombre_de_courses",
    }
    return select_and_label(PAYMENT_MART.numbered(payment_mart), labels).orderBy(
        "row_no"
    )


def top_zones(zone_mart: DataFrame, count: int = NUM_TOP_ZONES) -> DataFrame:
    """Return the top ``count`` zones by revenue. Ties at the cutoff do not add extra rows."""
    return get_mart_page(ZONE_MART, zone_mart, limit=count)


def top_zones_report(zone_mart: DataFrame, count: int = NUM_TOP_ZONES) -> DataFrame:
    """Return the top ``count`` zones by revenue, formatted for display."""
    return (
        ZONE_MART.numbered(top_zones(zone_mart, count))
        .select(
            "row_no",
            format_money(F.col("total_revenue")).alias("revenus_totaux"),
            F.col("pickup_zone").alias("zone_de_depart"),
            format_count(F.col("total_trips")).alias("nb_courses"),
        )
        .orderBy("row_no")
    )


def hourly_fare_baseline(hourly_mart: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean (``moyenne``) of the rounded hourly fares."""
    fare_cents = to_cents("avg_fare")
    return hourly_mart.agg(
        _mean_in_dollars(F.sum(fare_cents), F.count(fare_cents)).alias("moyenne")
    )


def fare_profile(hourly_mart: DataFrame) -> DataFrame:
    """Return each hour's mean fare rounded to cents, with the all-hours baseline and its label."""
    fare_cents = to_cents("avg_fare")
    window = Window.partitionBy()
    baseline = _mean_in_dollars(
        F.sum(fare_cents).over(window), F.count(fare_cents).over(window)
    )
    return (
        hourly_mart.select(
            F.col("pickup_hour").alias("heures"),
            round_fare(F.col("avg_fare")).alias("tarif_moyen"),
            baseline.alias("moyenne"),
        )
        .withColumn("moyenne_label", baseline_label(F.col("moyenne")))
        .orderBy("heures")
    )


def _mean_in_dollars(total_cents: Column, count: Column) -> Column:
    return F.try_divide(to_dollars(total_cents), count)
