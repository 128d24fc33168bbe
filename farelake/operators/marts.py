"""The three gold marts: trips and fares by zone, by hour of the day and by payment method.

A mart's row count is bounded by the number of zones, regardless of trip volume.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.totals import fare_measures, aggregate_totals
from farelake.schema import PICKUP_NAME_COLUMNS

MART_KEYS = (*PICKUP_NAME_COLUMNS, "pickup_hour", "payment_method")
MART_MEASURES = ("total_trips", "avg_fare", "total_revenue")


@dataclass(frozen=True)
class Mart:
    """A mart definition: grouping keys, measures and an optional measure to sort by, descending."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...] = MART_MEASURES
    ranked_by: str | None = None

    @property
    def table(self) -> str:
        """The mart's published table name."""
        return f"dm_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        """The mart's columns, keys first."""
        return (*self.keys, *self.measures)

    def order(self) -> list[Column]:
        """Return the sort expressions. Keys break ties so that pages never overlap."""
        measure_order = [F.desc(self.ranked_by)] if self.ranked_by else []
        return [*measure_order, *map(F.asc, self.keys)]

    def from_totals(self, totals: DataFrame) -> DataFrame:
        """Build the mart from pre-aggregated totals with one row per key."""
        return totals.select(*self.keys, *fare_measures()).select(*self.columns)

    def build(self, silver: DataFrame) -> DataFrame:
        """Build the mart from silver trips."""
        return self.from_totals(aggregate_totals(silver, *self.keys))

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort the mart in one partition. It is too small to justify sampling and a range shuffle."""
        return df.repartition(1).orderBy(*self.order())

    def report(self, silver: DataFrame) -> DataFrame:
        """Build the mart from silver trips and sort it."""
        return self.in_order(self.build(silver))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a 1-based ``row_no`` in the mart's sort order."""
        return df.withColumn(
            "row_no", F.row_number().over(Window.orderBy(*self.order()))
        )


ZONE_MART = Mart("zone_performance", PICKUP_NAME_COLUMNS, ranked_by="total_revenue")
HOURLY_MART = Mart(
    "hourly_demand", ("pickup_hour",), measures=("total_trips", "avg_fare")
)
PAYMENT_MART = Mart("payment_analysis", ("payment_method",), ranked_by="total_trips")
MARTS = (ZONE_MART, HOURLY_MART, PAYMENT_MART)


def union_marts(marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Union the three marts, keyed by table name and ``row_no``. Missing columns are null."""
    numbered_marts = (
        mart.numbered(df).withColumn("mart", F.lit(mart.table))
        for mart, df in marts.items()
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), numbered_marts
    )
    return combined.select("mart", "row_no", *MART_KEYS, *MART_MEASURES)
