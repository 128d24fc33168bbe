"""Gold layer: build the three marts and publish them to a catalog or a relational database."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import to_cents, to_dollars
from farelake.jobs.silver import TRIPS_CLEANED
from farelake.operators.marts import MART_KEYS, MARTS, Mart
from farelake.operators.totals import roll_up, aggregate_totals
from farelake.session import truncate_lineage
from farelake.sources.databases import CatalogDatabase, UpsertBatch, TableStore


def run_gold(database: CatalogDatabase, target: TableStore) -> None:
    """Rebuild the three marts in ``target`` from the cleaned silver trips."""
    publish_marts(build_marts(database.read(TRIPS_CLEANED)), target)


def build_marts(silver_trips: DataFrame) -> dict[Mart, DataFrame]:
    """Build the three marts in a single pass over the cleaned trips.

    The aggregation runs eagerly, so a failure in it leaves the published marts unchanged.
    """
    totals = truncate_lineage(aggregate_totals(silver_trips, *MART_KEYS))
    return {mart: mart.from_totals(roll_up(totals, *mart.keys)) for mart in MARTS}


def publish_marts(marts: Mapping[Mart, DataFrame], target: TableStore) -> None:
    """Overwrite each mart's table, in the mart's sort order for consumers that do not sort."""
    target.replace_tables({mart.table: mart.in_order(df) for mart, df in marts.items()})


def upsert_marts(changed: Mapping[Mart, DataFrame], target: TableStore) -> None:
    """Upsert new and changed rows into the published marts, leaving other rows unchanged."""
    target.upsert_tables(
        {mart.table: UpsertBatch(df, mart.keys) for mart, df in changed.items()}
    )


def read_marts(store: TableStore) -> dict[Mart, DataFrame]:
    """Read the three marts from ``store``."""
    return {mart: store.read(mart.table).select(*mart.columns) for mart in MARTS}


def describe_marts(marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Return each mart's row count, trip count and revenue, for validating published tables."""
    summaries = []
    for mart, df in marts.items():
        has_revenue = "total_revenue" in mart.measures
        revenue = (
            to_dollars(F.sum(to_cents("total_revenue"))) if has_revenue else F.lit(None)
        )
        summaries.append(
            df.select(
                F.lit(mart.table).alias("mart"),
                F.count("*").alias("row_count"),
                F.coalesce(F.sum("total_trips"), F.lit(0)).alias("total_trips"),
                revenue.cast("double").alias("total_revenue"),
            )
        )
    return reduce(DataFrame.union, summaries)
