"""Incrementally update the bronze, silver and gold layers as files arrive.

Batch retries are idempotent in every layer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.jobs.gold import publish_marts, upsert_marts
from farelake.operators.enrich import add_date_parts, build_silver_trips
from farelake.operators.marts import MART_KEYS, MARTS
from farelake.operators.quality import get_rejected_trips
from farelake.operators.totals import aggregate_totals
from farelake.schema import DATE_PART_COLUMNS
from farelake.session import truncate_lineage, temporary_settings
from farelake.sources.databases import TableStore
from farelake.streaming.inbox import (
    append_to_file_sink,
    append_to_dataset,
    foreach_update_batch,
)

# Use few shuffle partitions: each commits a state store on every batch, and the marts are small.
_MART_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def stream_bronze(
    trips: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append all trips to ``path``, partitioned by pickup day. It may already contain trips."""
    return append_to_dataset(
        add_date_parts(trips), path, DATE_PART_COLUMNS, checkpoint, every
    )


def stream_silver(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append valid, enriched trips to ``path`` by date, and rejected trips to ``quarantine``.

    Each sink has its own query, so both keep exactly-once semantics if either query fails.
    """
    silver_df = build_silver_trips(add_date_parts(trips), zones)
    return [
        append_to_file_sink(
            silver_df, path, ["pickup_date"], f"{checkpoint}/clean", every
        ),
        append_to_file_sink(
            get_rejected_trips(trips, zones),
            quarantine,
            [],
            f"{checkpoint}/rejected",
            every,
        ),
    ]


def stream_marts(
    trips: DataFrame,
    zones: DataFrame,
    target: TableStore,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the three marts in ``target`` without rereading earlier batches.

    Running totals are kept in Spark's state store. The first batch overwrites any existing marts in
    the target, and later batches upsert only the changed rows.
    """
    keys = ["mart", *MART_KEYS]
    stack_exprs = (
        expr
        for mart in MARTS
        for expr in (
            F.lit(mart.name),
            *(k if k in mart.keys else F.lit(None) for k in MART_KEYS),
        )
    )
    stacked_df = build_silver_trips(trips, zones).select(
        F.stack(F.lit(len(MARTS)), *stack_exprs).alias(*keys), "fare_amount"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = truncate_lineage(batch_df)
        marts = {
            mart: mart.from_totals(totals_df.where(F.col("mart") == mart.name))
            for mart in MARTS
        }
        write_marts = upsert_marts if batch_id else publish_marts
        write_marts(marts, target)

    with temporary_settings(trips.sparkSession, _MART_STATE_SETTINGS):
        return foreach_update_batch(
            aggregate_totals(stacked_df, *keys), upsert_batch, checkpoint, every
        )
