"""Strategies for distributing the rows of a partitioned dataset across write tasks."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from farelake.operators.joins import join_null_safe
from farelake.sources.quoting import identifier

# Takes a DataFrame and its partition columns.
PartitionStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]

MIN_ROWS_PER_WRITER = 100_000
ROWS_PER_BLOCK = 500_000

# monotonically_increasing_id() stores the row number within a task in the lower 33 bits.
_IDS_PER_TASK = 1 << 33


def rebalanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns to reduce the file count. AQE splits large partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def salted(
    rows: DataFrame,
    partition_by: Sequence[str],
    min_rows_per_lane: int = MIN_ROWS_PER_WRITER,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Salt partitions that hold more than one core's share of the rows, then rebalance.

    AQE detects skew by size in bytes, so it misses skewed partitions that compress well. This
    strategy counts rows in a first pass over the partition columns. The salt is a hash of the row's
    values and its input partition ID. This spreads both a single task's rows and duplicates read
    by different tasks, and is deterministic across retries.

    To skip the first pass, supply ``tally`` with a ``count`` column at partition grain or finer.
    """
    if not partition_by:
        return rows
    rows_per_core = F.sum("count").over(
        Window.partitionBy()
    ) / _get_default_parallelism(rows)
    num_salts = F.ceil(
        F.col("count") / F.greatest(rows_per_core, F.lit(min_rows_per_lane))
    )
    if tally is None:
        counts = rows.groupBy(*partition_by).count()
    else:
        counts = tally.groupBy(*partition_by).agg(F.sum("count").alias("count"))
    # Safe to broadcast: there are always fewer skewed partitions than cores.
    skewed = F.broadcast(
        counts.select(*partition_by, num_salts.alias("_lanes")).where("_lanes > 1")
    )
    return (
        join_null_safe(rows, skewed, partition_by, "left")
        .withColumn(
            "_lane",
            F.pmod(
                F.xxhash64(F.spark_partition_id(), *_get_hashable_columns(rows)),
                "_lanes",
            ),
        )
        .transform(rebalanced, [*partition_by, "_lane"])
        .drop("_lanes", "_lane")
    )


def in_blocks(
    scan: DataFrame, partition_by: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Rebalance by partition columns, salted with each row's block index within its scan task.

    AQE splits skewed partitions only at map task boundaries. This also splits a single task's
    output, without a counting pass. The input must be a file scan with no upstream shuffle, so that
    a retried task reads its rows in the same order.
    """
    salt = F.floor(F.monotonically_increasing_id() % _IDS_PER_TASK / rows_per_block)
    return rebalanced(scan.withColumn("_lane", salt), [*partition_by, "_lane"]).drop(
        "_lane"
    )


def in_place(rows: DataFrame, _: Sequence[str]) -> DataFrame:
    """Return ``rows`` without a shuffle. Use when each input file holds a single partition."""
    return rows


def spread_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Distribute whole partitions across all cores, for aggregates with few rows per partition.

    File creation dominates these writes, and size-based coalescing would leave it to a single task.
    The key is hashed so Spark does not optimize away the shuffle after a groupBy on the same columns.
    """
    return rows.repartition(_get_default_parallelism(rows), F.xxhash64(*partition_by))


def round_robin(
    num_writers: int, rows_per_task: int = ROWS_PER_BLOCK
) -> PartitionStrategy:
    """Return a strategy that spreads each partition over ``num_writers`` tasks, one file per task.

    Rows are counted first, and partitions are hashed into enough writer groups to give each task
    about ``rows_per_task`` rows. Rows are assigned by position, so the input must have a
    deterministic order, as for ``in_blocks``.
    """

    def distribute_rows(scan: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        num_groups = (
            math.ceil(scan.count() / (num_writers * rows_per_task))
            if partition_by
            else 1
        )
        if num_groups <= 1:
            return scan.repartition(num_writers)
        group_id = F.pmod(F.xxhash64(*partition_by), F.lit(num_groups))
        writer_offset = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(num_writers)
        )
        return (
            scan.withColumn(
                "_writer", (group_id * num_writers + writer_offset).cast("int")
            )
            .repartitionById(num_groups * num_writers, "_writer")
            .drop("_writer")
        )

    return distribute_rows


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    """Return atomic, non-variant columns. Spark cannot hash maps or variants, even in a struct."""
    return [
        identifier(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
    ]


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
