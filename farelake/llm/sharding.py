"""Sharding by consistent hashing with bounded loads, using only DataFrame operations.

Each shard has many virtual nodes on the hash ring. A row is assigned to the first node clockwise
from its key's hash whose shard has spare capacity. Rows are processed one arc at a time, where an
arc is the hash range ending at a node, so the clockwise traversal only needs row counts per arc.
The result, a few row number ranges per arc, is joined back to the rows.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    rename_columns_by_position,
    create_literal_df,
    stored,
    text_or_empty,
)
from farelake.llm.hot_keys import join_salted

MAX_RING_NODES = 1 << 18

# Ring positions use 62 bits so that the arc wrapping around the ring does not overflow a long.
_RING_BITS = 62
_PLACEMENT_SCHEMA = (
    "task: int, node: int, low: long, high: long, shard: int, first_slot: long"
)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    virtual_nodes: int = 256,
    slack: float = 0.0,
    group: Column | None = None,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a contiguous, zero-based ``slot`` within it.

    A shard holds at most ``1 + slack`` times its even share of rows; with no slack, row counts
    differ by at most one. Adding a shard reassigns its share of the rows and few others.

    Rows are keyed by id and text. If ``group`` is given, it is used as the key instead, and
    multi-row groups are placed before single rows, so a group is only split if it does not fit.
    Nulls are valid keys. Duplicate rows each get their own slot. Input columns named ``shard`` or
    ``slot`` are replaced, and all others are preserved.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"A ring has 1 to {MAX_RING_NODES} nodes, and no negative slack"
        )
    spark = docs.sparkSession
    ring_df = _build_hash_ring(spark, num_shards, virtual_nodes)
    numbered_df = _sort_and_number_rows(
        _assign_ring_nodes(
            _with_ring_position(docs, group), ring_df, num_shards * virtual_nodes
        )
    )

    # The rows are sorted, so there are at most two batches per node plus one per partition.
    batches = numbered_df.groupBy("task", "single", "node").agg(
        F.min("number").alias("low"), F.count("*").alias("rows")
    )
    batches = sorted(batches.collect(), key=lambda batch: batch.low)
    capacities = shard_capacities(
        sum(batch.rows for batch in batches), num_shards, slack
    )
    placements = _place_batches_on_ring(
        batches, ring_df.orderBy("end", "node").collect(), capacities
    )
    placements = F.broadcast(create_literal_df(spark, placements, _PLACEMENT_SCHEMA))

    row_number = F.col("number")
    assigned_df = numbered_df.join(placements, ["task", "node"]).where(
        "number >= low AND number < high"
    )
    input_columns = [
        F.col(temp_name).alias(name)
        for temp_name, name in zip(
            rename_columns_by_position(docs).columns, docs.columns
        )
        if name.lower() not in ("shard", "slot")
    ]
    slot = F.col("first_slot") + row_number - F.col("low")
    return assigned_df.select(*input_columns, "shard", slot.alias("slot"))


def shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _ring_position(*key_columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key_columns), 64 - _RING_BITS)


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return each node's ``shard`` and arc ``(start, end]``. The first arc has a negative start."""
    node = F.col("id")
    ring_window = Window.partitionBy(F.lit(0)).orderBy("end", "node")
    nodes_df = spark.range(num_shards * virtual_nodes, numPartitions=1).select(
        node.cast("int").alias("node"),
        (node % num_shards).cast("int").alias("shard"),
        _ring_position(node % num_shards, F.floor(node / num_shards)).alias("end"),
    )
    unbounded_window = ring_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    wraparound_start = F.max("end").over(unbounded_window) - (1 << _RING_BITS)
    return nodes_df.withColumn(
        "start", F.coalesce(F.lag("end").over(ring_window), wraparound_start)
    )


def _with_ring_position(docs: DataFrame, group: Column | None) -> DataFrame:
    """Add the ring ``position``, a ``tie_break`` hash and a ``single`` flag for ungrouped rows."""
    key_columns = [F.col("doc_id"), text_or_empty()] if group is None else [group]
    df = docs.select("*", _ring_position(*key_columns), F.xxhash64("doc_id"))
    df = df.toDF(*rename_columns_by_position(docs).columns, "position", "tie_break")
    if group is None:
        return df.withColumn("single", F.lit(True))
    df = stored(df, "ring-positions")
    group_counts_df = df.groupBy("position").count().where("count > 1")
    joined_df = join_salted(df, group_counts_df, ["position"], "tie_break", "left")
    return joined_df.withColumn("single", F.col("count").isNull())


def _assign_ring_nodes(df: DataFrame, ring_df: DataFrame, num_nodes: int) -> DataFrame:
    """Add the ``node`` whose arc contains each row, using an equi-join on fixed-width ring sectors."""
    ring_size = 1 << _RING_BITS
    shift = _RING_BITS - num_nodes.bit_length()
    start, end = F.col("start"), F.col("end")
    arcs_df = ring_df.select("node", start, end).union(
        ring_df.where(start < 0).select("node", start + ring_size, end + ring_size)
    )
    sectors = F.explode(
        F.sequence(F.shiftright(start, shift), F.shiftright(end, shift))
    )
    return (
        df.withColumn("sector", F.shiftright("position", shift))
        .join(F.broadcast(arcs_df.withColumn("sector", sectors)), "sector")
        .where("position > start AND position <= end")
        .drop("sector", "start", "end")
    )


def _sort_and_number_rows(df: DataFrame) -> DataFrame:
    """Sort rows and add a ``number``, increasing across partitions (``task``) and contiguous in each.

    The input partition id is the last sort key so that range partitioning can split even identical
    rows. The result is materialised because a retry could otherwise assign different numbers.
    """
    sort_keys = ["single", "node", "position", "tie_break", "reader"]
    return (
        df.withColumn("reader", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"task": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
        .drop("position", "tie_break", "reader", "count")
        .transform(stored, "shard-queue")
    )


def _place_batches_on_ring(
    batches: Sequence[Row], ring: Sequence[Row], capacities: Sequence[int]
) -> Iterator[dict[str, int]]:
    """Assign each batch to its node, overflowing to the next nodes whose shards have capacity."""
    index_by_node = {node.node: index for index, node in enumerate(ring)}
    shard_by_index = [node.shard for node in ring]
    loads = [0] * len(capacities)
    for batch in batches:
        low, end, index = batch.low, batch.low + batch.rows, index_by_node[batch.node]
        while low < end:
            shard = shard_by_index[index % len(ring)]
            high = min(end, low + capacities[shard] - loads[shard])
            if high > low:
                yield {
                    "task": batch.task,
                    "node": batch.node,
                    "low": low,
                    "high": high,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
            loads[shard] += high - low
            low, index = high, index + 1
