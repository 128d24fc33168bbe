"""Exact percentiles and medians that avoid loading a large group into a single task.

Spark's ``percentile`` and ``median`` hold every value of a group in one executor's memory. These
operators instead count rows in coarse value buckets and keep only the buckets that contain the
target ranks. Buckets that are still too large for one task are split again.

Ranks are 1-based expressions over the ``size`` column, which is the group's row count.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import integer_divide
from farelake.operators.joins import MAX_BROADCAST_ROWS, join_null_safe
from farelake.session import truncate_lineage

MAX_VALUES_PER_TASK = 250_000

_BUCKETS_PER_LOG_UNIT = 16
_BUCKETS_PER_SPLIT = 1024


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each distinct non-null ``value`` per key, with its row count as ``weight``."""
    return (
        df.where(value.isNotNull())
        .groupBy(*keys, value.alias("value"))
        .agg(F.count("*").alias("weight"))
    )


def quartile_rank(quartile: int) -> Column:
    """Return the quartile's rank by the nearest-rank method: ``ceil(quartile * size / 4)``."""
    return integer_divide(quartile * F.col("size") + 3, 4)


def get_values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Column],
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return each group's ``size`` and the value at each named rank, given its ``value_counts``.

    Scans the input once. Best for low-cardinality values, such as fares in cents.
    """
    counts = truncate_lineage(counts)
    values = _init_rank_search(counts)
    if (
        not counts.groupBy(*keys)
        .count()
        .where(F.col("count") > max_values_per_task)
        .isEmpty()
    ):
        values = _narrow_to_rank_buckets(
            values, keys, ranks.values(), max_values_per_task
        )
    return _select_rank_values(values, keys, ranks)


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return each group's ``size`` and the exact ``median`` of a high-cardinality value.

    Scans the input twice, but shuffles only the rows near each group's median.
    """
    ranks = {"lower": quartile_rank(2), "upper": integer_divide(F.col("size"), 2) + 1}
    values = df.select(
        *keys, value.alias("value"), F.lit(1).cast("long").alias("weight")
    )
    values = _init_rank_search(values.dropna(subset="value"))
    candidates = _narrow_to_rank_buckets(
        values, keys, ranks.values(), max_values_per_task
    )
    median = (F.col("lower") + F.col("upper")) / 2
    return _select_rank_values(candidates, keys, ranks).select(
        *keys, "size", median.alias("median")
    )


def _init_rank_search(values: DataFrame) -> DataFrame:
    """Initialize the rank offset ``before`` to 0 and the group ``size`` to null (not yet known)."""
    return values.withColumns(
        {"before": F.lit(0).cast("long"), "size": F.lit(None).cast("long")}
    )


def _narrow_to_rank_buckets(
    values: DataFrame,
    keys: Sequence[str],
    ranks: Iterable[Column],
    max_values_per_task: int,
) -> DataFrame:
    """Keep values in buckets containing the ranks, using log-scale and then equal-width buckets."""
    contains_any_rank = reduce(or_, map(_contains_rank, ranks))
    bucket = F.floor(
        F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT
    )
    while True:
        values, max_bucket_size = _filter_buckets(
            values.withColumn("cell", bucket), keys, contains_any_rank
        )
        if max_bucket_size <= max_values_per_task:
            return values
        values = truncate_lineage(values)
        scaled_value = F.try_divide(
            F.col("value") - F.col("low"), F.col("high") - F.col("low")
        )
        bucket = F.floor(scaled_value * _BUCKETS_PER_SPLIT)


def _filter_buckets(
    values: DataFrame, keys: Sequence[str], predicate: Column
) -> tuple[DataFrame, int]:
    """Return the distinct values in matching buckets and an upper bound on their count per bucket.

    ``before`` is the number of rows in the group that sort below a value's bucket.
    """
    bucket_keys = [*keys, "before", "cell"]
    buckets = values.groupBy(*bucket_keys).agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("entries"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.max("size").alias("size"),
    )
    buckets = truncate_lineage(_add_rank_offsets(buckets, keys, "low").where(predicate))
    splittable_entries = F.when(F.col("low") < F.col("high"), F.col("entries"))
    bucket_count, max_bucket_size = buckets.agg(
        F.count("*"), F.max(splittable_entries)
    ).first()
    buckets = buckets.select(*bucket_keys, "size", "start", "low", "high")
    if bucket_count <= MAX_BROADCAST_ROWS:
        buckets = F.broadcast(buckets)
    candidates = (
        join_null_safe(
            values.select(*bucket_keys, "value", "weight"), buckets, bucket_keys
        )
        .groupBy(*keys, "size", F.col("start").alias("before"), "low", "high", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    return candidates, max_bucket_size or 0


def _select_rank_values(
    values: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    rank_aggs = (
        F.min(F.when(_contains_rank(rank), F.col("value"))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        _add_rank_offsets(values, keys, "value")
        .groupBy(*keys)
        .agg(F.max("size").alias("size"), *rank_aggs)
    )


def _add_rank_offsets(
    df: DataFrame, keys: Sequence[str], sort_column: str
) -> DataFrame:
    """Add the group ``size`` and the rank offset ``start``, the total weight before each row."""
    window = Window.partitionBy(*keys, "before")
    cumulative_weight = F.col("before") + F.sum("weight").over(
        window.orderBy(sort_column)
    )
    return df.withColumns(
        {
            "size": F.coalesce("size", F.sum("weight").over(window)),
            "start": cumulative_weight - F.col("weight"),
        }
    )


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("start")).between(1, F.col("weight"))
