"""Join helpers that check a DataFrame's size before broadcasting it.

Above the thresholds they fall back to a shuffle join, where adaptive query execution handles skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import truncate_lineage

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 1_000_000
MAX_PUSHDOWN_KEYS = 500


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored lookup if Spark's size estimate is at most ``max_bytes``."""
    size_bytes = int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(lookup) if size_bytes <= max_bytes else lookup


def measured(summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow aggregate and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark cannot estimate the size of an aggregate in advance. Without the hint, it would shuffle
    all the trips before finding that the other side of the join fits in memory.
    """
    materialized = truncate_lineage(summary)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, max_pushdown_keys: int = MAX_PUSHDOWN_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows using the single-column DataFrame ``keys``.

    Small key sets use predicate pushdown so the scan can skip row groups; larger ones use joins.
    """
    (key_column,) = keys.columns
    key_values = [row[key_column] for row in keys.take(max_pushdown_keys + 1)]
    if len(key_values) > max_pushdown_keys:
        keys, condition = keys.toDF("_key"), F.col(key_column) == F.col("_key")
        return df.join(keys, condition, "left_semi"), df.join(
            keys, condition, "left_anti"
        )
    is_matched = F.col(key_column).isin(key_values)
    return df.where(is_matched), df.where(~F.coalesce(is_matched, F.lit(False)))
