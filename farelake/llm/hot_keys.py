"""Salted join for skewed keys, such as the digest of a heavily duplicated text.

Adaptive query execution does not split a hot key if the other side is aggregated on that key. It
also detects skew by size in bytes, so it misses large numbers of rows that compress well.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.corpus import get_shuffle_partitions

ROWS_PER_SALT_BUCKET = 256


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join of ``df`` to a ``lookup_df`` with few rows per key.

    A single-column scan counts the values of the first join key. The most frequent values, up to
    the number of shuffle partitions, are broadcast as hot keys, so any other key holds less than
    one partition's share of rows. Hot-key rows are assigned to salt buckets by ``salt_col`` and
    input partition id, which also spreads identical rows. The matching ``lookup_df`` rows are
    replicated to every bucket. Null keys never match, as in a regular join.
    """
    key = join_keys[0]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    count = F.col("count")
    hot_keys_df = F.broadcast(
        df.groupBy(key)
        .count()
        .where(count > ROWS_PER_SALT_BUCKET)
        .orderBy(count.desc(), key)
        .limit(num_partitions)
        .select(
            key,
            F.least(F.ceil(count / ROWS_PER_SALT_BUCKET), F.lit(num_partitions)).alias(
                "lanes"
            ),
        )
    )
    num_buckets = F.coalesce("lanes", F.lit(1))
    row_salt = F.pmod(F.xxhash64(salt_col, F.spark_partition_id()), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted_df, replicated_df = (
        side_df.join(hot_keys_df, key, "left").withColumn("lane", salt).drop("lanes")
        for side_df, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return salted_df.join(replicated_df, [*join_keys, "lane"], how).drop("lane")
