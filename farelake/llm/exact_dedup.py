"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is a run of (digest, witness, best id, count) entries, where ``witness`` guards
against hash collisions. Each round shuffles and merges ``fan_in`` adjacent runs, as in a binomial
tree, until one run remains. Entries are merged only if both digest and witness match, keeping the
smallest identifier. A merged run is partitioned by digest across all tasks, so no task holds an
entire run, and even a text that makes up a third of the table contributes only one entry per run.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_one_row_per_key,
    stored,
    texts,
)
from farelake.llm.hot_keys import join_salted

FAN_IN = 4

_DEDUP_KEY = ["digest", "witness"]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_exact_duplicates(
    docs_df: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    keep_largest: bool = False,
    fan_in: int = FAN_IN,
    compare_texts: bool = False,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Among rows with equal normalised text, the one with the smallest id is kept, or the largest with
    ``keep_largest``. Digest matches are verified by text length and SHA-256. With ``compare_texts``
    they are verified by the full text, which is then shuffled in every round.

    Null and empty texts form one group. A null id is kept only if its group has no other id.
    Identical rows each count towards ``group_size`` and get the same result.
    """
    normalised_df = texts(docs_df).withColumn("text", normalise(F.col("text")))
    return _assign_duplicate_groups(
        normalised_df, keep_largest, fan_in, compare_texts, digest
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    keep_largest: bool = False,
) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, unchanged and with all its columns.

    Identical rows are reduced to one. Ties on id are broken by the hash of the original text.
    """
    normalised_df = select_keyed_texts(docs_df).withColumn(
        "text", normalise(F.col("text"))
    )
    canonical_df = _assign_duplicate_groups(normalised_df, keep_largest).where("kept")
    keys_df = canonical_df.groupBy("text_sha256").agg(
        F.min(F.struct(DOCUMENT_KEY)).alias("first")
    )
    return select_one_row_per_key(docs_df, keys_df.select("first.*"))


def _assign_duplicate_groups(
    normalised_df: DataFrame,
    keep_largest: bool,
    fan_in: int = FAN_IN,
    compare_texts: bool = False,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Annotate each row with its duplicate group's metadata and drop ``text``."""
    text = F.col("text")
    doc_id = F.col("doc_id")
    passthrough_cols = normalised_df.drop("text").columns
    hashed_df = normalised_df.withColumn("text_sha256", F.sha2(text, 256))
    collision_check = (
        text if compare_texts else F.concat_ws(":", F.octet_length(text), "text_sha256")
    )
    digests_df = hashed_df.select(
        *passthrough_cols,
        "text_sha256",
        digest(text).alias("digest"),
        collision_check.alias("witness"),
        F.spark_partition_id().alias("run"),
    ).transform(stored, "digests")

    # Bitwise NOT reverses the id order, so taking the minimum also works for keep_largest.
    id_order = F.bitwise_not(doc_id) if keep_largest else doc_id
    sort_key = F.struct(
        doc_id.isNull().alias("missing"), id_order.alias("order"), doc_id
    )
    runs_df = digests_df.select(
        "run", *_DEDUP_KEY, sort_key.alias("best"), F.lit(1).alias("copies")
    )
    max_run_id = digests_df.agg(F.max("run")).first()[0] or 0
    for _ in range(count_merge_rounds(max_run_id + 1, fan_in)):
        runs_df = _merge_adjacent_runs(runs_df, fan_in)

    keep_id = F.when(F.col("copies").isNull(), doc_id).otherwise(F.col("best.doc_id"))
    return join_salted(
        digests_df, runs_df.where("copies > 1"), _DEDUP_KEY, "doc_id", "left"
    ).select(
        *passthrough_cols,
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(doc_id).alias("kept"),
        "text_sha256",
    )


def count_merge_rounds(num_runs: int, fan_in: int) -> int:
    """Return the merge tree's height. A single run still needs one round to be deduplicated."""
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs")
    rounds = 1
    while fan_in**rounds < num_runs:
        rounds += 1
    return rounds


def _merge_adjacent_runs(runs_df: DataFrame, fan_in: int) -> DataFrame:
    """Run one merge round. Spark sorts to find the minimum struct on both sides of the shuffle."""
    parent_run = F.floor(F.col("run") / fan_in).alias("run")
    return runs_df.groupBy(parent_run, *_DEDUP_KEY).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )
