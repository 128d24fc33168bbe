"""Test that the salted join matches a regular join and spreads hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from farelake.llm.hot_keys import join_salted
from tests.llm.corpora import to_multiset

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def shuffling(spark):
    """Create a session without auto-broadcast or partition coalescing, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.fixture(scope="module")
def lookup(shuffling):
    return shuffling.range(0, ROW_COUNT, 2).selectExpr(
        "id AS key", "id % 4 AS kind", "-id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_regular_join_with_more_hot_keys_than_partitions(
    shuffling, lookup, how
):
    key_expr = "CASE WHEN id < 9000 THEN id % 30 WHEN id < 11000 THEN id END AS key"
    df = shuffling.range(ROW_COUNT).selectExpr(key_expr, "id % 4 AS kind", "id")
    join_keys = ["key", "kind"]
    assert to_multiset(join_salted(df, lookup, join_keys, "id", how)) == to_multiset(
        df.join(lookup, join_keys, how)
    )


@pytest.mark.parametrize(
    ("readers", "salt"), [(1, "id"), (48, "NULL")], ids=["copies", "repeats"]
)
def test_hot_key_is_split_across_partitions(shuffling, lookup, readers, salt):
    ids_df = shuffling.range(ROW_COUNT, numPartitions=readers)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", f"{salt} AS salt")
    partition_sizes = to_multiset(
        join_salted(skewed_df, lookup, ["key"], "salt", "left"), F.spark_partition_id()
    )
    assert (
        partition_sizes.total() == ROW_COUNT
        and max(partition_sizes.values()) < ROW_COUNT / 5
    )


def test_empty_input_returns_no_rows(shuffling, lookup):
    empty_df = shuffling.range(0).selectExpr("id AS key", "id")
    assert join_salted(empty_df, lookup, ["key"], "id").collect() == []
