"""Test that consistent hashing bounds shard loads and moves few rows when resharding."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelake.llm.sharding import assign_shards
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    with_clashing_columns,
)

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(3000)]


def count_rows_per_shard(sharded_df):
    """Return the row count per shard, asserting that each shard's slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, make_edge_case_documents())
    ).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(docs, 4)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "source",
        *CLASHING_COLUMNS,
        "shard",
        "slot",
    ]
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs.drop("shard")
    )
    assert count_rows_per_shard(sharded_df) == {0: 5, 1: 5, 2: 4, 3: 4}
    assert not {"Python", "Arrow", "ExistingRDD"} & set(
        get_physical_plan(sharded_df).split()
    )


@pytest.mark.parametrize(("slack", "room"), [(0.0, 100), (0.25, 125), (4.0, 500)])
def test_assignments_match_sequential_insertion(spark, slack, room):
    num_shards = 5
    virtual_nodes = 3
    docs = create_documents_df(spark, ROWS[:500])
    position_expr = "shiftrightunsigned(xxhash64({}), 2)".format
    nodes_df = spark.range(num_shards * virtual_nodes)
    ring = sorted(
        nodes_df.selectExpr(position_expr("id % 5, id DIV 5"), "id").collect()
    )
    insertions = []
    for position, doc_id in docs.selectExpr(
        position_expr("doc_id, text"), "doc_id"
    ).collect():
        ring_index = next((i for i, (end, _) in enumerate(ring) if end >= position), 0)
        insertions.append((ring[ring_index][1], position, ring_index, doc_id))

    expected, loads = Counter(), Counter()
    for _, _, ring_index, doc_id in sorted(insertions):
        candidate_shards = (
            node % num_shards for _, node in ring[ring_index:] + ring[:ring_index]
        )
        shard = next(shard for shard in candidate_shards if loads[shard] < room)
        expected[doc_id, shard, loads[shard]] += 1
        loads[shard] += 1
    sharded_df = assign_shards(docs, num_shards, virtual_nodes, slack)
    assert to_multiset(sharded_df, "doc_id", "shard", "slot") == expected


def test_adding_a_shard_moves_few_rows(spark):
    before_df, after_df = (
        assign_shards(create_documents_df(spark, ROWS), num_shards)
        for num_shards in (16, 17)
    )
    moved = to_multiset(before_df, "doc_id", "shard") - to_multiset(
        after_df, "doc_id", "shard"
    )
    assert len(moved) < 0.16 * len(ROWS)
    assert set(count_rows_per_shard(after_df).values()) == {176, 177}


def test_groups_are_colocated_unless_oversized(spark):
    rows = [(doc_id, f"pair {doc_id // 2}") for doc_id in range(200)] + ROWS[200:1600]
    sharded_df = assign_shards(create_documents_df(spark, rows), 8, group=F.col("text"))
    assert sharded_df.select("text", "shard").distinct().count() == 100 + 1400

    hot_key_df = assign_shards(
        create_documents_df(spark, rows + [(None, None)] * 800), 8, group=F.col("text")
    )
    assert set(count_rows_per_shard(hot_key_df).values()) == {300}


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(create_documents_df(spark, []), 16).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), 0)
