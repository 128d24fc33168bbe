"""Tests for the physical plan properties that determine how queries scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small, measured, split_by_keys
from farelake.plans import (
    audits,
    demand,
    estimates,
    fares,
    fleet,
    marts,
    revenue,
    serving,
    steps,
)
from farelake.plans.catalogue import get_module_queries
from farelake.plans.inputs import read_silver, read_trips_and_zones
from tests.comparing import assert_same_rows

REPORTS = {
    name: query
    for module in (steps, marts, audits, revenue, fares, demand, fleet, estimates)
    for name, query in get_module_queries(module).items()
}


@pytest.fixture(scope="module")
def cautious(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_and_enrichment_do_not_shuffle(cautious, small_tables, plan_of):
    plan = plan_of(read_silver(cautious, small_tables))
    assert plan.count("BroadcastHashJoin") == 3
    assert "Exchange hashpartitioning" not in plan


def test_mart_uses_column_pruning_and_predicate_pushdown(spark, small_tables, plan_of):
    plan = plan_of(marts.zone_performance(spark, small_tables), "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(tpep.*)>", plan)
    assert len(read_schema.split(",")) == 8
    for pushed_filter in (
        "GreaterThan(fare_amount,0.0)",
        "LessThanOrEqual(passenger_count,6)",
    ):
        assert pushed_filter in plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(cautious, odd_tables, plan_of, name):
    plan = plan_of(REPORTS[name](cautious, odd_tables))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    "query", [serving.serve_mart_pages, serving.mart_pages_as_json]
)
def test_page_requests_are_not_shuffled(cautious, odd_tables, plan_of, query):
    assert "Exchange hashpartitioning" not in plan_of(query(cautious, odd_tables))


@pytest.mark.parametrize("check", [broadcast_if_small, measured])
def test_join_falls_back_to_shuffle_above_broadcast_threshold(
    cautious, small_tables, plan_of, check
):
    trips_df, zones_df = read_trips_and_zones(cautious, small_tables)
    broadcast_join_df, shuffle_join_df = (
        trips_df.join(lookup_df, F.col("pulocationid") == F.col("locationid"))
        for lookup_df in (check(zones_df), check(zones_df, 10))
    )
    assert "Broadcast" in plan_of(broadcast_join_df)
    assert "Broadcast" not in plan_of(shuffle_join_df)
    assert broadcast_join_df.count() == shuffle_join_df.count()


@pytest.mark.parametrize("max_pushed_keys", [1, 100])
def test_split_by_keys_returns_same_rows_with_filter_or_join(
    spark, plan_of, max_pushed_keys
):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "a"), (4, None)], "n int, name string"
    )
    keys_df = spark.createDataFrame([("a",), ("z",)], "name string")
    matched_df, unmatched_df = split_by_keys(df, keys_df, max_pushed_keys)
    assert ("Join" in plan_of(matched_df)) == (max_pushed_keys == 1)
    assert_same_rows(matched_df, [(1, "a"), (3, "a")])
    assert_same_rows(unmatched_df, [(2, "b"), (4, None)])


def test_duplicate_detection_uses_single_scan_and_partial_aggregation(
    cautious, small_tables, plan_of
):
    plan = plan_of(audits.repeated_trips(cautious, small_tables))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "partial_count" in plan.rsplit("Exchange", 1)[1]
