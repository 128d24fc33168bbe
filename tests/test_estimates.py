"""Check that sketch and sample estimates match exact results within their error bounds."""

import math
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.analytics.estimates import approx_heavy_routes, sample_parquet_rows
from farelake.plans import estimates
from farelake.plans.inputs import read_silver
from farelake.schema import DROPOFF_TIME, PICKUP_TIME
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module", params=["odd_tables", "medium_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(spark, data_dir):
    return read_silver(spark, data_dir).collect()


def test_approx_quantiles_are_within_rank_error(spark, data_dir, trips):
    groups = defaultdict(lambda: defaultdict(list))
    for row in trips:
        group = groups[row.pickup_borough, row.pickup_hour]
        group["fare"].append(row.fare_amount)
        group["minutes"].append(
            (row[DROPOFF_TIME] - row[PICKUP_TIME]).total_seconds() / 60
        )
    result_df = estimates.approx_fare_quantiles(spark, data_dir)
    assert result_df.count() == len(groups)
    for row in result_df.collect():
        for column in result_df.columns[3:]:
            percentile, measure = column[1:].split("_")
            values = np.array(groups[row.pickup_borough, row.pickup_hour][measure])
            rank = int(percentile) / 100 * len(values)
            tolerance = 0.001 * len(values) + 1
            assert row.total_trips == len(values)
            assert (values < row[column]).sum() <= rank + tolerance
            assert (values <= row[column]).sum() >= rank - tolerance


def test_approx_distinct_routes_are_within_five_percent(spark, data_dir, trips):
    routes = defaultdict(list)
    for row in trips:
        for month in (row.pickup_date.replace(day=1), None):
            routes[row.pickup_borough, month].append(
                (row.pulocationid, row.dolocationid)
            )
    result = estimates.approx_distinct_routes(spark, data_dir).collect()
    assert len(result) == len(routes)
    for borough, month, total_trips, estimate in result:
        assert total_trips == len(routes[borough, month])
        assert estimate == pytest.approx(
            len(set(routes[borough, month])), rel=0.05, abs=2
        )


@pytest.mark.parametrize("share, shards", [(0.002, 16), (0.005, 1)])
def test_heavy_hitters_include_frequent_routes_and_exclude_rare(
    spark, data_dir, trips, share, shards
):
    exact_counts = Counter((row.pulocationid, row.dolocationid) for row in trips)
    result = approx_heavy_routes(read_silver(spark, data_dir), share, shards).collect()
    approx_counts = {row[:2]: row.estimated_trips for row in result}
    threshold = share * len(trips)
    assert len(approx_counts) == len(result)
    assert {
        route for route, count in exact_counts.items() if count >= threshold
    } <= approx_counts.keys()
    assert all(exact_counts[route] >= threshold / 2 for route in approx_counts)
    assert all(
        abs(exact_counts[route] - estimate) <= threshold / 4
        for route, estimate in approx_counts.items()
    )
    assert {row.all_trips for row in result} == {len(trips)}


def test_sampled_hourly_demand_is_within_error_bounds(spark, data_dir, trips):
    result = sorted(estimates.sampled_hourly_demand(spark, data_dir).collect())
    assert [row.pickup_hour for row in result] == [*range(24)]
    for hour, sample_size, estimate, margin, mean in result:
        fares = np.array([row.fare_amount for row in trips if row.pickup_hour == hour])
        assert estimate == 10 * sample_size
        assert margin == pytest.approx(19.6 * math.sqrt(0.9 * sample_size))
        assert abs(estimate - len(fares)) <= 15 * math.sqrt(len(fares))
        assert (mean is None) == (sample_size == 0)
        if sample_size >= 30:
            assert abs(mean - fares.mean()) <= 6 * fares.std() / math.sqrt(sample_size)


def test_sample_depends_on_seed_not_file_splits(spark, medium_tables):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    sample_df = estimates.sampled_hourly_demand(spark, medium_tables, seed=7)
    assert_same_rows(
        estimates.sampled_hourly_demand(small_split_session, medium_tables, seed=7),
        sample_df,
    )
    other_seed_df = estimates.sampled_hourly_demand(spark, medium_tables, seed=8)
    assert sorted(other_seed_df.collect()) != sorted(sample_df.collect())


def test_partitions_with_same_file_name_are_sampled_independently(spark, tmp_path):
    path = str(tmp_path / "two words")
    df = spark.range(4000, numPartitions=1).selectExpr(
        "id DIV 100 AS day", "id % 100 AS place"
    )
    df.write.parquet(path, partitionBy="day")
    sample = sample_parquet_rows(spark.read.parquet(path), path, seed=1).collect()
    assert 300 <= len(sample) <= 500
    assert max(Counter(row.place for row in sample).values()) <= 15
    copy_path = str(shutil.copytree(path, tmp_path / "elsewhere"))
    assert_same_rows(
        sample_parquet_rows(spark.read.parquet(copy_path), copy_path, seed=1), sample
    )
