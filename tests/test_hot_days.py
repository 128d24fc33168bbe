"""Data skew tests: a hot date partition must not go to one write task, which would sort it all."""

import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from farelake.jobs import bronze, reload, silver
from farelake.schema import CHARGE_COLUMNS, PICKUP_TIME
from farelake.session import (
    OPEN_FILES_PER_TASK,
    MAX_OPEN_WRITERS_KEY,
    temporary_settings,
    unsorted_writes,
)
from farelake.streaming import layers
from farelake.streaming.inbox import await_all, read_trip_stream
from tests import samples
from tests.comparing import assert_same_rows
from tests.task_memory import task_metrics, writer_memory


@pytest.fixture
def session(spark):
    """Return a session with small partitions, so a few megabytes simulate a large batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    return session


def create_hot_day_stream(session, input_dir):
    """Write and stream four files of synthetic trips that differ only in their charges."""
    ids_df = session.range(120_000, numPartitions=4)
    trips_df = ids_df.crossJoin(
        F.broadcast(samples.create_df(session, [samples.trip()]))
    )
    charges = {name: F.rand(seed) + 1 for seed, name in enumerate(CHARGE_COLUMNS)}
    trips_df.withColumns(charges).drop("id").write.parquet(str(input_dir))
    return read_trip_stream(session, str(input_dir))


def count_rows_per_file(directory):
    return [pq.read_metadata(file).num_rows for file in directory.rglob("part-*")]


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_bronze_stream_splits_hot_partition_across_writers(session, tmp_path):
    trips_df = create_hot_day_stream(session, tmp_path / "inbox")
    output_dir = tmp_path / "output"
    await_all(
        layers.stream_bronze(trips_df, str(output_dir), str(tmp_path / "checkpoint"))
    )
    assert count_rows_per_file(output_dir) == [30_000] * 4


def test_silver_stream_splits_hot_partition_across_writers(session, tmp_path):
    trips_df = create_hot_day_stream(session, tmp_path / "inbox")
    zones_df = samples.create_zones_df(session)
    paths = [str(tmp_path / name) for name in ("output", "quarantine", "checkpoint")]
    await_all(layers.stream_silver(trips_df, zones_df, *paths))
    assert count_rows_per_file(tmp_path / "output") == [30_000] * 4


def test_bronze_stream_does_not_buffer_hot_partition(session, tmp_path):
    trips_df = create_hot_day_stream(session, tmp_path / "inbox")
    output_dir = tmp_path / "output"
    with writer_memory(session, tmp_path / "events") as memory_peaks:
        await_all(
            layers.stream_bronze(
                trips_df, str(output_dir), str(tmp_path / "checkpoint")
            )
        )
    assert set(memory_peaks) == {0} and sum(count_rows_per_file(output_dir)) == 120_000


def test_unsorted_writes_preserves_configured_max_open_writers(session):
    session.conf.set(MAX_OPEN_WRITERS_KEY, 0)
    with unsorted_writes(session):
        assert session.conf.get(MAX_OPEN_WRITERS_KEY) == "0"


def test_silver_stream_does_not_buffer_hot_partition_arriving_after_start(
    session, tmp_path
):
    input_dir = tmp_path / "inbox"
    zones_df = samples.create_zones_df(session)
    input_dir.mkdir()
    create_hot_day_stream(session, tmp_path / "waiting")
    paths = [str(tmp_path / name) for name in ("output", "quarantine", "checkpoint")]
    trips_df = read_trip_stream(session, str(input_dir))
    queries = layers.stream_silver(trips_df, zones_df, *paths, every="1 second")
    try:
        with writer_memory(session, tmp_path / "events") as memory_peaks:
            queries[0].processAllAvailable()
            (tmp_path / "waiting").rename(input_dir / "day")
            wait_until(lambda: (tmp_path / "checkpoint/clean/commits/0").exists())
    finally:
        for query in queries:
            query.stop()
    assert (
        set(memory_peaks) == {0}
        and sum(count_rows_per_file(tmp_path / "output")) == 120_000
    )
    wait_until(lambda: session.conf.get(MAX_OPEN_WRITERS_KEY, None) is None)


def test_failed_silver_stream_raises_and_restores_session_config(session, tmp_path):
    input_dir = tmp_path / "inbox"
    zones_df = samples.create_zones_df(session)
    input_dir.mkdir()
    # Simulate a corrupt Parquet file.
    (input_dir / "broken.parquet").write_text("not Parquet at all")
    paths = [str(tmp_path / name) for name in ("output", "quarantine", "checkpoint")]
    with pytest.raises(StreamingQueryException):
        await_all(
            layers.stream_silver(
                read_trip_stream(session, str(input_dir)), zones_df, *paths
            )
        )
    wait_until(lambda: session.conf.get(MAX_OPEN_WRITERS_KEY, None) is None)


def test_bronze_batch_write_does_not_buffer_hot_partition(session, tmp_path):
    create_hot_day_stream(session, tmp_path / "source")
    trips_df = session.read.parquet(str(tmp_path / "source"))
    root = tmp_path / "lake"
    with writer_memory(session, tmp_path / "events") as memory_peaks:
        bronze.write_bronze_trips(trips_df, str(root))
    assert set(memory_peaks) == {0} and sum(count_rows_per_file(root)) == 120_000


def test_writes_one_file_per_partition_beyond_open_file_limit(session, tmp_path):
    num_days = 2 * OPEN_FILES_PER_TASK
    ids_df = session.range(5 * num_days, numPartitions=1)
    trips_df = ids_df.crossJoin(
        F.broadcast(samples.create_df(session, [samples.trip()]))
    )
    pickup = F.timestamp_add("day", F.col("id") % num_days, PICKUP_TIME)
    bronze.write_bronze_trips(
        trips_df.withColumn(PICKUP_TIME, pickup).drop("id"), str(tmp_path)
    )
    assert count_rows_per_file(tmp_path) == [5] * num_days


def reload_clean_trips(lake):
    reload.run_stages(reload.build_downstream_stages(lake)[:1], lake, "reload")


def test_reload_cleans_hot_partition_without_buffering(
    spark, zones, new_database, tmp_path
):
    lake = reload.Lake(str(tmp_path / "lake"), new_database(), new_database())
    create_hot_day_stream(spark, tmp_path / "source")
    bronze.land(spark.read.parquet(str(tmp_path / "source")), zones, lake.root)
    with task_metrics(spark, tmp_path / "events") as tasks:
        reload_clean_trips(lake)
    assert {task["Peak On Heap Execution Memory"] for task in tasks} == {0}
    assert lake.silver.read(silver.TRIPS_CLEANED).count() == 120_000
    assert spark.conf.get(MAX_OPEN_WRITERS_KEY, None) is None


@pytest.mark.parametrize("empty", [False, True])
def test_reload_preserves_edge_case_trips_when_partitions_exceed_open_file_limit(
    spark, zones, new_database, tmp_path, empty
):
    lake = reload.Lake(str(tmp_path / "lake"), new_database(), new_database())
    pickups = (
        datetime(2024, 6, 1) + timedelta(days) for days in range(OPEN_FILES_PER_TASK)
    )
    trips = (
        [] if empty else [*map(samples.trip, pickups), *samples.make_edge_case_trips()]
    )
    bronze.land(samples.create_df(spark, trips), zones, lake.root)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        reload_clean_trips(lake)
    expected_df = samples.create_silver_df(spark, trips)
    assert_same_rows(
        lake.silver.read(silver.TRIPS_CLEANED).select(expected_df.columns), expected_df
    )
