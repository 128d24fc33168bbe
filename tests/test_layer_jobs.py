"""Tests for the batch jobs, from source file ingestion to mart publication."""

import logging
import sqlite3
from contextlib import closing
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.jobs import bronze, gold, reload, silver
from farelake.jobs.recompress import (
    describe_copies,
    recompress_folder,
    recompress_parquet,
)
from farelake.jobs.word_count import run_word_count
from farelake.operators.marts import HOURLY_MART, MARTS
from farelake.operators.summaries import (
    daily_borough_trips,
    rank_hours_in_zone,
    zone_hour_fare,
)
from farelake.schema import DATE_PART_COLUMNS, TRIP_SCHEMA, MissingColumnsError
from farelake.session import SMALL_SCAN_BYTES
from farelake.sources.databases import SqliteDatabase
from farelake.sources.datasets import read_dataset
from farelake.sources.trip_files import converted_name
from tests import samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    APRIL_FILE,
    MARCH_FILE,
    ZONES,
    to_arrow_table,
    to_tuples,
    trip,
    write_parquet_file,
)

TRIPS = samples.make_edge_case_trips(60)
NEWER_TRIPS = [trip("2024-05-01 10:00", route=(5, 1))] * 2


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source files"
    write_parquet_file(to_arrow_table(TRIPS[:30]), source_dir / MARCH_FILE, "zstd")
    write_parquet_file(
        to_arrow_table(TRIPS[30:]), source_dir / APRIL_FILE / "part-0.parquet", "zstd"
    )
    samples.write_zone_csv(source_dir / "zones.csv")
    return source_dir


@pytest.fixture
def lake(tmp_path, new_database):
    return reload.Lake(str(tmp_path / "lake"), new_database(), new_database())


def assert_lake_matches_trips(spark, lake, trips):
    silver_df = samples.create_silver_df(spark, trips)
    assert_same_rows(
        bronze.read_bronze_trips(spark, lake.root).drop(*DATE_PART_COLUMNS),
        to_tuples(trips),
    )
    assert_same_rows(bronze.read_bronze_zones(spark, lake.root), ZONES)
    expected_tables = {
        silver.TRIPS_CLEANED: silver_df,
        silver.ZONE_HOUR_RANKS: rank_hours_in_zone(zone_hour_fare(silver_df)),
        silver.DAILY_COUNTS: daily_borough_trips(silver_df),
    }
    for table, expected_df in expected_tables.items():
        assert_same_rows(
            lake.silver.read(table).select(expected_df.columns), expected_df
        )
    for mart, mart_df in gold.read_marts(lake.gold).items():
        assert_same_rows(mart_df, mart.build(silver_df))


def test_recompression_is_idempotent_and_preserves_sources(spark, source):
    original_bytes = (source / MARCH_FILE).read_bytes()
    write_parquet_file(
        samples.to_legacy_schema([trip(fare=1.5)]),
        source / "old [a+b]_SNAPPY.parquet",
        "gzip",
    )
    write_parquet_file(to_arrow_table([]), source / "empty.parquet", "zstd")
    copies = recompress_folder(spark, str(source))
    assert recompress_folder(spark, str(source)) == copies
    assert sorted(path.name for path in source.glob("*_snappy*")) == copies
    assert (source / MARCH_FILE).read_bytes() == original_bytes
    for copy in copies:
        before, after = (
            pq.read_table(source / n) for n in (copy.replace("_snappy", ""), copy)
        )
        assert after.equals(before)
    stats_by_file = {
        row.source_file: row for row in describe_copies(spark, str(source)).collect()
    }
    assert stats_by_file["old [a+b]_SNAPPY.parquet"][2:] == ("snappy", 1, 150)
    assert stats_by_file[MARCH_FILE][2:4] == ("snappy", 30)
    assert stats_by_file["empty.parquet"][3:] == (0, 0)


def test_recompression_batches_sources_with_same_schema(spark, tmp_path):
    sources = {
        f"tripdata_2024-03_{n:03}.parquet": to_arrow_table(TRIPS[n::20])
        for n in range(20)
    }
    for name, table in sources.items():
        write_parquet_file(table, tmp_path / name, "zstd")
    write_parquet_file(
        to_arrow_table(NEWER_TRIPS), tmp_path / converted_name(MARCH_FILE)
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "many sources")
    try:
        recompress_folder(spark, str(tmp_path))
        copies = recompress_folder(spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("many sources"))
        <= 10
    )
    assert {path.name for path in tmp_path.iterdir()} == {*sources, *copies}
    for name, table in sources.items():
        assert pq.read_table(tmp_path / converted_name(name)).equals(table)
    assert {row.codec for row in describe_copies(spark, str(tmp_path)).collect()} == {
        "snappy"
    }


@pytest.mark.parametrize("names", [[MARCH_FILE], [MARCH_FILE, APRIL_FILE]])
def test_recompression_limits_row_group_size(spark, tmp_path, names):
    # Use random values so the data does not compress, followed by nulls and a duplicate row.
    random_fares = np.random.default_rng(1).random(SMALL_SCAN_BYTES // 6)
    table = pa.table(
        {"fare_amount": pa.chunked_array([random_fares, [None, None, 1.0, 1.0]])}
    )
    for name in names:
        write_parquet_file(table, tmp_path / name, "zstd")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    for copy in recompress_folder(session, str(tmp_path)):
        footers = map(pq.read_metadata, (tmp_path / copy).glob("part-*"))
        row_groups = [
            footer.row_group(n)
            for footer in footers
            for n in range(footer.num_row_groups)
        ]
        assert max(group.total_byte_size for group in row_groups) <= SMALL_SCAN_BYTES
        assert pq.read_table(tmp_path / copy).equals(table)


def test_recompression_of_empty_directory_is_noop(spark, tmp_path):
    assert recompress_folder(spark, str(tmp_path)) == []
    assert describe_copies(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("target", ["", APRIL_FILE, f"{APRIL_FILE}/inside"])
def test_recompression_rejects_target_overlapping_source(spark, source, target):
    with pytest.raises(ValueError):
        recompress_parquet(spark, str(source / APRIL_FILE), str(source / target))


@pytest.mark.parametrize("options", [{}, {"tasks": 2, "cache": True}])
def test_bronze_ingests_only_matching_files_and_logs_preview(
    spark, source, tmp_path, caplog, options
):
    root = str(tmp_path / "lake")
    zones_path = str(source / "zones.csv")
    bronze.write_bronze_trips(samples.create_df(spark, NEWER_TRIPS), root)
    with caplog.at_level(logging.INFO, "farelake"):
        row_count = bronze.run_bronze(
            spark, f"{source}/*-04_*.parquet", zones_path, root, **options
        )
    assert row_count == len(TRIPS[30:])
    assert sum(message.startswith("Preview") for message in caplog.messages) == 10
    assert_same_rows(
        bronze.read_bronze_trips(spark, root).drop(*DATE_PART_COLUMNS),
        to_tuples(TRIPS[30:]),
    )
    assert_same_rows(bronze.read_bronze_zones(spark, root), ZONES)


def test_ingestion_merges_schemas_by_column_name(spark, tmp_path):
    legacy_trips = [
        trip(passenger_count=n, ratecodeid=1e19) for n in (2.0, 2.5, float("nan"))
    ]
    drifted_table = (
        to_arrow_table([trip()])
        .drop_columns("source_file")
        .append_column("cab", pa.array(["7F"]))
    )
    write_parquet_file(samples.to_legacy_schema(legacy_trips), tmp_path / "a.parquet")
    write_parquet_file(to_arrow_table([trip()]), tmp_path / "b [1].parquet")
    write_parquet_file(
        drifted_table.rename_columns({"pulocationid": "PULocationID"}),
        tmp_path / "c_snappy.parquet",
    )
    assert (
        bronze.ingest_trip_files(spark, f"{tmp_path}/*.parquet", f"{tmp_path}/lake")
        == 5
    )
    bronze_df = bronze.read_bronze_trips(spark, f"{tmp_path}/lake")
    assert bronze_df.columns == [*TRIP_SCHEMA.names, "cab", *DATE_PART_COLUMNS]
    assert bronze_df.select(TRIP_SCHEMA.names).schema == TRIP_SCHEMA
    expected = [
        trip(passenger_count=n, ratecodeid=None, airport_fee=None)
        for n in (2, None, None)
    ]
    expected += [trip(), trip(source_file="c.parquet")]
    assert_same_rows(bronze_df.select(TRIP_SCHEMA.names), to_tuples(expected))


def test_ingestion_fails_if_any_file_lacks_required_column(spark, source, tmp_path):
    root = str(tmp_path / "lake")
    bronze.write_bronze_trips(samples.create_df(spark, NEWER_TRIPS), root)
    write_parquet_file(
        to_arrow_table([trip()]).drop_columns("fare_amount"),
        source / APRIL_FILE / "part-1.parquet",
    )
    with pytest.raises(
        MissingColumnsError, match="part-1.parquet lacks the columns fare_amount"
    ):
        bronze.run_bronze(spark, f"{source}/*.parquet", f"{source}/zones.csv", root)
    assert bronze.read_bronze_trips(spark, root).count() == len(NEWER_TRIPS)


def test_date_range_read_prunes_partitions(spark, tmp_path):
    days = ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-02", "2023-03-01"]
    trips = [trip(f"{day} 23:59") for day in days] + [trip(pickup=None)]
    bronze.write_bronze_trips(samples.create_df(spark, trips), str(tmp_path))
    for excluded_partition in (
        "year=2024/month=2/day=28",
        "year=2024/month=3/day=2",
        "year=2023",
    ):
        for path in (tmp_path / bronze.RAW_TRIPS / excluded_partition).rglob(
            "*.parquet"
        ):
            # Corrupt the file so that any attempt to read it fails.
            path.write_bytes(b"not a Parquet file")
    result_df = bronze.read_bronze_trips_between(
        spark, str(tmp_path), date(2024, 2, 29), date(2024, 3, 1)
    )
    assert_same_rows(result_df.drop(*DATE_PART_COLUMNS), to_tuples(trips[1:3]))


def test_layer_jobs_overwrite_previous_output(spark, zones, lake):
    for trips in (TRIPS, NEWER_TRIPS):
        bronze.land(samples.create_df(spark, trips), zones, lake.root)
        silver.run_silver(lake.root, lake.silver)
        gold.run_gold(lake.silver, lake.gold)
    assert_lake_matches_trips(spark, lake, NEWER_TRIPS)
    assert [lake.gold.read(m.table).columns for m in MARTS] == [
        list(m.columns) for m in MARTS
    ]


def test_silver_preserves_bronze_file_splits_without_shuffle(spark, zones, lake):
    bronze.land(samples.create_df(spark, [trip()] * 100), zones, lake.root, tasks=2)
    silver.run_silver(lake.root, lake.silver)
    assert len(samples.list_data_files(lake.silver.path(silver.TRIPS_CLEANED))) == 2


def test_sqlite_marts_can_be_paginated_without_order_by(spark, tmp_path):
    silver_df = samples.create_silver_df(spark, TRIPS)
    db_path = str(tmp_path / "marts.db")
    gold.publish_marts(gold.build_marts(silver_df), SqliteDatabase(spark, db_path))
    with closing(sqlite3.connect(db_path)) as connection:
        for mart in MARTS:
            page = connection.execute(
                f"SELECT * FROM {mart.table} LIMIT 3 OFFSET 1"
            ).fetchall()
            assert (
                page == collect_rows(mart.build(silver_df).orderBy(*mart.order()))[1:4]
            )


def test_reload_reconciles_layers_and_detects_stale_mart(spark, source, lake):
    report = {
        name: counts
        for name, *counts in collect_rows(reload.run_all_layers(str(source), lake))
    }
    assert_lake_matches_trips(spark, lake, TRIPS)
    valid_count = sum(map(samples.is_clean, TRIPS))
    assert len(report) == 8
    assert report["raw/trips"] == [len(TRIPS)] * 2
    assert report["raw/zones"] == [len(ZONES), None]
    assert report["trips_cleaned"] == [valid_count, valid_count]
    lake.gold.write(
        HOURLY_MART.table,
        HOURLY_MART.build(samples.create_silver_df(spark, NEWER_TRIPS)),
    )
    with pytest.raises(reload.LayerMismatchError):
        reload.reconcile_layers(lake)


@pytest.mark.parametrize(
    "stopped_in", ["bronze", silver.TRIPS_CLEANED, silver.DAILY_COUNTS, "gold"]
)
def test_interrupted_reload_resumes_from_failed_step(spark, source, lake, stopped_in):
    reload.run_stages(reload.build_reload_stages(str(source), lake), lake, "older")
    write_parquet_file(to_arrow_table(NEWER_TRIPS), source / MARCH_FILE, "zstd")

    def interrupt():
        raise InterruptedError

    stages = reload.build_reload_stages(str(source), lake)
    failing_stages = [
        {**stage, stopped_in: interrupt} if stopped_in in stage else stage
        for stage in stages
    ]
    with pytest.raises(InterruptedError):
        reload.run_stages(failing_stages, lake, "newer")
    executed_steps = reload.run_stages(
        reload.build_reload_stages(str(source), lake), lake, "newer"
    )
    assert executed_steps[0] == stopped_in
    assert_lake_matches_trips(spark, lake, NEWER_TRIPS + TRIPS[30:])
    assert (
        reload.run_stages(reload.build_reload_stages(str(source), lake), lake, "newer")
        == []
    )


def test_interrupted_run_invalidates_checkpoints_of_previous_run(lake):
    def interrupt():
        raise InterruptedError

    stages = [{"first": list}, {"second": list}]
    reload.run_stages(stages, lake, "a")
    with pytest.raises(InterruptedError):
        reload.run_stages([{"first": interrupt}, {"second": list}], lake, "b")
    assert reload.run_stages(stages, lake, "a") == ["first", "second"]


def test_word_count_splits_on_five_delimiters_only(spark, tmp_path):
    input_dir = tmp_path / "texts"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text(
        " cab\tCab\fcab,\r\n\nno break\vhere cab", encoding="utf-8"
    )
    (input_dir / "b.txt").write_text("cab é é", encoding="utf-8")
    run_word_count(spark, str(input_dir), f"{tmp_path}/counts")
    single_occurrences = [
        (word, 1) for word in ("Cab", "cab,", "no break\vhere", "é", "é")
    ]
    assert_same_rows(
        read_dataset(spark, f"{tmp_path}/counts"), [("cab", 3), *single_occurrences]
    )


def test_recompression_preserves_mixed_schemas_in_directory(spark, tmp_path):
    tables = [samples.to_legacy_schema(NEWER_TRIPS), to_arrow_table(NEWER_TRIPS)]
    for index, table in enumerate(tables):
        write_parquet_file(
            table, tmp_path / MARCH_FILE / f"part-{index}.parquet", "zstd"
        )
    for _ in range(2):
        (name,) = recompress_folder(spark, str(tmp_path))
        copies = map(pq.read_table, (tmp_path / name).glob("*.parquet"))
        copies = sorted(copies, key=lambda copy: copy.num_columns)
        assert [copy.schema.types for copy in copies] == [
            table.schema.types for table in tables
        ]
        assert [copy.to_pylist() for copy in copies] == [
            table.to_pylist() for table in tables
        ]


@pytest.mark.parametrize("trips", [[], NEWER_TRIPS])
def test_ingestion_returns_row_count(spark, tmp_path, trips):
    write_parquet_file(to_arrow_table(trips), tmp_path / MARCH_FILE)
    assert bronze.ingest_trip_files(
        spark, f"{tmp_path}/{MARCH_FILE}", f"{tmp_path}/lake"
    ) == len(trips)
