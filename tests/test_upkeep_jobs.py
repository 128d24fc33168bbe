"""Tests for the merge, repair and compaction jobs, including recovery from interrupted runs."""

from datetime import date
from pathlib import Path

import pytest

from farelake.jobs import bronze, silver
from farelake.jobs.compaction import compact_bronze, get_daily_file_stats
from farelake.jobs.incremental_mart import IncrementalMart, update_marts
from farelake.jobs.merge import merge_into_bronze, refresh_silver
from farelake.jobs.reload import Lake, run_stages, build_downstream_stages
from farelake.jobs.repair import reconcile_days, repair_silver
from farelake.operators.deliveries import get_current_trips
from farelake.operators.enrich import add_date_parts
from farelake.operators.marts import HOURLY_MART, PAYMENT_MART, ZONE_MART
from farelake.operators.summaries import (
    daily_borough_trips,
    rank_hours_in_zone,
    zone_hour_fare,
)
from farelake.schema import DATE_PART_COLUMNS, DELIVERY_SCHEMA
from farelake.sources.changelog import ChangeLog
from farelake.sources.partitions import PartitionedDataset
from tests.comparing import assert_same_rows
from tests.samples import (
    APRIL_FILE,
    APRIL_EXTRA_FILE,
    MARCH_FILE,
    to_arrow_table,
    to_tuples,
    list_data_files,
    make_delivery,
    create_df,
    make_edge_case_trips,
    create_silver_df,
    trip,
    write_parquet_file,
)
from tests.task_memory import task_metrics

UNCHANGED_TRIPS = [
    trip("2024-03-01 09:00", source_file=APRIL_FILE),
    trip("2024-04-02 09:00", source_file=APRIL_FILE),
]
REPLACED_TRIPS = [
    trip("2024-03-01 08:00"),
    trip("2009-01-01 08:00", route=(6, 1)),
    trip(pickup=None),
]
OLDER_DELIVERY = make_delivery(
    [trip("2024-03-20 08:00", route=(24, 1))], MARCH_FILE, "2025-02-01"
)
NEWER_DELIVERY = make_delivery(
    [trip("2024-03-01 08:00", fare=11.0)] * 2, MARCH_FILE, "2025-03-01"
)
NEW_FILE_DELIVERY = make_delivery(
    [trip("2024-04-30 08:00", route=(5, 1))], APRIL_EXTRA_FILE, "2025-02-15"
)
CURRENT_TRIPS = UNCHANGED_TRIPS + NEWER_DELIVERY + NEW_FILE_DELIVERY


def deliveries(spark, rows):
    return create_df(spark, rows, DELIVERY_SCHEMA)


def read_landed_trips(spark, root):
    return bronze.read_bronze_trips(spark, root).drop(*DATE_PART_COLUMNS)


def interrupt_overwrite(patch, table):
    """Make an overwrite of ``table`` fail after deleting the March 1 files, before replacing them."""
    original_overwrite = PartitionedDataset._overwrite

    def failing_overwrite(dataset, *args):
        if not dataset.path.endswith(table):
            return original_overwrite(dataset, *args)
        for path in list_data_files(dataset.path):
            if str(path.parent) in (
                "year=2024/month=3/day=1",
                "pickup_date=2024-03-01",
            ):
                (Path(dataset.path) / path).unlink()
        raise InterruptedError

    patch.setattr(PartitionedDataset, "_overwrite", failing_overwrite)


@pytest.fixture
def root(spark, tmp_path):
    bronze.write_bronze_trips(
        create_df(spark, UNCHANGED_TRIPS + REPLACED_TRIPS), str(tmp_path)
    )
    return str(tmp_path)


@pytest.fixture
def database(spark, new_database):
    database = new_database()
    initial_df = add_date_parts(
        create_silver_df(spark, UNCHANGED_TRIPS + REPLACED_TRIPS)
    )
    silver.write_trips_cleaned(initial_df, database)
    silver.write_daily_counts(initial_df, database)
    return database


def test_current_trips_use_latest_delivery_per_file(spark):
    deliveries_df = deliveries(
        spark, NEWER_DELIVERY + OLDER_DELIVERY + NEW_FILE_DELIVERY
    )
    assert_same_rows(
        get_current_trips(
            create_df(spark, UNCHANGED_TRIPS + REPLACED_TRIPS), deliveries_df
        ),
        to_tuples(CURRENT_TRIPS),
    )


def test_merge_rewrites_only_affected_partitions(spark, root):
    bronze_dir = Path(root) / bronze.RAW_TRIPS
    files_before = list_data_files(bronze_dir)
    assert (
        len(
            merge_into_bronze(
                deliveries(spark, NEWER_DELIVERY + OLDER_DELIVERY + NEW_FILE_DELIVERY),
                root,
            )
        )
        == 4
    )
    assert_same_rows(read_landed_trips(spark, root), to_tuples(CURRENT_TRIPS))
    assert {
        str(path.parent) for path in files_before & list_data_files(bronze_dir)
    } == {"year=2024/month=4/day=2"}
    assert len([*bronze_dir.glob("year=*/month=*/day=*")]) == 3
    assert not any((bronze_dir / "_pending").iterdir())


def test_merge_drops_emptied_partitions_and_keeps_others(spark, tmp_path):
    root = str(tmp_path)
    pickups = [f"2009-01-{day:02} 08:00" for day in range(1, 32)]
    retained_trips = [trip(pickup, source_file=APRIL_FILE) for pickup in pickups[9::10]]
    bronze.write_bronze_trips(
        create_df(spark, [*map(trip, pickups), *retained_trips]), root
    )
    merge_into_bronze(deliveries(spark, NEWER_DELIVERY), root)
    assert_same_rows(
        read_landed_trips(spark, root), to_tuples(retained_trips + NEWER_DELIVERY)
    )
    remaining_partitions = (tmp_path / bronze.RAW_TRIPS).glob("year=2009/month=1/*")
    assert {partition.name for partition in remaining_partitions} == {
        "day=10",
        "day=20",
        "day=30",
    }


def test_partition_filter_prunes_other_days(spark, root):
    for path in (Path(root) / bronze.RAW_TRIPS).glob("year=2024/month=3/*/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not a Parquet file")
    dataset = PartitionedDataset(spark, f"{root}/{bronze.RAW_TRIPS}")
    april_df = dataset.read().where(dataset.lies_in({"year=2024/month=4/day=2"}))
    assert_same_rows(april_df.drop(*DATE_PART_COLUMNS), to_tuples(UNCHANGED_TRIPS[1:]))


def test_merge_appends_new_file_and_ignores_orphaned_temp_files(spark, root):
    bronze_dir = Path(root) / bronze.RAW_TRIPS
    files_before = list_data_files(bronze_dir)
    new_trips = make_delivery(
        [trip("2024-03-01 10:00"), trip(pickup=None)], APRIL_EXTRA_FILE, "2025-02-15"
    )
    orphaned_file = (
        bronze_dir
        / "_temporary/0/task_0_0000_m_000000/year=2024/month=3/day=1/part-9.parquet"
    )
    write_parquet_file(to_arrow_table(new_trips[:1]), orphaned_file)
    assert len(merge_into_bronze(deliveries(spark, new_trips), root)) == 2
    assert_same_rows(
        read_landed_trips(spark, root),
        to_tuples(UNCHANGED_TRIPS + REPLACED_TRIPS + new_trips),
    )
    assert files_before < list_data_files(bronze_dir)


def test_merge_retry_after_append_creates_no_duplicates(spark, root, monkeypatch):
    original_append = PartitionedDataset.append

    def append_then_fail(dataset, rows):
        original_append(dataset, rows)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedDataset, "append", append_then_fail)
        merge_into_bronze(deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY), root)
    merge_into_bronze(deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY), root)
    assert_same_rows(read_landed_trips(spark, root), to_tuples(CURRENT_TRIPS))


@pytest.mark.parametrize(
    "column, complaint", [("fare_amount", "lacks"), ("extra", "full reload")]
)
def test_merge_rejects_deliveries_with_schema_mismatch(spark, root, column, complaint):
    with pytest.raises(ValueError, match=complaint):
        merge_into_bronze(
            deliveries(spark, NEWER_DELIVERY).withColumnRenamed(column, "renamed"), root
        )


def test_merge_ignores_duplicate_and_stale_deliveries(spark, root):
    merge_into_bronze(deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY), root)
    assert (
        merge_into_bronze(deliveries(spark, OLDER_DELIVERY + NEW_FILE_DELIVERY), root)
        == set()
    )
    assert_same_rows(read_landed_trips(spark, root), to_tuples(CURRENT_TRIPS))


def test_full_load_resets_merge_history(spark, root):
    merge_into_bronze(deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY), root)
    bronze.write_bronze_trips(create_df(spark, UNCHANGED_TRIPS + REPLACED_TRIPS), root)
    merge_into_bronze(deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY), root)
    assert_same_rows(read_landed_trips(spark, root), to_tuples(CURRENT_TRIPS))


def test_interrupted_merge_recovers_without_data_loss(spark, root, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        interrupt_overwrite(patch, bronze.RAW_TRIPS)
        merge_into_bronze(deliveries(spark, OLDER_DELIVERY), root)
    merge_into_bronze(deliveries(spark, OLDER_DELIVERY + NEWER_DELIVERY), root)
    merge_into_bronze(deliveries(spark, NEW_FILE_DELIVERY), root)
    assert_same_rows(read_landed_trips(spark, root), to_tuples(CURRENT_TRIPS))


@pytest.mark.parametrize(
    "stopped_in", [None, silver.DAILY_COUNTS, silver.TRIPS_CLEANED]
)
def test_refresh_matches_full_rebuild(spark, zones, database, monkeypatch, stopped_in):
    deliveries_df = deliveries(
        spark, OLDER_DELIVERY + NEWER_DELIVERY + NEW_FILE_DELIVERY
    )
    files_before = list_data_files(database.path(silver.TRIPS_CLEANED))
    assert database.read(silver.TRIPS_CLEANED).count() == 4
    if stopped_in:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            interrupt_overwrite(patch, stopped_in)
            refresh_silver(deliveries_df, zones, database)
    refresh_silver(deliveries_df, zones, database)
    assert refresh_silver(deliveries_df, zones, database) == set()
    clean_df = add_date_parts(create_silver_df(spark, CURRENT_TRIPS))
    expected_tables = {
        silver.TRIPS_CLEANED: clean_df,
        silver.DAILY_COUNTS: daily_borough_trips(clean_df),
    }
    expected_partitions = [
        (f"pickup_date=2024-{day}",) for day in ("03-01", "04-02", "04-30")
    ]
    for table, expected_df in expected_tables.items():
        assert_same_rows(database.read(table).select(expected_df.columns), expected_df)
        assert_same_rows(
            spark.sql(f"SHOW PARTITIONS {database.name}.{table}"), expected_partitions
        )
    assert len(files_before & list_data_files(database.path(silver.TRIPS_CLEANED))) == 1


def test_refresh_scans_corrected_trips_at_most_six_times(
    spark, zones, database, tmp_path
):
    corrected_trips = NEWER_DELIVERY * 1000
    deliveries(spark, corrected_trips + NEW_FILE_DELIVERY).write.parquet(
        str(tmp_path / "deliveries")
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        refresh_silver(
            spark.read.parquet(str(tmp_path / "deliveries")), zones, database
        )
    # Four scans of the deliveries, plus two of the staged copy of the rewritten partition.
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks)
        // len(corrected_trips)
        <= 6
    )


def test_refresh_counts_edge_case_trips_once_when_redeliveries_change_partitions(
    spark, zones, database
):
    moved_trips = [trip("2024-04-02 08:00", route=(5, 1))] * 2
    restored_trips = [
        trip("2024-03-01 08:00"),
        trip(pickup=None),
        *make_edge_case_trips(60),
    ]
    for day, trips in enumerate([moved_trips, restored_trips, [trip(fare=None)]], 1):
        latest_delivery = make_delivery(trips, MARCH_FILE, f"2025-03-0{day}")
        refresh_silver(deliveries(spark, latest_delivery), zones, database)
        clean_df = add_date_parts(
            create_silver_df(spark, UNCHANGED_TRIPS + latest_delivery)
        )
        expected_tables = {
            silver.TRIPS_CLEANED: clean_df,
            silver.DAILY_COUNTS: daily_borough_trips(clean_df),
        }
        for table, expected_df in expected_tables.items():
            assert_same_rows(
                database.read(table).select(expected_df.columns), expected_df
            )
    assert refresh_silver(deliveries(spark, []), zones, database) == set()


@pytest.mark.parametrize(
    "mart, batches",
    [
        (ZONE_MART, [OLDER_DELIVERY + NEWER_DELIVERY + NEW_FILE_DELIVERY]),
        (
            ZONE_MART,
            [OLDER_DELIVERY, NEWER_DELIVERY, NEWER_DELIVERY + NEW_FILE_DELIVERY],
        ),
        (ZONE_MART, [NEWER_DELIVERY + NEW_FILE_DELIVERY, OLDER_DELIVERY, []]),
        (HOURLY_MART, [OLDER_DELIVERY, NEWER_DELIVERY + NEW_FILE_DELIVERY]),
        (PAYMENT_MART, [NEWER_DELIVERY + NEW_FILE_DELIVERY, OLDER_DELIVERY]),
    ],
)
def test_incremental_mart_matches_rebuild_for_any_batching(
    spark, zones, tmp_path, mart, batches
):
    incremental_mart = IncrementalMart(spark, str(tmp_path), mart)
    incremental_mart.start(create_df(spark, UNCHANGED_TRIPS + REPLACED_TRIPS), zones)
    for batch in batches:
        incremental_mart.apply(deliveries(spark, batch), zones)
    assert_same_rows(
        incremental_mart.read(), mart.build(create_silver_df(spark, CURRENT_TRIPS))
    )


def test_zone_mart_recovers_from_failure_between_commits(
    spark, zones, tmp_path, monkeypatch
):
    mart = IncrementalMart(spark, str(tmp_path), ZONE_MART)
    original_commit = ChangeLog.commit
    mart.start(create_df(spark, UNCHANGED_TRIPS + REPLACED_TRIPS), zones)

    def failing_commit(table, *args, **kwargs):
        if table.path.endswith("totals"):
            raise InterruptedError
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ChangeLog, "commit", failing_commit)
        mart.apply(deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY), zones)
    mart.apply(deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY), zones)
    assert_same_rows(
        mart.read(), ZONE_MART.build(create_silver_df(spark, CURRENT_TRIPS))
    )


@pytest.mark.parametrize("stops", [False, True])
def test_repair_rebuilds_only_mismatched_partitions(
    spark, zones, tmp_path, new_database, stops
):
    root, database = str(tmp_path), new_database()
    unchanged_trips = [
        trip("2024-03-05 08:00"),
        trip("2024-03-06 08:00"),
        trip(pickup=None),
    ]
    old_trips = [trip("2024-03-01 08:00", extra=None, mta_tax=0.5)] * 2 + [
        trip("2024-03-02 08:00")
    ]
    new_trips = [trip("2024-03-01 08:00", extra=0.5, mta_tax=None)] * 2 + [
        trip("2024-03-03 09:00")
    ]
    bronze.land(create_df(spark, unchanged_trips + old_trips), zones, root)
    silver.run_silver(root, database)
    bronze.write_bronze_trips(create_df(spark, unchanged_trips + new_trips), root)
    for path in Path(database.path(silver.DAILY_COUNTS)).glob("*=2024-03-05/*.parquet"):
        path.unlink()
    counts_by_day = {
        1: (2, 2, 2),
        2: (0, 1, 1),
        3: (1, 0, 0),
        5: (1, 1, 0),
        6: (1, 1, 1),
    }
    expected_report = [
        (date(2024, 3, day), *counts, day == 6) for day, counts in counts_by_day.items()
    ]
    assert_same_rows(reconcile_days(root, database), expected_report)

    files_before = list_data_files(database.path(silver.TRIPS_CLEANED))
    if stops:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            interrupt_overwrite(patch, silver.TRIPS_CLEANED)
            repair_silver(root, database)
    repair_silver(root, database)
    clean_df = add_date_parts(create_silver_df(spark, unchanged_trips + new_trips))
    expected_tables = {
        silver.TRIPS_CLEANED: clean_df,
        silver.DAILY_COUNTS: daily_borough_trips(clean_df),
        silver.ZONE_HOUR_RANKS: rank_hours_in_zone(zone_hour_fare(clean_df)),
    }
    for table, expected_df in expected_tables.items():
        assert_same_rows(database.read(table).select(expected_df.columns), expected_df)
    assert len(files_before & list_data_files(database.path(silver.TRIPS_CLEANED))) == 1
    assert repair_silver(root, database) == set()


@pytest.mark.parametrize("stops", [False, True])
def test_compaction_leaves_one_file_per_day_and_preserves_rows(
    spark, tmp_path, monkeypatch, stops
):
    root = str(tmp_path)
    trips = (UNCHANGED_TRIPS + REPLACED_TRIPS) * 40 + [trip("2024-06-01 08:00")]
    bronze.write_bronze_trips(create_df(spark, trips), root, tasks=4)
    files_before = list_data_files(tmp_path / bronze.RAW_TRIPS)
    if stops:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            interrupt_overwrite(patch, bronze.RAW_TRIPS)
            compact_bronze(spark, root)
    compact_bronze(spark, root)
    assert_same_rows(read_landed_trips(spark, root), to_tuples(trips))
    assert [stats.files for stats in get_daily_file_stats(spark, root).collect()] == [
        1
    ] * 5
    assert len(files_before & list_data_files(tmp_path / bronze.RAW_TRIPS)) == 1
    assert compact_bronze(spark, root) == set()


def test_compaction_splits_large_partition_of_identical_rows(spark, tmp_path):
    root = str(tmp_path)
    bronze.write_bronze_trips(create_df(spark, [trip()] * 600), root, tasks=12)
    compact_bronze(
        spark,
        root,
        target_file_bytes=get_daily_file_stats(spark, root).first().bytes // 4 + 1,
    )
    assert get_daily_file_stats(spark, root).first().files == 4
    assert_same_rows(read_landed_trips(spark, root), to_tuples([trip()] * 600))


def test_stale_delivery_is_ignored_after_rebuild(spark, zones, root, new_database):
    lake = Lake(root, new_database(), new_database())
    bronze.write_bronze_zones(zones, root)
    merge_into_bronze(deliveries(spark, NEWER_DELIVERY), root)
    silver.run_silver(root, lake.silver)
    assert (
        refresh_silver(deliveries(spark, OLDER_DELIVERY), zones, lake.silver) == set()
    )
    update_marts(deliveries(spark, OLDER_DELIVERY), lake, start=True)
    clean_df = create_silver_df(spark, UNCHANGED_TRIPS + NEWER_DELIVERY)
    assert_same_rows(
        lake.silver.read(silver.TRIPS_CLEANED).select(clean_df.columns), clean_df
    )
    assert_same_rows(lake.gold.read(ZONE_MART.table), ZONE_MART.build(clean_df))


def test_first_merge_after_reload_does_not_read_unaffected_partitions(
    spark, zones, root, new_database
):
    lake = Lake(root, new_database(), new_database())
    deliveries_df = deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY)
    bronze.write_bronze_zones(zones, root)
    run_stages(build_downstream_stages(lake), lake, "reload")
    (bronze_file,) = Path(root, bronze.RAW_TRIPS).glob(
        "year=2024/month=4/day=2/*.parquet"
    )
    (silver_file,) = Path(lake.silver.path(silver.TRIPS_CLEANED)).glob(
        "*=2024-04-02/*.parquet"
    )
    for unaffected_file in (bronze_file, silver_file):
        # Corrupt the file so that any attempt to read it fails.
        unaffected_file.write_bytes(bytes(unaffected_file.stat().st_size))
    assert len(merge_into_bronze(deliveries_df, root)) == 4
    assert len(refresh_silver(deliveries_df, zones, lake.silver)) == 3


def test_subsequent_merges_do_not_read_unaffected_partitions(spark, root):
    merge_into_bronze(deliveries(spark, OLDER_DELIVERY), root)
    (unaffected_file,) = Path(root, bronze.RAW_TRIPS).glob(
        "year=2024/month=4/day=2/*.parquet"
    )
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    merge_into_bronze(deliveries(spark, NEWER_DELIVERY + NEW_FILE_DELIVERY), root)
    unaffected_file.write_bytes(original_bytes)
    assert_same_rows(read_landed_trips(spark, root), to_tuples(CURRENT_TRIPS))
