"""Tests for the streaming jobs, including restarts after every batch and batch replays."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from farelake.jobs import bronze
from farelake.jobs.compaction import compact_bronze
from farelake.jobs.gold import read_marts
from farelake.operators.enrich import add_date_parts
from farelake.schema import DATE_PART_COLUMNS, DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS
from farelake.sources import partitions
from farelake.sources.datasets import read_dataset
from farelake.sources.partitions import PartitionedDataset
from farelake.sources.trip_files import CONVERTED_TRIP_GLOB, converted_name
from farelake.streaming import daily_close, layers, records, spells, windows
from farelake.streaming.inbox import await_all, read_batches, read_trip_stream
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import ZONE_NAMES, to_tuples, is_clean, trip

TRIPS = samples.make_edge_case_trips(300)
CLEAN_TRIPS = [*filter(is_clean, TRIPS)]
BATCHES = [TRIPS[0::3], [trip(fare=0.0)], TRIPS[1::3], TRIPS[2::3]]
SENT_TRIPS = [row for batch in BATCHES for row in batch]


class StreamHarness:
    """Manage the input, output and checkpoint directories of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.files = 0
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")

    def send(self, rows, job, *args, **options):
        """Write one input file and run the job until all available data is processed."""
        self.files += 1
        samples.write_parquet_file(
            samples.to_arrow_table(rows), self.folder / f"inbox/{self.files}.parquet"
        )
        self.run(job, *args, **options)

    def run(self, job, *args, **options):
        stream_df = read_trip_stream(self.spark, str(self.folder / "inbox"))
        await_all(job(stream_df, *args, self.checkpoint, **options))

    def send_all(self, job, *args, batches=BATCHES, **options):
        """Send each batch, replaying the first and last to simulate crash recovery."""
        for batch_id, batch in enumerate(batches):
            self.send(batch, job, *args, **options)
            if batch_id in (0, len(batches) - 1):
                commit_files = [
                    *self.folder.glob(f"checkpoint/**/commits/*{batch_id}*")
                ]
                assert commit_files
                for commit_file in commit_files:
                    commit_file.unlink()
                self.run(job, *args, **options)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def get_pickup_hour(row):
    return row[PICKUP_TIME].replace(minute=0, second=0, microsecond=0)


def test_bronze_ingests_each_row_exactly_once(spark, feed):
    feed.send_all(layers.stream_bronze, feed.output)
    assert_same_rows(
        read_dataset(spark, feed.output),
        add_date_parts(samples.create_df(spark, SENT_TRIPS)),
    )


def test_streamed_bronze_can_be_compacted_after_crash(spark, feed, monkeypatch):
    root = str(feed.folder)
    original_move = partitions.move_data_files
    bronze_path = f"{root}/{bronze.RAW_TRIPS}"

    def move_then_fail_before_commit(*args):
        original_move(*args)
        raise InterruptedError

    bronze.write_bronze_trips(samples.create_df(spark, [trip()]), root)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(partitions, "move_data_files", move_then_fail_before_commit)
        feed.send([trip()], layers.stream_bronze, bronze_path)
    assert compact_bronze(spark, root) == {"year=2024/month=3/day=1"}
    feed.send([trip()], layers.stream_bronze, bronze_path)
    feed.run(layers.stream_bronze, bronze_path)
    assert_same_rows(
        read_dataset(spark, bronze_path).drop(*DATE_PART_COLUMNS),
        to_tuples([trip()] * 3),
    )


def test_glob_selects_converted_files_and_derives_source_file(spark, feed):
    table_without_source = samples.to_arrow_table([trip()]).drop_columns("source_file")
    inbox = feed.folder / "inbox"
    samples.write_parquet_file(table_without_source, inbox / samples.MARCH_FILE)
    samples.write_parquet_file(
        table_without_source,
        inbox / converted_name(samples.MARCH_FILE) / "part-0.parquet",
    )
    stream_df = read_trip_stream(spark, str(inbox), pattern=CONVERTED_TRIP_GLOB)
    await_all(layers.stream_bronze(stream_df, feed.output, feed.checkpoint))
    assert_same_rows(
        read_dataset(spark, feed.output).drop(*DATE_PART_COLUMNS), to_tuples([trip()])
    )


def test_ingests_file_with_old_modification_time(spark, feed):
    feed.send([trip()], layers.stream_bronze, feed.output)
    restored_file = feed.folder / "inbox/restored.parquet"
    samples.write_parquet_file(samples.to_arrow_table([trip()]), restored_file)
    os.utime(restored_file, (0, datetime(2020, 1, 1).timestamp()))
    for _ in range(2):
        feed.run(layers.stream_bronze, feed.output)
        assert read_dataset(spark, feed.output).count() == 2


def test_splits_rows_between_silver_and_quarantine(spark, zones, feed):
    quarantine_path = str(feed.folder / "quarantine")
    feed.send_all(layers.stream_silver, zones, feed.output, quarantine_path)
    clean_df = read_dataset(spark, feed.output).drop(*DATE_PART_COLUMNS)
    assert_same_rows(clean_df, samples.create_silver_df(spark, SENT_TRIPS))
    rejected_rows = to_tuples([row for row in SENT_TRIPS if not is_clean(row)])
    assert_same_rows(
        read_dataset(spark, quarantine_path).drop("failed_rules"), rejected_rows
    )
    with pytest.raises(ValueError, match="stream"):
        PartitionedDataset(spark, feed.output)


def test_marts_cover_all_batches(spark, zones, feed, new_database):
    gold = new_database()
    feed.send_all(layers.stream_marts, zones, gold)
    for mart, mart_df in read_marts(gold).items():
        assert_same_rows(
            mart_df, mart.build(samples.create_silver_df(spark, SENT_TRIPS))
        )


def test_zone_hours_include_late_trips(spark, zones, feed):
    feed.send_all(windows.stream_zone_hours, zones, feed.output)
    fares_by_hour_and_zone = defaultdict(list)
    for row in CLEAN_TRIPS:
        fares_by_hour_and_zone[get_pickup_hour(row), row["pulocationid"]].append(
            row["fare_amount"]
        )
    expected = [
        (*key, len(fares), sum(fares)) for key, fares in fares_by_hour_and_zone.items()
    ]
    assert_same_rows(windows.read_zone_hours(spark, feed.output), expected)


def test_borough_demand_counts_each_pickup_in_four_sliding_windows(spark, zones, feed):
    feed.send_all(windows.stream_borough_demand, zones, feed.output)
    passenger_counts = defaultdict(list)
    for row in CLEAN_TRIPS:
        for slide_offset in range(4):
            start = get_pickup_hour(row) + timedelta(
                minutes=15 * (row[PICKUP_TIME].minute // 15 - slide_offset)
            )
            borough = ZONE_NAMES[row["pulocationid"]][0]
            passenger_counts[start, start + timedelta(hours=1), borough].append(
                row["passenger_count"]
            )
    expected = [
        (*key, len(counts), sum(counts)) for key, counts in passenger_counts.items()
    ]
    assert_same_rows(windows.read_borough_demand(spark, feed.output), expected)


def test_active_alerts_match_surges_across_all_trips(spark, zones, feed):
    feed.send_all(windows.stream_surge_alerts, zones, feed.output)
    counts = Counter((row["pulocationid"], get_pickup_hour(row)) for row in CLEAN_TRIPS)
    hourly_stats = [
        (
            zone,
            hour,
            trip_count,
            sum(counts[zone, hour - timedelta(hours=n)] for n in (1, 2, 3)),
        )
        for (zone, hour), trip_count in counts.items()
    ]
    expected = [
        stats for stats in hourly_stats if stats[2] >= 3 and stats[2] > stats[3]
    ]
    assert_same_rows(windows.read_zone_hours(spark, feed.output), expected)


def test_alert_is_raised_retracted_and_raised_again(spark, zones, feed):
    noon = datetime(2024, 3, 1, 12)
    steps = [
        ([trip(noon)] * 3, [(2, noon, 3, 0)]),
        ([trip(noon - timedelta(hours=n)) for n in (1, 2, 3, 4)], []),
        ([trip(noon + timedelta(minutes=59))], [(2, noon, 4, 3)]),
    ]
    for rows, expected_alerts in steps:
        feed.send(rows, windows.stream_surge_alerts, zones, feed.output)
        assert_same_rows(windows.read_zone_hours(spark, feed.output), expected_alerts)


def test_deduplication_emits_each_record_once(spark, feed):
    feed.send_all(
        records.stream_distinct_records, feed.output, batches=[*BATCHES, TRIPS]
    )
    distinct_df = records.read_distinct_records(spark, feed.output)
    assert_same_rows(distinct_df, {row[1:] for row in to_tuples(SENT_TRIPS)})
    first_batch_df = read_batches(spark, feed.output).where("batch = 0").drop("batch")
    assert_same_rows(first_batch_df, {row[1:] for row in to_tuples(BATCHES[0])})


def test_deduplication_does_not_use_state_store(spark, feed):
    samples.write_parquet_file(
        samples.to_arrow_table([trip()] * 2), feed.folder / "inbox/twice.parquet"
    )
    stream_df = read_trip_stream(spark, str(feed.folder / "inbox"))
    query = records.stream_distinct_records(stream_df, feed.output, feed.checkpoint)
    await_all(query)
    assert query.lastProgress.stateOperators == []
    assert records.read_distinct_records(spark, feed.output).count() == 1


@pytest.mark.parametrize("fingerprints", ["few", "colliding", "too many to broadcast"])
def test_deduplication_compares_full_records(spark, feed, monkeypatch, fingerprints):
    if fingerprints == "colliding":
        monkeypatch.setattr(records, "_fingerprint", lambda: F.xxhash64("vendorid"))
    if fingerprints == "too many to broadcast":
        monkeypatch.setattr(records, "MAX_BROADCAST_FINGERPRINTS", 0)
    output_path = f"{feed.output} [50%]"
    nan = float("nan")
    first_batch = [
        trip(extra=-0.0),
        trip(pickup=None),
        trip(tip_amount=None),
        trip(fare=nan),
    ]
    new_trips = [trip(tolls_amount=None), trip(store_and_fwd_flag="n")]
    second_batch = [
        trip(extra=0.0, source_file=samples.APRIL_FILE),
        *first_batch[1:],
        *new_trips,
        *new_trips,
    ]
    for batch in ([], first_batch, second_batch):
        feed.send(batch, records.stream_distinct_records, output_path)
    distinct_df = read_batches(spark, output_path)
    assert [str(row.extra) for row in distinct_df.where("batch = 1").collect()] == [
        "0.0"
    ] * len(first_batch)
    assert_same_rows(
        distinct_df.where("batch = 2").drop("batch"),
        [row[1:] for row in to_tuples(new_trips)],
    )


def test_deduplication_does_not_read_other_months(spark, feed):
    for pickup in ("2024-02-01 08:00", "2024-03-01 08:00"):
        feed.send([trip(pickup)], records.stream_distinct_records, feed.output)
    for february_file in feed.folder.glob("**/batch=0/**/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        february_file.write_bytes(bytes(february_file.stat().st_size))
    feed.send([trip(), trip(fare=7.0)], records.stream_distinct_records, feed.output)
    assert_same_rows(
        read_batches(spark, feed.output, [2]).select("fare_amount"), [(7.0,)]
    )


def test_reversals_match_charges_regardless_of_arrival_order(spark, feed):
    feed.send_all(records.stream_reversal_matches, feed.output)
    match_columns = ("vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEYS, "fare_amount")
    counts = Counter(
        tuple(row[column] for column in match_columns) for row in SENT_TRIPS
    )
    expected = [
        (*key, fare, charge_count, counts[(*key, -fare)])
        for (*key, fare), charge_count in counts.items()
        if None not in key and (fare or 0) > 0 and counts[(*key, -fare)]
    ]
    assert expected
    assert_same_rows(records.read_reversal_matches(spark, feed.output), expected)


@pytest.mark.parametrize("max_gap", [300, 600])
def test_sessionization_is_independent_of_batching(spark, zones, feed, max_gap):
    feed.send_all(spells.stream_busy_spells, zones, feed.output, max_gap=max_gap)
    expected = []
    for zone, pickup, fare in sorted(
        (r["pulocationid"], r[PICKUP_TIME], r["fare_amount"]) for r in CLEAN_TRIPS
    ):
        last_session = expected[-1] if expected else [None]
        if (
            last_session[0] == zone
            and (pickup - last_session[2]).total_seconds() <= max_gap
        ):
            last_session[2:] = pickup, last_session[3] + 1, last_session[4] + fare
        else:
            expected.append([zone, pickup, pickup, 1, fare])
    assert_same_rows(spells.read_busy_spells(spark, feed.output), expected)


def test_late_trip_merges_two_sessions_across_midnight(spark, zones, feed):
    first, middle, last = (
        datetime(2024, 4, 1) + timedelta(minutes=n) for n in (-10, 0, 10)
    )
    steps = [
        (
            [trip(first), trip(last)],
            [(2, first, first, 1, 10.0), (2, last, last, 1, 10.0)],
        ),
        ([trip(middle)], [(2, first, last, 3, 30.0)]),
        ([trip(middle)], [(2, first, last, 4, 40.0)]),
    ]
    for rows, expected in steps:
        feed.send(rows, spells.stream_busy_spells, zones, feed.output)
        assert_same_rows(spells.read_busy_spells(spark, feed.output), expected)


def test_batch_merges_sessions_only_for_affected_days(spark, zones, feed, monkeypatch):
    march_trips = [trip(f"2024-03-{day:02} 08:00") for day in range(1, 31)]
    feed.send(march_trips, spells.stream_busy_spells, zones, feed.output)
    original_changes = spells._changes
    input_row_counts = []

    def changes_spy(sessions_df, max_gap):
        input_row_counts.append(sessions_df.count())
        return original_changes(sessions_df, max_gap)

    monkeypatch.setattr(spells, "_changes", changes_spy)
    feed.send([trip("2024-03-15 08:05")], spells.stream_busy_spells, zones, feed.output)
    assert input_row_counts == [2]
    assert spells.read_busy_spells(spark, feed.output).count() == 30


def test_day_closes_48_hours_after_it_ends(spark, zones, feed):
    march_first_trip = trip("2024-03-01 23:59")
    batches = [
        [trip("2031-01-01 00:00"), trip("2024-09-01 00:00", fare=0.0)],
        [trip("2024-03-03 23:59:59.999999")],
        [march_first_trip, trip("2024-03-04 00:00")],
        [trip(fare=0.0)],
        [
            march_first_trip,
            trip("2024-02-01 08:00"),
            trip("2024-03-02 00:00"),
            trip("2024-12-01"),
        ],
    ]
    feed.send_all(
        daily_close.stream_daily_close, zones, 2024, feed.output, batches=batches
    )
    counts_by_day = {(2, 1): (0, 1), (3, 1): (1, 1)}
    counts_by_day |= dict.fromkeys([(3, 2), (3, 3), (3, 4), (12, 1)], (1, 0))
    expected = [
        (date(2024, *day), "North", *counts) for day, counts in counts_by_day.items()
    ]
    assert_same_rows(daily_close.read_daily_close(spark, feed.output), expected)
    late_df = daily_close.read_late_trips(spark, feed.output).select(
        "pickup_date", "batch"
    )
    assert_same_rows(late_df, [(date(2024, 2, 1), 4), (date(2024, 3, 1), 4)])


def test_running_query_processes_new_files_and_preserves_spark_conf(spark, zones, feed):
    original_conf = spark.conf.getAll
    feed.send([trip()], windows.stream_zone_hours, zones, feed.output)
    stream_df = read_trip_stream(
        spark, str(feed.folder / "inbox"), max_files_per_batch=1
    )
    query = windows.stream_zone_hours(
        stream_df, zones, feed.output, feed.checkpoint, "0 seconds"
    )
    try:
        samples.write_parquet_file(
            samples.to_arrow_table([trip()]), feed.folder / "more.parquet"
        )
        (feed.folder / "more.parquet").rename(feed.folder / "inbox/more.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert windows.read_zone_hours(spark, feed.output).first().total_trips == 2
    assert spark.conf.getAll == original_conf
