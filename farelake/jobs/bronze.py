"""Bronze layer: ingest raw trips and zones, with trips partitioned by pickup date."""

import logging
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.functions.clock import in_period
from farelake.functions.formatting import json_record
from farelake.operators.enrich import add_date_parts
from farelake.schema import DATE_PART_COLUMNS
from farelake.session import (
    truncate_lineage,
    persisted,
    run_concurrently,
    small_scans,
    unsorted_writes,
)
from farelake.sources.arrangements import in_blocks, in_place, round_robin
from farelake.sources.datasets import read_dataset, write_dataset
from farelake.sources.files import require_source_outside_target
from farelake.sources.ledger import read_applied_deliveries
from farelake.sources.trip_files import read_trip_files, require_trip_columns
from farelake.sources.zone_files import read_zone_csv

RAW_TRIPS = "raw/trips"
RAW_ZONES = "raw/zones"
PREVIEW_ROWS = 10

log = logging.getLogger(__name__)


def run_bronze(
    spark: SparkSession,
    trip_pattern: str,
    zone_csv: str,
    root: str,
    tasks: int | None = None,
    cache: bool = False,
) -> int:
    """Overwrite both bronze datasets under ``root`` from source files and return the trip count.

    Both sources are validated before anything is overwritten.
    """
    require_source_outside_target(spark, zone_csv, f"{root}/{RAW_TRIPS}")
    for source in (trip_pattern, zone_csv):
        require_source_outside_target(spark, source, f"{root}/{RAW_ZONES}")
    zones = truncate_lineage(read_zone_csv(spark, zone_csv))
    row_count = ingest_trip_files(spark, trip_pattern, root, tasks, cache)
    write_bronze_zones(zones, root)
    return row_count


def ingest_trip_files(
    spark: SparkSession,
    pattern: str,
    root: str,
    tasks: int | None = None,
    cache: bool = False,
) -> int:
    """Overwrite the bronze trips with the files matching ``pattern``, whose schemas may differ.

    Logs a preview and returns the trip count. Rows are counted during the write, so ``cache``
    only helps when the preview itself is expensive to read.
    """
    require_source_outside_target(spark, pattern, f"{root}/{RAW_TRIPS}")
    trips = read_trip_files(spark, pattern)
    observation = Observation()
    with persisted(trips) if cache else nullcontext():
        for (row_json,) in preview_trips(trips).select(json_record(["*"])).collect():
            log.info("Preview: %s", row_json)
        write_bronze_trips(trips, root, tasks, observation)
    row_count = observation.get["row_count"]
    log.info("Landed %d trips in %s/%s", row_count, root, RAW_TRIPS)
    return row_count


def preview_trips(trips: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary trips with the bronze partition columns added."""
    return add_date_parts(trips).limit(num_rows)


def land(
    trips: DataFrame, zones: DataFrame, root: str, tasks: int | None = None
) -> None:
    """Overwrite the bronze trips and zones datasets."""
    require_trip_columns(trips.schema, "The trip table")
    writes = [
        lambda: write_bronze_trips(trips, root, tasks),
        lambda: write_bronze_zones(zones, root),
    ]
    run_concurrently(trips.sparkSession, writes)


def write_bronze_trips(
    trips: DataFrame,
    root: str,
    tasks: int | None = None,
    observation: Observation | None = None,
) -> None:
    """Overwrite the bronze trips from a file scan, reporting ``row_count`` to ``observation``.

    Trips without a pickup time are written to the null partition.
    """
    distribute = round_robin(tasks) if tasks else in_blocks
    df = distribute(add_date_parts(trips), DATE_PART_COLUMNS)
    if observation:
        df = df.observe(observation, F.count("*").alias("row_count"))
    with small_scans(trips.sparkSession), unsorted_writes(trips.sparkSession):
        write_dataset(df, f"{root}/{RAW_TRIPS}", DATE_PART_COLUMNS, in_place)


def write_bronze_zones(zones: DataFrame, root: str) -> None:
    """Overwrite the bronze zone lookup."""
    write_dataset(zones, f"{root}/{RAW_ZONES}")


def read_bronze_trips(spark: SparkSession, root: str) -> DataFrame:
    """Read all bronze trips, including the ``year``, ``month`` and ``day`` partition columns."""
    return read_dataset(spark, f"{root}/{RAW_TRIPS}")


def read_bronze_trips_between(
    spark: SparkSession, root: str, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Read the bronze trips in an inclusive pickup date range, using partition pruning."""
    return read_bronze_trips(spark, root).where(
        in_period(F.make_date(*DATE_PART_COLUMNS), start_date, end_date)
    )


def read_bronze_deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the deliveries already merged into the bronze trips, if any."""
    return read_applied_deliveries(spark, f"{root}/{RAW_TRIPS}")


def read_bronze_zones(spark: SparkSession, root: str) -> DataFrame:
    """Read the bronze zone lookup."""
    return read_dataset(spark, f"{root}/{RAW_ZONES}")
