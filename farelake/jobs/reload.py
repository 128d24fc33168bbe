"""Resumable full reload, from source files to published marts.

Each step has a checkpoint with the ID of the last run that completed it, which is cleared before
the step modifies its output. Restarting with the same run ID skips the steps checkpointed with
that ID. Partially written output, or output from another run, is never treated as complete.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.jobs import bronze, gold, silver
from farelake.jobs.recompress import recompress_folder
from farelake.operators.marts import MARTS
from farelake.session import truncate_lineage, run_concurrently, unsorted_writes
from farelake.sources.databases import CatalogDatabase, TableStore
from farelake.sources.files import literal_path, read_json_metadata, write_json_metadata
from farelake.sources.partitions import PartitionedDataset
from farelake.sources.trip_files import CONVERTED_TRIP_GLOB

ZONE_FILE = "*zone*.csv"

log = logging.getLogger(__name__)

# Mutually independent steps, keyed by name.
Stage = Mapping[str, Callable[[], object]]


class LayerMismatchError(RuntimeError):
    """Raised when trip counts differ across the silver and gold tables."""


@dataclass(frozen=True)
class Lake:
    """Storage locations of the bronze, silver and gold layers."""

    root: str
    silver: CatalogDatabase
    gold: TableStore


def run_all_layers(
    source_folder: str,
    lake: Lake,
    run_id: str | None = None,
    zone_csv: str | None = None,
) -> DataFrame:
    """Build all layers from a folder of trip files and a zone CSV; return a reconciliation report.

    Pass the ``run_id`` of an interrupted run to resume it. Without one, everything is rebuilt.
    """
    stages = build_reload_stages(source_folder, lake, zone_csv)
    run_stages(stages, lake, run_id or uuid.uuid4().hex)
    return reconcile_layers(lake)


def build_reload_stages(
    source_folder: str, lake: Lake, zone_csv: str | None = None
) -> list[Stage]:
    """Return the reload stages in order. Each depends only on the stored output of earlier ones."""
    spark = lake.silver.spark
    trip_pattern = f"{literal_path(source_folder)}/{CONVERTED_TRIP_GLOB}"
    zone_csv = zone_csv or f"{literal_path(source_folder)}/{ZONE_FILE}"
    return [
        {"convert": lambda: recompress_folder(spark, source_folder)},
        {"bronze": lambda: bronze.run_bronze(spark, trip_pattern, zone_csv, lake.root)},
        *build_downstream_stages(lake),
    ]


def build_downstream_stages(lake: Lake) -> list[Stage]:
    """Return the silver and gold stages of a reload.

    Each bronze file covers one date, so cleaned trips are written directly to their partition
    without sorting by date. This requires a session-level setting, so the step gets its own stage.
    """
    root, database = lake.root, lake.silver
    get_clean_trips = cache(lambda: silver.build_clean_trips(database.spark, root))

    def write_clean_trips() -> None:
        with unsorted_writes(database.spark):
            silver.rebuild_trips_cleaned(get_clean_trips(), root, database)

    return [
        {silver.TRIPS_CLEANED: write_clean_trips},
        {
            silver.ZONE_HOUR_RANKS: lambda: silver.write_zone_hour_ranks(
                get_clean_trips(), database
            ),
            silver.DAILY_COUNTS: lambda: silver.write_daily_counts(
                get_clean_trips(), database
            ),
            "gold": lambda: gold.run_gold(database, lake.gold),
            "index": lambda: index_source_files(lake),
        },
    ]


def index_source_files(lake: Lake) -> None:
    """Index partitions by source file, so that even the first merge can prune partitions."""
    spark = lake.silver.spark
    paths = (f"{lake.root}/{bronze.RAW_TRIPS}", lake.silver.path(silver.TRIPS_CLEANED))
    run_concurrently(
        spark, [PartitionedDataset(spark, path).source_index for path in paths]
    )


def run_stages(stages: list[Stage], lake: Lake, run_id: str) -> list[str]:
    """Run the steps still pending for ``run_id`` and return their names."""
    spark = lake.silver.spark

    def get_checkpoint_path(step: str) -> str:
        return f"{lake.root}/_steps/{step}.json"

    def run_step(step: str, action: Callable[[], object]) -> None:
        log.info("Run %s: starting %s", run_id, step)
        action()
        write_json_metadata(spark, get_checkpoint_path(step), run_id)

    pending: list[str] = []
    for stage in stages:
        upstream_pending = bool(pending)
        pending += [
            step
            for step in stage
            if upstream_pending
            or read_json_metadata(spark, get_checkpoint_path(step)) != run_id
        ]
    for step in reversed(pending):
        write_json_metadata(spark, get_checkpoint_path(step), None)
    for stage in stages:
        run_concurrently(
            spark,
            [partial(run_step, step, stage[step]) for step in stage if step in pending],
        )
    return pending


def reconcile_layers(lake: Lake) -> DataFrame:
    """Return the row count of each stored dataset and the number of trips it covers.

    Raises ``LayerMismatchError`` if trip counts differ across the silver and gold tables.
    """
    spark = lake.silver.spark
    row_count, null_count = F.count("*"), F.lit(None)

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    datasets = {
        bronze.RAW_TRIPS: (bronze.read_bronze_trips(spark, lake.root), row_count),
        bronze.RAW_ZONES: (bronze.read_bronze_zones(spark, lake.root), null_count),
        silver.TRIPS_CLEANED: (lake.silver.read(silver.TRIPS_CLEANED), row_count),
        silver.ZONE_HOUR_RANKS: (lake.silver.read(silver.ZONE_HOUR_RANKS), null_count),
        silver.DAILY_COUNTS: (
            lake.silver.read(silver.DAILY_COUNTS),
            sum_or_zero("nb_courses"),
        ),
        **{
            mart.table: (lake.gold.read(mart.table), sum_or_zero("total_trips"))
            for mart in MARTS
        },
    }
    counts = (
        df.select(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            trip_count.cast("long").alias("trips_covered"),
        )
        for name, (df, trip_count) in datasets.items()
    )
    report = truncate_lineage(reduce(DataFrame.union, counts))
    clean_trip_counts = {
        row.dataset: row.trips_covered
        for row in report.collect()
        if row.dataset != bronze.RAW_TRIPS and row.trips_covered is not None
    }
    if len(set(clean_trip_counts.values())) > 1:
        raise LayerMismatchError(
            f"Trips covered differ between the layers: {clean_trip_counts}"
        )
    return report
