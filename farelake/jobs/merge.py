"""Merge late and corrected files into bronze and silver, processing only the affected partitions.

Only partitions with existing rows from a delivered file are rewritten. Partitions that only gain
rows are appended to, so a file's first delivery rewrites nothing.

Each dataset has a ledger of applied deliveries, which is updated last. A delivery is therefore
applied once, and an older one never overwrites a newer one. An interrupted merge is safe to retry:
any rows it already added are treated as existing rows and replaced.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from farelake.jobs.bronze import RAW_TRIPS
from farelake.jobs.silver import DatePartitionedTables
from farelake.operators.deliveries import (
    DELIVERY_KEYS,
    get_delivered_trips,
    get_pending_deliveries,
)
from farelake.operators.enrich import add_date_parts, build_silver_trips
from farelake.operators.joins import split_by_keys
from farelake.operators.summaries import DAY_BOROUGH_KEYS
from farelake.session import run_concurrently
from farelake.sources.databases import CatalogDatabase
from farelake.sources.ledger import read_applied_deliveries, record_deliveries
from farelake.sources.partitions import PartitionedDataset, Tallied
from farelake.sources.trip_files import require_trip_columns


@dataclass(frozen=True)
class _MergePlan:
    """A dataset's pending deliveries, their rows, and the rows from all other source files.

    ``kept`` holds the row counts of those other files in ``old_days``, the partitions to rewrite.
    """

    dataset: PartitionedDataset
    deliveries: DataFrame
    new: Tallied
    others: DataFrame
    kept: DataFrame
    old_days: set[str]
    days: set[str]

    def content(self, partitions: set[str]) -> DataFrame:
        """Return the rows that ``partitions`` should contain after the merge."""
        return self.others.unionByName(self.new.rows).where(
            self.dataset.lies_in(partitions)
        )

    def apply(self) -> None:
        """Rewrite partitions with superseded rows and append to those that only gain rows."""
        self.dataset.rewrite(self.old_days, self.content(self.old_days))
        if append_partitions := self.days - self.old_days:
            self.dataset.append(self.new.where(self.dataset.lies_in(append_partitions)))

    def record(self) -> None:
        """Record the deliveries in the dataset's ledger."""
        record_deliveries(self.deliveries, self.dataset.path)


def merge_into_bronze(deliveries: DataFrame, root: str) -> set[str]:
    """Replace rows from redelivered files, append new files and return the changed partitions."""
    trips = PartitionedDataset(deliveries.sparkSession, f"{root}/{RAW_TRIPS}")
    plan = _plan_merge(trips, deliveries, add_date_parts)
    if plan is None:
        return set()
    plan.apply()
    plan.record()
    return plan.days


def refresh_silver(
    deliveries: DataFrame, zones: DataFrame, database: CatalogDatabase
) -> set[str]:
    """Merge deliveries into both date-partitioned silver tables; return the changed partitions."""
    tables = DatePartitionedTables(database)
    plan = _plan_merge(
        tables.trips,
        deliveries,
        lambda df: build_silver_trips(add_date_parts(df), zones),
        DAY_BOROUGH_KEYS,
    )
    if plan is None:
        return set()
    uncounted_trips = plan.others.where(tables.trips.lies_in(plan.days - plan.old_days))
    # Update the counts first: once the old trips are removed, a retry cannot find their partitions.
    tables.recount(plan.days, uncounted_trips, plan.kept.unionByName(plan.new.tally))
    plan.apply()
    tables.sync_catalog()
    plan.record()
    return plan.days


def _plan_merge(
    dataset: PartitionedDataset,
    deliveries: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    count_by: Sequence[str] = (),
) -> _MergePlan | None:
    require_trip_columns(deliveries.schema, "The delivery table")
    if extra_columns := set(deliveries.columns) - {
        *DELIVERY_KEYS,
        *dataset.layout.schema.names,
    }:
        raise ValueError(
            f"Only a full reload can add the columns {', '.join(sorted(extra_columns))}"
        )
    spark = dataset.spark
    pending = get_pending_deliveries(
        deliveries, read_applied_deliveries(spark, dataset.path)
    )
    if pending.isEmpty():
        return None
    stored = dataset.read()
    pending_files = pending.select("source_file")
    candidates = stored.where(dataset.lies_in(dataset.partitions_with(pending)))
    incoming = transform(get_delivered_trips(deliveries, pending)).to(
        dataset.layout.schema
    )
    existing, new = run_concurrently(
        spark, [partial(dataset.tallied, df, count_by) for df in (candidates, incoming)]
    )
    _, retained_rows = split_by_keys(stored, pending_files)
    old_counts, retained_counts = split_by_keys(existing.tally, pending_files)
    old_partitions, new_partitions = run_concurrently(
        spark,
        [
            lambda: dataset.partitions_of(old_counts),
            lambda: dataset.partitions_of(new.tally),
        ],
    )
    # The index also lists partitions that no longer contain any rows from these files.
    retained_counts = retained_counts.where(dataset.lies_in(old_partitions))
    return _MergePlan(
        dataset,
        pending,
        new,
        retained_rows,
        retained_counts,
        old_partitions,
        old_partitions | new_partitions,
    )
