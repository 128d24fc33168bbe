"""Incrementally update a mart as files are added or replaced, without re-aggregating all trips."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs.bronze import (
    read_bronze_deliveries,
    read_bronze_trips,
    read_bronze_zones,
)
from farelake.jobs.gold import publish_marts
from farelake.jobs.reload import Lake
from farelake.jobs.silver import write_ranks_from_totals
from farelake.operators.deliveries import (
    get_delivered_trips,
    get_latest_deliveries,
    get_pending_deliveries,
)
from farelake.operators.enrich import build_silver_trips
from farelake.operators.marts import MARTS, Mart
from farelake.operators.summaries import ZONE_HOUR_KEYS
from farelake.operators.totals import (
    TOTAL_COLUMNS,
    roll_up,
    rollup_aggs,
    aggregate_totals,
)
from farelake.session import truncate_lineage, run_concurrently
from farelake.sources.changelog import ChangeLog

_ZONE_HOURS = Mart("zone_hours", ZONE_HOUR_KEYS)


class IncrementalMart:
    """A mart stored at ``path`` along with each source file's contribution to its totals.

    Replacing a file retracts its stored contribution, so old trips are never read. The totals are
    committed last: contributions are ignored until the totals for their version are committed.
    """

    def __init__(self, spark: SparkSession, path: str, mart: Mart):
        self.mart = mart
        self._files = ChangeLog(spark, f"{path}/files", ["source_file"])
        self._totals = ChangeLog(spark, f"{path}/totals", mart.keys)

    def start(
        self, trips: DataFrame, zones: DataFrame, applied: DataFrame | None = None
    ) -> None:
        """Initialize the mart from ``trips``, which already include the ``applied`` deliveries."""
        version = self._totals.next_version()
        contributions = self._contributions(trips, zones)
        if applied is None:
            contributions = contributions.withColumn(
                "delivered_at", F.lit(None).cast("timestamp_ntz")
            )
        else:
            contributions = contributions.join(
                get_latest_deliveries(applied), "source_file", "full"
            )
        self._files.replace(contributions, version)
        self._totals.replace(
            roll_up(_explode_totals(self._files.read()), *self.mart.keys), version
        )

    def apply(self, deliveries: DataFrame, zones: DataFrame) -> None:
        """Apply deliveries that are newer than the last one applied for their source file."""
        totals = self.totals()
        version = self._totals.next_version()
        contributions = self._files.read_before(version)
        pending = get_pending_deliveries(deliveries, contributions)
        if pending.isEmpty():
            return
        incoming = self._contributions(get_delivered_trips(deliveries, pending), zones)
        new = truncate_lineage(incoming.join(pending, "source_file", "right"))
        old = contributions.join(pending, "source_file", "left_semi")
        retractions = _explode_totals(old).withColumns(
            {column: -F.col(column) for column in TOTAL_COLUMNS}
        )
        deltas = (
            _explode_totals(new)
            .unionByName(retractions)
            .withColumn("touched", F.lit(True))
        )
        updated_totals = (
            deltas.unionByName(totals, allowMissingColumns=True)
            .groupBy(*self.mart.keys)
            .agg(*rollup_aggs(), F.bool_or("touched").alias("touched"))
            .where("touched")
            .drop("touched")
        )
        self._files.commit(new, version)
        self._totals.commit(updated_totals, version, deleted=F.col("total_trips") == 0)

    def totals(self) -> DataFrame:
        """Return the exact totals from which the mart's rows are derived."""
        return self._totals.read()

    def read(self) -> DataFrame:
        """Return the current snapshot of the mart."""
        return self.mart.from_totals(self.totals())

    def _contributions(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Return one row per source file with an array of its totals, at most one per mart row."""
        return (
            aggregate_totals(
                build_silver_trips(trips, zones), "source_file", *self.mart.keys
            )
            .groupBy("source_file")
            .agg(
                F.collect_list(F.struct(*self.mart.keys, *TOTAL_COLUMNS)).alias(
                    "totals"
                )
            )
        )


def update_marts(deliveries: DataFrame, lake: Lake, start: bool = False) -> None:
    """Apply deliveries to the tables that span all dates: the marts and the zone-hour ranking.

    Running totals are stored under the lake root. ``start`` first initializes them from bronze.
    """
    spark = deliveries.sparkSession
    zones = read_bronze_zones(spark, lake.root)

    def update_mart(mart: Mart) -> IncrementalMart:
        incremental = IncrementalMart(spark, f"{lake.root}/running/{mart.name}", mart)
        if start:
            trips = read_bronze_trips(spark, lake.root)
            incremental.start(trips, zones, read_bronze_deliveries(spark, lake.root))
        incremental.apply(deliveries, zones)
        return incremental

    zone_hours, *marts = run_concurrently(
        spark, [partial(update_mart, m) for m in (_ZONE_HOURS, *MARTS)]
    )
    write_ranks_from_totals(zone_hours.totals(), lake.silver)
    publish_marts(
        {incremental.mart: incremental.read() for incremental in marts}, lake.gold
    )


def _explode_totals(contributions: DataFrame) -> DataFrame:
    return contributions.select(F.inline("totals"))
