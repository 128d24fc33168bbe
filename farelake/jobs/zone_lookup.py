"""Maintain the zone lookup table: load a new snapshot or apply incremental revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.zone_history import get_latest_versions, get_initial_versions
from farelake.operators.zone_lines import classify_zone_lines
from farelake.schema import ZONE_SCHEMA
from farelake.session import persisted, run_concurrently
from farelake.sources.changelog import ChangeLog
from farelake.sources.datasets import write_dataset

LOADED_ZONES = "zones"
QUARANTINED_LINES = "quarantine"


def load_zone_snapshot(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid CSV lines as a lookup, quarantine invalid ones and return each line's status."""
    with persisted(classify_zone_lines(lines_df)) as classified_df:
        valid_df = classified_df.where(F.col("status") == "loaded").select(
            *ZONE_SCHEMA.names
        )
        quarantined_df = classified_df.where(
            F.col("status").isin("rejected", "repeated")
        ).select("line_no", "status", "line_text")
        run_concurrently(
            lines_df.sparkSession,
            [
                lambda: write_dataset(valid_df, f"{output_dir}/{LOADED_ZONES}"),
                lambda: write_dataset(
                    quarantined_df, f"{output_dir}/{QUARANTINED_LINES}"
                ),
            ],
        )
    return classified_df.drop("line_text")


class ZoneLookup:
    """The zone lookup table stored at ``path``, with one row per id.

    It tracks each id's version date and keeps tombstones for retired ids, so applying revisions
    is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = ChangeLog(spark, path, ["locationid"])

    def start(self, zones_df: DataFrame) -> None:
        """Initialise the lookup from ``zones_df``, replacing any existing rows."""
        self._versions.replace(
            get_initial_versions(zones_df), self._versions.next_version()
        )

    def apply(self, revisions_df: DataFrame) -> None:
        """Upsert or retire each id for which a revision supersedes the stored version."""
        current_df = self._versions.read()
        latest_df = get_latest_versions(current_df.unionByName(revisions_df))
        changed_df = latest_df.where(F.col("revision_id").isNotNull()).join(
            current_df, ["locationid", "revision_id"], "left_anti"
        )
        self._versions.commit(changed_df, self._versions.next_version())

    def read(self) -> DataFrame:
        """Return the active zones with their ``revision_id``, which is null if never revised."""
        active_df = self._versions.read().where(~F.col("retired"))
        return active_df.select(*ZONE_SCHEMA.names, "revision_id")
