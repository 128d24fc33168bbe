"""A keyed merge-on-read table on plain Parquet, where upserts and deletes write only the changes.

Each version is a directory of changed rows, and reads return the latest row for each key.
Recommitting a version overwrites it, so batch retries are idempotent. Once a tier accumulates
enough versions, the next commit compacts them into a single version in the next tier. Read and
write amplification therefore grow only logarithmically with the number of commits.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.sources.datasets import build_overwrite_writer
from farelake.sources.files import (
    list_names,
    literal_path,
    read_json_metadata,
    write_json_metadata,
)

MAX_OPEN_VERSIONS = 20

_COMMIT_NOTE = "_commit.json"


class _Commit(NamedTuple):
    version: int
    schema: dict
    whole: bool
    tier: int = 0
    # The oldest version compacted into this commit, if any.
    since: int | None = None


class ChangeLog:
    """A keyed table stored as a versioned change log at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_open_versions: int = MAX_OPEN_VERSIONS,
    ):
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self.max_open_versions = max_open_versions

    def next_version(self) -> int:
        """Return the version number after the latest completed commit, or 0 if there is none."""
        commits = self._open_commits(before=None)
        return commits[0].version + 1 if commits else 0

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        snapshot = self.read_before(None)
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return snapshot

    def read_before(self, version: int | None) -> DataFrame | None:
        """Read the snapshot preceding ``version``, or return None if there is no earlier commit."""
        commits = self._open_commits(before=version)
        if not commits:
            return None
        entries = self._entries(commits)
        if len(commits) > 1:
            entries = self._latest(entries)
        return entries.where(~F.col("_deleted")).drop("_version", "_deleted")

    def commit(
        self, changes: DataFrame, version: int, deleted: Column | bool = False
    ) -> None:
        """Upsert ``changes``, deleting the keys of rows where ``deleted`` is true.

        Keys must be unique within a commit.
        """
        entries = _add_change_metadata(changes, version, deleted)
        active_commits, to_compact, tier = self._open_commits(before=version), [], 0
        while tier_commits := [
            commit for commit in active_commits if commit.tier == tier
        ]:
            if len(tier_commits) + 1 < self.max_open_versions:
                break
            to_compact, tier = to_compact + tier_commits, tier + 1
        is_snapshot = len(to_compact) == len(active_commits)
        if to_compact:
            entries = self._latest(entries.unionByName(self._entries(to_compact)))
        if is_snapshot:
            entries = entries.where(~F.col("_deleted"))
        self._write(
            version,
            entries,
            is_snapshot,
            tier,
            _get_oldest_version(to_compact[-1]) if to_compact else None,
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table contents by committing ``rows`` as a full snapshot at ``version``."""
        self._write(version, _add_change_metadata(rows, version), whole=True)

    def _write(
        self,
        version: int,
        entries: DataFrame,
        whole: bool,
        tier: int = 0,
        since: int | None = None,
    ) -> None:
        """Write a version with files sorted by key, so filters on the first key skip most pages."""
        version_dir = self._folder(version)
        build_overwrite_writer(entries.sortWithinPartitions(*self.keys)).save(
            version_dir
        )
        commit = _Commit(version, entries.schema.jsonValue(), whole, tier, since)
        write_json_metadata(
            self.spark, f"{version_dir}/{_COMMIT_NOTE}", commit._asdict()
        )

    def _open_commits(self, before: int | None) -> list[_Commit]:
        """Return completed commits that have not been compacted or replaced, newest first."""
        commits = []
        while commit := self._newest(before):
            commits.append(commit)
            if commit.whole:
                break
            before = _get_oldest_version(commit)
        return commits

    def _newest(self, before: int | None) -> _Commit | None:
        """Return the latest completed commit, limited to versions below ``before`` if given.

        Skips the directory listing when version ``before - 1`` is a completed commit.
        """
        if before and (commit := self._finished(before - 1)):
            return commit
        versions = (
            int(name) for name in list_names(self.spark, self.path) if name.isdigit()
        )
        candidates = [
            version for version in versions if before is None or version < before
        ]
        return next(filter(None, map(self._finished, reversed(candidates))), None)

    def _finished(self, version: int) -> _Commit | None:
        metadata = read_json_metadata(
            self.spark, f"{self._folder(version)}/{_COMMIT_NOTE}"
        )
        return _Commit(**metadata) if metadata else None

    def _entries(self, commits: Sequence[_Commit]) -> DataFrame:
        paths = (literal_path(self._folder(commit.version)) for commit in commits)
        return self.spark.read.schema(StructType.fromJson(commits[0].schema)).parquet(
            *paths
        )

    def _latest(self, entries: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        ranked = entries.withColumn("_age", F.row_number().over(newest_first))
        return ranked.where(F.col("_age") == 1).drop("_age")

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:012d}"


def _get_oldest_version(commit: _Commit) -> int:
    return commit.version if commit.since is None else commit.since


def _add_change_metadata(
    rows: DataFrame, version: int, deleted: Column | bool = False
) -> DataFrame:
    return rows.withColumns(
        {"_deleted": F.lit(deleted), "_version": F.lit(version).cast("long")}
    )
