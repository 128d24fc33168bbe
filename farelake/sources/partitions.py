"""Rewrite selected partitions of a dataset in place, with crash recovery.

A partition overwrite is not atomic, and the old files are the only copy of the retained rows.
The new data is therefore staged inside the dataset first, in a directory that readers ignore. An
interrupted rewrite is completed from that copy the next time the dataset is opened for writing.
Concurrent writers are not supported.
"""

import secrets
from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import truncate_lineage, unsorted_writes
from farelake.sources.arrangements import PartitionStrategy, rebalanced, salted
from farelake.sources.datasets import read_dataset, read_layout, write_dataset
from farelake.sources.files import (
    WorkDir,
    exists,
    list_names,
    move_data_files,
    read_json_metadata,
    write_json_metadata,
)
from farelake.sources.overwrites import truncate_partitions

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAM_LOG = "_spark_metadata"
_PENDING = "_pending"
_PENDING_NOTE = "partitions.json"
_LANDING = "_landing"
_LANDING_NOTE = "_batch.json"
_SOURCE_INDEX = "_index/source_files"


def partition_name(partition_by: Sequence[str]) -> Column:
    """Return each row's partition path, e.g. ``year=2024/month=3/day=9``."""
    segments = (
        F.concat(
            F.lit(f"{key}="), F.nvl(F.col(key).cast("string"), F.lit(_NULL_PARTITION))
        )
        for key in partition_by
    )
    return F.concat_ws("/", *segments)


class Tallied(NamedTuple):
    """A DataFrame paired with its row ``count`` by source file and partition."""

    rows: DataFrame
    tally: DataFrame

    def where(self, condition: Column) -> "Tallied":
        """Filter the rows and their counts by a condition on the grouping keys."""
        return Tallied(self.rows.where(condition), self.tally.where(condition))


class PartitionedDataset:
    """A dataset partitioned by date or numeric columns, opened for writing."""

    def __init__(self, spark: SparkSession, path: str):
        layout = read_layout(spark, path)
        if layout is None or not layout.partition_by:
            raise ValueError(f"{path} is not a finished, partitioned dataset")
        if exists(spark, f"{path}/{_STREAM_LOG}"):
            raise ValueError(
                f"{path} belongs to a stream, whose log a rewrite would break"
            )
        self.spark = spark
        self.path = path
        self.layout = layout
        for name in list_names(spark, f"{path}/{_PENDING}"):
            self._finish(f"{path}/{_PENDING}/{name}")

    def read(self) -> DataFrame:
        """Read the dataset's current contents."""
        return read_dataset(self.spark, self.path)

    def lies_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in ``partitions``. It supports partition pruning."""
        return partition_name(self.layout.partition_by).isin(*partitions)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition names of ``rows``, at most one per calendar day."""
        keys_df = rows.select(*self.layout.partition_by).distinct()
        return {
            name
            for (name,) in keys_df.select(partition_name(keys_df.columns)).collect()
        }

    def tallied(self, rows: DataFrame, extra_keys: Sequence[str] = ()) -> Tallied:
        """Eagerly count ``rows`` by source file, partition and ``extra_keys`` in a single pass.

        The counts are used to find affected partitions, detect skew and update the source index.
        """
        candidate_keys = {"source_file", *self.layout.partition_by, *extra_keys}
        group_keys = [name for name in rows.columns if name in candidate_keys]
        return Tallied(rows, truncate_lineage(rows.groupBy(*group_keys).count()))

    def source_index(self) -> DataFrame:
        """Return the index mapping each ``source_file`` to its current and former partitions.

        The first call builds the index by scanning only that column, and later writes update it
        before adding rows. Subsequent lookups do not open any data files.
        """
        index_path = f"{self.path}/{_SOURCE_INDEX}"
        if read_layout(self.spark, index_path) is None:
            write_dataset(self._sources_of(self.read()), index_path)
        return read_dataset(self.spark, index_path)

    def partitions_with(self, files_df: DataFrame) -> set[str]:
        """Return the partitions indexed for any ``source_file`` in ``files_df``."""
        return self.partitions_of(
            self.source_index().join(files_df, "source_file", "left_semi")
        )

    def rewrite(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        strategy: PartitionStrategy | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving other partitions unchanged.

        The partitioning strategy defaults to ``salted``.
        """
        if not partitions:
            return
        staging = WorkDir(self.spark, f"{self.path}/{_PENDING}")
        write_dataset(rows.select(*self.layout.schema.names), f"{staging.path}/rows")
        write_json_metadata(
            self.spark, f"{staging.path}/{_PENDING_NOTE}", sorted(partitions)
        )
        self._finish(staging.path, strategy)
        staging.remove()

    def append(self, rows: DataFrame | Tallied) -> None:
        """Append ``rows`` as new files. Not atomic: a failure may leave a partial append."""
        keys = self.layout.partition_by
        rows, counts_df = rows if isinstance(rows, Tallied) else self.tallied(rows)
        self._extend_index(counts_df)
        aligned_df = rows.select(*self.layout.schema.names)
        writer = salted(aligned_df, keys, tally=counts_df).write.partitionBy(*keys)
        # Hadoop stages files by attempt ID. Reusing one would commit a killed writer's leftovers.
        attempt = 1 + secrets.randbits(30)
        writer.option("mapreduce.job.application.attempt.id", attempt).parquet(
            self.path, "append"
        )

    def append_once(self, rows: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append a micro-batch exactly once. Retries are idempotent until the next batch starts.

        Files are staged and then moved into the dataset. A retry moves any remaining files.
        """
        keys = self.layout.partition_by
        staging_dir = f"{self.path}/{_LANDING}/{stream_id}"
        if read_json_metadata(self.spark, f"{staging_dir}/{_LANDING_NOTE}") != batch_id:
            with unsorted_writes(rows.sparkSession):
                write_dataset(rows, staging_dir, keys, rebalanced)
            write_json_metadata(self.spark, f"{staging_dir}/{_LANDING_NOTE}", batch_id)
        self._extend_index(rows)
        move_data_files(self.spark, staging_dir, self.path, len(keys))

    def _sources_of(self, rows: DataFrame) -> DataFrame:
        return rows.select("source_file", *self.layout.partition_by).distinct()

    def _extend_index(self, rows: DataFrame) -> None:
        if read_layout(self.spark, index_path := f"{self.path}/{_SOURCE_INDEX}"):
            self._sources_of(rows).write.parquet(index_path, "append")

    def _finish(
        self, staging_dir: str, strategy: PartitionStrategy | None = None
    ) -> None:
        partitions = read_json_metadata(self.spark, f"{staging_dir}/{_PENDING_NOTE}")
        if not partitions:
            return
        rows = source_partitions_df = read_dataset(self.spark, f"{staging_dir}/rows")
        if strategy is None:
            source_partitions_df = self.tallied(rows).tally
            strategy = partial(salted, tally=source_partitions_df)
        self._extend_index(source_partitions_df)
        self._overwrite(strategy(rows, self.layout.partition_by))
        if empty_partitions := set(partitions) - self.partitions_of(
            source_partitions_df
        ):
            truncate_partitions(
                self.spark, self.path, self.layout.partition_by, empty_partitions
            )
        write_json_metadata(self.spark, f"{staging_dir}/{_PENDING_NOTE}", [])

    def _overwrite(self, rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.layout.partition_by).parquet(self.path)
