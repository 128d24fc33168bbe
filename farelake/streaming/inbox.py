"""Helpers for streaming trip files from a landing directory and starting queries on them.

A job resumes from its ``checkpoint``, which must be on shared storage. If ``every`` is set, for
example to ``"1 minute"``, it is used as the processing-time trigger interval. Otherwise the job
processes the available files and stops.
"""

import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.schema import TRIP_SCHEMA
from farelake.session import temporary_settings, unsorted_writes
from farelake.sources.arrangements import rebalanced
from farelake.sources.datasets import write_layout, read_layout, build_overwrite_writer
from farelake.sources.files import literal_path, read_json_metadata
from farelake.sources.partitions import PartitionedDataset
from farelake.sources.trip_files import EXTENSION, entry_name, original_name

# By default Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

# No watermark evicts this state, so keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_trip_stream(
    spark: SparkSession,
    input_dir: str,
    max_files_per_batch: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Stream trips from the Parquet files under ``input_dir`` using the declared schema.

    ``pattern`` is a glob over the top-level files and directories; for example, ``*_snappy.parquet``
    selects the converted copies. A null ``source_file`` is filled with the name of the file or
    directory the row was read from.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA).options(
        recursiveFileLookup=True,
        pathGlobFilter=f"*{EXTENSION}",
        maxFileAge=_MAX_FILE_AGE,
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    trips = reader.parquet(
        f"{literal_path(input_dir)}/{pattern}" if pattern else input_dir
    )
    source_name = original_name(entry_name(F.col("_metadata.file_path")))
    return trips.withColumn("source_file", F.coalesce("source_file", source_name))


def append_to_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Append a stream to a new or existing dataset with exactly-once semantics.

    Unlike Spark's file sink, this writes no metadata log that readers depend on, so the dataset can
    be compacted or merged into while the stream is stopped.
    """
    spark = df.sparkSession
    if read_layout(spark, path) is None:
        write_layout(df, path, partition_by)
    dataset = PartitionedDataset(spark, path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        dataset.append_once(
            batch_df,
            read_json_metadata(spark, f"{checkpoint}/metadata")["id"],
            batch_id,
        )

    return foreach_update_batch(df, append_batch, checkpoint, every)


def append_to_file_sink(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Append a stream to a Parquet file sink with exactly-once semantics.

    On every batch, Spark's file sink reads settings from the caller's session rather than the
    query's clone, so ``unsorted_writes`` stays active on that session until the query terminates.
    """
    write_layout(df, path, partition_by)
    writer = (
        rebalanced(df, partition_by).writeStream.format("parquet").option("path", path)
    )
    with ExitStack() as settings:
        settings.enter_context(unsorted_writes(df.sparkSession))
        query = _start_query(
            df.sparkSession, writer.partitionBy(*partition_by), checkpoint, every
        )
        threading.Thread(
            target=_restore_settings_on_termination,
            args=(query, settings.pop_all()),
            daemon=True,
        ).start()
    return query


def foreach_update_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows and ID to ``process_batch``. Retries reuse the ID."""
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, checkpoint, every)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch to its own partition under ``path``. A retry overwrites that partition."""
    build_overwrite_writer(df).save(f"{path}/batch={batch_id}")


def read_batches(
    spark: SparkSession, path: str, batch_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the rows written by ``write_batch``, including the ``batch`` partition column.

    If ``batch_ids`` is given, only those partitions are listed, and a missing one raises an error.
    """
    if batch_ids is None:
        return spark.read.parquet(literal_path(path))
    batch_paths = (literal_path(f"{path}/batch={batch_id}") for batch_id in batch_ids)
    return spark.read.option("basePath", path).parquet(*batch_paths)


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query, applying defaults for any state store settings the session has not set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {
        k: v for k, v in _STATE_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    with temporary_settings(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def _restore_settings_on_termination(
    query: StreamingQuery, settings: ExitStack
) -> None:
    """Restore the settings when the query terminates, leaving errors to callers that await it."""
    with settings, suppress(StreamingQueryException):
        query.awaitTermination()
