"""Deduplicate records and match reversals to their charges across input files.

A matching record can arrive any number of batches later, so state is retained for every record:
a fingerprint for deduplication and an entry in Spark's state store for reversal matching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.joins import MAX_BROADCAST_BYTES
from farelake.schema import DROPOFF_TIME, PICKUP_TIME, RECORD_COLUMNS, ROUTE_KEYS
from farelake.session import temporary_settings
from farelake.sources.arrangements import ROWS_PER_BLOCK, in_place
from farelake.sources.changelog import ChangeLog
from farelake.sources.datasets import read_dataset, write_dataset
from farelake.sources.files import literal_path
from farelake.streaming.inbox import foreach_update_batch, read_batches, write_batch

MAX_BROADCAST_FINGERPRINTS = MAX_BROADCAST_BYTES // 8

_SAME_TRIP = ("vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEYS)
_INDEX_SCHEMA = "fingerprint long, repeated boolean, batch long, month int"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def stream_distinct_records(
    trips: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream, appending only the first occurrence of each record to ``path``.

    The checkpoint holds an index of each batch's fingerprints, partitioned by pickup month.
    A record with a unique fingerprint is new. The rest are compared on all columns, both within
    the batch and against earlier output, so records written to ``path`` must not be removed.
    """

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        index = _extend_index(batch_df, batch_id, checkpoint)
        write_dataset(
            _find_duplicate_fingerprints(index, batch_id), f"{checkpoint}/shared"
        )
        duplicate_fingerprints = read_dataset(spark, f"{checkpoint}/shared")
        num_blocks = index.where(F.col("batch") == batch_id).count() // ROWS_PER_BLOCK
        num_partitions = max(num_blocks, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
        with temporary_settings(spark, {_SHUFFLE_PARTITIONS: str(num_partitions)}):
            write_batch(
                _deduplicate_batch(batch_df, batch_id, duplicate_fingerprints, path),
                batch_id,
                path,
            )

    records = trips.select(*RECORD_COLUMNS)
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    normalized_columns = {
        name: F.col(name) + 0.0 for name, dtype in records.dtypes if dtype == "double"
    }
    return foreach_update_batch(
        records.withColumns(normalized_columns), append_new_records, checkpoint, every
    )


def read_distinct_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated records written by ``stream_distinct_records``."""
    return read_batches(spark, path).select(*RECORD_COLUMNS)


def stream_reversal_matches(
    trips: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert charge and reversal counts for each fare that has both, regardless of arrival order.

    Aggregating by key avoids the row fan-out that duplicates would cause in a stream-stream join.
    """
    fare = F.col("fare_amount")
    is_charge = F.col("charged")
    matches = (
        trips.dropna(subset=_SAME_TRIP)
        .where(fare != 0)
        .select(
            *_SAME_TRIP, F.abs(fare).alias("fare_amount"), (fare > 0).alias("charged")
        )
        .groupBy(*_SAME_TRIP, "fare_amount")
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.count_if(~is_charge).alias("reversals"),
        )
        .where((F.col("charges") > 0) & (F.col("reversals") > 0))
    )
    return foreach_update_batch(
        matches,
        _open_reversal_table(trips.sparkSession, path).commit,
        checkpoint,
        every,
    )


def read_reversal_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the matches written by ``stream_reversal_matches``."""
    return _open_reversal_table(spark, path).read()


def _open_reversal_table(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, [*_SAME_TRIP, "fare_amount"])


def _fingerprint() -> Column:
    return F.xxhash64(*RECORD_COLUMNS)


def _extend_index(batch_df: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """Write a batch's fingerprints, overwriting any earlier attempt, and return the full index."""
    index_path = f"{checkpoint}/fingerprints"
    month = F.coalesce(F.year(PICKUP_TIME) * 100 + F.month(PICKUP_TIME), F.lit(0))
    groups = batch_df.groupBy(_fingerprint().alias("fingerprint"), month.alias("month"))
    entries = groups.agg((F.count("*") > 1).alias("repeated"))
    write_dataset(entries, f"{index_path}/batch={batch_id}", ["month"], in_place)
    return batch_df.sparkSession.read.schema(_INDEX_SCHEMA).parquet(
        literal_path(index_path)
    )


def _find_duplicate_fingerprints(index: DataFrame, batch_id: int) -> DataFrame:
    """Return a batch's fingerprints that repeat within it or appear in an earlier ``batch``.

    The index scan is pruned to the month partitions present in this batch.
    """
    current_entries = index.where(F.col("batch") == batch_id)
    months = [
        month for (month,) in current_entries.select("month").distinct().collect()
    ]
    previous_entries = index.where(
        (F.col("batch") < batch_id) & F.col("month").isin(months)
    )
    previous_matches = previous_entries.join(
        current_entries, "fingerprint", "left_semi"
    )
    return previous_matches.unionByName(current_entries.where("repeated")).select(
        "fingerprint", "batch"
    )


def _deduplicate_batch(
    batch_df: DataFrame, batch_id: int, duplicate_fingerprints: DataFrame, path: str
) -> DataFrame:
    """Return the batch's distinct records that do not appear in any earlier batch.

    If ``duplicate_fingerprints`` is small enough to broadcast, only matching records are shuffled.
    In either case, partial aggregation collapses duplicates before the shuffle to avoid skew.
    """
    counts_by_batch = dict(duplicate_fingerprints.groupBy("batch").count().collect())
    fingerprints, join_condition = duplicate_fingerprints.select(
        "fingerprint"
    ), _fingerprint() == F.col("fingerprint")
    unique_records = batch_df.limit(0)
    candidates = batch_df
    if sum(counts_by_batch.values()) <= MAX_BROADCAST_FINGERPRINTS:
        fingerprints = F.broadcast(fingerprints)
        unique_records, candidates = (
            batch_df.join(fingerprints, join_condition, how) for how in ("anti", "semi")
        )
    candidates = candidates.withColumn("batch", F.lit(batch_id))
    if previous_batch_ids := sorted(counts_by_batch.keys() - {batch_id}):
        previous_records = read_batches(batch_df.sparkSession, path, previous_batch_ids)
        candidates = candidates.unionByName(
            previous_records.join(fingerprints, join_condition, "semi")
        )
    first_seen = candidates.groupBy(*RECORD_COLUMNS).agg(F.min("batch").alias("batch"))
    return unique_records.unionByName(
        first_seen.where(F.col("batch") == batch_id).drop("batch")
    )
