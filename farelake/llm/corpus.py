"""Shared DataFrame helpers for document columns, document keys and intermediate tables."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.session import new_scratch_path, temporary_settings
from farelake.sources.files import literal_path

# The composite key added by ``select_keyed_texts`` to identify and order documents.
DOCUMENT_KEY = ["doc_order", "doc_hash"]

ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_DOC_ID = 2**63 - 1

Batches = Iterator[pa.RecordBatch]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``texts`` columns plus a non-null key that distinguishes texts sharing an id."""
    return texts(docs_df).select("*", *_document_key_columns())


def exclude_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in ``keys_df``, preserving all columns."""
    input_cols = rename_columns_by_position(docs_df).columns
    keyed_df = docs_df.select("*", *_document_key_columns()).toDF(
        *input_cols, *DOCUMENT_KEY
    )
    return (
        keyed_df.join(keys_df, DOCUMENT_KEY, "left_anti")
        .select(input_cols)
        .toDF(*docs_df.columns)
    )


def select_one_row_per_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per document key in ``keys_df``, breaking ties on the non-text columns."""
    input_cols = rename_columns_by_position(docs_df).columns
    tiebreak_cols = [
        alias for alias, name in zip(input_cols, docs_df.columns) if name != "text"
    ]
    key_window = Window.partitionBy(DOCUMENT_KEY).orderBy(
        F.to_json(F.struct(tiebreak_cols))
    )
    keyed_df = docs_df.select("*", *_document_key_columns()).toDF(
        *input_cols, *DOCUMENT_KEY
    )
    # Spark keeps only the first row of each key before it shuffles for this window.
    deduped_df = keyed_df.withColumn("twin", F.row_number().over(key_window)).where(
        "twin = 1"
    )
    return (
        deduped_df.join(keys_df, DOCUMENT_KEY, "left_semi")
        .select(input_cols)
        .toDF(*docs_df.columns)
    )


def _document_key_columns() -> list[Column]:
    """Build the key columns. The hash is negative for non-null ids, so nulls always sort last."""
    doc_id = F.col("doc_id").cast("long")
    digest = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 1)
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc_order"),
        F.when(doc_id.isNull(), digest)
        .otherwise(F.bitwise_not(digest))
        .alias("doc_hash"),
    ]


def rename_columns_by_position(rows: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, ... to avoid collisions with temporary columns."""
    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to wide rows while limiting off-heap memory use.

    Spark's batches hold up to 64 MB, with several copies in both the JVM and Python. The limit is
    only read at execution time, so it is lowered for the whole session unless already configured.
    """
    conf = rows.sparkSession.conf
    if conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)

    def apply_and_release_memory(batches: Batches) -> Batches:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(apply_and_release_memory, schema)


def bottom_k_sample(
    rows: DataFrame, hash_col: Column, k: int, total_rows: int
) -> DataFrame:
    """Sample up to ``k`` of ``total_rows`` rows, taking those with the lowest 64-bit ``hash_col``.

    A plain top-k gathers ``k`` rows from every task. Filtering out hashes too high to be plausible
    candidates first reduces that to about ``2 * k`` rows across all tasks.
    """
    threshold = min((2 * k + 100) * 2**64 // max(total_rows, 1), 2**64 - 1) - 2**63
    return rows.where(hash_col <= threshold).orderBy(hash_col).limit(k)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` in the shared directory so the result survives executor loss."""
    return materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. The path must not already exist.

    Upstream shuffle files are no longer needed and are deleted immediately to free disk space.
    """
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values. Reading it starts no Python workers."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
