"""Compact small files in each date partition of the bronze trips without changing the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.jobs.bronze import RAW_TRIPS
from farelake.operators.joins import join_null_safe, measured
from farelake.schema import DATE_PART_COLUMNS
from farelake.session import small_scans
from farelake.sources.files import literal_path
from farelake.sources.partitions import PartitionedDataset

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_bronze(
    spark: SparkSession, root: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> set[str]:
    """Rewrite and return the partitions that have more files than their size requires.

    Partitions are selected from the file listing alone. Each output file gets its own task. Rows
    in a large partition are distributed by a hash of their position, so duplicates cause no skew.
    """
    trips = PartitionedDataset(spark, f"{root}/{RAW_TRIPS}")
    cumulative_files = F.sum("wanted_files").over(Window.orderBy(*DATE_PART_COLUMNS))
    fragmented = measured(
        get_daily_file_stats(spark, root)
        .withColumn("wanted_files", F.ceil(F.col("bytes") / target_file_bytes))
        .where(F.col("files") > F.col("wanted_files"))
        .select(
            *DATE_PART_COLUMNS, "wanted_files", cumulative_files.alias("files_so_far")
        )
    )

    def repartition_by_output_file(
        df: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        file_index = F.col("files_so_far") - 1 - F.pmod("position", "wanted_files")
        (file_count,) = fragmented.agg(F.max("files_so_far")).first()
        return (
            join_null_safe(
                df.withColumn("position", position_hash), fragmented, partition_columns
            )
            .repartitionById(file_count, file_index.cast("int"))
            .select(*df.columns)
        )

    partitions = trips.partitions_of(fragmented)
    with small_scans(spark):
        trips.rewrite(
            partitions,
            trips.read().where(trips.lies_in(partitions)),
            repartition_by_output_file,
        )
    return partitions


def get_daily_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Return the data file count (``files``) and size (``bytes``) of each bronze trip partition."""
    listing = spark.read.format("binaryFile").load(literal_path(f"{root}/{RAW_TRIPS}"))
    partition_columns = (
        F.regexp_extract("path", rf".*/{column}=([^/]*)/", 1)
        .try_cast("int")
        .alias(column)
        for column in DATE_PART_COLUMNS
    )
    return listing.groupBy(*partition_columns).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
