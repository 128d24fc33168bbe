"""Overwrites that Spark supports only for tables, applied to paths via a temporary external table."""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from farelake.session import TINY_FILES_PER_TASK, temporary_settings
from farelake.sources.files import WorkDir, qualify_path
from farelake.sources.quoting import identifier, text

_EMPTY_RESULT_SQL = "SELECT '', '' WHERE false"

_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(TINY_FILES_PER_TASK + 1)
}


def write_dirs_by_key(
    df: DataFrame,
    key: Column,
    parent_dir: str,
    dir_names: Mapping[str, str],
    codec: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write each ``key``'s rows to its ``dir_names`` subdirectory of ``parent_dir`` in one job.

    ``partitionBy`` only creates ``column=value`` directories, whereas table partitions can have
    custom locations. Partitions that receive rows are overwritten when the job commits.
    ``options`` are additional Parquet writer options.

    The key should align with the input files. Each task then sees few keys and keeps one writer
    open per key instead of sorting. Past the concurrent writer limit, it sorts the remaining rows.
    """
    spark = df.sparkSession
    columns = df.schema.toNullable().toDDL()
    parent_dir = qualify_path(spark, parent_dir)
    partition_clauses = " ".join(
        f"PARTITION (folder_key = {text(value)}) LOCATION {text(f'{parent_dir}/{name}')}"
        for value, name in dir_names.items()
    )
    options = {
        **(options or {}),
        "compression": codec,
        "partitionOverwriteMode": "dynamic",
    }
    staging = WorkDir(spark, parent_dir, prefix="_staging-")
    try:
        with _external_table(
            spark, staging.path, columns, ["folder_key"], options
        ) as table:
            spark.sql(f"ALTER TABLE {table} ADD {partition_clauses}")
            with temporary_settings(spark, _CONCURRENT_WRITER_SETTINGS):
                df.select("*", key).write.insertInto(table, overwrite=True)
    finally:
        staging.remove()


def truncate_partitions(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    partitions: Collection[str],
) -> None:
    """Truncate the given partitions. A dynamic overwrite skips those that receive no rows.

    The table's last partition column is left dynamic. With a fully static partition spec, Spark
    would re-register each partition and leave a directory behind for it.
    """
    keys = [*partition_by, "open_key"]
    options = {"partitionOverwriteMode": "static"}
    with _external_table(spark, path, "content STRING", keys, options) as table:
        for partition in sorted(partitions):
            key_values = (segment.split("=") for segment in partition.split("/"))
            spec = ", ".join(
                f"{identifier(key)} = {text(value)}" for key, value in key_values
            )
            spark.sql(
                f"INSERT OVERWRITE {table} PARTITION ({spec}, open_key) {_EMPTY_RESULT_SQL}"
            )


@contextmanager
def _external_table(
    spark: SparkSession,
    path: str,
    columns: str,
    keys: Sequence[str],
    options: Mapping[str, str],
) -> Iterator[str]:
    """Yield a table over ``path`` with string partition ``keys``, then drop it but keep its files."""
    table = f"overwrite_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet "
        f"OPTIONS ({', '.join(f'{name} {text(value)}' for name, value in options.items())}) "
        f"PARTITIONED BY ({', '.join(f'{identifier(key)} STRING' for key in keys)}) "
        f"LOCATION {text(qualify_path(spark, path))}"
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")
