"""Write a Snappy copy next to each Parquet source, for readers that lack the original codec."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.money import sum_cents
from farelake.session import SMALL_SCAN_BYTES, run_concurrently
from farelake.sources.files import (
    is_file,
    list_names,
    literal_path,
    require_source_outside_target,
)
from farelake.sources.footers import read_file_footers
from farelake.sources.overwrites import write_dirs_by_key
from farelake.sources.trip_files import (
    CONVERTED_SUFFIX,
    EXTENSION,
    converted_name,
    entry_name,
    original_name,
    scan_by_layout,
)

CODEC = "snappy"

# A job registers one partition per source in a single statement, which must fit metastore limits.
MAX_SOURCES_PER_JOB = 500

# A task buffers a whole row group on both write and ingest, so each must fit in SMALL_SCAN_BYTES.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(SMALL_SCAN_BYTES // 2)}


def list_source_names(
    spark: SparkSession, folder: str, marker: str = CONVERTED_SUFFIX
) -> list[str]:
    """List the Parquet files and directories in ``folder``, excluding converted copies."""
    return [
        name
        for name in list_names(spark, folder)
        if name.endswith(EXTENSION)
        and marker not in name
        and not name.startswith((".", "_"))
    ]


def recompress_parquet(
    spark: SparkSession, source: str, target: str, codec: str = CODEC
) -> None:
    """Overwrite ``target`` with ``source`` recompressed using ``codec``, without a shuffle.

    If the files in a directory have different schemas, each schema is converted separately.
    """
    require_source_outside_target(spark, source, target)
    require_source_outside_target(spark, target, source)
    pattern = literal_path(source)
    scans = [] if is_file(spark, source) else scan_by_layout(spark, pattern)
    for index, df in enumerate(
        [scan.rows for scan in scans] or [spark.read.parquet(pattern)]
    ):
        writer = df.write.options(**_SMALL_ROW_GROUP_OPTIONS)
        writer.parquet(target, "append" if index else "overwrite", compression=codec)


def recompress_folder(spark: SparkSession, folder: str) -> list[str]:
    """Write or overwrite a converted copy of each source in ``folder`` and return the copy names.

    Sources with the same schema are converted together, without a shuffle. Each copy keeps its
    source schema, large sources are split across tasks, and small sources share a task.
    """
    names = list_source_names(spark, folder)
    batches = _group_by_layout(spark, folder, names) if names else []
    run_concurrently(
        spark, [partial(_recompress_batch, spark, folder, batch) for batch in batches]
    )
    return [converted_name(name) for name in names]


def describe_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the declared codec, row count and fare total of each converted copy in ``folder``.

    Rows are counted by a Spark scan, so an unreadable file causes an error, not an undercount.
    """
    converted_paths = [
        literal_path(f"{folder}/{name}")
        for name in list_names(spark, folder)
        if name.endswith(CONVERTED_SUFFIX + EXTENSION)
    ]
    decoded_path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    file_totals = (
        spark.read.schema("fare_amount double")
        .parquet(*converted_paths)
        .groupBy(F.col("_metadata.file_path").alias("uri"))
        .agg(
            F.count("*").alias("row_count"),
            sum_cents("fare_amount").alias("fare_cents"),
        )
        .select(decoded_path.alias("path"), "row_count", "fare_cents")
    )
    name = entry_name(F.col("path"))
    return (
        read_file_footers(spark, converted_paths)
        .drop("row_count")
        .unionByName(file_totals, allowMissingColumns=True)
        .groupBy(original_name(name).alias("source_file"), name.alias("copy_name"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("codec")), ",").alias("codec"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum("fare_cents"), F.lit(0)).alias("fare_cents"),
        )
    )


def _group_by_layout(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[list[str]]:
    """Group sources by schema into batches that can each be converted in one job.

    A batched job identifies each row's source by file URI and only overwrites directories that
    receive rows. A source is therefore converted alone if URL encoding changes its name, its
    existing copy is a regular file, it is empty, or its files have different schemas.
    """
    schemas = dict(
        read_file_footers(spark, [literal_path(f"{folder}/{name}") for name in names])
        .groupBy(entry_name(F.col("path")).alias("name"))
        .agg(
            F.min("layout").alias("layout"),
            F.max("layout").alias("other_layout"),
            F.sum("row_count").alias("row_count"),
        )
        .where("layout = other_layout AND row_count > 0")
        .select("name", "layout")
        .collect()
    )
    regular_files = set(list_names(spark, folder, files_only=True))
    groups = defaultdict(list)
    for name in names:
        can_batch = (
            name in schemas
            and quote(name) == name
            and converted_name(name) not in regular_files
        )
        groups[schemas[name] if can_batch else name].append(name)
    return [
        group[start : start + MAX_SOURCES_PER_JOB]
        for group in groups.values()
        for start in range(0, len(group), MAX_SOURCES_PER_JOB)
    ]


def _recompress_batch(spark: SparkSession, folder: str, names: Sequence[str]) -> None:
    if len(names) == 1:
        recompress_parquet(
            spark, f"{folder}/{names[0]}", f"{folder}/{converted_name(names[0])}"
        )
        return
    df = spark.read.parquet(*(literal_path(f"{folder}/{name}") for name in names))
    source_name = entry_name(F.col("_metadata.file_path"))
    target_names = {name: converted_name(name) for name in names}
    write_dirs_by_key(
        df, source_name, folder, target_names, CODEC, _SMALL_ROW_GROUP_OPTIONS
    )
