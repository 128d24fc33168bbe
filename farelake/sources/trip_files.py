"""Read raw vendor trip files, handling schema drift in column order, case, type and count."""

from collections import defaultdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, LongType, StructField, StructType

from farelake.functions.numbers import to_bigint_or_null
from farelake.schema import REQUIRED_TRIP_COLUMNS, TRIP_SCHEMA, MissingColumnsError
from farelake.session import persisted, run_concurrently
from farelake.sources.files import literal_path
from farelake.sources.footers import read_file_footers

EXTENSION = ".parquet"
CONVERTED_SUFFIX = "_snappy"
CONVERTED_TRIP_GLOB = f"*tripdata_*{CONVERTED_SUFFIX}{EXTENSION}"


class LayoutScan(NamedTuple):
    """A scan of all files that share a schema, with the path of one sample file."""

    rows: DataFrame
    example: str


def read_trip_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all trip files matching ``pattern`` into one DataFrame conformed to ``TRIP_SCHEMA``.

    Files with the same schema share a scan. Raises ``MissingColumnsError`` before reading any rows
    if any file lacks a column required for cleaning.
    """
    scans = scan_by_layout(spark, pattern)
    if not scans:
        raise FileNotFoundError(f"No trip files match {pattern}")
    for scan in scans:
        require_trip_columns(scan.rows.schema, scan.example)
    conformed_dfs = (conform_trips(scan.rows) for scan in scans)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), conformed_dfs
    )


def scan_by_layout(spark: SparkSession, pattern: str) -> list[LayoutScan]:
    """Return one scan per distinct schema among the Parquet files under ``pattern``.

    The executors group files by footer schema. Explicit file lists are used only when schemas
    differ, because Spark's reader has no other way to select a subset of a directory's files.
    """

    def read_schema(path: str) -> StructType:
        return spark.read.parquet(literal_path(path)).schema

    def scan_files(schema: StructType, *paths: str) -> DataFrame:
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    layout = F.coalesce("layout", "path").alias("layout")
    with persisted(
        read_file_footers(spark, pattern).select(layout, "path")
    ) as files_df:
        samples = dict(files_df.groupBy("layout").agg(F.min("path")).collect())
        schemas = run_concurrently(
            spark, (partial(read_schema, path) for path in samples.values())
        )
        if len(set(schemas)) == 1:
            return [LayoutScan(scan_files(schemas[0], pattern), min(samples.values()))]
        schema_by_layout = dict(zip(samples, schemas))
        paths_by_schema = defaultdict(list)
        for file in sorted(files_df.collect(), key=lambda file: file.path):
            paths_by_schema[schema_by_layout[file.layout]].append(file.path)
    return [
        LayoutScan(scan_files(schema, *map(literal_path, paths)), paths[0])
        for schema, paths in paths_by_schema.items()
    ]


def require_trip_columns(schema: StructType, source: str) -> None:
    """Raise ``MissingColumnsError`` if the schema lacks any column required for cleaning."""
    column_names = {name.lower() for name in schema.names}
    missing = [name for name in REQUIRED_TRIP_COLUMNS if name not in column_names]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def conform_trips(df: DataFrame) -> DataFrame:
    """Conform ``df`` to ``TRIP_SCHEMA`` by column name. Unknown columns pass through."""
    source_fields = {field.name.lower(): field for field in df.schema}
    conformed_cols = [
        _conform_column(source_fields.pop(field.name, None), field).alias(field.name)
        for field in TRIP_SCHEMA
    ]
    return df.select(
        *conformed_cols, *(f"`{field.name}`" for field in source_fields.values())
    )


def entry_name(path: Column) -> Column:
    """Extract the ``.parquet`` file or directory name from a data file's path."""
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(parent.endswith(EXTENSION), parent).otherwise(
        F.substring_index(path, "/", -1)
    )


def converted_name(name: str) -> str:
    """Return the name of an entry's converted copy."""
    return name.removesuffix(EXTENSION) + CONVERTED_SUFFIX + EXTENSION


def original_name(name: Column) -> Column:
    """Strip ``CONVERTED_SUFFIX`` from an entry name."""
    return F.replace(name, F.lit(CONVERTED_SUFFIX + EXTENSION), F.lit(EXTENSION))


def _conform_column(
    source_field: StructField | None, target_field: StructField
) -> Column:
    if source_field is None and target_field.name == "source_file":
        return original_name(entry_name(F.col("_metadata.file_path")))
    if source_field is None:
        return F.lit(None).cast(target_field.dataType)
    if target_field.dataType == LongType() and isinstance(
        source_field.dataType, FractionalType
    ):
        return to_bigint_or_null(F.col(source_field.name))
    return F.col(source_field.name).cast(target_field.dataType)
