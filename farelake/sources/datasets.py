"""Read and fully overwrite Parquet datasets, with or without partitioning.

Each write ends with a metadata file recording the schema and partition columns. It preserves the
types of an empty dataset and acts as a commit marker, distinguishing complete writes from
interrupted ones. Other readers ignore the file and see plain Parquet.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from farelake.sources.arrangements import PartitionStrategy, salted
from farelake.sources.files import literal_path, read_json_metadata, write_json_metadata

_LAYOUT_FILE = "_layout.json"


class Layout(NamedTuple):
    """A dataset's schema and partition columns. Partition columns come last in the schema."""

    schema: StructType
    partition_by: tuple[str, ...]


def build_overwrite_writer(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    strategy: PartitionStrategy = salted,
) -> DataFrameWriter:
    """Build a Parquet writer for a full overwrite, regardless of the session's overwrite mode."""
    writer = strategy(df, partition_by).write.format("parquet").mode("overwrite")
    return writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    strategy: PartitionStrategy = salted,
) -> None:
    """Overwrite the dataset at ``path``."""
    build_overwrite_writer(df, partition_by, strategy).save(path)
    write_layout(df, path, partition_by)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset at ``path``. Filters on partition columns use partition pruning."""
    layout = read_layout(spark, path)
    reader = spark.read.schema(layout.schema) if layout else spark.read
    return reader.parquet(literal_path(path))


def infer_layout(df: DataFrame, partition_by: Sequence[str]) -> Layout:
    """Return the layout that ``df`` will have when written and read back."""
    schema = df.schema.toNullable()
    names = [name for name in schema.names if name not in partition_by] + list(
        partition_by
    )
    return Layout(StructType([schema[name] for name in names]), tuple(partition_by))


def write_layout(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write the layout metadata for ``df``, marking the write to ``path`` as complete."""
    layout = infer_layout(df, partition_by)
    metadata = {
        "schema": layout.schema.jsonValue(),
        "partition_by": layout.partition_by,
    }
    write_json_metadata(df.sparkSession, f"{path}/{_LAYOUT_FILE}", metadata)


def read_layout(spark: SparkSession, path: str) -> Layout | None:
    """Return the dataset's layout, or None if there is no completed write at ``path``."""
    metadata = read_json_metadata(spark, f"{path}/{_LAYOUT_FILE}")
    if metadata is None:
        return None
    return Layout(
        StructType.fromJson(metadata["schema"]), tuple(metadata["partition_by"])
    )
