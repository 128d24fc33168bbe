"""Readers for the zone lookup CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.schema import ZONE_SCHEMA


def read_zone_csv(
    spark: SparkSession, path: str, schema: StructType | None = ZONE_SCHEMA
) -> DataFrame:
    """Read a CSV with a header and quoted fields, inferring types if ``schema`` is None.

    The read fails on a malformed record or a header that does not match the schema.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single small text file as ``line_no`` (1-based) and ``line_text`` rows."""
    content = F.regexp_replace("value", r"\A\uFEFF|\r?\n\z", "")
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(F.split(content, r"\r?\n")).alias("position", "line_text"))
        .select((F.col("position") + 1).cast("long").alias("line_no"), "line_text")
    )
