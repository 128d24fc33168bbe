"""Tests for writing multiple named output directories in a single job."""

from pyspark.sql import functions as F

from farelake.sources.overwrites import write_dirs_by_key
from tests.comparing import assert_same_rows


def test_write_starts_before_input_is_fully_read(spark, tmp_path):
    def add_writing_flag(batches):
        import pyarrow as pa

        for batch in batches:
            write_started = any(tmp_path.rglob("*.parquet"))
            yield batch.append_column("writing", pa.repeat(write_started, len(batch)))

    input_df = spark.range(4_000_000, numPartitions=1)
    flagged_df = input_df.mapInArrow(add_writing_flag, "id long, writing boolean")
    partition_key = F.when(F.col("id") < 1000, "b").otherwise("a")
    original_conf = spark.conf.getAll
    write_dirs_by_key(
        flagged_df, partition_key, str(tmp_path), {"b": "head", "a": "tail"}, "snappy"
    )
    head_df, tail_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("head", "tail")
    )
    assert head_df.count() == 1000
    assert_same_rows(
        tail_df.agg(F.count("*"), F.bool_or("writing")), [(3_999_000, True)]
    )
    assert spark.conf.getAll == original_conf
