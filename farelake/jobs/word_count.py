"""Word count job: a smoke test that a cluster can read, shuffle and write."""

from pyspark.sql import SparkSession

from farelake.operators.words import word_count
from farelake.sources.datasets import write_dataset
from farelake.sources.files import require_source_outside_target


def run_word_count(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Overwrite ``output_dir`` with the word counts of the UTF-8 files in ``input_dir``."""
    require_source_outside_target(spark, input_dir, output_dir)
    write_dataset(word_count(spark.read.text(input_dir), "value"), output_dir)
