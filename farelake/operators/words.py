"""Word count, used as a smoke test for a new cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split on space, tab, line feed, carriage return and form feed only.
_SEPARATOR_PATTERN = "[ \t\n\r\f]+"


def word_count(df: DataFrame, text_column: str) -> DataFrame:
    """Count occurrences of each word, case-sensitively and without Unicode normalization."""
    return (
        df.select(F.explode(F.split(text_column, _SEPARATOR_PATTERN)).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
