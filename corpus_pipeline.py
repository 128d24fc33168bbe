"""Filter, deduplicate, decontaminate, mix and shard raw documents into a training corpus.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each
stage takes the session, the previous stage's output and that directory. Its result is written to
shared storage and read back, so losing an executor never recomputes an earlier stage.

Every stage preserves all input columns regardless of name and returns no rows for empty input. Null
text is treated as empty, long text is not truncated, and rows are never dropped for a null id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from farelake.llm.corpus import stored
from farelake.llm.decontamination import drop_contaminated
from farelake.llm.mixing import fit_mix
from farelake.llm.near_dedup import drop_near_duplicates
from farelake.llm.quality import QualityModel
from farelake.llm.queries import SHARDS, source_weights, training_labels
from farelake.llm.sharding import assign_shards
from farelake.session import build_session
from farelake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including empty ones.

    Duplicate rows get the same prediction. If no document has a training label, all rows are kept.
    """
    return QualityModel.fit(docs, training_labels(spark, sf_dir)).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Uncontaminated rows with the same id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights. Null counts as a source.

    Copies keep their ``doc_id``, and duplicate rows are all sampled the same number of times.
    """
    return fit_mix(docs, source_weights).apply(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` to all rows, duplicates included, replacing existing values."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"after-{name}")
    return docs


def main() -> None:
    """Build the corpus and write it to a new directory, partitioned by shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    corpus = run(build_session("corpus-pipeline"), args.tables)
    corpus.write.parquet(args.output, partitionBy="shard")


if __name__ == "__main__":
    main()
