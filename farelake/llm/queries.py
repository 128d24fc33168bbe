"""Per-document reports that run each operator on the ``documents`` table in a data directory.

Reports contain digests instead of texts so that two runs are cheap to compare. Where a report can
be expressed in SQL, the equivalent DuckDB query is defined next to it.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import texts
from farelake.llm.decontamination import find_benchmark_matches
from farelake.llm.exact_dedup import find_exact_duplicates
from farelake.llm.mixing import Source, fit_mix
from farelake.llm.near_dedup import find_near_duplicates
from farelake.llm.pii import detect_pii
from farelake.llm.pii_patterns import PATTERN_KINDS
from farelake.llm.quality import MIN_SCORE, QualityModel
from farelake.llm.sharding import assign_shards
from farelake.llm.substring_dedup import remove_repeated_passages
from farelake.llm.suffix_dedup import remove_repeated_bytes
from farelake.llm.token_shards import write_token_shards
from farelake.session import new_scratch_path
from farelake.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate component."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def byte_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each ``benchmark`` item found in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs, benchmark)


def source_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    mix = fit_mix(
        read_table(spark, data_dir, "documents"), source_weights, max_copies=3
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix.plan().select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards and slots, balancing row counts and co-locating identical texts if they fit."""
    text_bytes = F.col("text").cast("binary")
    doc_stats_df = texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("content"),
    )
    return assign_shards(doc_stats_df, SHARDS, group=F.col("content")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep_largest=True
    )


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards to a scratch directory and summarise the written files.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "token-shards"),
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_OF_DOCUMENT,
        word_by_word=True,
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", digest)


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_pattern_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set reserved for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the ``MIN_SCORE`` threshold."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = QualityModel.fit(docs, training_labels(spark, data_dir)).score(docs)
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
