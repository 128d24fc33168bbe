"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = [
    *(
        "c0",
        "cell",
        "copies",
        "count",
        "digest",
        "doc_hash",
        "doc_order",
        "end",
        "fingerprint",
    ),
    *(
        "item_id",
        "node",
        "position",
        "quality",
        "rate",
        "run",
        "score",
        "size",
        "start",
        "words",
    ),
    "a.b c",
]

_SYLLABLES = [
    "an",
    "ber",
    "co",
    "dé",
    "er",
    "fi",
    "gu",
    "ha",
    "in",
    "ño",
    "or",
    "st",
    "th",
    "ü",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, r)) for r in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs_df):
    return docs_df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_edge_case_documents():
    """Return rows with nulls, empty and very long texts, duplicates and shared passages."""
    passage = generate_text("passage", 60)
    article = generate_text("article", 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "One  TWO three\x1fÉté"),
        (6, article),
        (6, article),
        (7, article.upper()),
        (8, f"{generate_text(8, 40)} {passage}"),
        (8, f"{passage}\n{generate_text(9, 40)}"),
        (None, f"{generate_text(10, 5)} {passage}\t{generate_text(11, 5)}"),
        (None, generate_text(12, 50)),
        (None, None),
        (-(2**63), "echo " * 300),
        (2**63 - 1, article),
        (13, "x" * 5000),
        (14, "😀\x00 " * 80),
        (
            15,
            f"{generate_text(15, 25_000)} {passage} {generate_text(16, 25_000)} {generate_text(15, 50)}",
        ),
    ]


def to_multiset(df, *columns):
    """Collect rows, or only the given columns, into a Counter for order-insensitive comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
