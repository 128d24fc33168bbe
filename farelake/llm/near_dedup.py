"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated before the search, so a text with millions of copies is indexed once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import Words, hash_strings, concat_ranges, iter_text_blocks
from farelake.llm.components import connected_components
from farelake.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    map_batches,
    select_one_row_per_key,
    stored,
)
from farelake.llm.hot_keys import join_salted
from farelake.llm.vantage_trees import find_spanning_edges

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42

_BLOCK_BYTES = 1 << 20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, document key and 64-bit SimHash ``fingerprint``.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is 1 if it is set in the XXH64
    hash of more than half the shingles, so ties give 0. A text shorter than ``shingle_words`` words
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    schema = "doc_id long, doc_order long, doc_hash long, fingerprint long"
    return map_batches(
        select_keyed_texts(docs), partial(_fingerprint_batches, shingle_words), schema
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts get no
    special handling. Duplicate rows get the same result. A component containing only null ids has
    a null ``component_id``.
    """
    fingerprints_df = stored(compute_fingerprints(docs, shingle_words), "fingerprints")
    return join_salted(
        fingerprints_df,
        _find_component_leaders(fingerprints_df, max_distance),
        ["fingerprint"],
        "doc_id",
    ).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Exact duplicate rows are removed too. Ties on the smallest id are broken by text hash.
    """
    leaders_df = _find_component_leaders(
        compute_fingerprints(docs, shingle_words), max_distance
    )
    return select_one_row_per_key(docs, leaders_df.select("leader.*").distinct())


def _find_component_leaders(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, the first document in its component."""
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
    )
    edges_df = find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    components_df = connected_components(edges_df).toDF("fingerprint", "root")
    leaders_df = (
        distinct_df.join(components_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    fingerprint_leaders_df = join_salted(
        components_df, leaders_df, ["root"], "fingerprint"
    )
    return (
        distinct_df.join(fingerprint_leaders_df, "fingerprint", "left")
        .select("fingerprint", F.coalesce("leader", "first").alias("leader"))
        .transform(stored, "component-leaders")
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        fingerprints = pa.array(_compute_simhashes(block["text"], shingle_words))
        yield block.drop_columns("text").append_column("fingerprint", fingerprints)


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    hashes = hash_strings(
        words.phrases(starts, starts + widths[text_indices]), SHINGLE_SEED
    )

    # Count byte values per text: this takes 8 passes over the hashes, versus 64 for counting bits.
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        fingerprint_bytes[:, byte_idx] = np.packbits(
            2 * (counts @ byte_to_bits) > shingle_counts[:, None]
        )
    return fingerprint_bytes.view(np.int64).ravel()
