"""Detect benchmark contamination in documents with SimHash, using only DataFrame operations.

1. Slide a window with as many shingles as a benchmark item over each document, one word at a time.
   Prune windows with too few benchmark shingles to reach the similarity threshold. This step
   introduces no false negatives.
2. Compute a SimHash fingerprint for each remaining window.
3. Use multi-index hashing over bit blocks to find all items within the Hamming radius. Such
   fingerprints differ by at most ``radius // blocks`` bits in at least one block, so each item is
   indexed under every block value within that distance of its own.
4. Verify each candidate with the exact weighted Jaccard similarity of the shingles, weighting each
   shingle by its frequency.

Words are case-insensitive runs of letters and digits, so a passage still matches after it has been
quoted, line-wrapped or uppercased.
"""

from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    stored,
    text_or_empty,
    exclude_documents,
)
from farelake.operators.joins import broadcast_if_small, measured


class SimilarityConfig(NamedTuple):
    """Parameters for matching a document window to a benchmark item.

    At a similarity of exactly 0.8, fingerprints differ by 10 bits on average, and by more than 17
    in about 1 in 170 cases. More similar texts are missed far less often, and identical texts are
    never missed.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id`` and the best window's ``similarity``, zero-based
    ``first_word``, ``n_words`` and Hamming ``distance``. Ties go to the earliest window.

    A text shorter than an item is treated as one window. An item shorter than a shingle must occur
    in full. Null and empty texts and items never match. Duplicate rows are reported once, and items
    with identical words are reported under their smallest id.
    """
    return _find_matches(docs_df, benchmark_df, config).drop(*DOCUMENT_KEY)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches``, preserving all columns."""
    return exclude_documents(
        docs_df,
        stored(_find_matches(docs_df, benchmark_df, config), "benchmark-matches"),
    )


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    width = F.least(F.size("words"), F.lit(config.shingle_words))
    items_df = (
        benchmark_df.groupBy(_uppercase_words().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .where(F.size("words") > 0)
        .withColumn("width", width)
        .withColumn("size", F.size("words") - F.col("width") + 1)
        .withColumn("shingles", _shingles(F.lit(0), F.col("size"), F.col("width")))
        .transform(_with_fingerprint)
        .transform(stored, "benchmark-items")
    )
    widths = [row.width for row in items_df.select("width").distinct().collect()]
    matches_by_width = (
        _find_matches_for_width(
            select_keyed_texts(docs_df),
            items_df.where(F.col("width") == width),
            width,
            config,
        )
        for width in widths or [config.shingle_words]
    )
    return reduce(DataFrame.union, matches_by_width)


def _find_matches_for_width(
    docs_df: DataFrame, items_df: DataFrame, width: int, config: SimilarityConfig
) -> DataFrame:
    def with_words(window: Column) -> Column:
        """Attach only the window's own words, to avoid copying the full text for every window."""
        window_words = F.slice(
            "words", window["first_word"] + 1, window["length"] + width - 1
        )
        return window.withField("words", window_words)

    candidate_windows_df = _find_candidate_windows(
        docs_df, items_df, width, config.min_similarity
    )
    windows_df = (
        docs_df.join(stored(candidate_windows_df, "benchmark-windows"), DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "doc_id", "windows", _uppercase_words().alias("words"))
        .select(
            *DOCUMENT_KEY, "doc_id", F.inline_outer(F.transform("windows", with_words))
        )
        .withColumn("shingles", _shingles(F.lit(0), F.col("length"), F.lit(width)))
        .transform(_with_fingerprint)
    )
    item_lookup_df = items_df.select(
        "size",
        "item_id",
        F.col("fingerprint").alias("item_fingerprint"),
        F.col("shingles").alias("item_shingles"),
    )
    candidate_pairs_df = _join_within_hamming_radius(windows_df, items_df, config).join(
        broadcast_if_small(item_lookup_df), ["size", "item_fingerprint"]
    )
    scored_window = F.struct(
        _weighted_jaccard(F.col("shingles"), F.col("item_shingles")).alias(
            "similarity"
        ),
        (-F.col("first_word")).alias("earliness"),
        "first_word",
        (F.col("length") + width - 1).alias("n_words"),
        "distance",
    )
    return (
        candidate_pairs_df.groupBy(*DOCUMENT_KEY, "doc_id", "item_id")
        .agg(F.max(scored_window).alias("best"))
        .select(*DOCUMENT_KEY, "doc_id", "item_id", "best.*")
        .where(F.col("similarity") >= config.min_similarity)
        .drop("earliness")
    )


def _uppercase_words() -> Column:
    """Tokenise in uppercase, since lowercasing cannot restore letters like the German sharp s."""
    return F.regexp_extract_all(
        F.upper(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingles(offset: Column, count: Column, width: Column) -> Column:
    """Return a sorted array of ``count`` shingles of ``words``, starting at ``offset``."""
    starts = F.sequence(offset + 1, offset + count)
    return F.sort_array(
        F.transform(starts, lambda pos: F.array_join(F.slice("words", pos, width), " "))
    )


def _explode_shingle_hashes(rows: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its ``position`` and ``shingle`` hash."""
    last_start = F.size("words") - width
    words = (F.get("words", F.col("position") + offset) for offset in range(width))
    return (
        rows.withColumn(
            "position",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("shingle", F.xxhash64(*words))
        .withColumn("text_size", last_start + 1)
    )


def _find_candidate_windows(
    docs_df: DataFrame, items_df: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Find each document's ``windows`` that share enough shingles with items of their ``size``."""
    item_shingles_df = measured(
        _explode_shingle_hashes(items_df, width).select("shingle", "size").distinct()
    )
    hits_df = (
        _explode_shingle_hashes(docs_df.withColumn("words", _uppercase_words()), width)
        .join(item_shingles_df, "shingle")
        .groupBy(*DOCUMENT_KEY, "text_size", "size")
        .agg(F.sort_array(F.collect_set("position")).alias("hits"))
    )
    size = F.col("size")
    length = F.least("size", "text_size")
    # Sharing c shingles gives a similarity of at most c / (size + length - c).
    min_hits = F.ceil(
        (size + length) * (min_similarity / (1 + min_similarity)) - 1e-9
    ).cast("int")

    def get_window_starts(hit: Column, hit_index: Column) -> Column:
        last_required_hit = F.get("hits", hit_index + min_hits - 1)
        min_start = F.greatest(last_required_hit - length + 1, F.lit(0))
        max_start = F.least(hit, F.col("text_size") - length)
        return F.when(
            last_required_hit - hit < length, F.sequence(min_start, max_start)
        )

    def build_window(start: Column) -> Column:
        return F.struct(start.alias("first_word"), length.alias("length"), size)

    starts = F.array_distinct(
        F.flatten(F.array_compact(F.transform("hits", get_window_starts)))
    )
    return (
        hits_df.where(F.size("hits") >= min_hits)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.flatten(F.collect_list(F.transform(starts, build_window))).alias(
                "windows"
            )
        )
        .where(F.size("windows") > 0)
    )


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    """Add the SimHash of ``shingles``: each bit is set if it is set in over half their hashes."""

    def append_bit(acc: Column, bit_index: Column) -> Column:
        votes = F.aggregate(
            "hashes", F.lit(0), lambda total, x: total + F.getbit(x, bit_index)
        )
        return F.shiftleft(acc, 1).bitwiseOR(
            (2 * votes > F.size("hashes")).cast("long")
        )

    fingerprint = F.aggregate(
        F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_bit
    )
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    return (
        rows.withColumn("hashes", hashes)
        .withColumn("fingerprint", fingerprint)
        .drop("hashes")
    )


def _join_within_hamming_radius(
    windows_df: DataFrame, items_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Join each window once to every ``item_fingerprint`` of its size within the Hamming radius."""
    block_bits = -(-64 // config.blocks)
    block_radius = config.radius // config.blocks

    def split_into_blocks(bits: Column) -> Column:
        shifted = (
            F.shiftrightunsigned(bits, shift) for shift in range(0, 64, block_bits)
        )
        return F.array(
            *(block.bitwiseAND(2 ** min(block_bits, 63) - 1) for block in shifted)
        )

    bit_masks = [1 << bit for bit in range(block_bits)]
    flip_masks = [
        sum(bits)
        for count in range(block_radius + 1)
        for bits in combinations(bit_masks, count)
    ]
    exploded_blocks = F.posexplode(split_into_blocks(F.col("fingerprint"))).alias(
        "block", "value"
    )
    index_df = (
        items_df.select(
            "size", F.col("fingerprint").alias("item_fingerprint"), exploded_blocks
        )
        .distinct()
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
        .drop("flip")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    block_matches = F.transform(
        split_into_blocks(diff_bits), lambda bits: F.bit_count(bits) <= block_radius
    )
    return (
        windows_df.select("*", exploded_blocks)
        .join(measured(index_df), ["size", "block", "value"])
        .withColumn("distance", F.bit_count(diff_bits))
        .where(F.col("distance") <= config.radius)
        .where(F.array_position(block_matches, True) == F.col("block") + 1)
    )


def _weighted_jaccard(left: Column, right: Column) -> Column:
    """Compute the weighted Jaccard similarity of two sorted arrays.

    Tagging each value with its occurrence index turns the multisets into sets.
    """

    def tag_occurrences(values: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.concat_ws(
                "#", value, i - F.array_position(values, value)
            ),
        )

    intersection_size = F.size(
        F.array_intersect(tag_occurrences(left), tag_occurrences(right))
    )
    return intersection_size / (F.size(left) + F.size(right) - intersection_size)
