"""Word-level substring deduplication using relative Lempel-Ziv parsing.

The corpus is partitioned into reference blocks, each indexed by a suffix array. A document is parsed
against every block that could contain a long match: each of its segments is routed to the block
holding all other segments with the same seed (see ``stretches``). There it is factorised greedily,
each factor being the longest match starting at any other position. Factors at least one window long
are duplicates. A greedy parse can split a repeated window, so windows that cross a factor boundary
are also looked up, which makes the result exact.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import Words, find_segment_indices, concat_ranges
from farelake.llm.repeats import Exchange, Matcher, remove_repeats
from farelake.llm.stretches import SymbolSequence, is_known_duplicate

WINDOW_WORDS = 35


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, exchange: Exchange = Exchange()
) -> DataFrame:
    """Remove every passage of ``window_words`` words that repeats within or across documents.

    Returns, for every row, ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    end-exclusive word offsets, and the remaining words joined by spaces as ``kept_text``. All
    occurrences are removed, including the first. Words are split on ASCII whitespace and compared
    exactly.

    A null text has no words, and no words are removed from a text shorter than a window. Identical
    rows count as duplicates of each other. Ids do not affect matching and may be null or non-unique.
    """
    return remove_repeats(docs, _RelativeLZParser(window_words), exchange).select(
        "doc_id",
        F.col("length").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("kept_text"),
    )


class ReferenceBlock:
    """Concatenated word sequences, each ending in a unique sentinel, indexed by a suffix array."""

    def __init__(self, words: Words):
        vocabulary, codes = words.vocabulary()
        sequence_ids = np.arange(len(words.offsets) - 1)
        self.codes = np.insert(codes, words.offsets[1:], len(vocabulary) + sequence_ids)
        self.starts = words.offsets[:-1] + sequence_ids
        self.ends = words.offsets[1:] + sequence_ids
        self._suffixes, self._ranks = _build_suffix_array(self.codes)

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match at any other position.

        The longest common prefix is always shared with a neighbour in the suffix array.
        """
        ranks = self._ranks[positions]
        predecessors, successors = (
            self._suffixes.take(ranks + step, mode="wrap") for step in (-1, 1)
        )
        return np.maximum(
            self._agreement(positions, predecessors),
            self._agreement(positions, successors),
        )

    def _agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            is_match = (
                self.codes[left[active] + offset] == self.codes[right[active] + offset]
            )
            active, offset = active[is_match], offset + 1
            lengths[active] = offset
        return lengths


def _build_suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each suffix, computed by prefix doubling."""
    ranks, prefix_length = codes.astype(np.int64), 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        suffixes = np.argsort(keys)
        keys = keys[suffixes]
        is_new_key = keys[1:] != keys[:-1]
        ranks[suffixes[:1]], ranks[suffixes[1:]] = 0, np.cumsum(is_new_key)
        if is_new_key.all():
            return suffixes, ranks
        prefix_length *= 2


def find_duplicate_spans(
    block: ReferenceBlock, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Factorise all sequences at once and return starts and ends of matches at least ``window`` long."""
    positions, ends = block.starts, block.ends
    matches = [(positions[:0], positions[:0])]
    while len(positions):
        boundaries = positions + np.maximum(
            lengths := block.longest_matches(positions), 1
        )
        matches.append((positions, lengths))

        range_starts = np.maximum(positions + 1, boundaries - window + 1)
        range_ends = np.minimum(boundaries, ends - window + 1)
        crossing_starts = concat_ranges(
            range_starts, np.maximum(range_ends - range_starts, 0)
        )
        matches.append((crossing_starts, block.longest_matches(crossing_starts)))

        has_full_window = boundaries + window <= ends
        positions = boundaries[has_full_window]
        ends = ends[has_full_window]
    starts, lengths = map(np.concatenate, zip(*matches))
    return starts[lengths >= window], (starts + lengths)[lengths >= window]


class _RelativeLZParser(Matcher):
    spares_first = False

    def symbols(self, texts: pa.Array) -> SymbolSequence:
        words = Words.of(texts)
        return SymbolSequence(words.hashes(), words.offsets, words.phrases)

    def match(self, bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Skip segments with a unique seed: they cannot contain a long factor or be the source of one.
        rows = np.flatnonzero(~is_known_duplicate(bucket))
        rows = rows[pd.Index(bucket["seed"].to_numpy()[rows]).duplicated(keep=False)]
        texts = bucket["text"].combine_chunks().take(rows).cast(pa.string())
        block = ReferenceBlock(Words.of(texts))
        starts, ends = find_duplicate_spans(block, self.window)
        segment_indices = find_segment_indices(block.starts, starts)
        return (
            rows[segment_indices],
            starts - block.starts[segment_indices],
            ends - block.starts[segment_indices],
        )

    def keep(self, text: bytes, slices: Sequence[slice]) -> tuple[int, bytes]:
        words = text.split()
        return len(words), b" ".join(
            chain.from_iterable(words[word_slice] for word_slice in slices)
        )
