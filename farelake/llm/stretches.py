"""Split texts into segments so that identical windows across a corpus land in the same bucket.

A *window* is a fixed number of consecutive symbols (bytes or words). Its *seed* is its minimizer,
the quarter-length substring with the smallest hash, and the seed's position is its *anchor*.
Identical windows have the same seed at the same offset. Adjacent windows usually share an anchor
and together form a *segment*, which is routed to its seed's bucket. Each window belongs to exactly
one segment, and the segments total about 3.5 times the size of the text.

Three measures limit bucket skew from frequent text. Windows avoid seeds that sampling found to be
frequent. A window with only very frequent seeds is routed individually by the hash of all its
symbols. Redundant copies of a segment are marked as *known duplicates* as soon as they are
co-located: they are guaranteed repeats, so they are shuffled without their text.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from farelake.llm.arrays import (
    find_run_bounds,
    hash_strings,
    byte_lengths,
    find_segment_indices,
    concat_ranges,
    rolling_hashes,
    mix64,
    sliding_minima,
)

FREQUENT, VERY_FREQUENT = 1, 2

# Bit layout of a seed's rank, from high to low: frequency level, hash prefix, position.
_POSITION_BITS = np.uint64(24)
_HASH_BITS = np.uint64(38)
_WINDOWS_PER_CHUNK = 1 << 15


class SymbolSequence(NamedTuple):
    """A block's texts concatenated into one symbol sequence.

    Symbol ``codes`` are consistent across blocks. ``spell`` returns the text between positions.
    """

    codes: np.ndarray
    offsets: np.ndarray
    spell: Callable[[np.ndarray, np.ndarray], list[bytes]]


class RoutingConfig(NamedTuple):
    """Settings shared by all tasks. ``crowding`` maps a seed's low bits to its frequency level."""

    window: int
    buckets: int
    crowding: np.ndarray
    spares_first: bool

    def address(self, hashes: np.ndarray) -> dict[str, np.ndarray]:
        """Return each hash's ``bucket`` and a ``seed`` fingerprint that distinguishes seeds within it."""
        mixed = mix64(hashes)
        bucket = (mixed >> np.uint64(32)) % np.uint64(self.buckets)
        return {"bucket": bucket.astype(np.int64), "seed": mixed.astype(np.uint32)}


def seed_length(window: int) -> int:
    """Return the seed length. Longer seeds are rarer, but shorten segments and enlarge the shuffle."""
    return max(window // 4, 1)


def extract_segments(
    block: pa.RecordBatch, symbols: SymbolSequence, routing: RoutingConfig
) -> pa.Table:
    """Extract and deduplicate the segments of a block of documents.

    Each row has the document key, the ``start`` within the document, the ``length``, the ``anchor``
    offset, the ``bucket`` and ``seed``, and the ``text``, which is empty for known duplicates.
    """
    starts, ends, anchors, seeds, frequency_levels = _find_anchored_runs(
        symbols.codes, routing
    )
    doc_indices = find_segment_indices(symbols.offsets, anchors)
    starts = np.maximum(starts, symbols.offsets[doc_indices])
    ends = np.minimum(ends, symbols.offsets[doc_indices + 1])

    def build_segments(doc_indices, starts, ends, anchors, seeds=None) -> pa.Table:
        texts = symbols.spell(starts, ends)
        return pa.table(
            {
                "doc_order": block["doc_order"].take(doc_indices),
                "doc_hash": block["doc_hash"].take(doc_indices),
                "start": (starts - symbols.offsets[doc_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": (anchors - starts).astype(np.int32),
                **routing.address(hash_strings(texts) if seeds is None else seeds),
                "text": pa.array(texts, pa.binary()),
            }
        )

    valid = np.flatnonzero(ends - starts >= routing.window)
    segments = build_segments(
        doc_indices[valid], starts[valid], ends[valid], anchors[valid], seeds[valid]
    )
    segments = deduplicate_segments(
        segments.append_column("run", pa.array(valid)), routing
    )

    run_indices = segments["run"].to_numpy()
    should_split = (
        frequency_levels[run_indices] == VERY_FREQUENT
    ) & ~is_known_duplicate(segments)
    run_indices = run_indices[should_split]
    window_counts = ends[run_indices] - starts[run_indices] - routing.window + 1
    positions = concat_ranges(starts[run_indices], window_counts)
    windows = build_segments(
        np.repeat(doc_indices[run_indices], window_counts),
        positions,
        positions + routing.window,
        positions,
    )
    return pa.concat_tables(
        [
            segments.drop_columns("run").filter(~should_split),
            deduplicate_segments(windows, routing),
        ]
    )


def _find_anchored_runs(
    codes: np.ndarray, routing: RoutingConfig
) -> tuple[np.ndarray, ...]:
    """Return start, end, anchor, seed hash and frequency level per run of windows sharing an anchor."""
    window = routing.window
    seed_len = seed_length(routing.window)
    runs = []
    for offset in range(0, max(len(codes) - window + 1, 1), _WINDOWS_PER_CHUNK):
        seeds = rolling_hashes(
            codes[offset : offset + _WINDOWS_PER_CHUNK + window - 1], seed_len
        )
        frequency_levels = routing.crowding[
            seeds.view(np.int64) & (len(routing.crowding) - 1)
        ]
        ranks = frequency_levels.astype(np.uint64) << _HASH_BITS | seeds >> (
            64 - _HASH_BITS
        )
        ranks = ranks << _POSITION_BITS | np.arange(len(seeds), dtype=np.uint64)
        min_ranks = sliding_minima(ranks, window - seed_len + 1)
        starts, ends = find_run_bounds(min_ranks)
        anchors = (min_ranks[starts] % (1 << _POSITION_BITS)).astype(np.int64)
        runs.append(
            (
                offset + starts,
                offset + ends + window - 1,
                offset + anchors,
                seeds[anchors],
                frequency_levels[anchors],
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


def is_known_duplicate(segments: pa.Table) -> np.ndarray:
    """Return a mask of the segments already known to be duplicates in their entirety."""
    return byte_lengths(segments["text"]) == 0


def deduplicate_segments(segments: pa.Table, routing: RoutingConfig) -> pa.Table:
    """Mark the segment copies that the matcher does not need as known duplicates.

    If first occurrences are kept, the matcher needs the earliest copy. Otherwise it needs two
    copies, so that they match each other.
    """
    ranks = rank_anchors(segments)
    order = np.argsort(ranks, kind="stable")
    text_ids = (
        segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()[order]
    )
    already_marked = is_known_duplicate(segments)[order]
    copy_number = pd.Series(text_ids).groupby(text_ids).cumcount().to_numpy()
    if routing.spares_first:
        is_needed = copy_number < 1
        is_duplicate = has_earlier_occurrence(text_ids, ranks[order])
    else:
        is_needed = copy_number < 2
        is_duplicate = copy_number >= 2
    duplicates = _mark_known_duplicates(
        segments.take(order[is_duplicate | already_marked]), routing
    )
    return pa.concat_tables(
        [segments.take(order[is_needed & ~already_marked]), duplicates]
    )


def _mark_known_duplicates(segments: pa.Table, routing: RoutingConfig) -> pa.Table:
    """Clear segment texts, merge overlapping or adjacent segments, and rehash them across buckets.

    The input must be in corpus order.
    """
    doc_order, doc_hash, starts, lengths = (
        segments[name].to_numpy()
        for name in ("doc_order", "doc_hash", "start", "length")
    )
    ends = starts + lengths
    is_group_start = _differs_from_previous(doc_order, doc_hash)
    is_group_start[1:] |= (starts[1:] > ends[:-1]) | (ends[1:] < starts[:-1])
    group_starts = np.flatnonzero(is_group_start)
    starts = np.minimum.reduceat(starts, group_starts)
    ends = np.maximum.reduceat(ends, group_starts)
    updated_columns = {
        "start": starts,
        "length": ends - starts,
        "anchor": np.zeros_like(starts),
        **routing.address(
            mix64(doc_order[group_starts]) ^ mix64(doc_hash[group_starts] ^ starts)
        ),
        "text": pa.repeat(b"", len(group_starts)),
    }
    merged = segments.take(group_starts)
    return pa.table(
        {name: updated_columns.get(name, merged[name]) for name in merged.column_names}
    )


def rank_anchors(segments: pa.Table) -> np.ndarray:
    """Return each anchor's dense rank in corpus order. Anchors from duplicate rows share a rank."""
    anchors = segments["start"].to_numpy() + segments["anchor"].to_numpy()
    keys = [anchors, segments["doc_hash"].to_numpy(), segments["doc_order"].to_numpy()]
    order = np.lexsort(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(_differs_from_previous(*(key[order] for key in keys)))
    return ranks


def has_earlier_occurrence(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose rank exceeds their group's minimum. Group ids count up from 0."""
    min_ranks = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def _differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs
