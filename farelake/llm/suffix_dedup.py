"""Exact substring deduplication using a suffix array built by a distributed merge sort.

The suffix array is sparse: it stores one suffix per stretch (see ``stretches``), from its anchor to
its end, with the few bytes before the anchor as payload. No matches are missed, because identical
windows are anchored at the same offset. Each text block sorts its suffixes and sends a front-coded
run to each bucket. Each bucket merges its runs with a loser tree that tracks longest common
prefixes (LCPs), producing its partition of the suffix array and the LCPs of adjacent suffixes.
Two windows match if those prefixes extend to their ends and the bytes before their anchors match.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farelake.llm.arrays import flatten_strings, lengths_to_offsets, slices
from farelake.llm.repeats import Exchange, Matcher, remove_repeats
from farelake.llm.stretches import (
    SymbolSequence,
    has_earlier_occurrence,
    rank_anchors,
    seed_length,
)

WINDOW_BYTES = 100

# Sentinel LCP for an exhausted run, so that it loses every comparison.
_EXHAUSTED = -1


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, exchange: Exchange = Exchange()
) -> DataFrame:
    """Remove every window of ``window_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset; matches never cross documents.
    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (end-exclusive), and ``kept_bytes``, which may contain partial UTF-8 characters.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Null ids sort
    last, and ties on id are broken by text hash. Exact duplicate rows rank equally, so each gets
    the result that a single copy would.
    """
    deduplicated_df = remove_repeats(docs, _SuffixSorter(window_bytes), exchange)
    return deduplicated_df.withColumnsRenamed(
        {"length": "n_bytes", "kept": "kept_bytes"}
    )


def front_encode(strings: Sequence[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Front-code sorted strings as each one's LCP with its predecessor and its remaining bytes."""
    lengths = np.fromiter(map(len, strings), np.int32, len(strings))
    width = lengths.max(initial=0) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = padded[1:] != padded[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    lcps = np.zeros(len(strings), np.int32)
    lcps[1:] = mismatches.argmax(axis=1)
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps.tolist())]


def merge_front_coded_runs(
    lcps: Sequence[int], tails: Sequence[bytes], offsets: Sequence[int]
) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs delimited by ``offsets``, yielding (row, LCP, string) in sorted order.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner.
    Along the path of the last emitted string, all LCPs are relative to that string, as is the front
    code of its successor. The candidate with the longer LCP therefore sorts first. Bytes are only
    compared on a tie, starting after the known prefix.
    """
    num_runs = len(offsets) - 1
    # Start every run with an empty sentinel string, so that any initial tree arrangement is valid.
    heads = [b""] * num_runs
    cursors = [offset - 1 for offset in offsets[:-1]]
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]

    run, lcp = winners[1], 0
    while lcp != _EXHAUSTED:
        row, head = cursors[run], heads[run]
        if row >= offsets[run]:
            yield row, lcp, head
        cursors[run] = row = row + 1
        if row < offsets[run + 1]:
            lcp = lcps[row]
            heads[run] = head[:lcp] + tails[row]
        else:
            lcp = _EXHAUSTED

        node = (num_runs + run) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = other_lcp, lcp
            elif other_lcp == lcp != _EXHAUSTED:
                current = heads[run]
                other = heads[losers[node]]
                pair_lcp = lcp
                try:
                    while current[pair_lcp] == other[pair_lcp]:
                        pair_lcp += 1
                    other_wins = other[pair_lcp] < current[pair_lcp]
                except IndexError:
                    other_wins = len(other) < len(current)
                loser_lcps[node] = pair_lcp
                if other_wins:
                    run, losers[node] = losers[node], run
            node >>= 1


class _SuffixSorter(Matcher):
    spares_first = True

    def symbols(self, texts: pa.Array) -> SymbolSequence:
        data, offsets = flatten_strings(texts)
        return SymbolSequence(
            np.frombuffer(data, np.uint8), offsets, partial(slices, data)
        )

    def pack(self, table: pa.Table) -> pa.Table:
        """Build a sorted run, splitting texts at the anchor into ``lead`` and a front-coded suffix."""
        data, offsets = flatten_strings(table["text"])
        anchors = offsets[:-1] + table["anchor"].to_numpy()
        suffixes = slices(data, anchors, offsets[1:])
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        lcps, tails = front_encode([suffixes[row] for row in order])
        order = np.array(order)
        return (
            table.select(["doc_order", "doc_hash", "start", "length", "bucket"])
            .take(order)
            .append_column(
                "lead", pa.array(slices(data, offsets[order], anchors[order]))
            )
            .append_column("common", pa.array(lcps))
            .append_column("tail", pa.array(tails))
        )

    def unpack(self, tables: Sequence[pa.Table]) -> pa.Table:
        """Merge the runs in suffix order, storing the LCP with the previous row in ``common``."""
        runs = pa.concat_tables(tables)
        offsets = lengths_to_offsets(np.array([len(run) for run in tables])).tolist()
        front_coded = (runs[name].to_numpy().tolist() for name in ("common", "tail"))
        rows, lcps, suffixes = [], [], []
        for row, lcp, suffix in merge_front_coded_runs(*front_coded, offsets):
            rows.append(row)
            lcps.append(lcp)
            suffixes.append(suffix)
        merged = runs.drop_columns(["common", "tail"]).take(rows)
        texts = pc.binary_join_element_wise(merged["lead"], pa.array(suffixes), b"")
        return (
            merged.drop_columns("lead")
            .append_column("anchor", pc.binary_length(merged["lead"]))
            .append_column("common", pa.array(lcps))
            .append_column("text", texts)
        )

    def match(self, bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        window = self.window
        seed_size = seed_length(self.window)
        shares_seed = bucket["common"].to_numpy() >= seed_size
        rows = np.flatnonzero(shares_seed | np.roll(shares_seed, -1))
        candidates = bucket.take(rows)
        lcps, anchors, lengths = (
            candidates[name].to_numpy() for name in ("common", "anchor", "length")
        )
        data, offsets = flatten_strings(candidates["text"])
        data = np.frombuffer(data, np.uint8)
        anchor_ranks = rank_anchors(candidates)

        # Windows within a stretch overlap, so its duplicates form a single span that extends left.
        starts = np.zeros(len(rows), np.int64)
        ends = np.zeros(len(rows), np.int64)
        lead_groups = np.zeros(len(rows), np.int64)
        for lookback in range(window - seed_size + 1):
            active = np.flatnonzero(anchors >= lookback)
            first_bytes = data[offsets[active] + anchors[active] - lookback]
            lead_groups[active] = pd.factorize(lead_groups[active] << 8 | first_bytes)[
                0
            ]
            suffix_groups = np.cumsum(lcps < window - lookback)

            in_bounds = active[lengths[active] - anchors[active] >= window - lookback]
            window_groups = pd.factorize(
                suffix_groups[in_bounds] * len(rows) + lead_groups[in_bounds]
            )[0]
            duplicates = in_bounds[
                has_earlier_occurrence(window_groups, anchor_ranks[in_bounds])
            ]
            starts[duplicates] = anchors[duplicates] - lookback
            ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
        return rows[ends > 0], starts[ends > 0], ends[ends > 0]

    def keep(self, text: bytes, spans: Sequence[slice]) -> tuple[int, bytes]:
        return len(text), b"".join(text[span] for span in spans)
