"""Shared Spark job for word and byte substring deduplication: shuffle, match and remove spans.

Texts are split into segments (see ``stretches``) and shuffled to buckets as compressed payloads.
There is one bucket per text block, so bucket size does not grow with the corpus. Each block emits
at most ``fan_out`` payloads. With more buckets than that, payloads pass through intermediate shuffle
stages, each of which resolves one more digit of the address and deduplicates the segments it gets.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import stretches
from farelake.llm.arrays import (
    BLOCK_BYTES,
    find_run_bounds,
    byte_lengths,
    concat_ranges,
    rolling_hashes,
    mix64,
    iter_text_blocks,
)
from farelake.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    map_batches,
    get_shuffle_partitions,
    stored,
)
from farelake.llm.stretches import RoutingConfig, SymbolSequence

MAX_FREQUENT_SEEDS = 1 << 18

_FREQUENT_SEED_SAMPLE_COUNT = 16
_SEED_SAMPLE_SCHEMA = "seed long, weight long"
_PAYLOAD_SCHEMA = "address long, parcel binary"
_SPAN_SCHEMA = "doc_order long, doc_hash long, start int, end int"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_SCHEMA = "doc_id long, length long, n_removed long, spans array<struct<start int, end int>>, kept binary"


class Exchange(NamedTuple):
    """Partitioning and shuffle settings. They do not affect the result."""

    block_bytes: int = BLOCK_BYTES
    fan_out: int = 1024
    frequent_from: int = 8192


class Matcher(ABC):
    """Strategy for finding repeated windows among the segments in one bucket."""

    # Whether to keep the first occurrence of a repeated window.
    spares_first: bool

    def __init__(self, window: int):
        if window < 1:
            raise ValueError("A window has at least one symbol")
        self.window = window

    @abstractmethod
    def symbols(self, texts: pa.Array) -> SymbolSequence:
        """Encode a block of texts as a single symbol sequence."""

    @abstractmethod
    def match(self, bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return repeated spans as ``bucket`` row indices and start and end offsets in each row."""

    @abstractmethod
    def keep(self, text: bytes, slices: Sequence[slice]) -> tuple[int, bytes]:
        """Return the symbol count of ``text`` and the concatenation of the given slices."""

    def pack(self, segments: pa.Table) -> pa.Table:
        """Encode segments for the shuffle."""
        return segments

    def unpack(self, payloads: Sequence[pa.Table]) -> pa.Table:
        """Combine all payloads sent to one address into a table of segments."""
        return pa.concat_tables(payloads)


def remove_repeats(docs: DataFrame, matcher: Matcher, exchange: Exchange) -> DataFrame:
    """Return each row's ``doc_id``, ``length``, ``n_removed``, merged removed ``spans`` and ``kept`` text."""
    keyed_df = select_keyed_texts(docs)
    spans_df = _find_repeated_spans(keyed_df, matcher, exchange)
    doc_spans_df = spans_df.groupBy(DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    # Materialise the spans to free the payloads' disk space before the join shuffles the texts.
    doc_spans_df = stored(
        doc_spans_df.withColumn("spans", F.sort_array("spans")), "repeated-spans"
    )
    joined_df = keyed_df.join(doc_spans_df, DOCUMENT_KEY, "left")
    annotated_df = joined_df.select("doc_id", "text", "spans.start", "spans.end")
    return map_batches(annotated_df, partial(_remove_spans, matcher), _RESULT_SCHEMA)


def _find_repeated_spans(
    docs: DataFrame, matcher: Matcher, exchange: Exchange
) -> DataFrame:
    num_blocks, frequency_levels = _collect_corpus_stats(docs, matcher, exchange)
    num_buckets = max(num_blocks, get_shuffle_partitions(docs.sparkSession), 2)
    num_stages = math.ceil(math.log(num_buckets, exchange.fan_out))
    radix = math.ceil(num_buckets ** (1 / num_stages))
    routing = RoutingConfig(
        matcher.window, radix**num_stages, frequency_levels, matcher.spares_first
    )

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, exchange.block_bytes):
            segments = stretches.extract_segments(
                block, matcher.symbols(block["text"]), routing
            )
            yield from _pack_payloads(
                segments, matcher, _block_hash(block), radix ** (num_stages - 1)
            ).to_batches()

    def reroute(stride: int, payloads: pa.Table) -> pa.Table:
        deduplicated = stretches.deduplicate_segments(
            _unpack_payloads(payloads, matcher), routing
        )
        return _pack_payloads(
            deduplicated, matcher, payloads["address"][0].as_py(), stride
        )

    def match_bucket(payloads: pa.Table) -> pa.Table:
        return _find_bucket_spans(_unpack_payloads(payloads, matcher), matcher)

    def add_shuffle_stage(df: DataFrame, stride: int) -> DataFrame:
        return df.groupBy("address").applyInArrow(
            lambda rows: reroute(stride, rows), _PAYLOAD_SCHEMA
        )

    payloads_df = map_batches(docs, emit_payloads, _PAYLOAD_SCHEMA)
    for stage in reversed(range(num_stages - 1)):
        payloads_df = add_shuffle_stage(payloads_df, radix**stage)
    return payloads_df.groupBy("address").applyInArrow(match_bucket, _SPAN_SCHEMA)


def _collect_corpus_stats(
    docs: DataFrame, matcher: Matcher, exchange: Exchange
) -> tuple[int, np.ndarray]:
    """Return the corpus block count and a table of seed frequency levels indexed by low hash bits.

    Seed counts are estimated by sampling random positions in all texts. A seed is very frequent if
    it occurs several times in an average block, so deduplication removes most of its segments
    before they are split into single windows.
    """
    step = max(exchange.frequent_from // _FREQUENT_SEED_SAMPLE_COUNT, 1)
    samples_df = map_batches(
        docs, partial(_sample_seeds, matcher, step), _SEED_SAMPLE_SCHEMA
    )
    seed_counts = (
        samples_df.groupBy("seed")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("seed").isNull() | (F.col("weight") >= exchange.frequent_from))
        .orderBy(F.col("seed").isNotNull(), F.desc("weight"))
        .limit(1 + MAX_FREQUENT_SEEDS)
        .toArrow()
    )
    num_blocks = math.ceil(
        sum(seed_counts["weight"][:1].to_pylist()) / exchange.block_bytes
    )
    seeds, weights = (column.to_numpy() for column in seed_counts.drop_null().columns)
    frequency_levels = np.zeros(32 << len(seeds).bit_length(), np.uint8)
    seed_levels = np.where(
        weights >= 8 * num_blocks, stretches.VERY_FREQUENT, stretches.FREQUENT
    )
    np.maximum.at(
        frequency_levels,
        seeds & (len(frequency_levels) - 1),
        seed_levels.astype(np.uint8),
    )
    return num_blocks, frequency_levels


def _sample_seeds(
    matcher: Matcher, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample one in ``step`` seeds with weight ``step``. A null seed holds each block's byte count."""
    width = stretches.seed_length(matcher.window)
    for block in iter_text_blocks(batches):
        codes = matcher.symbols(block["text"]).codes
        num_positions = max(len(codes) - width + 1, 0)
        rng = np.random.default_rng(_block_hash(block))
        starts = rng.integers(num_positions, size=rng.binomial(num_positions, 1 / step))
        seeds = rolling_hashes(
            codes[concat_ranges(starts, np.full(len(starts), width))], width
        )[::width]
        yield pa.record_batch(
            {
                "seed": pa.concat_arrays(
                    [pa.nulls(1, pa.int64()), pa.array(seeds.view(np.int64))]
                ),
                "weight": np.append(
                    byte_lengths(block["text"]).sum(), np.full(len(seeds), step)
                ),
            }
        )


def _block_hash(block: pa.RecordBatch) -> int:
    keys = mix64(block["doc_order"].to_numpy() ^ block["doc_hash"].to_numpy())
    return int(keys.sum()) >> 1


def _pack_payloads(
    segments: pa.Table, matcher: Matcher, source_address: int, stride: int
) -> pa.Table:
    """Pack segments by address: the bucket's high digits followed by the source's low digits."""
    addresses = (
        segments["bucket"].to_numpy() // stride * stride + source_address % stride
    )
    order = np.argsort(addresses, kind="stable")
    segments, addresses = segments.take(order), addresses[order]
    starts, ends = find_run_bounds(addresses)
    payloads = [
        _serialize_payload(matcher.pack(segments[start:end]))
        for start, end in zip(starts, ends)
    ]
    return pa.table(
        {"address": addresses[starts], "parcel": pa.array(payloads, pa.binary())}
    )


def _serialize_payload(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack_payloads(payloads: pa.Table, matcher: Matcher) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_py(), options=options)
        for payload in payloads["parcel"]
    )
    return matcher.unpack([stream.read_all() for stream in streams])


def _find_bucket_spans(bucket: pa.Table, matcher: Matcher) -> pa.Table:
    """Return a bucket's matched spans and known duplicates as offsets within their documents."""
    duplicate_rows = np.flatnonzero(stretches.is_known_duplicate(bucket))
    known_spans = (
        duplicate_rows,
        np.zeros_like(duplicate_rows),
        bucket["length"].to_numpy()[duplicate_rows],
    )
    rows, starts, ends = map(np.concatenate, zip(matcher.match(bucket), known_spans))
    offsets = bucket["start"].to_numpy()[rows]
    return (
        bucket.select(DOCUMENT_KEY)
        .take(rows)
        .append_column("start", pa.array(offsets + starts, pa.int32()))
        .append_column("end", pa.array(offsets + ends, pa.int32()))
    )


def _remove_spans(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        removed_spans = list(
            map(_merge_spans, block["start"].to_pylist(), block["end"].to_pylist())
        )
        texts = block["text"].cast(pa.binary()).to_pylist()
        lengths, kept_texts = zip(
            *map(matcher.keep, texts, map(_gap_slices, removed_spans))
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "length": lengths,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed_spans
                ],
                "spans": pa.array(removed_spans, _SPAN_LIST_TYPE),
                "kept": kept_texts,
            }
        )


def _merge_spans(
    starts: list[int] | None, ends: list[int] | None
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, end in zip(starts or (), ends or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _gap_slices(spans: Sequence[tuple[int, int]]) -> list[slice]:
    bounds = [0, *(bound for span in spans for bound in span), None]
    return list(map(slice, bounds[::2], bounds[1::2]))
