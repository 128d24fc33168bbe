"""Sharded storage for a tokenized corpus, with one compressed wavelet matrix file per shard.

Each shard is a single-row, Zstandard-compressed Parquet file containing the bit-planes, their rank
directories, and the id and length of each document. Spark writes and commits the files, so any
file system it supports works, and an executor failure leaves no partially written shard.
"""

import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.llm.arrays import (
    Words,
    flatten_strings,
    lengths_to_offsets,
    find_segment_indices,
    slices,
    iter_text_blocks,
)
from farelake.llm.corpus import DOCUMENT_KEY, select_keyed_texts, map_batches
from farelake.llm.wavelet import BitPlane, WaveletMatrix
from farelake.operators.joins import measured
from farelake.sources.files import literal_path

SHARD_TOKENS = 1 << 22
MAX_CACHE_BYTES = 32 << 20

_TEXT_BATCH_SIZE = 1024
_WORD_BATCH_SIZE = 128
_WORD_MARKER = "`"
_ENCODED_WORDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "planes array<binary>, directories array<binary>"
)
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    word_by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize documents, append ``eos_id`` to each, and write them to a new directory in id order.

    ``word_by_word`` requires a tokenizer that drops whitespace and never merges tokens across it.
    It produces the same ids much faster by encoding each distinct word once. A shard is closed
    after the document that brings it to at least ``shard_tokens`` tokens.

    A null or empty text is encoded as ``eos_id`` alone. Null ids sort last, and ties on id are
    broken by text hash. Duplicate rows are preserved.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Each Python worker loads the broadcast once and uses its copy of the list as a word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, []))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*broadcast_state.value, eos_id, word_by_word)
        return _build_shard_rows(
            map(encoder.encode, iter_text_blocks(batches)), shard_tokens
        )

    # Use the input partition id as the last range key so that duplicate rows can span partitions.
    sorted_df = (
        select_keyed_texts(docs)
        .withColumn("reader", F.spark_partition_id())
        .repartitionByRange(*DOCUMENT_KEY, "reader")
        .sortWithinPartitions(DOCUMENT_KEY)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    map_batches(sorted_df, build_shards, _SHARD_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)
    return TokenShards(docs.sparkSession, path)


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Reader for a shard directory. A *position* is a zero-based token offset across all shards."""

    def __init__(self, spark: SparkSession, path: str):
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(literal_path(path))
        # ``part`` is the partition id, so this has one row per task that wrote shards.
        part_sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        part_offset = F.sum("tokens").over(
            Window.partitionBy(F.lit(0)).orderBy("part")
        ) - F.col("tokens")
        joined_df = shards_df.join(
            measured(part_sizes_df.select("part", part_offset.alias("before"))), "part"
        )
        self._shards = joined_df.withColumn(
            "start", F.col("before") + F.col("start_in_part")
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            doc_tokens = np.split(shard.matrix.decode(), shard.offsets[1:-1])
            for start in range(0, len(doc_tokens), _TEXT_BATCH_SIZE):
                batch_slice = slice(start, start + _TEXT_BATCH_SIZE)
                yield {
                    "doc_id": shard.doc_ids[batch_slice],
                    "start": shard.start + shard.offsets[:-1][batch_slice],
                    "n_tokens": [len(ids) for ids in doc_tokens[batch_slice]],
                    "ids": [
                        ids.astype("<u4").tobytes() for ids in doc_tokens[batch_slice]
                    ],
                }

        return self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each ``position``, skipping out-of-range positions."""
        targets = np.array(positions, np.int64)

        def lookup_tokens(shard: _Shard) -> Iterator[dict]:
            shard_targets = targets[
                (targets >= shard.start) & (targets < shard.start + shard.matrix.length)
            ]
            yield {
                "position": shard_targets,
                "token_id": shard.matrix.access(shard_targets - shard.start),
            }

        contains_target = F.exists(
            F.lit(targets),
            lambda pos: (pos - F.col("start")).between(0, F.col("n_tokens") - 1),
        )
        return self._ask(lookup_tokens, "position long, token_id long", contains_target)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            token_counts = np.fromiter(map(shard.matrix.count, distinct_ids), np.int64)
            yield {"token_id": np.array(distinct_ids, np.int64), "found": token_counts}

        shard_counts_df = self._ask(count_tokens, "token_id long, found long")
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("found").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            local_positions = shard.matrix.occurrences(token_id)
            doc_indices = find_segment_indices(shard.offsets, local_positions)
            yield {
                "position": shard.start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": local_positions - shard.offsets[doc_indices],
            }

        return self._ask(find_occurrences, "position long, doc_id long, offset long")

    def _ask(
        self,
        query_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from map(pa.record_batch, query_fn(_deserialize_shard(row)))

        return map_batches(self._shards.where(predicate), query_shards, schema)


def _deserialize_shard(row: pa.StructScalar) -> _Shard:
    planes = list(map(BitPlane, row["planes"].as_py(), row["directories"].as_py()))
    return _Shard(
        row["start"].as_py(),
        row["doc_ids"].values,
        lengths_to_offsets(row["doc_lengths"].values.to_numpy()),
        WaveletMatrix(row["n_tokens"].as_py(), planes),
    )


class _Encoder:
    def __init__(
        self,
        tokenizer: Tokenizer,
        cache: list[pa.RecordBatch],
        eos_id: int,
        by_word: bool,
    ):
        self._tokenizer = tokenizer
        self._known = cache
        self._end_id = eos_id
        self._by_word = by_word
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab_size() - 1, eos_id))
        marker_ids = tokenizer.encode(_WORD_MARKER, add_special_tokens=False).ids
        self._mark_id = marker_ids[0] if len(marker_ids) == 1 else -1
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the block's ``text`` column with lists of token ``ids``, each ending in EOS."""
        if self._by_word:
            words = Words.of(block["text"])
            vocab, word_indices = words.vocabulary()
            data, offsets = flatten_strings(self._word_ids(vocab).take(word_indices))
            offsets = offsets[words.offsets]
        else:
            data, offsets = flatten_strings(
                pa.array(self._ids(block["text"].to_pylist()), pa.binary())
            )
        offsets //= self._id_type.itemsize
        ids = np.insert(np.frombuffer(data, self._id_type), offsets[1:], self._end_id)
        id_lists = pa.LargeListArray.from_arrays(offsets + np.arange(len(offsets)), ids)
        return block.drop_columns("text").append_column("ids", id_lists)

    def _word_ids(self, vocab: pa.Array) -> pa.Array:
        """Encode distinct words, caching those a worker sees first, which tend to be frequent."""
        cache = pa.Table.from_batches(self._known, _ENCODED_WORDS_SCHEMA)
        vocab = vocab.cast(pa.string())
        vocab_indices = pc.index_in(cache["word"], vocab)
        hit_indices = vocab_indices.drop_null().to_numpy()
        is_new = np.ones(len(vocab), bool)
        is_new[hit_indices] = False
        new_words = vocab.filter(is_new)
        new_word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        new_ids = pa.array(list(self._ids_of_words(new_word_list)), pa.binary())
        if cache.nbytes < MAX_CACHE_BYTES:
            updated_cache = pa.concat_tables(
                [cache, pa.table([new_words, new_ids], schema=_ENCODED_WORDS_SCHEMA)]
            )
            self._known[:] = updated_cache.combine_chunks().to_batches()
        ids = pa.concat_arrays(
            [*cache["ids"].filter(vocab_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.append(hit_indices, np.flatnonzero(is_new))))

    def _ids_of_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode each batch of words as one marker-delimited string, for speed.

        Falls back to encoding words individually unless there is exactly one marker token per word.
        """
        itemsize = self._id_type.itemsize
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            (data,) = self._ids([f" {_WORD_MARKER} ".join([*batch, ""])])
            (markers,) = (np.frombuffer(data, self._id_type) == self._mark_id).nonzero()
            if len(markers) == len(batch):
                yield from slices(
                    data, np.append(0, markers + 1) * itemsize, markers * itemsize
                )
            else:
                yield from self._ids(batch)

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array(self._id_type.char, encoding.ids).tobytes()


def _build_shard_rows(
    blocks: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for shard in _rebatch_into_shards(blocks, shard_tokens):
        matrix = WaveletMatrix.of(shard["ids"].flatten().to_numpy())
        yield pa.record_batch(
            {
                "part": shard["part"][:1],
                "start_in_part": [token_offset],
                "n_tokens": [matrix.length],
                "doc_ids": pa.ListArray.from_arrays([0, len(shard)], shard["doc_id"]),
                "doc_lengths": [shard["ids"].value_lengths().to_numpy()],
                "planes": [[plane.bits for plane in matrix.planes]],
                "directories": [[plane.directory for plane in matrix.planes]],
            }
        )
        token_offset += matrix.length


def _rebatch_into_shards(
    blocks: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], shard_tokens
    for block in blocks:
        while len(block):
            cumulative_tokens = np.cumsum(block["ids"].value_lengths().to_numpy())
            num_docs = min(
                np.searchsorted(cumulative_tokens, remaining_tokens) + 1, len(block)
            )
            buffer.append(block[:num_docs])
            block = block[num_docs:]
            remaining_tokens = remaining_tokens - cumulative_tokens[num_docs - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], shard_tokens
    if buffer:
        yield pa.concat_batches(buffer)
