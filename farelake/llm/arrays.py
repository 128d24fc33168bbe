"""Executor-side helpers for processing blocks of text as flat NumPy and Arrow arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20

# The SplitMix64 generator's increment and first multiplier, both odd.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``block_bytes`` of ``text``."""
    for batch in batches:
        sizes = byte_lengths(batch["text"]) + 1
        for start, end in zip(
            *find_run_bounds(lengths_to_offsets(sizes)[:-1] // block_bytes)
        ):
            yield batch.slice(start, end - start)


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def flatten_strings(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Concatenate strings into one byte buffer and return it with their offsets."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return _join_bytes(values, b""), lengths_to_offsets(byte_lengths(values))


def _join_bytes(values: pa.Array, separator: bytes) -> bytes:
    list_array = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return pc.binary_join(list_array, separator)[0].as_py()


def slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return ``data[start:end]`` for each start and end. Slices may overlap."""
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def hash_strings(strings: list[bytes], seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    hash_fn = xxhash.xxh64_intdigest
    return np.array([hash_fn(string, seed) for string in strings], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bit mixer to distribute integers uniformly over the 64-bit range."""
    values = values.astype(np.uint64, copy=False) * np.uint64(_GOLDEN_RATIO_64)
    values ^= values >> np.uint64(32)
    values *= np.uint64(_MIX_MULTIPLIER)
    values ^= values >> np.uint64(32)
    return values


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` codes."""
    return mix64(_polynomial_hashes(codes.astype(np.uint64, copy=False), width))


def _polynomial_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's polynomial hash by recursively combining half-width hashes."""
    if width == 1:
        return codes
    half = width // 2
    half_hashes = _polynomial_hashes(codes, half)
    hashes = (
        half_hashes[:-half] * np.uint64(pow(_MIX_MULTIPLIER, half, 2**64))
        + half_hashes[half:]
    )
    return (
        hashes[:-1] * np.uint64(_MIX_MULTIPLIER) + codes[width - 1 :]
        if width % 2
        else hashes
    )


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class Words(NamedTuple):
    """A tokenised block of texts: a flat array of words and each text's offset into it."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = byte_lengths(tokens.values) > 0
        return cls(
            tokens.values.filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across blocks."""
        vocab, indices = self.vocabulary()
        return hash_strings(vocab.cast(pa.binary()).to_pylist())[indices]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Join the words in each ``[start, end)`` with single spaces. Ranges must be non-empty."""
        offsets = lengths_to_offsets(byte_lengths(self.values) + 1)
        return slices(
            _join_bytes(self.values, b" "), offsets[starts], offsets[ends] - 1
        )
