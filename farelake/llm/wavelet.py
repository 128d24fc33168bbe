"""A wavelet matrix, which stores token ids as bit-planes that can be queried without decoding.

The first plane holds the most significant bit of every id. The ids are then stably partitioned by
that bit, zeros first, and the next plane holds their next bit. A rank query on a plane maps an id's
position to its position in the next plane.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from farelake.llm.arrays import lengths_to_offsets, find_segment_indices

_BLOCK_BITS = 512
_WORD_BIT_OFFSETS = np.arange(0, _BLOCK_BITS, 64)


class BitPlane(NamedTuple):
    """A packed bit vector with a per-block rank directory, which adds 1/16 space overhead."""

    bits: bytes
    directory: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> "BitPlane":
        """Pack booleans into a plane, padded so that a query at ``len(values)`` is valid."""
        packed = np.packbits(values, bitorder="little").tobytes()
        packed = packed.ljust(
            (len(values) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"
        )
        popcounts = np.bitwise_count(cls(packed, b"").blocks()).sum(axis=1)
        return cls(packed, lengths_to_offsets(popcounts).astype("<u4").tobytes())

    def blocks(self) -> np.ndarray:
        """Return the bits as one row of 64-bit words per block."""
        return np.frombuffer(self.bits, "<u8").reshape(-1, len(_WORD_BIT_OFFSETS))

    def ones_before_blocks(self) -> np.ndarray:
        """Return the number of set bits before each block. The last entry is the total."""
        return np.frombuffer(self.directory, "<u4").astype(np.int64)

    def unpacked(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as booleans."""
        packed = np.frombuffer(self.bits, np.uint8)
        return np.unpackbits(packed, count=length, bitorder="little").view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_ids, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        shifts = 64 - np.clip(bit_offsets[:, None] - _WORD_BIT_OFFSETS, 0, 64)
        words = self.blocks()[block_ids] << shifts.astype(np.uint64)
        return self.ones_before_blocks()[block_ids] + np.bitwise_count(words).sum(
            axis=1, dtype=int
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` (zero-based) for each k in ``ranks``."""
        block_ranks = self.ones_before_blocks()
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block_ids, inverse = np.unique(
            find_segment_indices(block_ranks, ranks), return_inverse=True
        )
        bits = np.unpackbits(self.blocks()[block_ids].view(np.uint8), bitorder="little")
        rank_offsets = (
            lengths_to_offsets(block_ranks[block_ids + 1] - block_ranks[block_ids])[:-1]
            - block_ranks[block_ids]
        )
        bit_offsets = (
            np.flatnonzero(bits == bit)[rank_offsets[inverse] + ranks] % _BLOCK_BITS
        )
        return block_ids[inverse] * _BLOCK_BITS + bit_offsets


class WaveletMatrix(NamedTuple):
    """A sequence of ``length`` ids (fewer than 2**32) as bit-planes, most significant bit first."""

    length: int
    planes: Sequence[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        planes = []
        for level in reversed(range(int(ids.max(initial=1)).bit_length() or 1)):
            is_set = (ids & (1 << level)).astype(bool)
            planes.append(BitPlane.of(is_set))
            ids = np.concatenate([ids.compress(~is_set), ids.compress(is_set)])
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each plane's partitioning, starting from the last plane."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for level, plane in enumerate(reversed(self.planes)):
            is_set = plane.unpacked(self.length)
            num_zeros = self._zeros(plane)
            restored_ids = ids.copy()
            restored_ids[np.flatnonzero(~is_set)] = ids[:num_zeros]
            restored_ids[np.flatnonzero(is_set)] = ids[num_zeros:] | (1 << level)
            ids = restored_ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ranks = plane.rank(positions)
            bits = plane.rank(positions + 1) - ranks
            ids = 2 * ids + bits
            positions = np.where(bits, self._zeros(plane) + ranks, positions - ranks)
        return ids

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in ``[start, end)``."""
        return len(
            self._last_range(token_id, start, self.length if end is None else end)
        )

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        match_range = self._last_range(token_id, 0, self.length)
        positions = np.arange(match_range.start, match_range.stop)
        for level, plane in enumerate(reversed(self.planes)):
            bit = token_id >> level & 1
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.ones_before_blocks()[-1])

    def _last_range(self, token_id: int, start: int, end: int) -> range:
        """Map an id's occurrences in ``[start, end)`` to a contiguous range after the last plane."""
        if not 0 <= token_id < 2 ** len(self.planes):
            return range(0)
        bounds = np.clip([start, end], 0, self.length)
        for plane, level in zip(self.planes, reversed(range(len(self.planes)))):
            ranks = plane.rank(bounds)
            bounds = (
                self._zeros(plane) + ranks if token_id >> level & 1 else bounds - ranks
            )
        return range(*bounds)
