"""Elias-Fano encoding of non-decreasing integers, with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every value are
stored verbatim. Value ``i`` with high part ``h`` sets bit ``h + i`` of a bit vector, so finding
the ``i``-th set bit recovers ``h``. A 32-bit cumulative count per 512-bit block indexes the search.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

BLOCK_BITS = 512

# Number of values, number of blocks, low bits per value.
_HEADER = "<IIB"


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    lows: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit values."""
        values = np.ascontiguousarray(values, "<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must ascend")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(count, 1)).bit_length() - 1)
        low_bits = _unpack_bits(values.view(np.uint8).reshape(count, 8))[:, :low_width]
        high_bits = np.zeros(
            ((count + (max_value >> low_width)) // BLOCK_BITS + 1, BLOCK_BITS), bool
        )
        high_bits.flat[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        ] = True
        popcounts = high_bits.sum(axis=1)
        return cls(
            count,
            low_width,
            np.packbits(low_bits, bitorder="little"),
            np.packbits(high_bits, axis=1, bitorder="little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``. Each costs a binary search and a scan of one block."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        block = np.searchsorted(self.ones_before, indices, side="right") - 1
        popcount_table = _unpack_bits(np.arange(256, dtype=np.uint8)[:, None]).sum(
            axis=1, dtype=np.uint8
        )
        byte, rank = _locate_set_bit(
            popcount_table[self.blocks[block]], indices - self.ones_before[block]
        )
        bit, _ = _locate_set_bit(_unpack_bits(self.blocks[block, byte][:, None]), rank)
        values = (block * BLOCK_BITS + byte * 8 + bit - indices).astype(np.uint64)
        for low_bit in reversed(range(self.low_width)):
            offset = indices * self.low_width + low_bit
            values = values << np.uint64(1) | (
                self.lows[offset >> 3] >> (offset & 7) & 1
            ).astype(np.uint64)
        return values

    def write(self, file: BinaryIO) -> None:
        file.write(struct.pack(_HEADER, self.count, len(self.blocks), self.low_width))
        for part in (self.lows, self.blocks, self.ones_before):
            file.write(part.tobytes())

    @classmethod
    def read(cls, file: BinaryIO) -> "EliasFano":
        def read_array(dtype: str, length: int) -> np.ndarray:
            return np.frombuffer(
                file.read(length * np.dtype(dtype).itemsize), dtype, length
            )

        count, block_count, low_width = struct.unpack(
            _HEADER, file.read(struct.calcsize(_HEADER))
        )
        low_bits = read_array("u1", (count * low_width + 7) // 8)
        blocks = read_array("u1", block_count * BLOCK_BITS // 8).reshape(
            block_count, -1
        )
        return cls(count, low_width, low_bits, blocks, read_array("<u4", block_count))


def _unpack_bits(rows: np.ndarray) -> np.ndarray:
    return np.unpackbits(rows, axis=1, bitorder="little")


def _locate_set_bit(
    popcounts: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column holding the ``rank``-th set bit and its rank within it."""
    is_before = popcounts.cumsum(axis=1, dtype=np.uint16) <= rank[:, None]
    return is_before.sum(axis=1), rank - (popcounts * is_before).sum(
        axis=1, dtype=np.int64
    )
