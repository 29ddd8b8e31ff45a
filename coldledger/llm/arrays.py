"""Texts and words as flat numpy arrays, for the work that tasks do on each batch."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets. Unsigned sums wrap around."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return np.diff(totals[offsets])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which stays within the limit but for its last item."""
    bounds = find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``limit`` bytes in their column ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in chunk_by_size(sizes, limit))
        release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task and would keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class Texts(NamedTuple):
    """A column of strings or binaries. Value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """The bytes of an Arrow column, in which null counts as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self, kind: pa.DataType = pa.binary()) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(kind)

    def lowered(self) -> "Texts":
        """With A to Z in lower case."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper * np.uint8(32), self.offsets)


class TokenizedTexts:
    """The words of some texts, numbered through.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has those from ``offsets[t]`` up to
    ``offsets[t + 1]``.
    """

    def __init__(self, texts: Texts):
        self.data = texts.data
        solid = (self.data != ord(" ")) & (self.data - np.uint8(9) > 4)
        joined = np.zeros(len(solid) + 1, bool)
        joined[1:-1] = solid[1:] & solid[:-1]
        joined[texts.offsets] = False
        self.starts = np.flatnonzero(solid & ~joined[:-1])
        self.ends = np.flatnonzero(solid & ~joined[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_at = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(eight_at[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long = np.flatnonzero(lengths > 8)
        steps = (lengths[long] - 1) // 8
        word = np.repeat(long, steps)
        skipped = 8 * concat_ranges(1, steps)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        tails = mix64((eight_at[self.starts[word] + skipped] & mask) ^ mix64(skipped))
        hashes[long] += segment_sums(tails, lengths_to_offsets(steps))
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64

    def window_starts(self, width: int) -> np.ndarray:
        """The words from which ``width`` words of the same text follow."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive hashes, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    grams = hashes[:count].copy()
    for step in range(1, width):
        grams ^= grams >> 29
        grams *= GOLDEN_RATIO_64
        grams += hashes[step : step + count]
    return mix64(grams)
