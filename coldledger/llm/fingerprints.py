"""Document fingerprints based on locally consistent parsing.

A text's bytes are grouped into phrases, which are recursively grouped up to a single root. Phrase
boundaries are chosen by deterministic coin tossing (Cole and Vishkin, 1986) over a few neighbouring
symbols, and each phrase is identified by a hash of its children. Identical substrings therefore
produce identical interior phrases regardless of position (Sahinalp and Vishkin, "Symmetry breaking
for suffix tree construction", 1994).

A fingerprint is the root hash followed by a MinHash sketch of the phrase hashes, hex-encoded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_batches,
)
from coldledger.runtime import register_pickle_by_value

SKETCH_BINS = 64
# Level 1 phrases are about three bytes long, so even unrelated texts in a language share them.
MIN_SKETCH_LEVEL = 2

_BATCH_BYTES = 2**17
_EMPTY_BIN = 0xFFFF
_FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("bins", ">u2", SKETCH_BINS)])
_BYTE_HASHES = mix64(np.arange(256))
_POSITION_MULTIPLIERS = mix64(np.arange(256, 272)) | 1
# Four rounds reduce 64-bit hashes to labels below 128, 14, 8 and finally 6.
_COIN_TOSS_ROUNDS = 4
# Each level is parsed in windows, with margins wider than the context that can affect a phrase.
SYMBOLS_PER_WINDOW = 2**18
_WINDOW_MARGIN = 32


class PhraseLevel(NamedTuple):
    """Phrases at one parse level, for texts not already reduced to a root at a lower level."""

    number: int
    texts: np.ndarray
    counts: np.ndarray
    names: np.ndarray
    starts: np.ndarray


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text, treating null as empty.

    The result depends only on the text, so duplicate rows and other columns have no effect, and
    empty input produces empty output. A very long text uses about ten times its size in memory.
    """
    register_pickle_by_value()

    @F.arrow_udf("string")
    def parse_and_sketch(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        packed = b"".join(
            _compute_sketches(Texts.of(batch["text"])).tobytes() for batch in batches
        )
        hex_digits = np.frombuffer(packed.hex().encode(), np.uint8)
        offsets = 2 * _FINGERPRINT_DTYPE.itemsize * np.arange(len(texts) + 1)
        return Texts(hex_digits, offsets).to_arrow(pa.string())

    return parse_and_sketch(text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Two empty texts have similarity 1. The result is null if either fingerprint is null.
    """
    register_pickle_by_value()
    null_placeholder = "f" * 2 * _FINGERPRINT_DTYPE.itemsize

    def extract_bins(column: pa.Array) -> np.ndarray:
        hex_words = Texts.of(column.fill_null(null_placeholder)).data.view("S4")
        return hex_words.reshape(-1, len(null_placeholder) // 4)[:, -SKETCH_BINS:]

    @F.arrow_udf("double")
    def compare(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
        left_bins = extract_bins(left_array)
        right_bins = extract_bins(right_array)
        num_occupied = ((left_bins != b"ffff") | (right_bins != b"ffff")).sum(axis=1)
        null_mask = pc.or_(left_array.is_null(), right_array.is_null()).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            1 - (left_bins != right_bins).sum(axis=1) / np.maximum(num_occupied, 1),
            mask=null_mask,
        )

    return compare(left, right)


def extract_phrases(
    docs: DataFrame,
    min_level: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return each phrase's ``doc_id``, ``level``, ``start``, ``length`` and hash (``name``).

    ``start`` and ``length`` are in bytes. Phrases grow about threefold per level, and equal hashes
    indicate equal bytes. Null or empty texts, and those whose root is below ``min_level``, produce
    no rows.
    """
    register_pickle_by_value()

    def iter_phrase_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            texts = Texts.of(batch["text"])
            for level in parse(texts):
                if level.number >= min_level:
                    text_indices = np.repeat(level.texts, level.counts)
                    next_starts = np.append(level.starts[1:], len(texts.data))
                    ends = np.minimum(next_starts, texts.offsets[text_indices + 1])
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(text_indices),
                            "level": np.full(len(text_indices), level.number, np.int32),
                            "start": level.starts - texts.offsets[text_indices],
                            "length": ends - level.starts,
                            "name": level.names.view(np.int64),
                        }
                    )

    schema = "doc_id bigint, level int, start bigint, length bigint, name bigint"
    input_df = docs.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "doc_id", "text"
    )
    return input_df.mapInArrow(iter_phrase_batches, schema)


def parse(texts: Texts) -> Iterator[PhraseLevel]:
    """Parse all texts together, yielding each level from level 1 up to the highest root."""
    counts = np.diff(texts.offsets)
    active_texts = np.flatnonzero(counts)
    counts = counts[counts > 0]
    hashes, starts = texts.data, None
    level_number = 0
    while len(active_texts):
        offsets = lengths_to_offsets(counts)
        hashes, child_offsets = _build_next_level(hashes, offsets)
        starts = child_offsets if starts is None else starts.take(child_offsets)
        counts = np.diff(
            np.searchsorted(child_offsets, offsets.astype(child_offsets.dtype))
        )
        level_number += 1
        yield PhraseLevel(level_number, active_texts, counts, hashes, starts)

        if (counts == 1).any():
            active_mask = np.repeat(counts > 1, counts)
            hashes = hashes[active_mask]
            starts = starts[active_mask]
            active_texts = active_texts[counts > 1]
            counts = counts[counts > 1]


def _build_next_level(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group bytes or hashes into phrases; return each phrase's hash and first child index."""
    # Coin tossing requires adjacent symbols to differ, so collapse each run of equal values.
    is_run_start = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:-1])
    is_run_start[offsets] = True
    run_offsets = np.arange(len(is_run_start), dtype=np.uint32)[is_run_start]
    offsets = np.searchsorted(run_offsets, offsets.astype(run_offsets.dtype))
    symbol_count = len(run_offsets) - 1

    max_phrases = symbol_count // 2 + len(offsets)
    phrase_hashes = np.empty(max_phrases, np.uint64)
    child_offsets = np.empty(max_phrases, np.uint32)
    phrase_count = 0
    for begin in range(0, symbol_count, SYMBOLS_PER_WINDOW):
        end = min(begin + SYMBOLS_PER_WINDOW, symbol_count)
        left = max(begin - _WINDOW_MARGIN, 0)
        right = min(end + _WINDOW_MARGIN, symbol_count)
        positions = run_offsets[left : right + 1].astype(np.int64)
        symbols = values.take(positions[:-1])
        symbols = _BYTE_HASHES.take(symbols) if values.dtype == np.uint8 else symbols
        symbols += np.diff(positions).view(np.uint64) * GOLDEN_RATIO_64

        boundaries = _find_phrase_boundaries(
            symbols, np.unique(offsets.clip(left, right)) - left
        )
        symbols *= _POSITION_MULTIPLIERS.take(
            concat_ranges(0, np.diff(boundaries)), mode="wrap"
        )
        first, last = np.searchsorted(boundaries, [begin - left, end - left])
        output_slice = slice(phrase_count, phrase_count + last - first)
        phrase_hashes[output_slice] = mix64(
            segment_sums(symbols, boundaries[first : last + 1])
        )
        child_offsets[output_slice], phrase_count = (
            positions.take(boundaries[first:last]),
            output_slice.stop,
        )
    return phrase_hashes[:phrase_count], child_offsets[:phrase_count]


def _find_phrase_boundaries(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return boundaries at text starts and local label maxima, giving phrases of 2 to 12 symbols.

    Each coin-tossing round replaces a label with the index and value of the lowest bit in which it
    differs from its left neighbour. Adjacent labels remain distinct after each round.
    """
    labels = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[offsets[:-1]] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[offsets[:-1] + 1] = is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _compute_sketches(texts: Texts) -> np.ndarray:
    """Return each text's root hash and the minimum phrase hash per bin, reduced to 16 bits."""
    empty_sentinel = np.iinfo(np.uint64).max
    packed = np.zeros(len(texts.offsets) - 1, _FINGERPRINT_DTYPE)
    min_hashes = np.full(len(packed) * SKETCH_BINS, empty_sentinel, np.uint64)

    def update_min_hashes(text_indices: np.ndarray, hashes: np.ndarray) -> None:
        np.minimum.at(
            min_hashes,
            text_indices * SKETCH_BINS + (hashes % SKETCH_BINS).view(np.int64),
            hashes,
        )

    for level in parse(texts):
        is_root = level.counts == 1
        roots = level.names[lengths_to_offsets(level.counts)[:-1][is_root]]
        packed["root"][level.texts[is_root]] = roots
        if level.number >= MIN_SKETCH_LEVEL:
            update_min_hashes(np.repeat(level.texts, level.counts), level.names)
        else:
            update_min_hashes(level.texts[is_root], roots)
    bins = np.where(min_hashes == empty_sentinel, _EMPTY_BIN, min_hashes % _EMPTY_BIN)
    packed["bins"] = bins.reshape(-1, SKETCH_BINS)
    return packed
