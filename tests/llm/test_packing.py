"""Histogram-based packing matches per-piece best-fit decreasing and preserves every token ID."""

import random
import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coldledger.llm.packing import (
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
    plan_slots,
)
from coldledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.llm.test_token_files import WORD_LEVEL, reference_token_ids


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def gapless_fills(placements) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


def unpack_token_ids(packed_ids: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 24)
        for sequence_index in range(slots.sequences)
        for slot_index in range(slots.per_sequence)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert gapless_fills(placements) == best_fit_decreasing(
        [*Counter(histogram).elements()], 24
    )


def test_slot_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(1, 10**13 // length) for length in range(1, 4097)
    }
    assert len(plan_slots(histogram, 4096)) < 50_000


def test_packed_sequences_preserve_all_token_ids(spark):
    rng = random.Random(2)
    rows = edge_case_rows() + [
        (200 + n, random_text(rng, rng.randrange(60))) for n in range(150)
    ]
    rows += [(500 + n, "the same short text") for n in range(100)] + [(900, "a " * 63)]
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows, True), resolve_tokenizer_path(WORD_LEVEL), 1, 64
    )
    packed_df = pack_pieces(pieces_df, 64)
    actual = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        token_ids = reference_token_ids(WORD_LEVEL, text, 1)
        for start in range(0, len(token_ids), 64):
            expected[
                doc_id, start // 64, start, tuple(token_ids[start : start + 64])
            ] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, unpack_token_ids(row.ids))
            for row in actual
        )
        == expected
    )
    assert gapless_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    ) == (best_fit_decreasing([row.length for row in actual], 64))
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    for row in actual:
        assert sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ] == unpack_token_ids(row.ids)


def test_overwrites_output_columns_and_preserves_other_columns(spark):
    pieces_df = make_documents_df(spark, [(1,), (2,)], True).selectExpr(
        "*", "0 AS piece", "3 AS length", "'old' AS offset"
    )
    actual = pack_pieces(pieces_df, 6).collect()
    assert sorted((row.sequence_id, row.offset) for row in actual) == [(0, 0), (0, 3)]
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, []), resolve_tokenizer_path(WORD_LEVEL), 1, 64
    )
    assert pack_pieces(pieces_df, 64).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 8)]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame(rows, "doc_id int, piece int, length int"), 8)
