"""Shard sizes are proportional to weight, and rows are reassigned only where weights change."""

import json
import math
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from coldledger.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    assign_slots,
    write_shards,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, edge_case_rows

NUM_ROWS = 60_000


def count_shard_moves(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> Counter:
    assigned_df = assign_shards(spark.range(NUM_ROWS).toDF("doc_id"), old_layout)
    counts_df = (
        assign_shards(assigned_df, new_layout, prefix="new_")
        .groupBy("shard", "new_shard")
        .count()
    )
    return Counter(
        {(src, dst): count for src, dst, count in counts_df.collect() if src != dst}
    )


def reference_shard_assignment(doc_id: int, layout: list[Shard]) -> tuple:
    def compute_rendezvous_score(path: tuple) -> float:
        seed = xxh64_intdigest(json.dumps(path).encode(), 42)
        uniform = ((xxh64_intdigest(struct.pack("<q", doc_id), seed) >> 11) + 1) / 2**53
        return -math.log(uniform) / sum(
            shard.weight for shard in layout if shard[: len(path)] == path
        )

    selected_path = ()
    for depth in range(3):
        children = {
            shard[: depth + 1]
            for shard in layout
            if shard.weight and shard[:depth] == selected_path
        }
        selected_path = min(children, key=compute_rendezvous_score)
    return selected_path


def test_shard_assignment_matches_reference(spark):
    layout = [
        shard._replace(weight=shard.number % 4)
        for shard in build_uniform_layout(14, 3, 2)
    ]
    actual = assign_shards(spark.range(-500, 500).toDF("doc_id"), layout).collect()
    assert actual == [
        (doc_id, *reference_shard_assignment(doc_id, layout))
        for doc_id in range(-500, 500)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        shard._replace(weight=shard.number % 4)
        for shard in build_uniform_layout(11, 3, 2)
    ]
    total_weight = sum(shard.weight for shard in layout)
    assigned_df = assign_shards(spark.range(NUM_ROWS).toDF("doc_id"), layout)
    counts = Counter(row[1:] for row in assigned_df.collect())
    expected = {
        shard[:3]: NUM_ROWS * shard.weight / total_weight
        for shard in layout
        if shard.weight
    }
    assert counts == pytest.approx(expected, rel=0.06)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = count_shard_moves(spark, build_uniform_layout(16), build_uniform_layout(17))
    assert {dst for _, dst in moves} == {16}
    assert moves.total() == pytest.approx(NUM_ROWS / 17, rel=0.06)


def test_shifting_weight_within_rack_does_not_affect_other_racks(spark):
    old_layout = build_uniform_layout(16)
    new_layout = [
        old_layout[0]._replace(weight=1.5),
        old_layout[1]._replace(weight=0.5),
        *old_layout[2:],
    ]
    moves = count_shard_moves(spark, old_layout, new_layout)
    assert moves and all(
        max(pair) < 4 and (pair[0] == 1 or pair[1] == 0) for pair in moves
    )


def test_increasing_shard_weight_moves_rows_only_into_its_region(spark):
    old_layout = build_uniform_layout(24)
    moves = count_shard_moves(
        spark, old_layout, [old_layout[0]._replace(weight=3), *old_layout[1:]]
    )
    assert moves and all(dst < 8 for _, dst in moves)
    assert not any(4 <= src < 8 and 4 <= dst < 8 for src, dst in moves)


def test_assignment_is_independent_of_layout_order(spark):
    assert not count_shard_moves(
        spark, build_uniform_layout(16), build_uniform_layout(16)[::-1]
    )


def test_edge_case_rows_get_contiguous_slots_and_are_all_written(spark, tmp_path):
    rows = edge_case_rows() + [(doc_id, "copy") for doc_id in range(3000)]
    assigned_df = assign_slots(
        assign_shards(make_documents_df(spark, rows, True), build_uniform_layout(4, 1))
    )
    actual = assigned_df.collect()
    shard_sizes = Counter(row.shard for row in actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {(row.shard, row.slot) for row in actual} == {
        (shard, slot) for shard in range(4) for slot in range(shard_sizes[shard])
    }
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert all(
        actual[0][name] == name for name in CONFLICTING_COLUMNS if name != "shard"
    )

    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert dict(written_df.groupBy("shard").count().collect()) == shard_sizes


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_slots(
            assign_shards(make_documents_df(spark, []), build_uniform_layout(2))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        build_uniform_layout(1) * 2,
        [Shard("a", "b", 0, 0)],
        [Shard("a", "b", 0, -1)],
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), layout)
