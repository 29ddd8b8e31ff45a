"""Best-fit packing of tokenized documents into sequences, planned on a histogram of lengths.

The plan depends only on the number of pieces of each length, so its cost scales with sequence
length, not corpus size (Krell et al., "Efficient sequence packing without cross-contamination",
2021). Each piece is then assigned a slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.llm.arrays import Texts, concat_ranges, split_batches
from coldledger.llm.groups import with_group_row_number, unique_column_name
from coldledger.llm.tokenizing import broadcast_encoder
from coldledger.runtime import stage

_BATCH_BYTES = 2 * 2**20
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SlotAllocation(NamedTuple):
    """Slots allocated to pieces of one length, starting at rank ``first_rank``.

    ``sequences`` consecutive sequences each hold ``per_sequence`` pieces, starting at ``offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields one piece
    containing only ``end_id``. Duplicate rows each produce pieces, and other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = encoder().encode(batch["text"], end_id)
            counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            piece_idx = concat_ranges(0, counts)
            bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": Texts(ids.view(np.uint8), 4 * bounds).to_arrow(),
                }
            )

    texts = docs.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Uses the same number of sequences as sequential best-fit decreasing. ``key_columns`` breaks ties
    between pieces of equal length; duplicate rows get separate slots. Raises ``ValueError`` if a
    length is null or not between 1 and ``capacity``. Empty input produces no sequences.
    """
    pieces = stage(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    slots_column = unique_column_name(pieces, "slots")
    rank_column = unique_column_name(pieces, "rank")
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotAllocation._fields, plan.T)))
    )
    slot = F.col(slots_column)
    slot_idx = F.col(rank_column) - slot.first_rank
    join_condition = (F.col("length") == slot.length) & slot_idx.between(
        0, slot.sequences * slot.per_sequence - 1
    )
    return (
        with_group_row_number(pieces, "length", key_columns, rank_column)
        .join(
            F.broadcast(plan_df.select(F.struct("*").alias(slots_column))),
            join_condition,
        )
        .withColumn(
            "sequence_id",
            slot.first_sequence + F.call_function("div", slot_idx, slot.per_sequence),
        )
        .withColumn("offset", slot.offset + slot_idx % slot.per_sequence * slot.length)
        .drop(slots_column, rank_column)
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots with best-fit decreasing over runs of identically packed sequences.

    Each length adds at most three runs, and a sequence holds fewer than ``sqrt(2 * capacity)``
    distinct lengths. The plan size is therefore bounded by the capacity alone, which makes it safe
    to broadcast.
    """
    plan, open_runs, num_sequences = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = bisect_left(open_runs, (length,))
            if best_fit < len(open_runs):
                free, first, available = open_runs.pop(best_fit)
            else:
                free = capacity
                first = num_sequences
                available = -(-remaining // (capacity // length))
                num_sequences += available
            per_sequence = min(free // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                SlotAllocation(length, rank, first, used, per_sequence, capacity - free)
            )
            rank += used * per_sequence
            if used < available:
                insort(open_runs, (free, first + used, available - used))
            if free > per_sequence * length:
                insort(open_runs, (free - per_sequence * length, first, used))
    return plan


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, piece) -> concat(joined, piece)) AS ids",
        )
    )
