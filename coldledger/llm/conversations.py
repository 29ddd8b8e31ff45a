"""Repair conversations so that user and assistant turns alternate after an optional system prompt.

Edits are planned on digests rather than full texts. Turns are sorted and split into segments of
bounded length, regardless of conversation length. Multi-segment conversations are linked using a
small summary of each segment, then every segment is traced independently with the lookup tables in
:mod:`coldledger.llm.edit_tables`. Texts are shuffled only once, to join them to their edits.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.llm.arrays import Texts, lengths_to_offsets
from coldledger.llm.edit_tables import (
    EDIT_COSTS,
    FORCED_DELETE,
    EDITS,
    ROLE_INITIALS,
    STATES,
    EditTables,
)
from coldledger.runtime import (
    broadcast_if_small,
    quoted,
    register_pickle_by_value,
    stage,
)

TURNS_PER_SEGMENT = 2**14

_PREFIX_BYTES = 16
_DIGESTS_PER_BATCH = 10_000


class ConversationRepair:
    """Minimum-cost repair of each conversation, planned on construction.

    Each turn is flagged with at most one fault, the first that applies: *blank* if it contains only
    whitespace, *duplicate* if the same role and text occur earlier in the conversation, and
    *truncated* if it does not end in ``.``, ``!`` or ``?``. Roles are identified by their first
    letter, and the roles of a repaired conversation match ``(s?(ua)+)?``. Keeping a turn (K) is
    free. Reassigning it to the user or the assistant (R) costs 2, as does inserting an empty turn
    (I). Deleting a turn (D) costs 3, and blank and duplicate turns are always deleted. Retaining a
    truncated turn costs an extra 1. Ties are broken by the ASCII order of the edit sequence.

    Turns are sorted by turn number (nulls first), then by role, text prefix and digest. A null text
    is treated as blank and a null role as unknown. Repeated rows are duplicates, and rows with a
    null id form a single conversation. Texts may have any length, other columns are ignored, and
    empty input produces empty results.
    """

    def __init__(
        self,
        messages: DataFrame,
        *,
        id_column: str = "conv_id",
        turn_column: str = "turn",
        role_column: str = "role",
        text_column: str = "text",
        turns_per_segment: int = TURNS_PER_SEGMENT,
    ):
        register_pickle_by_value()
        input_df = messages.select(
            *map(quoted, (id_column, turn_column, role_column, text_column))
        )
        digest = F.unhex(
            F.substring(F.sha2(F.to_json(F.struct("role", "text")), 256), 1, 32)
        )
        self._messages = input_df.toDF("conv_id", "turn", "role", "text").withColumn(
            "digest", digest
        )
        self._turns = _flag_invalid_turns(_order_turns(self._messages))
        self._segments = stage(_trace_edits(_segments(self._turns, turns_per_segment)))

    def edits(self) -> DataFrame:
        """Return each turn's ``fault``, ``edit`` and resulting ``state``; ``place`` is the sort key.

        The edit is D, K or R. A leading I marks a turn inserted before it, and a trailing I marks a
        turn appended at the end of the conversation.
        """
        turns = self._segments.selectExpr(
            "conv_id",
            "if(lacks_answer, element_at(turns, -1).place, NULL) AS unanswered",
            "inline(arrays_zip(turns, edits, states)) AS (own, edit, state)",
        )
        edit_expr = "edit || if(own.place = unanswered, 'I', '') AS edit"
        return turns.selectExpr("conv_id", "own.*", edit_expr, "state").drop("initial")

    def repaired(self) -> DataFrame:
        """Return the ``conv_id``, ``role`` and ``text`` of each repaired turn.

        ``position`` is the sort key. ``turn`` is the original turn number, or null if inserted.
        """
        # A turn inserted before a retained turn takes the opposite role; one appended at the end
        # is an assistant reply.
        role_expr = """CASE WHEN step = 'K' THEN role
                          WHEN step = 'R' THEN if(state = 'u', 'user', 'assistant')
                          ELSE if(state = 'u', 'assistant', 'user') END AS role"""
        texts = self._messages.selectExpr(
            "struct(conv_id, digest) AS key", "role", "text"
        )
        return (
            self.edits()
            .filter("edit != 'D'")
            .withColumn("key", F.struct("conv_id", "digest"))
            .join(texts.dropDuplicates(["key"]).hint("merge"), "key")
            .selectExpr("*", "posexplode(split(edit, '')) AS (step_no, step)")
            .filter("step != 'D'")
            .selectExpr(
                "conv_id",
                "3 * place + step_no AS position",
                "if(step = 'I', NULL, turn) AS turn",
                role_expr,
                "if(step = 'I', '', text) AS text",
            )
        )

    def report(self) -> DataFrame:
        """Return fault counts, repair ``cost`` and the ``audit`` edit sequence per conversation.

        ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts
        invalid role transitions between adjacent turns. Each fault type has its own count column.
        """
        fault_types = ("blank", "duplicate", "truncated")
        prev_last_turn = F.lag("last").over(
            Window.partitionBy("conv_id").orderBy("segment")
        )
        segment_stats = self._segments.selectExpr(
            "conv_id",
            "segment",
            *(
                f"size(filter(turns.fault, own -> own = '{name}')) AS {name}"
                for name in fault_types
            ),
            "array_min(turns.turn) AS lowest",
            "size(array_distinct(array_compact(turns.turn))) AS numbers",
            "element_at(turns, -1) AS last",
            "array_join(turns.initial, '') AS initials",
            f"cost + if(lacks_answer, {EDIT_COSTS['I']}, 0) AS cost",
            "array_join(edits, '') || if(lacks_answer, 'I', '') AS audit",
        ).withColumn("earlier", prev_last_turn)
        turn_span = "CAST(max(last.turn) AS decimal(20, 0)) - min(lowest) + 1"
        distinct_turns = "sum(numbers - if(lowest = earlier.turn, 1, 0))"
        illegal_pairs = "regexp_count(concat_ws('', earlier.initial, initials), '(?!su|ua|au).(?=.)')"
        return segment_stats.groupBy("conv_id").agg(
            F.expr(
                f"try_cast(coalesce({turn_span} - {distinct_turns}, 0) AS bigint) AS gaps"
            ),
            *(F.sum(name).alias(name) for name in fault_types),
            F.expr(f"sum({illegal_pairs}) AS illegal"),
            F.expr("sum(cost) AS cost"),
            F.expr(
                "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') audit"
            ),
        )


def compute_transcript_digests(repaired: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with the ``sha256`` of its newline-joined ``role:text`` lines.

    SHA-256 is sequential, so a single task hashes each conversation, streaming one batch at a time.
    """
    register_pickle_by_value()

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Scalar, str]]:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        for conv_id, lines in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(lines)[1].as_py())
            for _, line in lines:
                digest.update(b"\n" + line.as_py())
            yield conv_id, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["conv_id", "sha256"]
            )

    return (
        repaired.selectExpr(
            "conv_id", "position", "binary(role || ':' || text) AS line"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .drop("position")
        .mapInArrow(
            iter_digest_batches,
            f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string",
        )
    )


def _order_turns(messages: DataFrame) -> DataFrame:
    """Drop the text and assign each turn a ``place`` that increases within its conversation.

    The input partition id is the final tiebreaker, so even identical rows are spread across tasks.
    """
    trimmed_text = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    initial = F.left("role", F.lit(1))
    sort_columns = ["conv_id", "turn", "role", "opening", "digest", "origin"]
    turns = messages.select(
        "*",
        F.substring(F.col("text").cast("binary"), 1, _PREFIX_BYTES).alias("opening"),
        F.spark_partition_id().alias("origin"),
        F.when(initial.isin(*ROLE_INITIALS), initial)
        .otherwise(ROLE_INITIALS[0])
        .alias("initial"),
        F.coalesce(F.substring(trimmed_text, -1, 1), F.lit("")).alias("ending"),
    ).drop("text")
    sorted_turns = turns.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    indexed_turns = sorted_turns.withColumn("place", F.monotonically_increasing_id())
    return stage(indexed_turns.drop("role", "opening", "origin"))


def _flag_invalid_turns(turns: DataFrame) -> DataFrame:
    key = F.struct("conv_id", "digest").alias("key")
    key_counts = turns.groupBy(key).agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    fault_expr = """CASE WHEN ending = '' THEN 'blank'
                    WHEN place > first THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    return (
        turns.select("*", key)
        .join(broadcast_if_small(key_counts.filter("copies > 1")), "key", "left")
        .selectExpr("conv_id", "place", "turn", "digest", "initial", fault_expr)
    )


def _segments(turns: DataFrame, turns_per_segment: int) -> DataFrame:
    turn = F.struct("place", "turn", "digest", "initial", "fault")
    grouped = turns.groupBy(
        "conv_id", F.expr(f"place DIV {turns_per_segment} AS segment")
    )
    return grouped.agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _encode_turns() -> Column:
    symbol = f"2 * (instr('{ROLE_INITIALS}', own.initial) - 1) + int(own.fault <=> 'truncated')"
    must_delete = "own.fault IN ('blank', 'duplicate')"
    return F.expr(
        f"transform(turns, own -> tinyint(if({must_delete}, {FORCED_DELETE}, {symbol})))"
    )


def _flatten_symbols(symbols: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return symbols.flatten().to_numpy(), lengths_to_offsets(
        symbols.value_lengths().to_numpy()
    )


def _trace_edits(segments: DataFrame) -> DataFrame:
    """Add ``edits``, ``states`` and ``cost`` to each segment, and flag a missing final reply."""
    tables = segments.sparkSession.sparkContext.broadcast(EditTables())

    @F.arrow_udf("edits array<string>, states array<string>, cost bigint")
    def trace(symbols: pa.Array, state: pa.Array, vector: pa.Array) -> pa.Array:
        flat, offsets = _flatten_symbols(symbols)
        edits, states, costs = tables.value.trace(
            flat, offsets, np.array(state), np.array(vector)
        )
        decoded = (
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), pa.array(list(labels)).take(indices)
            )
            for labels, indices in ((EDITS, edits), (STATES, states))
        )
        return pa.StructArray.from_arrays(
            [*decoded, costs], ["edits", "states", "cost"]
        )

    boundaries = broadcast_if_small(_compute_segment_boundaries(segments, tables))
    return (
        segments.withColumn("start", F.expr("turns[0].place"))
        .join(boundaries, "start", "left")
        .fillna({"state": 0, "vector": 0, "is_last": True})
        .withColumn(
            "traced", trace.asNondeterministic()(_encode_turns(), "state", "vector")
        )
        .selectExpr(
            *segments.columns,
            "traced.*",
            "is_last AND element_at(traced.states, -1) = 'u' AS lacks_answer",
        )
    )


def _compute_segment_boundaries(segments: DataFrame, tables) -> DataFrame:
    """Return each segment's entry state and exit cost vector, for multi-segment conversations."""

    @F.arrow_udf("binary")
    def summarise(symbols: pa.Array) -> pa.Array:
        summaries = tables.value.summarise(*_flatten_symbols(symbols))
        return pa.array([summary.tobytes() for summary in summaries], pa.binary())

    def link_segments(group: pa.Table) -> pa.Table:
        group = group.sort_by("start")
        states, vectors = tables.value.link(Texts.of(group["summary"]).data)
        is_last = np.arange(len(states)) == len(states) - 1
        columns = [group["start"], states, vectors, is_last]
        return pa.table(columns, ["start", "state", "vector", "is_last"])

    keyed_segments = segments.withColumn("key", F.struct("conv_id"))
    multi_segment_keys = broadcast_if_small(
        keyed_segments.groupBy("key").count().filter("count > 1")
    )
    return (
        keyed_segments.join(multi_segment_keys, "key")
        .select(
            "key",
            F.expr("turns[0].place AS start"),
            summarise(_encode_turns()).alias("summary"),
        )
        .groupBy("key")
        .applyInArrow(
            link_segments, "start bigint, state bigint, vector bigint, is_last boolean"
        )
    )
