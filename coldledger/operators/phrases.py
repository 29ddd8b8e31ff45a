"""Substring matching between a phrase table and a text table, without a cross join."""

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.text import char_ngrams
from coldledger.runtime import (
    broadcast_if_small,
    repartition_across_cores,
    collect_if_small,
    quoted,
)

_PREFIX_LENGTH = 3
_MAX_UNINDEXED_PHRASES = 8
_SLOTS_PER_KEY = 8
_MAX_STRIDE = 6
_HELPER_COLUMNS = ("searched", "content", "winner", "labels")


def join_on_substring(
    texts: DataFrame, text_col: str, phrases: DataFrame, phrase_col: str
) -> DataFrame:
    """Join each text to every phrase that it contains.

    An equi-join on the phrase's first three characters limits the pairs that are compared.
    """
    ngrams = F.concat(
        *(char_ngrams(text_col, size) for size in range(_PREFIX_LENGTH + 1))
    )
    by_prefix = phrases.withColumn("head", F.substring(phrase_col, 1, _PREFIX_LENGTH))
    return (
        repartition_across_cores(texts, text_col)
        .withColumn("head", F.explode(F.array_distinct(ngrams)))
        .join(broadcast_if_small(by_prefix), "head")
        .filter(F.contains(text_col, phrase_col))
        .drop("head")
    )


class PhraseTable:
    """Labels each text using the matching phrase with the lowest ``priority`` value.

    ``phrases`` has a unique ``priority``, the ``phrase`` and any label columns. It is embedded in
    the query plan as an index, so texts are not joined, exploded or shuffled, and may come from a
    stream. A table too large to broadcast is instead joined to the distinct texts with
    :func:`join_on_substring`, which is only supported for batch DataFrames.
    """

    def __init__(self, phrases: DataFrame):
        labels = F.struct(*phrases.drop("priority", "phrase").columns).alias("labels")
        self._phrases = phrases.select("priority", "phrase", labels).filter(
            "phrase IS NOT NULL"
        )
        self._fetched = collect_if_small(self._phrases)

    def label(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the label columns of the best matching phrase, or nulls if none matches.

        Input columns are preserved, even if their names collide with helper columns.
        """
        suffix = "_" * max(map(len, df.columns))
        names = [
            name + suffix if name.lower() in _HELPER_COLUMNS else name
            for name in df.columns
        ]
        with_text = df.select("*", text).toDF(*names, "searched")
        input_cols = list(map(quoted, names))
        if self._fetched is None:
            labelled = self._joined(with_text).selectExpr(*input_cols, "labels.*")
        else:
            labelled = self._looked_up(with_text, input_cols)
        return labelled.toDF(
            *df.columns, *self._phrases.schema["labels"].dataType.names
        )

    def _looked_up(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Look up labels in the index, using a generator so later filters can't rerun the search."""
        ordered = sorted(
            self._fetched, key=lambda row: (row.priority is not None, row.priority)
        )
        label_type = self._phrases.schema["labels"].dataType.simpleString()
        labels_sql = _array_literal_sql(
            [row.labels.asDict() for row in ordered], label_type
        )
        return (
            df.selectExpr("*", "binary(searched) AS content")
            .selectExpr(
                "*", f"{_first_match_sql([row.phrase for row in ordered])} AS winner"
            )
            .selectExpr(*input_cols, f"inline(array(get({labels_sql}, winner)))")
        )

    def _joined(self, df: DataFrame) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                "A stream can only be labelled with phrases that fit a broadcast."
            )
        best_matches = (
            join_on_substring(
                df.select("searched").distinct(), "searched", self._phrases, "phrase"
            )
            .groupBy("searched")
            .agg(F.expr("min(struct(priority, labels)).labels AS labels"))
        )
        return df.join(broadcast_if_small(best_matches), "searched", "left")


def _first_match_sql(phrases: Sequence[str]) -> str:
    """Build SQL for the index of the first phrase found in ``searched``, else ``len(phrases)``.

    The cost scales with the text length, not the number of phrases. The few shortest phrases are
    checked directly, since they would reduce the stride of the hash index used for the rest.
    """
    ranks = {
        phrase.encode(): rank for rank, phrase in reversed(list(enumerate(phrases)))
    }
    by_length = sorted(ranks, key=lambda phrase: (len(phrase), ranks[phrase]))
    direct_sql = str(len(phrases))
    for phrase in sorted(
        by_length[:_MAX_UNINDEXED_PHRASES], key=ranks.get, reverse=True
    ):
        direct_sql = f"if(contains(searched, {_string_literal_sql(phrase)}), {ranks.pop(phrase)}, {direct_sql})"
    if not ranks:
        return direct_sql

    width, stride, table = _build_hash_table(ranks)
    starts_sql = f"sequence({stride}, greatest(length(content) - {width - 1}, {stride}), {stride})"
    slot_sql = f"int(crc32(substring(content, start, {width})) % {len(table)})"
    is_better_sql = f"place < best AND contains(searched, get({_array_literal_sql(phrases, 'string')}, place))"
    return f"""least({direct_sql}, aggregate({starts_sql}, {len(phrases)}, (so_far, start) ->
        aggregate(get({_array_literal_sql(table, "array<int>")}, {slot_sql}), so_far, (best, place) ->
            if({is_better_sql}, place, best))))"""


def _build_hash_table(ranks: dict[bytes, int]) -> tuple[int, int, list[list[int]]]:
    """Return the key width in bytes, the probe stride, and the phrase ranks in each hash slot.

    Each phrase is inserted once per possible alignment with the stride, under the first key that
    a probe would hit, or under a later key whose slot has fewer entries.
    """
    min_length = min(map(len, ranks))
    width = min(min_length, _PREFIX_LENGTH)
    stride = min(min_length - width + 1, _MAX_STRIDE)
    table = [[] for _ in range(_SLOTS_PER_KEY * stride * len(ranks) + 1)]
    for phrase, rank in ranks.items():
        keys = (
            phrase[start : start + width] for start in range(len(phrase) - width + 1)
        )
        slots = [table[zlib.crc32(key) % len(table)] for key in keys]
        for offset in range(stride):
            min(slots[offset::stride], key=len).append(rank)
    return width, stride, table


def _array_literal_sql(items: Sequence, element_type: str) -> str:
    """Build SQL for an array literal that Spark parses once during planning."""
    return f"from_json({_string_literal_sql(json.dumps(items, default=str).encode())}, 'array<{element_type}>')"


def _string_literal_sql(content: bytes) -> str:
    """Build SQL for a string literal, hex-encoded to avoid escaping."""
    return f"string(X'{content.hex()}')"


def build_alias_table(aliases: DataFrame) -> PhraseTable:
    """Build a phrase table that labels with ``competitor``, ``alias_id`` and ``alias_text``."""
    return PhraseTable(
        aliases.selectExpr("alias_id AS priority", "alias_text AS phrase", "*")
    )


def with_competitor(lines: DataFrame, aliases: PhraseTable) -> DataFrame:
    """Upper-case the exporter name and add the matching competitor, defaulting to 'Other'."""
    normalized = lines.withColumn("foreign_exporter", F.upper("foreign_exporter"))
    return aliases.label(normalized, F.col("foreign_exporter")).fillna(
        presets.OTHER, ["competitor"]
    )
