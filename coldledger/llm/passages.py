"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

1. Each window of words has an anchor (minimizer): the shorter n-gram inside it with the lowest
   hash. Equal windows have equal anchors, and adjacent windows usually share one. Anchors are
   counted across the corpus, and a window whose anchor occurs once cannot be a duplicate.
2. Each shard emits the distinct candidate spans around its remaining anchors. Candidates are
   grouped by anchor, and their windows are compared word for word to confirm repeated passages.
   Windows of a hot anchor are shuffled individually, first within a bounded block of shards and
   then as one representative (``witness``) per block, so that no task receives the same text from
   every shard.
3. Each shard compiles its confirmed passages into Aho-Corasick automata, scans all its documents
   with them, and removes the matches.

An automaton holds only passages that can occur in its shard, so each text is scanned once
regardless of how many passages the corpus has.
"""

import hashlib
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldledger.llm.arrays import (
    Texts,
    TokenizedTexts,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from coldledger.llm.text_shards import TextShards, magnitudes
from coldledger.runtime import quoted

# Start (inclusive) and end (exclusive) word indices of each span.
Spans = tuple[np.ndarray, np.ndarray]

SHARD_BYTES = 2 * 2**20
AUTOMATON_BYTES = 2**20
# If an anchor occurs 2 ** 12 times or more, each of its windows is shuffled by its own hash.
HOT_MAGNITUDE = 12
SHARDS_PER_BLOCK = 4096

_MAX_WORD_LENGTH = 64
_WORDS_PER_PATTERN = 512
_CANDIDATE_SPANS_SCHEMA = (
    "shard bigint, first bigint, copies bigint, anchor bigint, text binary"
)
_PASSAGES_SCHEMA = "shard bigint, first bigint, end bigint, single boolean, recurs boolean, witness binary"
_RESULTS_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<first bigint, words bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    hot_magnitude: int = HOT_MAGNITUDE,
    shards_per_block: int = SHARDS_PER_BLOCK,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once.

    Duplicates are detected on the input, and all occurrences are removed, including the first and
    those within a single document. A word is removed with its trailing whitespace, and the rest of
    the text is preserved. Adds ``n_words`` (before removal), ``n_removed`` and the ``removed``
    spans, in zero-based word positions.

    Null and empty texts, and those shorter than a window, are unchanged. Windows in duplicate rows
    count as repeated. Every row is returned, even if no words remain, and empty input gives empty
    output. Texts are never split, so one that is larger than a shard takes about fifteen times its
    size in memory.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    result_schema = StructType.fromDDL(_RESULTS_SCHEMA)
    columns = [name for name in docs.columns if name.lower() not in result_schema.names]
    aliases = {name: f"carried_{i}" for i, name in enumerate(columns)}
    aliases[text_column] = "text"
    input_df = docs.select(
        F.col(id_column).alias("doc_id"),
        *(F.col(quoted(name)).alias(alias) for name, alias in aliases.items()),
    )

    shards = TextShards(input_df, shard_bytes)
    counts = shards.frequencies(
        lambda shard: find_anchored_runs(
            TokenizedTexts(Texts.of(shard["text"])), width
        )[2],
        2 * width,
    )
    candidates = shards.apply(
        partial(_extract_candidate_spans, width, hot_magnitude),
        counts,
        _CANDIDATE_SPANS_SCHEMA,
    )
    passages = _find_repeated_passages(
        candidates, width, shards.count, shards_per_block
    )
    cleaned = shards.apply(
        _remove_passages, passages, StructType([*input_df.schema, *result_schema])
    )
    return cleaned.select(
        *(F.col(aliases[name]).alias(name) for name in columns), *result_schema.names
    )


def find_anchored_runs(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word, window count and anchor hash of each run of windows sharing an anchor.

    Ties go to the leftmost anchor, so two equal windows never fall in the same run.
    """
    anchor_width = -(-width // 3)
    ngrams_per_window = width - anchor_width + 1
    hashes = hash_ngrams(words.hashes(), anchor_width)
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, ngrams_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    starts = words.window_starts(width)
    anchor_idx = minima[starts].astype(np.uint32)
    runs = find_run_offsets(anchor_idx)
    return starts[runs[:-1]], np.diff(runs), mix64(hashes[anchor_idx[runs[:-1]]])


class _Shard:
    """A shard's documents in deterministic order, with all words in a space-delimited ``line``.

    ``places`` holds the byte offset of the space before each word. Very long words are replaced by
    their SHA-256 digest to bound the size of a pattern.
    """

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by("text")
        self.texts = Texts.of(self.docs["text"])
        self.words = TokenizedTexts(self.texts)
        data = self.texts.data.copy()
        starts = self.words.starts
        ends = self.words.ends
        lengths = ends - starts
        keep_mask = (data != ord(" ")) & (data - np.uint8(9) > 4)
        for word_idx in np.flatnonzero(lengths > _MAX_WORD_LENGTH):
            word = slice(starts[word_idx], ends[word_idx])
            digest = b"#" + hashlib.sha256(data[word]).hexdigest().encode()
            lengths[word_idx] = len(digest)
            data[word][: len(digest)], keep_mask[word][len(digest) :] = (
                list(digest),
                False,
            )
        self.places = lengths_to_offsets(lengths + 1)
        line = np.zeros(self.places[-1] + 1, np.uint8)
        line[self.places] = ord(" ")
        line[line == 0] = data[keep_mask]
        self.line = line.tobytes()

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return _slice_bytes(self.line, self.places[starts], self.places[ends] + 1)

    def owners(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, word_idx, side="right") - 1


def _extract_candidate_spans(
    width: int, hot_magnitude: int, docs: pa.Table, counts: pa.Table
) -> pa.Table:
    """Return the distinct spans with a repeated anchor, each with one position and its count."""
    shard = _Shard(docs)
    starts, window_counts, anchors = find_anchored_runs(shard.words, width)
    magnitude = magnitudes(anchors, counts)
    span_counts = np.select(
        [magnitude == 1, magnitude <= hot_magnitude], [0, 1], window_counts
    )
    is_hot = np.repeat(magnitude > hot_magnitude, span_counts)
    starts = concat_ranges(starts, span_counts)
    anchors = np.repeat(anchors, span_counts)
    ends = (
        starts + np.where(is_hot, 1, np.repeat(window_counts, span_counts)) + width - 1
    )

    texts = pa.array(shard.spell(starts, ends), pa.binary()).dictionary_encode()
    _, first_idx, copies = np.unique(
        texts.indices.to_numpy(), return_index=True, return_counts=True
    )
    return pa.table(
        {
            "shard": pa.repeat(docs["shard"][0], len(first_idx)),
            "first": starts[first_idx],
            "copies": copies,
            "anchor": pa.array(
                anchors[first_idx].view(np.int64), mask=is_hot[first_idx]
            ),
            "text": texts.dictionary,
        }
    )


def _find_repeated_passages(
    candidates: DataFrame, width: int, num_buckets: int, shards_per_block: int
) -> DataFrame:
    """Return the passages that repeat within one hash bucket or have a ``witness`` in several."""
    block = F.expr(f"shard DIV {shards_per_block}")
    bucket = F.pmod(F.coalesce("anchor", F.xxhash64("text", block)), F.lit(num_buckets))
    null_salt = F.when(F.isnull("witness"), F.xxhash64("shard", "first"))
    witness_window = Window.partitionBy("witness", null_salt)
    return (
        candidates.withColumns({"anchor": bucket, "is_hot": F.isnull("anchor")})
        .groupBy("anchor")
        .applyInArrow(
            lambda group: _verify_candidate_spans(width, group), _PASSAGES_SCHEMA
        )
        .withColumn("witnesses", F.count("witness").over(witness_window))
        .filter("recurs OR witnesses > 1")
        .select("shard", "first", "end", "single")
    )


def _verify_candidate_spans(width: int, candidates: pa.Table) -> pa.Table:
    """Trim each candidate to its repeated windows, which always overlap and so form one passage.

    One row per hot window keeps its text in ``witness`` for comparison across buckets, whether or
    not it repeats in this bucket.
    """
    texts = candidates["text"].combine_chunks().dictionary_encode()
    text_ids = texts.indices.to_numpy()
    copies = candidates["copies"].to_numpy()
    words = TokenizedTexts(Texts.of(texts.dictionary))
    starts = words.window_starts(width)
    window_text_ids = np.repeat(np.arange(len(words.counts)), words.counts - width + 1)
    windows = _slice_bytes(
        words.data.tobytes(), words.starts[starts], words.ends[starts + width - 1]
    )
    id_by_window = {}
    window_ids = np.array(
        [id_by_window.setdefault(window, len(id_by_window)) for window in windows]
    )
    is_repeated = (
        np.bincount(window_ids, np.bincount(text_ids, copies)[window_text_ids])[
            window_ids
        ]
        > 1
    )

    positions = (starts - words.offsets[window_text_ids])[is_repeated]
    first = np.full(len(words.counts), width)
    last = np.full(len(words.counts), -1)
    np.minimum.at(first, window_text_ids[is_repeated], positions)
    np.maximum.at(last, window_text_ids[is_repeated], positions)
    hot_idx = np.flatnonzero(candidates["is_hot"])
    is_witness = np.zeros(len(text_ids), bool)
    is_witness[hot_idx[np.unique(text_ids[hot_idx], return_index=True)[1]]] = True

    span_starts = candidates["first"].to_numpy()
    confirmed = last[text_ids] >= 0
    passages = {
        "shard": candidates["shard"],
        "first": span_starts + np.where(confirmed, first[text_ids], 0),
        "end": span_starts + np.where(confirmed, last[text_ids], 0) + width,
        "single": copies == 1,
        "recurs": confirmed,
        "witness": texts.dictionary.take(pa.array(text_ids, mask=~is_witness)),
    }
    return pa.table(passages).filter(confirmed | is_witness)


def _patterns(passages: pa.Table) -> Spans:
    """Return the spans to search for, merging overlapping passages that occur once in the shard."""
    starts, ends, single = (
        passages[name].to_numpy() for name in ("first", "end", "single")
    )
    merged = _merge_spans(
        starts[single], ends[single], starts[single] // _WORDS_PER_PATTERN, overlap=1
    )
    return np.append(merged[0], starts[~single]), np.append(merged[1], ends[~single])


def _find_occurrences(shard: _Shard, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Return the word spans matched by the patterns anywhere in the shard's documents."""
    line = shard.line.decode("latin-1")
    matches = [np.empty((0, 2), np.int64)]
    for chunk in chunk_by_size(
        shard.places[ends] - shard.places[starts], AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for pattern in shard.spell(starts[chunk], ends[chunk]):
            automaton.add_word(pattern.decode("latin-1"))
        automaton.make_automaton()
        matches.append(np.fromiter(automaton.iter(line), (np.int64, 2)))

    last_byte, length = np.concatenate(matches).T
    starts = np.searchsorted(shard.places, last_byte - length + 1)
    ends = np.searchsorted(shard.places, last_byte)
    doc_idx = shard.owners(starts)
    within_doc = ends <= shard.words.offsets[doc_idx + 1]
    return _merge_spans(
        starts[within_doc], ends[within_doc], doc_idx[within_doc], overlap=0
    )


def _remove_passages(docs: pa.Table, passages: pa.Table) -> pa.Table:
    shard = _Shard(docs)
    texts, words = shard.texts, shard.words
    starts, ends = _find_occurrences(shard, *_patterns(passages))
    doc_idx = shard.owners(starts)
    span_offsets = np.searchsorted(starts, words.offsets)

    byte_starts = np.append(words.starts, len(texts.data))
    byte_ranges = np.stack(
        [
            byte_starts[starts],
            np.minimum(byte_starts[ends], texts.offsets[doc_idx + 1]),
        ],
        axis=1,
    )
    run_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cleaned = Texts(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(run_lengths[1::2])[span_offsets],
    )

    original = shard.docs["text"]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_idx], ends - starts], ["first", "words"]
    )
    columns = {
        name: shard.docs[name] for name in docs.column_names if name != "shard"
    } | {
        "text": pc.if_else(
            original.is_null(), original, cleaned.to_arrow(original.type)
        ),
        "n_words": words.counts,
        "n_removed": segment_sums(ends - starts, span_offsets),
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }
    return pa.table(columns)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray, overlap: int
) -> Spans:
    """Merge spans in the same group that overlap by at least ``overlap`` words.

    Group ids must be non-decreasing when the spans are sorted by start.
    """
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    groups = groups[order]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] + overlap > ends[:-1]) | (groups[1:] != groups[:-1])
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
