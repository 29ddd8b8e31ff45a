"""Top-k lexical search with integer BM25 scores.

The inverted index stores postings per shard of a few MiB of text and is built without a shuffle. A
search joins it to the query terms, so a task holds one shard's postings for one block of queries.
Bitmap operations then group the documents by which query terms they contain. Each such term mask
gives an upper bound on its documents' scores, so masks are scored in descending order of bound
until none of the rest can enter the top k.

Frequent terms have one row per shard like any other term, and duplicate documents remain in their
original shards.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldledger.llm.arrays import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    find_run_offsets,
    segment_sums,
)
from coldledger.runtime import (
    broadcast_if_small,
    quoted,
    scratch_folder,
    register_pickle_by_value,
    stage,
)

SHARD_BYTES = 4 * 2**20
TERMS_PER_BLOCK = 2**16

# Saturation k1 = 0.8 in tenths and length normalisation b = 0.75 in hundredths.
_SATURATION, _LENGTH_SHARE = 8, 75
# A document's ordinal (its position within the shard) is stored in 16 bits.
_DOCUMENTS_PER_SHARD = 2**16
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_POSTINGS_SCHEMA = (
    "shard bigint, term binary, documents bigint, occurrences bigint, places binary, "
    "counts binary, doc_ids array<bigint>"
)


class LexicalIndex:
    """A persisted inverted index that can be reused across searches.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters; only A-Z are
    lowercased. Each row is one term's posting list in one shard: document ordinals in ``places``
    and term frequencies in ``counts``. The empty term marks a summary row over all terms, which
    stores the document lengths and ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        shard_bytes: int = SHARD_BYTES,
    ) -> Self:
        """Build a full-text index in the new directory ``path``, or in the shared scratch space.

        Texts that are null or have no terms are excluded from statistics and results. Every other
        row is a document, including duplicates and rows with a null id. A text that overflows
        ``shard_bytes`` closes its shard and is not split. Other columns are ignored.
        """
        register_pickle_by_value()

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << 32
            for shard_id, shard in enumerate(
                _iter_shards(batches, shard_bytes), first_shard_id
            ):
                yield from _build_postings(shard_id, shard)
                release_memory()

        path = path or scratch_folder(docs.sparkSession, "postings")
        texts = docs.select(
            F.col(quoted(id_column)).cast("bigint"), quoted(text_column)
        )
        texts.toDF("doc_id", "text").mapInArrow(
            index_partition, _POSTINGS_SCHEMA
        ).write.parquet(path)
        return cls(docs.sparkSession, path)

    def search(
        self,
        queries: DataFrame,
        limit: int = 10,
        *,
        id_column: str = "item_id",
        text_column: str = "text",
        terms_per_block: int = TERMS_PER_BLOCK,
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top documents.

        Given N documents with L terms in total, a term with document frequency df has weight
        ``floor(1000 ln((2N + 2) / (2 df + 1)))``. A document of n terms has length norm
        ``m = 25 + 75 n N div L``. Each query term, including repeats, that occurs tf times in the
        document adds its weight times ``10**9 tf div (1000 tf + 8 m)``.

        Only positive scores are returned, and ties go to the lower ``doc_id``, nulls first. Each
        row of ``queries`` is ranked independently, regardless of its id. A query without terms
        returns no rows, as does an empty table on either side.
        """
        if limit < 1:
            raise ValueError("The limit must be at least 1.")
        register_pickle_by_value()
        queries = queries.select(quoted(id_column), quoted(text_column)).toDF(
            "item_id", "text"
        )
        queries = stage(queries.withColumn("query", F.monotonically_increasing_id()))
        shard_summaries = self.postings.filter("term = X''")
        documents, terms = shard_summaries.agg(
            F.sum("documents"), F.sum("occurrences")
        ).first()
        query_terms = self._weighted_terms(queries, documents or 0, terms_per_block)
        ranker = ShardRanker(limit, documents, terms)

        candidates = (
            self.postings.join(broadcast_if_small(query_terms), "term")
            .groupBy("shard", "block")
            .applyInArrow(
                lambda postings: ranker.add(postings),
                "query bigint, doc_id bigint, score bigint",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        )
        top_hits = candidates.withColumn("rank", rank).filter(F.col("rank") <= limit)
        return top_hits.join(queries, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted_terms(
        self, queries: DataFrame, documents: int, terms_per_block: int
    ) -> DataFrame:
        """Return the queries that use each ``term`` and their weights, grouped by ``block``.

        Each block also includes the empty term, so that the join picks up the shard summary rows.
        """
        terms = F.regexp_extract_all(
            F.translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
            F.lit(_TERM_PATTERN),
            0,
        )
        query_terms = stage(
            queries.select(
                "query", F.explode(terms.cast("array<binary>")).alias("term")
            )
            .groupBy("query", "term")
            .agg(F.count("*").alias("repeats"))
        )
        num_blocks = query_terms.count() // terms_per_block + 1
        idf = F.floor(1000 * F.ln((2 * documents + 2) / (2 * F.sum("documents") + 1)))
        weights = (
            self.postings.join(
                broadcast_if_small(query_terms.select("term").distinct()), "term"
            )
            .groupBy("term")
            .agg(idf.alias("weight"))
            .filter("weight > 0")
        )
        query_weight = F.expr(
            "if(asked = X'', NULL, struct(query, weight * repeats AS weight))"
        )
        return (
            query_terms.join(weights, "term")
            .withColumn("asked", F.expr("explode(array(term, X''))"))
            .groupBy(F.pmod(F.xxhash64("query"), F.lit(num_blocks)), "asked")
            .agg(F.collect_list(query_weight))
            .toDF("block", "term", "uses")
        )


class ShardRanker:
    """Ranks documents shard by shard, using a task's top scores so far to prune later shards."""

    def __init__(self, limit: int, documents: int, terms: int):
        self._limit = limit
        self._documents = documents
        self._terms = terms
        self._best_scores = defaultdict(list)

    def add(self, postings: pa.Table) -> pa.Table:
        """Return a shard's top-k candidates for each query in a block."""
        shard = _Shard(postings.sort_by("term"), self._documents, self._terms)
        hits = [
            (query, ordinal, score)
            for query, terms, weights in shard.queries()
            for score, ordinal in self._best_of(
                shard, terms, weights, self._best_scores[query]
            )
        ]
        queries, ordinals, scores = np.array(hits, np.int64).reshape(-1, 3).T
        return pa.table(
            {"query": queries, "doc_id": shard.doc_ids.take(ordinals), "score": scores}
        )

    def _best_of(
        self,
        shard: "_Shard",
        terms: np.ndarray,
        weights: np.ndarray,
        top_scores: list[int],
    ) -> list[tuple[int, int]]:
        term_weights = np.zeros(len(shard.bitmaps), np.int64)
        term_weights[terms] = weights
        masks = MaskQueue(
            [shard.bitmaps[term] for term in terms], weights * shard.peaks[terms]
        )

        def get_min_score() -> int:
            return top_scores[0] if len(top_scores) == self._limit else 1

        hits = []
        while group := masks.pop(get_min_score()):
            for score, ordinal in shard.leaders(group, term_weights, self._limit):
                if score >= get_min_score():
                    hits.append((score, ordinal))
                    (
                        heapq.heappush
                        if len(top_scores) < self._limit
                        else heapq.heappushpop
                    )(top_scores, score)
        hits.sort(key=lambda hit: (-hit[0], hit[1]))
        return [hit for hit in hits[: self._limit] if hit[0] >= get_min_score()]


class MaskQueue:
    """Priority queue of document groups with the same query terms, ordered by score upper bound.

    Document sets are bitmaps. A group is split one term at a time, and the term's maximum score is
    subtracted from the bound of the part that lacks it. Only the group with the highest bound is
    split further, so most masks are never materialised.
    """

    def __init__(self, bitmaps: list[int], max_scores: np.ndarray):
        self._terms = sorted(zip(max_scores.tolist(), bitmaps), reverse=True)
        matches = 0
        for bitmap in bitmaps:
            matches |= bitmap
        self._waiting = [(-int(max_scores.sum()), 0, matches)]

    def pop(self, min_score: int) -> int:
        """Return the next mask's document bitmap, or 0 if no bound reaches ``min_score``."""
        heap, terms = self._waiting, self._terms
        while heap and -heap[0][0] >= min_score:
            neg_bound, next_term, group = heapq.heappop(heap)
            for position in range(next_term, len(terms)):
                max_score, bitmap = terms[position]
                matches = group & bitmap
                if matches != group and -neg_bound - max_score >= min_score:
                    heapq.heappush(
                        heap, (neg_bound + max_score, position + 1, group ^ matches)
                    )
                if not (group := matches):
                    break
            else:
                return group
        return 0


class _Shard:
    """One shard's postings for the queried terms.

    Holds a document bitmap and the maximum impact for each term, plus impacts indexed by document.
    """

    def __init__(self, postings: pa.Table, documents: int, terms: int):
        self.doc_ids = postings["doc_ids"][0].values
        lengths = np.frombuffer(postings["counts"][0].as_py(), "<u4").tolist()
        # Use Python integers because the product can overflow 64 bits in a very large corpus.
        relative_lengths = np.array(
            [_LENGTH_SHARE * n * documents // terms for n in lengths], np.int64
        )
        length_norms = _SATURATION * (100 - _LENGTH_SHARE + relative_lengths)

        self._uses = postings["uses"][1:].combine_chunks()
        packed_ordinals = Texts.of(postings["places"][1:])
        ordinals = packed_ordinals.data.view("<u2")
        offsets = packed_ordinals.offsets // 2
        term_freqs = Texts.of(postings["counts"][1:]).data.view("<u4").astype(np.int64)
        impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[ordinals])
        self.peaks = np.maximum.reduceat(impacts, offsets[:-1])
        self.bitmaps = [
            _to_bitmap(ordinals[slice(*bounds)], len(lengths))
            for bounds in pairwise(offsets)
        ]

        doc_order = np.argsort(ordinals, kind="stable")
        self._terms = np.repeat(np.arange(len(self.peaks)), np.diff(offsets))[doc_order]
        self._impacts = impacts[doc_order]
        self._offsets = lengths_to_offsets(
            np.bincount(ordinals, minlength=len(lengths))
        )

    def queries(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the id, term indices and weights of each query with terms in this shard."""
        queries, weights = (
            field.to_numpy() for field in self._uses.flatten().flatten()
        )
        terms = pc.list_parent_indices(self._uses).to_numpy()
        order = np.argsort(queries)
        for start, end in pairwise(find_run_offsets(queries[order])):
            indices = order[start:end]
            yield int(queries[indices[0]]), terms[indices], weights[indices]

    def leaders(
        self, group: int, weights: np.ndarray, limit: int
    ) -> Iterator[tuple[int, int]]:
        """Return ``(score, ordinal)`` for the top ``limit`` documents in a group.

        Ties go to the lower ordinal. Large groups, such as duplicates of one text, are scored in a
        single vectorised pass.
        """
        if group.bit_count() <= limit:
            return (
                (self._score(ordinal, weights), ordinal) for ordinal in _members(group)
            )
        packed = np.frombuffer(
            group.to_bytes(group.bit_length() // 8 + 1, "little"), np.uint8
        )
        ordinals = np.flatnonzero(np.unpackbits(packed, bitorder="little"))
        term_counts = self._offsets[ordinals + 1] - self._offsets[ordinals]
        indices = concat_ranges(self._offsets[ordinals], term_counts)
        scores = segment_sums(
            weights[self._terms[indices]] * self._impacts[indices],
            lengths_to_offsets(term_counts),
        )
        top_indices = np.argsort(-scores, kind="stable")[:limit]
        return zip(scores[top_indices].tolist(), ordinals[top_indices].tolist())

    def _score(self, ordinal: int, weights: np.ndarray) -> int:
        doc_slice = slice(self._offsets[ordinal], self._offsets[ordinal + 1])
        return int(weights[self._terms[doc_slice]] @ self._impacts[doc_slice])


def _to_bitmap(ordinals: np.ndarray, size: int) -> int:
    bits = np.zeros(size, bool)
    bits[ordinals] = True
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


def _members(bitmap: int) -> Iterator[int]:
    while bitmap:
        ordinal = bitmap.bit_length() - 1
        bitmap ^= 1 << ordinal
        yield ordinal


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield shards bounded by byte size and row count, regardless of input batch boundaries."""
    min_row_bytes = -(-shard_bytes // _DOCUMENTS_PER_SHARD)
    buffer, remaining_bytes = [], shard_bytes
    for batch in batches:
        while batch.num_rows:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            cumulative_bytes = np.cumsum(
                np.maximum(sizes, min_row_bytes), dtype=np.int64
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], shard_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_postings(shard_id: int, docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a shard's summary row and postings, with ordinals assigned in ``doc_id`` order."""
    docs = docs.take(
        np.lexsort([docs["doc_id"].fill_null(0), docs["doc_id"].is_valid()])
    )
    terms, lengths = _terms(Texts.of(docs["text"]).lowered())
    if not len(terms):
        return
    ordinals = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
    term_doc_pairs = terms.indices.to_numpy().astype(np.int64) << 16 | ordinals
    term_doc_pairs.sort()
    run_offsets = find_run_offsets(term_doc_pairs)
    term_doc_pairs = term_doc_pairs[run_offsets[:-1]]
    offsets = find_run_offsets(term_doc_pairs >> 16)

    def pack_by_term(values: np.ndarray, dtype: str) -> pa.Array:
        values = values.astype(dtype)
        return Texts(values.view(np.uint8), values.itemsize * offsets).to_arrow()

    postings = pa.record_batch(
        {
            "shard": pa.repeat(shard_id, len(offsets) - 1),
            "term": terms.dictionary,
            "documents": np.diff(offsets),
            "occurrences": np.diff(run_offsets[offsets]),
            "places": pack_by_term(term_doc_pairs, "<u2"),
            "counts": pack_by_term(np.diff(run_offsets), "<u4"),
            "doc_ids": pa.nulls(len(offsets) - 1, pa.list_(pa.int64())),
        }
    )
    summary_row = {
        "shard": shard_id,
        "term": b"",
        "documents": np.count_nonzero(lengths),
        "occurrences": len(terms),
        "counts": lengths.astype("<u4").tobytes(),
        "doc_ids": docs["doc_id"].to_pylist(),
    }
    yield pa.RecordBatch.from_pylist([summary_row], postings.schema)
    yield postings


def _terms(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize lowercased texts, returning all terms in order and the term count of each text."""
    data = texts.data
    is_term_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    follows_term_byte = np.append(False, is_term_byte)
    follows_term_byte[texts.offsets] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]
    term_bytes = data[is_term_byte]
    terms = Texts(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
    )
    lengths = np.diff(np.searchsorted(np.flatnonzero(is_term_start), texts.offsets))
    return terms.to_arrow().dictionary_encode(), lengths
