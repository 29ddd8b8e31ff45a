"""Split documents into size-bounded shards and compute corpus-wide feature frequencies.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Instead, each
shard pre-aggregates its hashes and packs the partial counts into one row per hash range. The task
for each range sums them and returns the results in the same order. A hash common to most documents
is therefore shuffled once per shard, without document ids. When there are very many shards, an
intermediate aggregation over blocks of shards emits partial counts in the same format, so that no
task receives input from every shard.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldledger.llm.arrays import Texts, release_memory, find_run_offsets
from coldledger.runtime import (
    broadcast_if_small,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

HASHES_PER_RANGE = 2**20
SHARDS_PER_BLOCK = 2**13
_ROW_OVERHEAD_BYTES = 64
_BUNDLES_PER_SHARD = 8
_PARTIAL_COUNTS_SCHEMA = "shard bigint, hash_range bigint, marks binary, counts binary"
_MAGNITUDES_SCHEMA = "shard bigint, hash_range bigint, magnitudes binary"


class TextShards:
    """Documents sharded by a hash of ``doc_id`` and ``text``, so duplicate texts are spread out.

    A row with enough duplicates to fill a shard is salted into small bundles to avoid skew. All
    passes over the shards within a single action reuse the same shuffle.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int):
        register_pickle_by_value()
        row_hash = F.xxhash64("doc_id", "text")
        is_skewed = (F.count("*") > 1) & (F.sum(_estimate_row_bytes()) > shard_bytes)
        sizes_df, metrics = checkpoint_with_metrics(
            docs.groupBy(row_hash.alias("heavy"))
            .agg(
                is_skewed.alias("is_heavy"), F.sum(_estimate_row_bytes()).alias("bytes")
            )
            .groupBy(F.expr("if(is_heavy, heavy, NULL) AS heavy"))
            .agg(F.sum("bytes").alias("bytes")),
            bytes=F.col("bytes"),
            heavy=F.expr("int(heavy IS NOT NULL)"),
        )
        self._bytes = metrics["bytes"]
        self.count = self._bytes // shard_bytes + 1
        keyed_df = docs.withColumn("shard", row_hash)
        if metrics["heavy"]:
            skewed_keys = broadcast_if_small(sizes_df.selectExpr("heavy AS shard"))
            skewed_df = keyed_df.join(skewed_keys, "shard", "semi").select(
                *docs.columns
            )
            salted_df = _salt_duplicate_rows(
                skewed_df, shard_bytes // _BUNDLES_PER_SHARD, self.count
            )
            keyed_df = salted_df.unionByName(
                keyed_df.join(skewed_keys, "shard", "anti")
            )
        shard_id = F.pmod("shard", F.lit(self.count))
        self._docs = keyed_df.withColumn("shard", shard_id).repartition("shard")

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        notes: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the documents with the side input ``notes`` by ``shard`` and apply ``func``."""

        def process_shard(docs: pa.Table, side_input: pa.Table) -> pa.Table:
            result = func(docs, side_input)
            release_memory()
            return result

        cogrouped = self._docs.groupBy("shard").cogroup(notes.groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, schema)

    def frequencies(
        self, hash_func: Callable[[pa.Table], np.ndarray], bytes_per_hash: int
    ) -> DataFrame:
        """Compute corpus-wide frequencies of each shard's hashes, packed for :func:`magnitudes`.

        Hashes are truncated to 32-bit fingerprints within each range. Rare collisions are counted
        together, so a count may be too high, but it is never too low and is the same in all shards.
        """
        num_blocks = -(-self.count // SHARDS_PER_BLOCK)
        num_ranges = self._bytes // (bytes_per_hash * HASHES_PER_RANGE * num_blocks) + 1
        hash_dtype = "<u4" if num_blocks == 1 else "<u8"

        def count_shard_hashes(docs: pa.Table) -> pa.Table:
            hashes, counts = np.unique(hash_func(docs), return_counts=True)
            return _pack_partial_counts(
                docs["shard"][0], hashes, counts, num_ranges, hash_dtype
            )

        def sum_block_counts(reports: pa.Table) -> pa.Table:
            hashes, _, totals = _sum_partial_counts(reports, hash_dtype)
            # Capping at 32 bits is safe: all callers treat any larger count as very frequent.
            capped_totals = np.minimum(totals, 2**32 - 1)
            return _pack_partial_counts(
                reports["block"][0],
                hashes,
                capped_totals,
                num_ranges * num_blocks,
                "<u4",
            )

        def propagate_to_shards(
            reports: pa.Table, block_magnitudes: pa.Table
        ) -> pa.Table:
            return _pack_magnitudes(
                reports,
                magnitudes(
                    Texts.of(reports["marks"]).data.view(hash_dtype), block_magnitudes
                ),
            )

        def aggregate_by_range(reports: DataFrame) -> DataFrame:
            return reports.groupBy("hash_range").applyInArrow(
                _compute_magnitudes, _MAGNITUDES_SCHEMA
            )

        partial_counts = self._docs.groupBy("shard").applyInArrow(
            count_shard_hashes, _PARTIAL_COUNTS_SCHEMA
        )
        if num_blocks == 1:
            return aggregate_by_range(partial_counts)
        block_id = F.expr(f"shard % {num_blocks}")
        counts_by_block = partial_counts.withColumn("block", block_id).groupBy(
            "block", "hash_range"
        )
        block_magnitudes = aggregate_by_range(
            counts_by_block.applyInArrow(sum_block_counts, _PARTIAL_COUNTS_SCHEMA)
        )
        coarse_range = F.expr(f"hash_range DIV {num_blocks}")
        magnitudes_by_block = block_magnitudes.withColumn(
            "coarse", coarse_range
        ).groupBy("shard", "coarse")
        return counts_by_block.cogroup(magnitudes_by_block).applyInArrow(
            propagate_to_shards, _MAGNITUDES_SCHEMA
        )


def magnitudes(hashes: np.ndarray, frequencies: pa.Table) -> np.ndarray:
    """Given all of a shard's hashes, return the bit length of each corpus count (1 = unique)."""
    bit_lengths = Texts.of(frequencies.sort_by("hash_range")["magnitudes"]).data
    return bit_lengths[np.unique(hashes, return_inverse=True)[1]]


def _estimate_row_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES


def _salt_duplicate_rows(
    df: DataFrame, bundle_bytes: int, num_partitions: int
) -> DataFrame:
    """Split duplicate rows into bundles and give each bundle its own salted ``shard`` hash.

    Duplicates are counted and then regenerated, so bundles do not depend on input row order.
    """
    num_partitions = min(
        num_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    rows_per_bundle = F.greatest(
        (bundle_bytes / _estimate_row_bytes()).cast("bigint"), F.lit(1)
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"), rows_per_bundle.alias("size"))
        .withColumn("before", F.expr("explode(sequence(0, copies - 1, size))"))
        .withColumn("shard", F.xxhash64(F.to_json(F.struct(*df.columns)), "before"))
        .repartition(num_partitions, "shard")
        .withColumn(
            "copy", F.expr("explode(sequence(1, least(size, copies - before)))")
        )
        .select(*df.columns, "shard")
    )


def _pack_partial_counts(
    source_id: pa.Scalar,
    hashes: np.ndarray,
    counts: np.ndarray,
    num_ranges: int,
    mark: str,
) -> pa.Table:
    """Pack ascending hashes (cast to dtype ``mark``) and their counts into one row per range."""
    hash_range = ((hashes >> 32) * np.uint64(num_ranges) >> 32).view(np.int64)
    offsets = find_run_offsets(hash_range)
    fingerprints = hashes.astype(mark)
    return pa.table(
        {
            "shard": pa.repeat(source_id, len(offsets) - 1),
            "hash_range": hash_range[offsets[:-1]],
            "marks": Texts(
                fingerprints.view(np.uint8), fingerprints.itemsize * offsets
            ).to_arrow(),
            "counts": Texts(
                counts.astype("<u4").view(np.uint8), 4 * offsets
            ).to_arrow(),
        }
    )


def _sum_partial_counts(
    reports: pa.Table, mark: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum partial counts and return the distinct fingerprints, inverse indices and totals."""
    fingerprints, inverse = np.unique(
        Texts.of(reports["marks"]).data.view(mark), return_inverse=True
    )
    return (
        fingerprints,
        inverse,
        np.bincount(inverse, Texts.of(reports["counts"]).data.view("<u4")),
    )


def _compute_magnitudes(reports: pa.Table) -> pa.Table:
    _, inverse, totals = _sum_partial_counts(reports, "<u4")
    return _pack_magnitudes(reports, np.frexp(totals)[1].astype(np.uint8)[inverse])


def _pack_magnitudes(reports: pa.Table, digits: np.ndarray) -> pa.Table:
    packed = Texts(digits, Texts.of(reports["counts"]).offsets // 4).to_arrow()
    return reports.select(["shard", "hash_range"]).append_column("magnitudes", packed)
