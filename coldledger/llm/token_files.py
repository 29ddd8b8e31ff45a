"""Store a tokenized corpus as ORC files sorted by document id.

``<path>/documents`` has one row per document. ORC stores the token ids with integer run-length
encoding, in stripes that can be read in parallel. Each stripe has a row index and Bloom filters on
``doc_id``, so a predicate on that column skips files, stripes and row groups without decoding
token ids.

``<path>/parts`` has one row per file, with the total token count of all preceding files. It is
written last, so a readable corpus is always complete.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldledger.llm.arrays import lengths_to_offsets, split_batches
from coldledger.llm.tokenizing import broadcast_encoder
from coldledger.runtime import broadcast_if_small, register_pickle_by_value

_BATCH_BYTES = 4 * 2**20
_DOCUMENTS_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    stripe_bytes: int = 16 * 2**20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new directory.

    Null or empty text produces only ``end_id``, and text is never truncated. Rows with duplicate
    document ids are all written, ordered by a hash of their text; null ids sort last. Other columns
    are ignored. Empty input produces a readable, empty corpus.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.view("<i4")
                    ),
                }
            )
            tokens_written += len(ids)

    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(rows_per_index_entry, 5000),
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    (
        docs.select(F.col(id_column).cast("bigint"), text_column)
        .toDF("doc_id", "text")
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode_partition, _DOCUMENTS_SCHEMA)
        .write.options(**orc_options)
        .orc(f"{path}/documents")
    )
    part_sizes = (
        _stored(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.orc(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    parts = broadcast_if_small(spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts"))
    return (
        _stored(spark, path)
        .join(parts, "part")
        .selectExpr("doc_id", "part_start + start_in_part AS start", "n_tokens", "ids")
    )


def ids_checksum(ids: Column | str) -> Column:
    """Return the CRC-32 of a token id array encoded as little-endian unsigned 32-bit integers."""
    register_pickle_by_value()

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        checksums = [
            zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(checksums, pa.int64())

    return checksum(ids)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{path}/documents")
