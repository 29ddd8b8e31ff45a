"""Check registered queries on sample tables against SQL, reference implementations and held-out rows."""

import hashlib
import os
import struct
import zlib
from itertools import accumulate
from statistics import mean

import duckdb
import numpy as np
import pytest

from coldledger.definitions import load_definition
from coldledger.llm import queries
from coldledger.sources.tables import table_path
from tests.helpers import assert_same_rows, read_rows
from tests.llm.test_byte_bpe import RANKS, expected_ids
from tests.llm.test_packing import gapless_fills
from tests.llm.test_token_files import BYTE_LEVEL, WORD_LEVEL, reference_token_ids
from tests.llm.test_vector_copies import (
    VECTORS_SCHEMA,
    brute_force_adjacency,
    make_clustered_vectors,
)


@pytest.fixture(scope="module")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(sample) -> dict[int, dict]:
    return {doc["doc_id"]: doc for doc in read_rows(sample, "documents")}


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@pytest.mark.parametrize(
    "job",
    [
        queries.shingle_jaccard_groups,
        queries.repeated_passage_removal,
        queries.ranked_benchmark_search,
    ],
)
def test_job_matches_sql_definition(spark, sample, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(sample, table)}'"
            )
        expected = connection.sql(load_definition(job.__name__))
        result_df = job(spark, sample)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_token_files_match_reference_tokenizer(spark, sample, docs):
    tokens_by_doc = {
        doc_id: reference_token_ids(BYTE_LEVEL, docs[doc_id]["text"], 2)
        for doc_id in sorted(docs)
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert sorted(queries.orc_token_files(spark, sample).collect()) == [
        (doc_id, start, len(token_ids), checksum(token_ids))
        for (doc_id, token_ids), start in zip(tokens_by_doc.items(), starts)
    ]


def test_packing_achieves_high_utilization(spark, sample, docs):
    actual = queries.best_fit_packing(spark, sample).collect()
    tokens_by_doc = {
        doc_id: reference_token_ids(WORD_LEVEL, doc["text"], 1)
        for doc_id, doc in docs.items()
    }
    assert all(
        row.ids_crc32 == checksum(tokens_by_doc[row.doc_id][row.start :][:4096])
        for row in actual
    )
    fills = gapless_fills((row.sequence_id, row.offset, row.length) for row in actual)
    assert max(fills) <= 4096
    assert (
        0.95 * 4096 * len(fills) < sum(fills) == sum(map(len, tokens_by_doc.values()))
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark, sample, docs):
    actual = queries.hash_tree_shards(spark, sample).collect()
    encoded_texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    assert sorted(row[:4] for row in actual) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in sorted(encoded_texts.items())
    ]
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {16}


def test_language_accuracy_on_held_out_documents(spark, sample, docs):
    predictions = queries.byte_network_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        mean(
            row.lang_pred == docs[row.doc_id]["lang"]
            for row in predictions
            if row.held_out
        )
        > 0.9
    )


def test_mix_samples_one_and_a_half_epochs(spark, sample, docs):
    actual = queries.capped_source_mix(spark, sample).collect()
    total_words = sum(row.size for row in actual)
    assert len(actual) == len(docs) and all(row.taken <= 2 * row.size for row in actual)
    assert sum({row.source: row.target for row in actual}.values()) == pytest.approx(
        1.5 * total_words
    )
    assert sum(row.taken for row in actual) == pytest.approx(
        1.5 * total_words, rel=0.03
    )


def test_embedding_neighbor_counts_match_brute_force(spark, sample):
    rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    adjacency = brute_force_adjacency(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    actual = sorted(queries.embedding_near_copies(spark, sample).collect())
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()


def test_finds_synthetic_near_duplicate_embeddings(spark, tmp_path):
    vectors, labels = make_clustered_vectors(np.random.default_rng(4))
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    spark.createDataFrame(rows, VECTORS_SCHEMA).write.parquet(
        table_path(tmp_path, "embeddings")
    )
    actual = (
        queries.embedding_near_copies(spark, str(tmp_path)).orderBy("vec_id").toPandas()
    )
    expected_degrees = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (
        actual.n_links <= expected_degrees
    ).all() and actual.n_links.sum() >= 0.99 * expected_degrees.sum()


def test_byte_bpe_matches_tiktoken_and_round_trips(spark, sample, docs):
    expected = []
    for doc_id, doc in sorted(docs.items()):
        packed_ids = expected_ids(RANKS, doc["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed_ids, doc["text"].encode())
        )
        expected.append((doc_id, len(packed_ids) // 4, *digests))
    assert sorted(queries.byte_bpe_round_trip(spark, sample).collect()) == expected
