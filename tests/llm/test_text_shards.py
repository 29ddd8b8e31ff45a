"""Shards stay small despite duplicate rows, and get correct global counts for any shard count."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from coldledger.llm import text_shards
from coldledger.llm.arrays import Texts, TokenizedTexts, mix64
from coldledger.llm.passages import remove_repeated_passages
from coldledger.llm.text_shards import TextShards, magnitudes
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    split_words,
)


def test_duplicate_rows_do_not_skew_shards(spark):
    docs = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, id, NULL) doc_id",
        "repeat('word ', 40) text",
        "map(1, id % 2) other",
    )
    shards = TextShards(docs, 200_000)
    empty_side_df = spark.range(0).toDF("shard")
    sharded_df = shards.apply(
        lambda shard_docs, _: shard_docs,
        empty_side_df,
        f"{docs.schema.toDDL()}, shard bigint",
    )
    assignments = sharded_df.selectExpr(
        "shard", "doc_id IS NULL AS repeated", "other[1] AS odd"
    ).toPandas()
    assert (
        assignments.groupby(["repeated", "odd"]).size().tolist()
        == [10_000] * 2 + [20_000] * 2
    )
    assert assignments.groupby("shard").size().max() < 3 * 60_000 / shards.count


def test_sharded_operator_preserves_heavily_duplicated_rows(spark):
    rng = random.Random(0)
    rows = [(1, random_text(rng, 50))] * 3000 + [(2, random_text(rng, 50))]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows, True), shard_bytes=20_000
    )
    actual = cleaned_df["doc_id", "n_removed"].collect()
    assert Counter(map(tuple, actual)) == {(1, 50): 3000, (2, 0): 1}


@pytest.mark.parametrize("shards_per_block", [2**13, 5])
def test_counts_are_independent_of_aggregation_block_size(
    spark, monkeypatch, shards_per_block
):
    monkeypatch.setattr(text_shards, "HASHES_PER_RANGE", 2000)
    monkeypatch.setattr(text_shards, "SHARDS_PER_BLOCK", shards_per_block)
    rows = edge_case_rows() + [
        (doc_id, random_text(random.Random(doc_id), 100)) for doc_id in range(300)
    ]

    def hash_words(docs: pa.Table):
        return mix64(TokenizedTexts(Texts.of(docs["text"])).hashes())

    def with_magnitudes(docs: pa.Table, counts: pa.Table) -> pa.Table:
        words = b" ".join(Texts.of(docs["text"]).to_arrow().to_pylist()).split()
        bit_lengths = pa.array(magnitudes(hash_words(docs), counts), pa.int32())
        return pa.table({"word": pa.array(words, pa.string()), "digits": bit_lengths})

    shards = TextShards(make_documents_df(spark, rows), 20_000)
    actual_df = shards.apply(
        with_magnitudes, shards.frequencies(hash_words, 6), "word string, digits int"
    )
    counts = Counter(word for _, text in rows for word in split_words(text))
    assert set(actual_df.distinct().collect()) == {
        (w, n.bit_length()) for w, n in counts.items()
    }
