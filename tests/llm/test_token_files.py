"""Word-by-word encoding matches the tokenizers library, and token files round-trip."""

import json
import random
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coldledger.llm import tokenizing
from coldledger.llm.token_files import ids_checksum, read_token_files, write_token_files
from coldledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_TEXT_STRATEGY = st.text(
    "ast'lLΣİ .<|\n\t\r1é×̸́ \x85\x1c 　日한🙂", max_size=30
)


@cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text())


def encode(text_encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()), 2)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=400)
@given(
    texts=st.lists(
        st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=5
    )
)
def test_encoding_word_by_word_equals_encoding_whole_texts(name, texts):
    assert encoder(name).cuts_words
    assert encode(encoder(name), texts) == [
        reference_token_ids(name, text, 2) for text in texts
    ]


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 10)
    for text in ("one two three", "three four one"):
        assert encode(encoder(BYTE_LEVEL), [text]) == [
            reference_token_ids(BYTE_LEVEL, text, 2)
        ]


def test_context_dependent_tokenizer_falls_back_to_whole_texts():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    expected = Tokenizer.from_str(config_json).encode("Stop. Go,on").ids
    assert encode(Encoder(config_json), ["Stop. Go,on", None]) == [[*expected, 2], [2]]


def test_token_files_round_trip_all_documents_in_id_order(session_with, tmp_path):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = edge_case_rows() + [
        (rng.randrange(10**6), random_text(rng, 30)) for _ in range(200)
    ]
    docs = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "1 AS part", "2 AS ids"
    )
    write_token_files(docs, str(tmp_path), resolve_tokenizer_path(BYTE_LEVEL), end_id=2)
    stored_df = read_token_files(spark, str(tmp_path)).withColumn(
        "crc", ids_checksum("ids")
    )
    actual = stored_df.orderBy("start").collect()

    assert len(list(tmp_path.glob("documents/*.orc"))) > 1
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == Counter(
        (doc_id, tuple(reference_token_ids(BYTE_LEVEL, text, 2)))
        for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    for row in actual:
        assert row.crc == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))


def test_empty_corpus_reads_as_empty(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_LEVEL),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stripes_are_indexed_read_in_parallel_and_skipped(session_with, tmp_path):
    spark = session_with(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )
    rng = random.Random(3)
    docs = make_documents_df(
        spark, [(2 * i, random_text(rng, 40)) for i in range(6000)]
    )
    layout = {"stripe_bytes": 2**14, "rows_per_index_entry": 1000}
    write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(BYTE_LEVEL), 2, **layout
    )

    (orc_path,) = tmp_path.glob("documents/*.orc")
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(orc_path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {(s.getColumn(), s.getKind().toString()) for s in footer.getStreamsList()}
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().toString()
        == "DIRECT_V2"
    )

    stored_df = read_token_files(spark, str(tmp_path))
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 1

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(orc_path)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    assert count_scanned_rows(5001) == 0
    plan = (
        stored_df.filter("doc_id = 5000")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,5000)" in plan
