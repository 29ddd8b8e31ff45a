"""Test that the serialised SentencePiece model matches tiktoken's ids and round-trips text."""

import struct
import sys
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from coldledger.llm import byte_bpe
from coldledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    Codec,
    read_ranks,
    serialise_model,
)
from coldledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, edge_case_rows

RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
CHARACTERS = st.characters(exclude_categories=["Cs"])
ANY_TEXT = (
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.text(CHARACTERS)
    | st.text(" \n\x1c\x85'aelst1é")
)


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def both_encoders(name: str) -> tuple[Codec, tiktoken.Encoding]:
    ranks = read_ranks(resolve_tokenizer_path(name))
    return Codec(serialise_model(ranks)), make_tiktoken_encoding(ranks)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_ids(name: str, text: str | None) -> bytes:
    return pack_token_ids(both_encoders(name)[1].encode_ordinary(text or ""))


@pytest.mark.parametrize("name", [RANKS, MULTILINGUAL_RANKS])
@given(st.lists(ANY_TEXT, max_size=6))
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    codec, _ = both_encoders(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(name, text) for text in texts]
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


@given(
    st.lists(st.text("ab ", min_size=2, max_size=4), unique=True),
    st.text("ab ", max_size=40),
)
def test_merges_match_tiktoken_with_rank_gaps_and_unreachable_tokens(tokens, text):
    ranks = SINGLE_BYTES | {
        token.encode(): 300 + 2 * index for index, token in enumerate(tokens)
    }
    ids = Codec(serialise_model(ranks)).encode(pa.array([text]))
    assert ids[0].as_py() == pack_token_ids(
        make_tiktoken_encoding(ranks).encode_ordinary(text)
    )


def test_pretokenization_matches_tiktoken_for_all_assigned_characters():
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # Every byte merges with the prefix character unless a pre-token boundary separates them.
    pairs = (prefix.encode() + byte for prefix in "a1!\t" for byte in SINGLE_BYTES)
    ranks = SINGLE_BYTES | {pair: rank for rank, pair in enumerate(pairs, 256)}
    texts = ["".join(f"{prefix}{char} " for char in characters) for prefix in "a1!\t"]
    ids = Codec(serialise_model(ranks)).encode(pa.array(texts)).to_pylist()
    reference_ids = [
        pack_token_ids(make_tiktoken_encoding(ranks).encode_ordinary(text))
        for text in texts
    ]
    assert [actual == expected for actual, expected in zip(ids, reference_ids)] == [
        True
    ] * len(texts)


def test_model_scores_by_negative_rank_and_does_not_normalise_text():
    model = SentencePieceProcessor(
        model_proto=serialise_model(SINGLE_BYTES | {b"  ": 256})
    )
    assert [model.get_score(rank) for rank in (0, 65, 256)] == [0, -65, -256]
    assert model.encode("ĠĠĠĲ") == [256, 32, 0x32]


def test_encodes_texts_spanning_multiple_batches(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_BATCH_BYTES", 9)
    ids = both_encoders(RANKS)[0].encode(pa.array(EDGE_CASE_TEXTS))
    assert ids.to_pylist() == [expected_ids(RANKS, text) for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize("by_lines", [r"[^\n]+|\n+", r"([^\n]+)|(\n)+"])
def test_custom_pattern_applies_to_whole_text_and_uses_full_matches(by_lines):
    ranks = read_ranks(resolve_tokenizer_path(RANKS))
    ids = (
        Codec(serialise_model(ranks), by_lines)
        .encode(pa.array(EDGE_CASE_TEXTS))
        .to_pylist()
    )
    encoding = make_tiktoken_encoding(ranks, by_lines)
    assert ids == [
        pack_token_ids(encoding.encode_ordinary(text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_rejects_invalid_vocabularies_and_unknown_token_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        serialise_model({b"a": 0})
    with pytest.raises(ValueError, match="distinct"):
        serialise_model(SINGLE_BYTES | {b"ab": 5})
    codec = Codec(serialise_model(SINGLE_BYTES | {b"ab": 300}))
    for unknown_id in (256, 301):
        with pytest.raises(ValueError, match="ranks of this vocabulary"):
            codec.decode(pa.array([pack_token_ids([unknown_id])]))


def test_round_trip_handles_edge_cases_and_preserves_extra_columns(spark):
    rows = edge_case_rows() + [(5000, "z" * 100_000)]
    docs_df = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "1 AS IDS", "text AS original"
    )
    codec = ByteBpe(spark, resolve_tokenizer_path(RANKS))
    encoded_df = codec.encode(docs_df).selectExpr("*", "ids AS kept_ids")
    decoded_rows = codec.decode(encoded_df).collect()
    assert len(decoded_rows) == len(rows) and {row["a.b"] for row in decoded_rows} == {
        "a.b"
    }
    assert all(
        row.kept_ids == expected_ids(RANKS, row.original) for row in decoded_rows
    )
    assert all(row.decoded == (row.original or "").encode() for row in decoded_rows)
    assert codec.decode(codec.encode(make_documents_df(spark, []))).collect() == []
    assert codec.decode(spark.sql("SELECT binary(NULL) AS ids")).first().decoded == b""
