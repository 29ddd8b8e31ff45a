"""Mask-based search produces the same ranking as brute-force scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coldledger.llm.lexical_search import LexicalIndex, MaskQueue
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_rows,
    random_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def count_terms(text: str | None) -> Counter:
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def brute_force_search(docs: list[tuple], items: list[tuple], limit: int) -> Counter:
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    num_docs = len(doc_terms)
    total_length = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)

    def compute_bm25(query_terms: Counter, terms: Counter) -> int:
        length_norm = 100 - 75 + 75 * terms.total() * num_docs // total_length
        return sum(
            query_terms[term]
            * math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))
            for term in query_terms.keys() & terms.keys()
        )

    results = Counter()
    for item_id, text in items:
        query_terms = count_terms(text)
        hits = [
            (doc_id, score)
            for doc_id, terms in doc_terms
            if (score := compute_bm25(query_terms, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0]))
        results.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:limit], 1)
        )
    return results


@pytest.mark.parametrize("shard_bytes, terms_per_block", [(2**22, 2**16), (3000, 400)])
def test_search_matches_brute_force_for_any_shard_and_block_size(
    spark, shard_bytes, terms_per_block
):
    rng = random.Random(3)
    duplicate_text = random_text(rng, 30, 200)
    docs = edge_case_rows() + [
        (1000 + n, random_text(rng, rng.randint(1, 80), 200)) for n in range(400)
    ]
    docs += [(doc_id, duplicate_text) for doc_id in (None, *range(5000, 5200))]
    rng.shuffle(docs)
    items = [(n, random_text(rng, rng.randint(1, 90), 300)) for n in range(25)]
    items += [
        (100 + n, text and text.swapcase()) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    items += [
        (200, duplicate_text),
        (200, duplicate_text),
        (None, "W1, w1_w2"),
        (201, random_text(rng, 20_000)),
    ]

    index = LexicalIndex.build(
        make_documents_df(spark, docs, clashing=True), shard_bytes=shard_bytes
    )
    queries_df = spark.createDataFrame(items, ITEMS_SCHEMA).selectExpr(
        "*", "1 AS query", "2 AS doc_id"
    )
    result_df = index.search(queries_df, 7, terms_per_block=terms_per_block)
    assert Counter(map(tuple, result_df.collect())) == brute_force_search(
        docs, items, 7
    )


@pytest.mark.parametrize("terms_per_block", [1, 2**16])
def test_search_handles_shards_without_query_terms(spark, terms_per_block):
    docs = list(
        enumerate(["alpha beta", "gamma", None, "delta", "?!", "gamma beta", "omega"])
    )
    items = [(1, "alpha"), (2, "gamma unheard"), (3, "unheard")]
    index = LexicalIndex.build(make_documents_df(spark, docs), shard_bytes=1)
    result_df = index.search(
        spark.createDataFrame(items, ITEMS_SCHEMA), terms_per_block=terms_per_block
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_search(
        docs, items, 10
    )


def test_term_in_every_document_has_zero_idf_and_shards_cap_document_count(
    spark, tmp_path
):
    docs_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id % 34999 = 1, 'a rare', 'a') AS text"
    )
    LexicalIndex.build(docs_df, str(tmp_path / "index"))
    index = LexicalIndex(spark, str(tmp_path / "index"))
    hits = index.search(
        spark.createDataFrame([(1, "a"), (2, "A RARE")], ITEMS_SCHEMA)
    ).collect()
    assert sorted(row[:3] for row in hits) == [
        (2, 1, 1),
        (2, 2, 35_000),
        (2, 3, 69_999),
    ]


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?!")], [(1, "a")])],
)
def test_search_returns_no_hits_without_documents_queries_or_terms(spark, docs, items):
    index = LexicalIndex.build(make_documents_df(spark, docs))
    assert index.search(spark.createDataFrame(items, ITEMS_SCHEMA)).collect() == []


@given(
    st.lists(
        st.tuples(st.integers(1, 2**40), st.integers(0, 9)), min_size=1, max_size=8
    ),
    st.integers(1, 30),
)
def test_mask_queue_pops_complete_groups_by_descending_bound_down_to_min_score(
    terms, min_score
):
    bitmaps, max_scores = zip(*terms)
    docs_by_mask = Counter()
    for doc_index in range(41):
        docs_by_mask[tuple(bitmap >> doc_index & 1 for bitmap in bitmaps)] += (
            1 << doc_index
        )
    upper_bounds = {
        group: np.dot(mask, max_scores) for mask, group in docs_by_mask.items()
    }

    queue = MaskQueue(list(bitmaps), np.array(max_scores))
    groups = list(iter(lambda: queue.pop(min_score), 0))
    assert sorted(groups) == sorted(
        group for group, bound in upper_bounds.items() if bound >= min_score
    )
    assert groups == sorted(groups, key=lambda group: -upper_bounds[group])
