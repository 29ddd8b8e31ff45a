"""The Jaccard join finds the same groups as a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldledger.llm import jaccard_join, text_shards
from coldledger.llm.arrays import Texts, TokenizedTexts, mix64
from coldledger.llm.components import find_connected_components
from coldledger.llm.jaccard_join import (
    JaccardJoin,
    deduplicate_by_group,
    build_shingle_sets,
)
from coldledger.llm.prefixes import PrefixScheme
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    reference_component_ids,
    edge_case_rows,
    random_text,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(rows: list[tuple], width: int, threshold: str) -> Counter:
    shingle_sets = [shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)
    ]
    group_ids = reference_component_ids([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, len(shingle_set), group_id)
        for (doc_id, _), shingle_set, group_id in zip(rows, shingle_sets, group_ids)
    )


def make_near_duplicates(rng: random.Random) -> list[str]:
    """Generate variants of base texts, chains of small edits, templated texts and short texts."""
    texts = []
    for num_words, num_copies in ((12, 20), (40, 120), (66, 40), (130, 30), (600, 8)):
        base = chain = random_text(rng, num_words)
        for _ in range(num_copies):
            chain = apply_random_edits(rng, chain + " end", 1)
            texts += [
                apply_random_edits(rng, base, rng.randrange(2 + num_words // 25)),
                chain,
            ]
    template = random_text(rng, 60)
    texts += [f"{template} {random_text(rng, rng.randrange(12))}" for _ in range(60)]
    texts += [random_text(rng, rng.randint(1, 7), 3) for _ in range(60)]
    return texts + [texts[0].upper(), "É a b", "é a b", "é A\tB"]


@given(
    st.lists(st.none() | st.text("aAb \n\x00é\xa0", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_distinct_words_and_shingles_have_distinct_hashes(texts, width):
    column = pa.array(texts, pa.string())
    words = [word for text in texts for word in split_words(text)]
    hashes = TokenizedTexts(Texts.of(column)).hashes()
    assert len({*zip(words, hashes, strict=True)}) == len({*words}) == len({*hashes})

    shingle_hashes, offsets = build_shingle_sets(column, width)
    expected = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in expected]
    assert len({*shingle_hashes}) == len(set().union(*expected))


@settings(max_examples=1500)
@given(
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
    st.integers(1, 140),
    st.integers(0, 10**9),
)
def test_sets_at_threshold_share_a_signature_after_size_filtering(
    threshold, overlap, seed
):
    rng = np.random.default_rng(seed)
    scheme = PrefixScheme(threshold)
    num_unshared = overlap * scheme.whole // scheme.shared - overlap
    tokens = mix64(seed + np.arange(overlap + num_unshared))
    magnitudes = rng.choice(rng.choice([2, 7, 8, 13, 20], 3), len(tokens))
    if seed % 2:
        magnitudes[::-1].sort()
    split = overlap + rng.integers(num_unshared + 1)

    def get_eligible_signatures(
        indices: np.ndarray, other_indices: np.ndarray
    ) -> set[int]:
        indices = indices[np.argsort(tokens[indices])]
        signatures, max_match_sizes = scheme.signatures(
            tokens[indices], magnitudes[indices]
        )
        return {*signatures[max_match_sizes >= len(other_indices)]}

    left = np.r_[:split]
    right = np.r_[:overlap, split : len(tokens)]
    assert get_eligible_signatures(left, right) & get_eligible_signatures(right, left)


@pytest.mark.parametrize("size", [100, 5000, 131_000])
def test_frequent_tokens_are_combined_into_linearly_many_signatures(size):
    tokens = np.sort(mix64(np.arange(size)))
    scheme = PrefixScheme(0.9)
    single_token_signatures = {*tokens.view(np.int64)}
    rare, common, very_common = (
        scheme.signatures(tokens, np.full(size, m))[0] for m in (2, 9, 20)
    )
    assert len(rare) == size // 10 + 1 and {*rare} <= single_token_signatures
    assert not {*common, *very_common} & single_token_signatures
    assert len(rare) < len(common) < len(very_common) < 3 * size


@pytest.mark.parametrize(
    "width, threshold, classes",
    [(3, "0.9", (6, 12)), (5, "0.8", (2, 4)), (2, "0.6", (1, 5))],
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold, classes):
    monkeypatch.setattr(text_shards, "HASHES_PER_RANGE", 20_000)
    monkeypatch.setattr(jaccard_join, "NODES_PER_BLOCK", 8)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_PART", 8)
    rng = random.Random(width)
    texts = make_near_duplicates(rng)
    rows = edge_case_rows() + list(zip(rng.sample(range(200, 9999), len(texts)), texts))
    docs_df = make_documents_df(spark, rows, clashing=True)
    join = JaccardJoin(
        docs_df, width, float(threshold), class_magnitudes=classes, shard_bytes=50_000
    )
    assert Counter(
        row[:3] for row in join.groups().collect()
    ) == brute_force_jaccard_join(rows, width, threshold)


def test_each_edge_between_distinct_sets_is_listed_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "NODES_PER_BLOCK", 8)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_PART", 8)
    texts = [*make_near_duplicates(random.Random(7)), None, ""]
    shingle_sets = [shingles(text, 3) for text in texts]
    node_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    join = JaccardJoin(
        make_documents_df(spark, [*enumerate(texts)]), 3, 0.75, class_magnitudes=(3, 6)
    )
    assert sorted(join.membership().collect()) == [*enumerate(node_ids)]

    scored_pairs = (
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / max(len(shingle_sets[i] | shingle_sets[j]), 1),
        )
        for i, j in combinations(sorted({*node_ids}), 2)
    )
    actual = sorted(
        (*sorted(row[:2]), row.similarity) for row in join.links().collect()
    )
    assert actual == [pair for pair in scored_pairs if pair[2] >= 0.75]


def test_long_template_variants_are_pruned_without_verifying_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(8)
    candidate_counts = []
    original_verify = JaccardJoin._verified
    template = random_text(rng, 6000, 10**9).split()
    texts = [
        " ".join(
            f"{doc_id}x{i}" if rng.random() < 0.021 else word
            for i, word in enumerate(template)
        )
        for doc_id in range(150)
    ]

    def count_and_verify(join: JaccardJoin, pairs_df):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    docs_df = make_documents_df(
        spark, [*enumerate([*texts, apply_random_edits(rng, texts[77], 60)])]
    )
    duplicates_df = (
        JaccardJoin(docs_df, 3, 0.9).groups().filter("doc_id != component_id")
    )
    assert duplicates_df["doc_id", "component_id"].collect() == [(150, 77)]
    assert sum(candidate_counts) < 4 * len(texts)


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_text(num_words: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    expected = [
        (1, make_text(9, "a")),
        (3, make_text(8, "b")),
        (4, make_text(9, "b")),
        (5, "c"),
        (5, "d"),
    ]
    expected += [(6, None), (7, ""), (8, ""), (None, "e")]
    docs_df = make_documents_df(
        spark,
        [*expected, (2, make_text(10, "a")), (5, "c"), (None, "D")],
        clashing=True,
    )
    deduplicated_df = deduplicate_by_group(
        docs_df, JaccardJoin(docs_df, 1, 0.9).groups()
    )
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(make_documents_df(spark, [])).groups().collect() == []


def test_connected_components_merge_across_tasks(session_with):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    actual = dict(
        find_connected_components(
            spark.createDataFrame(edges), links_per_task=40
        ).collect()
    )
    expected_ids = reference_component_ids(list(range(200)), edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert all(
        expected_ids[node] == expected_ids[component]
        for node, component in actual.items()
    )
    assert len({*actual.values()}) == len({expected_ids[node] for node in actual})
