"""Tests for the generic operators: adversarial inputs and fallback paths above size limits."""

import random
import statistics
from datetime import date
from fractions import Fraction
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coldledger.functions.dates import subtract_months
from coldledger.operators import near_copies, typos
from coldledger.operators.clipping import (
    compute_clip_bounds,
    clip_counts,
    clip_outliers,
)
from coldledger.operators.components import connected_components
from coldledger.operators.cover import greedy_cover
from coldledger.operators.near_copies import find_similar_texts
from coldledger.operators.phrases import PhraseTable
from coldledger.operators.quantiles import medians
from coldledger.plans.hand_labels import draw_review_sample
from coldledger.runtime import MAX_BROADCAST_ROWS
from tests import naive
from tests.helpers import assert_same_rows, line


def random_words(
    count: int, alphabet: str, max_length: int, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    )
    return sorted(set(words))


def collect_component_sets(components_df) -> set[frozenset]:
    members_df = components_df.groupBy("component").agg(F.collect_list("node"))
    return {frozenset(nodes) for _, nodes in members_df.collect()}


def test_subtract_months_preserves_day_or_clamps_to_month_end():
    assert subtract_months(date(2024, 3, 31), 1) == date(2024, 2, 29)
    assert subtract_months(date(2024, 9, 30), 1) == date(2024, 8, 30)
    assert subtract_months(date(2025, 2, 28), 3) == date(2024, 11, 28)


def test_common_subsequence_length(spark):
    pairs = list(
        product(
            ["", *random_words(25, "ab𠀀", 80)], ["", *random_words(8, "ab𠀀d", 80)]
        )
    )
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    result_df = pairs_df.withColumn(
        "common", typos.common_subsequence_length("one", "other")
    )
    assert_same_rows(
        result_df.collect(), [(*pair, naive.lcs_length(*pair)) for pair in pairs]
    )


def test_medians_within_and_across_buckets(spark):
    rng = random.Random(4)
    groups = [[-(2**63), 2**62], [3, 4], [0], [-1, 1], list(range(5000))]
    groups += [rng.choices(range(-30, 90), k=rng.randint(1, 12)) for _ in range(300)]
    rows = [
        (key, value)
        for key, values in enumerate([*groups, []])
        for value in [*values, None]
    ]
    counts_df = (
        spark.createDataFrame(rows, "key int, value long")
        .groupBy("key", "value")
        .count()
    )
    actual = dict(medians(counts_df, ["key"], "value", "median").collect())
    assert actual == dict(enumerate(map(statistics.median, groups)))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain_df = spark.range(10_000, 310_000).selectExpr("id", "id + 1")
    star_df = spark.range(1, 5000).selectExpr("0L", "id")
    extra_df = spark.createDataFrame([(-1, -2), (-2, -1), (-5, -5)], "a long, b long")
    expected = {
        frozenset(range(10_000, 310_001)),
        frozenset(range(5000)),
        frozenset({-1, -2}),
    }
    assert (
        collect_component_sets(
            connected_components(chain_df.union(star_df).union(extra_df))
        )
        == expected
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    words = random_words(900, "AB涡𠀀Z", 7)
    edges = typos.one_edit_edges(
        spark.createDataFrame(zip(words), "word string"), "word"
    ).collect()
    brute_force_edges = [
        pair for pair in combinations(words, 2) if naive.one_edit_apart(*pair)
    ]
    assert all(naive.one_edit_apart(*edge) for edge in edges)
    assert naive.components(words, edges) == naive.components(words, brute_force_edges)


def test_one_edit_join_matches_brute_force(spark):
    words = random_words(300, "ABC", 6)
    targets = random_words(40, "ABC?", 6, seed=1)
    joined_df = typos.join_one_edit(
        spark.createDataFrame(zip(words), "word string"),
        "word",
        spark.createDataFrame(zip(targets), "target string"),
        "target",
    )
    expected = {pair for pair in product(words, targets) if naive.one_edit_apart(*pair)}
    assert set(joined_df.collect()) == expected


@pytest.mark.parametrize("threshold", [67, 80])
def test_similar_word_join_matches_brute_force(spark, threshold):
    tokens = random_words(400, "abc", 12)
    words = random_words(60, "abc", 12, seed=1)
    joined_df = typos.join_similar_words(
        spark.createDataFrame(zip(tokens), "token string"),
        spark.createDataFrame(zip(words), "word string"),
        threshold,
    )
    pairs = product(tokens, words)
    scored_pairs = ((a, b, 200 * naive.lcs_length(a, b) / len(a + b)) for a, b in pairs)
    assert_same_rows(
        joined_df.collect(), [row for row in scored_pairs if row[2] >= threshold]
    )


@pytest.mark.parametrize("bystanders", [0, 10_000])
def test_similarity_search_finds_matches_despite_dissimilar_representatives(
    spark, bystanders
):
    template = "HERMETIC SCROLL COMPRESSOR FOR COLD ROOM "
    rng = random.Random(3)
    texts = [
        template + "".join(rng.choices("0123456789JQXZ", k=24)) for _ in range(200)
    ]
    candidates = [template, "AB", *(f"{text}." for text in texts[:150])]
    candidates += [f"{template}{i:05} VALVES" for i in range(bystanders)]
    matches_df = find_similar_texts(
        spark.createDataFrame(
            [(1, text) for text in [*texts, "AB"]], "maker int, text string"
        ),
        spark.createDataFrame(
            [(1, text) for text in candidates], "maker int, partner string"
        ),
        ["maker"],
        0.7,
    )
    assert sorted(row.text for row in matches_df.collect()) == sorted(texts[:150])


@pytest.mark.parametrize("bystanders", [0, 10_000])
def test_similarity_search_finds_all_matches_near_threshold(spark, bystanders):
    def trigrams(text: str) -> set[str]:
        return {text[i : i + 3] for i in range(len(text) - 2)}

    base_text = "HERMETIC SCROLL COMPRESSOR FOR COLD ROOM MODEL VZX956"
    texts = [f"{base_text} AS PER INVOICE {i}" for i in range(70_001, 120_000, 331)]
    texts += random_words(300, "AB", 12)
    candidates = [base_text, *random_words(12, "AB", 12, seed=1)]
    unrelated = [(2, f"UNRELATED GOODS {i}") for i in range(bystanders)]
    matches_df = find_similar_texts(
        spark.createDataFrame(product([1], texts), "maker int, text string"),
        spark.createDataFrame(
            [*product([1], candidates), *unrelated], "maker int, partner string"
        ),
        ["maker"],
        0.7,
    )
    expected = {
        text
        for text, other in product(texts, map(trigrams, candidates))
        if 10 * len(trigrams(text) & other) >= 7 * len(trigrams(text) | other) > 0
    }
    assert sorted(row.text for row in matches_df.collect()) == sorted(expected)
    assert 50 < sum(text.startswith(base_text) for text in expected) < 150


def find_partners_with_decoys(
    spark, texts: list[str], candidates: list[str]
) -> dict[str, str]:
    """Map texts to matches, using single-trigram decoy representatives to force the fallback."""
    decoys = {text[i : i + 3] for text in candidates for i in range(len(text) - 2)}
    matches_df = find_similar_texts(
        spark.createDataFrame(product([1], texts), "maker int, text string"),
        spark.createDataFrame(
            product([1], decoys.union(candidates)), "maker int, partner string"
        ),
        ["maker"],
        0.7,
    )
    return {row.text: row.partner for row in matches_df.collect()}


def test_similarity_search_limits_comparisons_when_many_candidates_match(
    spark, monkeypatch
):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(20)]
    comparisons = spark.sparkContext.accumulator(0)
    similarity = near_copies.trigram_similarity

    @F.udf("double")
    def count_comparison(text):
        comparisons.add(text in texts)
        return 0.0

    monkeypatch.setattr(
        near_copies,
        "trigram_similarity",
        lambda a, b: similarity(a, b) + count_comparison(a),
    )
    candidates = [text[:length] for text in texts for length in range(150, 200)]
    assert find_partners_with_decoys(spark, texts, candidates) == {
        text: text[:199] for text in texts
    }
    assert len(texts) <= comparisons.value < len(candidates) / 5


@pytest.mark.parametrize("members_per_block", [20, near_copies.MEMBERS_PER_BLOCK])
def test_similarity_search_fallback_returns_best_match(
    spark, monkeypatch, members_per_block
):
    monkeypatch.setattr(near_copies, "MEMBERS_PER_BLOCK", members_per_block)
    rng = random.Random(6)
    words = random_words(12, "ABCDEFGH", 14)
    phrases = sorted(
        {" ".join(rng.sample(words, rng.randint(3, 9))) for _ in range(500)}
    )
    texts, candidates = phrases[::2], phrases[1::2]
    best_matches = {
        text: max(
            (naive.trigram_similarity(text, other), other) for other in candidates
        )
        for text in texts
    }
    expected = {
        text: match for text, (score, match) in best_matches.items() if score >= 0.7
    }
    assert 20 < len(expected) < len(texts) - 20
    assert find_partners_with_decoys(spark, texts, candidates) == expected


def test_greedy_cover_with_many_overlaps(spark):
    rng = random.Random(2)
    rows = [
        (n % 3, rng.choices("ABCDEFGHIJKLMN", k=rng.randrange(4))) for n in range(150)
    ]
    cover_df = greedy_cover(
        spark.createDataFrame(rows, "team int, items array<string>"), "team", 6
    )
    expected = []
    for team in range(3):
        sets = [set(items) for row_team, items in rows if row_team == team]
        expected += [
            (team, n, *pick) for n, pick in enumerate(naive.greedy_picks(sets, 6), 1)
        ]
    assert_same_rows(
        cover_df.select("team", "pick_no", "item", "rows_gained").collect(), expected
    )


def test_clipping_iterates_until_each_group_converges(spark):
    wide_prices = [*range(100, 140), 400, 5000, 90_000]
    rows = [
        *product(["wide"], wide_prices),
        *product(["narrow"], [5] * 20 + [99]),
        ("single", 7),
    ]
    prices_df = spark.createDataFrame(rows, "model string, price long")
    assert_same_rows(
        clip_outliers(prices_df, ["model"], "price").collect(),
        [
            ("wide", 43, 40, 119.5, statistics.stdev(range(40)), 100),
            ("narrow", 21, 20, 5.0, 0.0, 5),
            ("single", 1, 1, 7.0, None, 7),
        ],
    )


def test_clipping_keeps_prices_exactly_three_std_devs_from_mean(spark):
    def make_group(mean: int, step: int, num_at_mean: int) -> list[tuple]:
        prices = [mean - 3 * step, *[mean] * num_at_mean, mean + 3 * step]
        return [(mean, num_at_mean, price) for price in prices]

    scales = [(10, 1), (10**6 + 1, 77_777), (10**17 + 3, 10**15 + 7)]
    rows = [
        row
        for scale in scales
        for count in (17, 18)
        for row in make_group(*scale, count)
    ]
    rows += [(0, 0, price) for price in [4, 5, 6] * 9 + [2**63 - 1]]
    prices_df = spark.createDataFrame(rows, "middle long, equal int, price long")
    clipped_stats = clip_outliers(prices_df, ["middle", "equal"], "price").collect()
    assert {(row.equal, row.kept_rows) for row in clipped_stats} == {
        (17, 19),
        (18, 18),
        (0, 27),
    }


def is_within_three_std_devs(counts: dict[int, int], value: int) -> bool:
    size = sum(counts.values())
    mean = Fraction(sum(x * count for x, count in counts.items()), size)
    variance = sum((x - mean) ** 2 * count for x, count in counts.items()) / max(
        size - 1, 1
    )
    return (value - mean) ** 2 <= 9 * variance


@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.integers(1, 10**10), min_size=1
    )
)
def test_clip_bounds_are_outermost_integers_within_three_std_devs(counts):
    sums = (
        sum(value**power * count for value, count in counts.items())
        for power in range(3)
    )
    lower, upper = compute_clip_bounds(*sums, 3)
    in_bounds = [
        is_within_three_std_devs(counts, x)
        for x in (lower - 1, lower, upper, upper + 1)
    ]
    assert in_bounds == [False, True, True, False]


def test_clipping_is_exact_for_extreme_prices_and_counts(spark):
    rng = random.Random(6)
    steps = [89477200000000001, 98544000000000001, *rng.sample(range(10**18), 40)]
    groups = [{step: 1, 4 * step: 17, 7 * step: 1} for step in steps]
    groups += [{-(2**63): 10**10, 2**63 - 1: count, -1: 1} for count in (1, 10**10)]
    for _ in range(200):
        values = (rng.randrange(-(2**63), 2**63) >> rng.randrange(64) for _ in range(5))
        groups.append(
            {value: rng.randint(1, 10 ** rng.randint(7, 10)) for value in values}
        )

    expected = []
    for key, counts in enumerate(groups):
        while outliers := {
            x for x in counts if not is_within_three_std_devs(counts, x)
        }:
            counts = {value: counts[value] for value in counts.keys() - outliers}
        size = sum(counts.values())
        total = sum(value * count for value, count in counts.items())
        expected.append(
            (key, sum(groups[key].values()), size, total / size, min(counts))
        )
    assert {row[2] for row in expected[: len(steps)]} == {19}
    rows = [
        (key, *value_count)
        for key, group in enumerate(groups)
        for value_count in group.items()
    ]
    stats_df = clip_counts(
        spark.createDataFrame(rows, "key int, value long, count long"), ["key"]
    )
    assert sorted(stats_df.drop("std").collect()) == expected


@pytest.mark.parametrize(
    "number, shortest, unused",
    [(0, 1, 0), (5, 1, 0), (30, 1, 0), (1500, 1, 0), (1500, 5, 0), (300, 9, 0)]
    + [(300, 2, MAX_BROADCAST_ROWS)],
)
def test_labelling_uses_first_matching_phrase_by_priority(
    spark, number, shortest, unused
):
    rng = random.Random(number)
    phrases = [
        word for word in random_words(number, "AB.\n涡𠀀", 12) if len(word) >= shortest
    ]
    phrases = rng.sample(phrases * 2, 2 * len(phrases)) + [""] * (number == 30)
    texts = [*random_words(200, "AB.\n涡𠀀C", 9), "", None, "AB", "AB"]
    padding_cases = product(range(7), phrases[:40], ("", "C"))
    texts += [
        "C" * offset + phrase + suffix for offset, phrase, suffix in padding_cases
    ]
    texts += ["".join(rng.choices(phrases + ["C" * 3000], k=3)) for _ in range(50)]
    phrases_df = spark.createDataFrame(
        enumerate([*phrases, None]), "priority long, phrase string"
    )
    phrases_df = phrases_df.union(
        spark.range(-unused, 0).selectExpr("id", "'unused' || id")
    )
    labelled_df = PhraseTable(
        phrases_df.selectExpr("*", "phrase AS label", "priority AS place")
    ).label(spark.createDataFrame(zip(texts), "text string"), F.col("text"))

    def find_first_match(text: str | None) -> tuple:
        matches = (
            (phrase, i)
            for i, phrase in enumerate(phrases)
            if text is not None and phrase in text
        )
        return next(matches, (None, None))

    assert_same_rows(
        labelled_df.collect(), [(text, *find_first_match(text)) for text in texts]
    )


@pytest.mark.parametrize("unused", [12, MAX_BROADCAST_ROWS])
def test_labelling_preserves_input_columns_regardless_of_name(spark, unused):
    phrases_df = spark.range(-1, unused).selectExpr(
        "id AS priority", "'A' || id || 'Z' AS phrase"
    )
    columns = [
        "text",
        "searched",
        "content",
        "winner",
        "labels",
        "place",
        "content_",
        "a.b",
    ]
    df = spark.createDataFrame([("xA7Z", *range(7))], columns)
    labelled_df = PhraseTable(phrases_df.selectExpr("*", "phrase AS label")).label(
        df, F.col("text")
    )
    assert labelled_df.columns == [*columns, "label"]
    assert labelled_df.collect() == [("xA7Z", *range(7), "A7Z")]


def test_review_sample_depends_on_seed_but_not_row_order(spark, data):
    lines = [line(line_id=i) for i in range(400)]

    def sample_line_ids(rows: list[dict], seed: int) -> set[int]:
        sample_df = draw_review_sample(spark, data(declarations=rows), seed=seed)
        return {row.line_id for row in sample_df.collect()}

    sampled_ids = sample_line_ids(lines, 0)
    assert sampled_ids == sample_line_ids(lines[::-1], 0) != sample_line_ids(lines, 1)
    assert len(sampled_ids) == 20 and 100 < sum(sampled_ids) / 20 < 300
