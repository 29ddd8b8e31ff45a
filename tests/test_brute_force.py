"""Check queries that are hard to express in SQL against brute-force in-memory implementations."""

import math
import re
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from coldledger import presets, schemas
from coldledger.definitions import load_definition
from tests.helpers import assert_same_rows, parse_day, read_rows, run_sql
from tests.naive import (
    lcs_length,
    components,
    greedy_picks,
    one_edit_apart,
    trigram_similarity,
)

pytestmark = pytest.mark.parametrize("folder", ["sample", "odd"])


def parametrize_query(query: str):
    return pytest.mark.parametrize("query", [query])


def is_priced_per_piece(row: dict) -> bool:
    return (row["quantity_units"] or "").strip(" ").upper() != "KGS"


def has_known_model(row: dict) -> bool:
    return row["models"] not in (None, "Unknown_Model", "Unknown_Company")


@parametrize_query("cluster_exporter_spellings")
def test_clusters_exporters_by_edit_distance(results, folders, query, folder):
    names = (
        row["foreign_exporter"] or ""
        for row in read_rows(folders[folder], "declarations")
    )
    counts = Counter(
        "".join(c for c in name.upper() if c.isalpha() or c.isdecimal())
        for name in names
    )
    del counts[""]
    candidates = [name for name in counts if len(name) >= 8]
    edges = [pair for pair in combinations(candidates, 2) if one_edit_apart(*pair)]
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda other: (-counts[other], other)),
            len(cluster),
        )
        for cluster in components(counts, edges)
        for name in cluster
    ]
    assert edges
    assert_same_rows(results(query, folder).rows, expected)


@parametrize_query("fuzzy_lexicon_words")
def test_fuzzy_matches_misspelt_words(results, folders, query, folder):
    words = {row["word"].lower() for row in read_rows(folders[folder], "lexicon")}
    token_counts = Counter(
        token
        for row in read_rows(folders[folder], "declarations")
        for token in re.findall("[a-z]+", (row["detailed_description"] or "").lower())
    )
    expected = []
    for token in token_counts.keys() - words:
        scores = {
            word: 200 * lcs_length(token, word) / len(token + word) for word in words
        }
        best_match = min(words, key=lambda word: (-scores[word], word))
        if scores[best_match] >= 80:
            expected.append(
                (token, best_match, scores[best_match], token_counts[token])
            )
    assert expected
    assert_same_rows(results(query, folder).rows, expected)


@parametrize_query("pick_catalog_additions")
def test_catalog_additions_match_greedy_max_coverage(results, folders, query, folder):
    stems_by_competitor = defaultdict(list)
    for row in read_rows(folders[folder], "import_history"):
        if row["models"] == "Unknown_Model" and row["competitor"] is not None:
            tokens = re.findall(
                "[A-Z0-9]+", (row["detailed_description"] or "").upper()
            )
            matches = (re.match("([A-Z]{2,})[0-9]", token) for token in tokens)
            stems_by_competitor[row["competitor"]].append(
                {match[1] for match in matches if match}
            )
    expected = []
    for competitor, stem_sets in stems_by_competitor.items():
        covered = 0
        for pick_no, (stem, gain) in enumerate(greedy_picks(stem_sets, 10), 1):
            covered += gain
            expected.append((competitor, pick_no, stem, gain, covered / len(stem_sets)))
    assert_same_rows(results(query, folder).rows, expected)


@parametrize_query("clipped_reference_prices")
def test_reference_prices_are_sigma_clipped(results, folders, query, folder):
    groups = defaultdict(list)
    for row in read_rows(folders[folder], "import_history"):
        has_unit_price = (row["euros_unit_price"] or 0) > 0 and is_priced_per_piece(row)
        if has_unit_price and row["competitor"] is not None and has_known_model(row):
            groups[row["competitor"], row["models"]].append(row["euros_unit_price"])
    expected = []
    for key, all_prices in groups.items():
        prices, inliers = None, all_prices
        while inliers != prices:
            prices = inliers
            mean, std = statistics.fmean(prices), (
                statistics.stdev(prices) if prices[1:] else None
            )
            inliers = [
                price for price in prices if std is None or abs(price - mean) <= 3 * std
            ]
        expected.append((*key, len(all_prices), len(inliers), mean, std, min(inliers)))
    assert_same_rows(results(query, folder).rows, expected)


@parametrize_query("approx_importer_reach")
def test_importer_reach_is_within_tolerance(results, folders, query, folder):
    buyers = defaultdict(set)
    for row in read_rows(folders[folder], "import_history"):
        day = parse_day(row["decl_date"], "%Y-%m-%d")
        if day and None not in (row["competitor"], row["indian_importer"]):
            buyers[row["competitor"], day.year * 12 + day.month].add(
                row["indian_importer"]
            )
    rows = results(query, folder).rows
    assert sorted(
        (r.competitor, r.decl_year * 12 + r.decl_month) for r in rows
    ) == sorted(buyers)
    for row in rows:
        month = row.decl_year * 12 + row.decl_month
        window = set().union(
            *(buyers.get((row.competitor, month - lag), ()) for lag in range(12))
        )
        assert row.month_importers == pytest.approx(
            len(buyers[row.competitor, month]), 0.05, 2
        )
        assert row.trailing_importers == pytest.approx(len(window), 0.05, 2)


@parametrize_query("approx_price_quantiles")
def test_price_quantiles_are_within_rank_tolerance(results, folders, query, folder):
    groups = defaultdict(list)
    for row in read_rows(folders[folder], "import_history"):
        *key, price = values = (
            row["competitor"],
            row["comp_types"],
            row["euros_unit_price"],
        )
        if None not in values and is_priced_per_piece(row):
            groups[tuple(key)].append(price)
    rows = results(query, folder).rows
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in rows:
        prices, size = sorted(groups[row[:2]]), row.row_count
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), row[3:]):
            ranks = [rank for rank, price in enumerate(prices, 1) if price == estimate]
            assert min(abs(rank - quantile * size) for rank in ranks) <= 0.01 * size + 1


@parametrize_query("approx_top_unknown_exporters")
def test_finds_frequent_unknown_exporters(results, folders, query, folder):
    aliases = [
        row["alias_text"] for row in read_rows(folders[folder], "competitor_aliases")
    ]
    names = [
        row["foreign_exporter"] for row in read_rows(folders[folder], "declarations")
    ]
    counts = Counter(
        name.upper()
        for name in names
        if name is not None
        and not any(t in name.upper() for t in (*aliases, *presets.CAR_MAKERS))
    )
    expected = [item for item in counts.items() if 200 * item[1] >= counts.total()]
    assert expected
    assert_same_rows(results(query, folder).rows, expected)


@parametrize_query("similar_known_descriptions")
def test_similarity_join_has_high_recall_and_no_false_positives(
    results, folders, query, folder
):
    unknown = set()
    known = defaultdict(lambda: defaultdict(set))
    for row in read_rows(folders[folder], "import_history"):
        competitor, text = row["competitor"], row["detailed_description"]
        if competitor is not None and text is not None:
            if row["models"] == "Unknown_Model":
                unknown.add((competitor, text))
            elif has_known_model(row):
                known[competitor][text].add(row["models"])
    expected = {
        (competitor, text)
        for competitor, text in unknown
        if any(trigram_similarity(text, other) >= 0.7 for other in known[competitor])
    }
    rows = results(query, folder).rows
    assert (
        len({row[:2] for row in rows} & expected)
        == len(rows)
        >= 0.95 * len(expected)
        > 0
    )
    for competitor, text, matched_text, similarity, model in rows:
        assert similarity == trigram_similarity(text, matched_text) >= 0.7
        assert model == min(known[competitor][matched_text])


@parametrize_query("draw_review_sample")
def test_stratified_sample_has_exact_sizes_and_weights(results, folders, query, folder):
    _, population = run_sql(
        folders[folder],
        "SELECT line_id, competitor, comp_types, models, detailed_description "
        f"FROM ({load_definition('enrich_declarations')})",
    )
    strata = Counter(line[1:3] for line in population)
    rows = results(query, folder).rows
    assert len({row[:5] for row in rows} & set(population)) == len(rows)
    assert Counter(row[1:3] for row in rows) == {
        key: min(20, n) for key, n in strata.items()
    }
    assert all(row.sample_weight == max(strata[row[1:3]] / 20, 1) for row in rows)


@parametrize_query("profile_history")
def test_profiles_history_columns(results, folders, query, folder):
    rows = read_rows(folders[folder], "import_history")
    expected = []
    for name, dtype in schemas.FLAT_HISTORY.items():
        values = [row[name] for row in rows if row[name] is not None]
        if dtype == "string":
            stats = (
                sum(not value.strip(" ") for value in values),
                len(set(values)),
                None,
                None,
            )
        else:
            values = [value for value in values if math.isfinite(value)]
            stats = (0, len(set(values)), float(min(values)), float(max(values)))
        expected.append((name, dtype, len(values), len(rows) - len(values), *stats))
    assert_same_rows(results(query, folder).rows, expected)
