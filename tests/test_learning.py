"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

import math
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from coldledger.learning.catalog_drafts import draft_catalog_rules
from coldledger.learning.classifiers import learn_compressor_type, learn_spares_flag
from coldledger.learning.forecast import forecast_monthly_imports
from coldledger.learning.piece_prices import learn_pieces_from_value
from coldledger.learning.segments import assign_segments, segment_importers
from coldledger.plans.stages import match_models
from coldledger.sinks.outputs import Outputs
from coldledger.sources.tables import TABLE_SCHEMAS
from tests.helpers import make_history_row, line, read_rows

parametrize_sample_folder = pytest.mark.parametrize("folder", ["sample"])
parametrize_both_folders = pytest.mark.parametrize("folder", ["sample", "odd"])


def make_review(decl_date: str, description: str | None, **labels) -> dict:
    return {"decl_date": decl_date, "detailed_description": description, **labels}


@parametrize_both_folders
@pytest.mark.parametrize("query", ["learn_compressor_type"])
def test_compressor_type_predictions_are_valid_and_accurate(results, query, folder):
    rows = results(query, folder).rows
    train_labels = {row.reviewed_type for row in rows if not row.held_out}
    assert all(
        row.predicted_type in train_labels and 0 <= row.confidence <= 1 for row in rows
    )
    if folder == "sample":
        held_out = [row for row in rows if row.held_out]
        assert (
            statistics.mean(row.predicted_type == row.reviewed_type for row in held_out)
            > 0.88
        )


@parametrize_sample_folder
@pytest.mark.parametrize("query", ["learn_spares_flag"])
def test_spares_classifier_exceeds_auc_threshold(results, query, folder):
    rows = results(query, folder).rows
    assert all(0 <= row.spare_score <= 1 for row in rows)
    pos_scores = [row.spare_score for row in rows if row.held_out and row.is_spare]
    neg_scores = [row.spare_score for row in rows if row.held_out and not row.is_spare]
    assert (
        statistics.fmean((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores)
        > 0.9
    )


@parametrize_both_folders
@pytest.mark.parametrize("query", ["learn_maker_behind_trader"])
def test_manufacturer_predictions_are_valid_and_accurate(results, query, folder):
    rows = results(query, folder).rows
    train_labels = {row.competitor for row in rows if row.line_role == "train"}
    assert "Other" not in train_labels and all(
        row.predicted_competitor in train_labels for row in rows
    )
    assert all(
        (row.line_role == "unlabelled") == (row.competitor == "Other") for row in rows
    )
    if folder == "sample":
        held_out = [row for row in rows if row.line_role == "held_out"]
        assert (
            statistics.mean(
                row.predicted_competitor == row.competitor for row in held_out
            )
            > 0.9
        )


@parametrize_both_folders
@pytest.mark.parametrize("query", ["learn_pieces_from_value"])
def test_unit_price_predictions_are_valid_and_accurate(results, query, folder):
    rows = results(query, folder).rows
    for row in rows:
        assert 0 < row.predicted_price < math.inf
        has_estimate = row.line_role == "weight" and row.total_euro_amount is not None
        expected_pieces = (
            row.total_euro_amount / row.predicted_price if has_estimate else None
        )
        assert row.estimated_pieces == expected_pieces
    if folder == "sample":
        held_out = [row for row in rows if row.line_role == "held_out"]
        relative_errors = [
            abs(row.predicted_price / row.euros_unit_price - 1) for row in held_out
        ]
        assert statistics.median(relative_errors) < 0.2


@parametrize_both_folders
@pytest.mark.parametrize("query", ["segment_importers"])
def test_segments_explain_most_of_the_variance(results, query, folder):
    rows = results(query, folder).rows
    shares = np.array([row[1:6] for row in rows])
    segments = np.array([row[6] for row in rows])

    def compute_sse(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert np.allclose(shares.sum(axis=1), 1)
    assert set(segments) == {1, 2, 3, 4, 5}
    assert len({row[1:] for row in rows}) == len({row[1:6] for row in rows})
    assert (
        sum(compute_sse(shares[segments == i]) for i in range(1, 6))
        < compute_sse(shares) / 2
    )


@pytest.mark.parametrize(
    "kinds", [["Recip"] * 2, ["Recip", None, "Recip"], ["Screw", "ACP", "Rotary"]]
)
def test_segment_count_is_capped_by_distinct_product_mixes(spark, data, kinds):
    rows = [
        make_history_row(indian_importer=str(n), comp_types=kind)
        for n, kind in enumerate(kinds)
    ]
    segments_df = segment_importers(spark, data(import_history=rows))
    segment_ids = {row.segment_no for row in segments_df.collect()}
    assert segment_ids == set(range(1, len(set(kinds)) + 1))


def test_no_segment_is_empty_with_close_and_imbalanced_points(spark):
    shares = [(0.0,)] * 500 + [(1e-6,), (1e-4,), (1e-2,), (1.0,)]
    segments_df = assign_segments(
        spark.createDataFrame(shares, "share double"), ["share"], 5
    )
    assert {row.segment_no for row in segments_df.collect()} == {1, 2, 3, 4, 5}


def test_held_out_rows_do_not_leak_into_training(spark, data, tmp_path):
    reviews = [
        make_review("2025/12/31", "scroll QD1", reviewed_type="Scroll"),
        make_review("2025/1/1", "screw VQ1", reviewed_type="Screw"),
        *[make_review("2026/1/1", "SCROLL qd1", reviewed_type="Rotary")] * 9,
        make_review("2026/1/1", None, reviewed_type="Rotary"),
        make_review("soon", "scroll", reviewed_type="Scroll"),
    ]
    history = [make_history_row(comp_types="Unknown Type"), make_history_row()]
    folder = data(reviewed_lines=reviews, import_history=history)
    output_dir = str(tmp_path / "out")
    rows = sorted(learn_compressor_type(spark, folder, output_dir).collect())
    assert [row.predicted_type for row in rows[:11]] == ["Scroll", "Screw"] + [
        "Scroll"
    ] * 9
    assert len(rows) == 12 and rows[11].predicted_type in ("Scroll", "Screw")
    outputs = Outputs(spark, output_dir)
    assert outputs.notes == {"held_out_accuracy": 0}
    history_predictions = spark.read.parquet(outputs.current("history_types")).collect()
    assert [row.predicted_type for row in history_predictions] == ["Scroll"]


def test_models_handle_empty_training_set(spark, data):
    folder = data(
        reviewed_lines=[
            make_review("2026/2/1", "kit", reviewed_type="Screw", is_spare=True)
        ]
    )
    assert learn_compressor_type(spark, folder).collect() == [
        (1, True, "Screw", None, None)
    ]
    assert learn_spares_flag(spark, folder).collect() == [(1, True, True, 0.5)]
    weight_only_folder = data(declarations=[line(quantity_units="KGS")])
    assert learn_pieces_from_value(spark, weight_only_folder).first()[-2:] == (
        None,
        None,
    )


def test_single_class_model_scores_every_line(spark, data, tmp_path):
    reviews = [make_review("2025/2/1", "kit", is_spare=True)]
    folder = data(reviewed_lines=reviews, declarations=[line(), line(decl_date=None)])
    assert (
        learn_spares_flag(spark, folder, str(tmp_path / "out")).first().spare_score == 1
    )
    scores_path = Outputs(spark, str(tmp_path / "out")).current("line_scores")
    assert sorted(spark.read.parquet(scores_path).collect()) == [(1, 1.0), (2, 1.0)]


def test_forecast_outperforms_mean_baseline(spark, folders, tmp_path):
    rows = forecast_monthly_imports(spark, folders["sample"], str(tmp_path)).collect()
    future_flags = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[:3]):
        assert 0 <= row.forecast_euros < math.inf
        future_flags[row.competitor].append(row.actual_euros is None)
    assert all(flags == [False] * 3 + [True] * 3 for flags in future_flags.values())
    error = sum(
        abs(r.forecast_euros - r.actual_euros)
        for r in rows
        if r.actual_euros is not None
    )
    metrics = Outputs(spark, str(tmp_path)).notes
    assert metrics["held_out_error"] == pytest.approx(error)
    assert error < 0.8 * metrics["mean_forecast_error"]


@pytest.mark.parametrize(
    "euros, expected", [([100, 100, 100, 7, 8, 9], 100), ([7, 8], 0)]
)
def test_forecast_ignores_held_out_months(spark, data, euros, expected):
    rows = [
        make_history_row(decl_date=f"2024-0{month}-01", total_euro_amount=amount)
        for month, amount in enumerate(euros, 1)
    ]
    forecasts = forecast_monthly_imports(spark, data(import_history=rows)).collect()
    assert [row.forecast_euros for row in forecasts] == [pytest.approx(expected)] * 6


def test_draft_rules_reduce_unmatched_lines(spark, folders, data):
    def count_unmatched(folder: str) -> int:
        matches_df = match_models(spark, folder)
        return matches_df.filter("competitor != 'Other' AND rule_id IS NULL").count()

    drafts = draft_catalog_rules(spark, folders["sample"]).collect()
    tables = {name: read_rows(folders["sample"], name) for name in TABLE_SCHEMAS}
    tables["model_catalog"] += [
        r.asDict() | {"rule_id": n} for n, r in enumerate(drafts, 10_000)
    ]
    assert count_unmatched(data(**tables)) < 0.6 * count_unmatched(folders["sample"])
    assert all(draft.spares_pattern or draft.min_unit_price is None for draft in drafts)

    patterns = "|".join({draft.spares_pattern for draft in drafts} - {None})
    matched_labels = [
        row["is_spare"]
        for row in tables["reviewed_lines"]
        if row["is_spare"] is not None
        and re.search(patterns, row["detailed_description"] or "")
    ]
    assert statistics.mean(matched_labels) > 0.75


def test_draft_rules_keep_all_keywords_and_codes_and_exclude_spares_from_prices(
    spark, data
):
    keywords = [f"PART{letter}" for letter in "ABCDEFGHIJKL"]
    spare = make_review(
        "2025/1/1", " ".join(keywords), is_spare=True, foreign_exporter="Nordal"
    )
    lines = [
        line(detailed_description="WA10X or WB20 like WA10X", usd_unit_price=900)
    ] * 3
    lines += [line(detailed_description="SPARE for WA10X", usd_unit_price=100)] * 4
    drafts_df = draft_catalog_rules(
        spark, data(declarations=lines, reviewed_lines=[spare] * 3)
    )
    columns = [
        "model_family",
        "model_details",
        "unmatched_lines",
        "median_price",
        "min_unit_price",
    ]
    assert sorted(drafts_df.select(columns).collect()) == [
        ("WA10", "X", 7, 900, 900),
        ("WB20", None, 3, 900, 900),
    ]
    assert drafts_df.first().spares_pattern == rf"\b({'|'.join(keywords)})\b"
