"""Check reports on synthetic rows against hand-computed results for ties, limits and empty cases."""

import math
from datetime import date, datetime, timedelta

import pytest

from coldledger.plans import (
    arrivals,
    exploration,
    hand_labels,
    market,
    prices,
    quality,
    runs,
)
from coldledger.plans.routes import import_routes_and_taxes
from coldledger.sinks.outputs import Outputs
from coldledger.sources.deliveries import TRADE_HEADERS
from tests.helpers import assert_same_rows, make_history_row, line, make_sheet
from tests.odd_tables import make_archive_row, make_workbook


def make_sale_row(day: str, euros: int | None, **overrides) -> dict:
    return make_history_row(decl_date=day, total_euro_amount=euros, **overrides)


def test_bridge_values_volume_at_prior_price_and_price_at_current_volume(spark, data):
    rows = [
        make_sale_row("2023-03-31", 1000, quantity=10),
        make_sale_row("2024-01-01", 1800, quantity=15, quantity_units=None),
        make_sale_row("2023-01-01", 70, models="Dropped"),
        make_sale_row("2024-03-31", 40, models="New"),
        make_sale_row("2024-04-01", 999),
        make_sale_row("2024-02-01", 999, quantity=0),
        make_sale_row("2024-02-01", 999, quantity_units=" kgs"),
    ]
    bridge_df = market.price_volume_bridge(spark, data(import_history=rows))
    assert bridge_df.collect() == [("Nordal", 2024, 1, 770, 500, 300, 40, 70)]


def test_trailing_share_covers_twelve_months_and_empty_months_have_null_share(
    spark, data
):
    rows = [
        make_sale_row("2023-01-31", 30),
        make_sale_row("2023-01-01", 10, competitor="Tavo"),
    ]
    rows += [
        make_sale_row("2024-01-01", 5),
        make_sale_row("2024-02-01", 99, competitor="Other"),
    ]
    monthly_df = market.market_share_trend(spark, data(import_history=rows))
    trend = {row[:3]: row[3:] for row in monthly_df.collect()}
    assert len(trend) == 26
    assert trend["Nordal", 2023, 12] == (0, None, 0.75, None)
    assert trend["Nordal", 2024, 1] == (5, 1, 1, 0.75)
    assert trend["Tavo", 2024, 1] == (0, 0, 0, 0.25)


def test_subtotals_sum_measures_and_count_distinct_importers(spark, data):
    lines = [line(indian_importer=name) for name in ("a", "A", "A ", None)]
    lines += [
        line(indian_importer="a", detailed_description="ZJ1", total_dollar_amount=None)
    ]
    assert sorted(
        market.market_subtotals(spark, data(declarations=lines)).collect()
    ) == [
        (0, 2025, "", "", "", 5, 10, 40_000, 2),
        (1, 2025, "Nordal", "", "", 5, 10, 40_000, 2),
        (2, 2025, "Nordal", "Scroll", "", 5, 10, 40_000, 2),
        (3, 2025, "Nordal", "Scroll", "Fixed", 4, 8, 40_000, 2),
        (3, 2025, "Nordal", "Scroll", "Standard", 1, 2, 0, 1),
    ]


def test_supplier_switches_break_ties_by_name_and_require_consecutive_years(
    spark, data
):
    rows = [
        make_sale_row("2021-06-01", 10),
        make_sale_row("2021-06-01", 10, competitor="Tavo"),
    ]
    rows += [
        make_sale_row("2022-06-01", 7),
        *[make_sale_row("2022-06-01", 4, competitor="Tavo")] * 2,
    ]
    rows += [
        make_sale_row("2023-06-01", 9, competitor="Other"),
        make_sale_row("2024-06-01", 1),
    ]
    switches_df = market.importer_supplier_switches(spark, data(import_history=rows))
    assert switches_df.collect() == [(2022, "Nordal", "Tavo", 1, 8)]


def test_top_origin_breaks_ties_by_name_and_shares_exclude_unknown_origins(spark, data):
    euros = {"ITALY": 20, " china ": 10, "CHINA": 10, "PERU": 10, " ": 50, "CUBA": 0}
    rows = [
        make_sale_row("2024-01-01", amount, origin_country=name)
        for name, amount in euros.items()
    ]
    rows += [make_sale_row("2023-01-01", 5, origin_country=None)]
    assert_same_rows(
        market.origin_concentration(spark, data(import_history=rows)).collect(),
        [
            (2023, "Nordal", 1.0, 0, None, None, None),
            (2024, "Nordal", 0.5, 3, "CHINA", 0.4, 0.36),
        ],
    )


def test_currency_effect_truncates_each_line_and_requires_prior_year_rate(spark, data):
    rates = [
        (date(2023, 2, 28), 2.0),
        (date(2023, 3, 1), 9.0),
        (date(2024, 2, 29), 4.0),
    ]
    lines = [
        line(decl_date="2024/2/29", total_dollar_amount=amount)
        for amount in (7, 7, -3, None)
    ]
    data_dir = data(declarations=[*lines, line(decl_date="2024/2/27")], fx_rates=rates)
    assert market.currency_effect(spark, data_dir).collect() == [
        (2024, 2, "Nordal", 2, 5, -3)
    ]


def test_price_outliers_require_over_five_deviations_and_at_least_ten_lines(
    spark, data
):
    unit_prices = [949, 950, 990, 990, 1000, 1000, 1010, 1010, 1050, 1051]
    lines = [line(usd_unit_price=price) for price in unit_prices]
    lines += [
        line(usd_unit_price=price, detailed_description="ZJ1")
        for price in unit_prices[1:]
    ]
    zero_mad_prices = [500] * 9 + [999]
    lines += [
        line(usd_unit_price=price, detailed_description="VMV300")
        for price in zero_mad_prices
    ]
    assert sorted(
        prices.unit_price_outliers(spark, data(declarations=lines)).collect()
    ) == [
        (1, "Nordal", "QD", 949, 1000, 10),
        (10, "Nordal", "QD", 1051, 1000, 10),
    ]


def test_backtest_uses_strict_thresholds_and_three_month_baseline(spark, data):
    baseline = {"2023-12-31": 999, "2024-01-01": 10, "2024-02-15": 20, "2024-03-31": 30}
    rows = [
        make_sale_row("2024-03-01", 1, models="one day"),
        make_sale_row("2024-04-01", 1, models="one day"),
    ]
    for quantity, dollars in (
        (9, 10_000),
        (10, 10_000),
        (30, 10_000),
        (31, 10_001),
        (20, 9_999),
    ):
        model = f"M{quantity}"
        rows += [
            make_sale_row(day, 1, models=model, quantity=amount)
            for day, amount in baseline.items()
        ]
        measures = {"quantity": quantity, "total_dollar_amount": dollars}
        rows += [make_sale_row("2024-04-30", 1, models=model, **measures)]
    monthly_df = quality.drift_backtest(spark, data(import_history=rows))
    assert monthly_df.filter("decl_month = 4").collect() == [
        (2024, 4, "Nordal", 5, 2, 2, 3)
    ]


def test_review_matches_lowest_retained_line_id_and_counts_once(spark, data):
    ambiguous = line(detailed_description="QD1 VQ1", hs_code=None)
    dropped = line(detailed_description="SPARE")
    lines = [
        ambiguous | {"quantity": 0},
        ambiguous | {"foreign_exporter": "VORTAG"},
        ambiguous,
        dropped,
    ]
    reviews = [
        ambiguous | {"detailed_description": "qd1 vq1", "reviewed_type": "Scroll"}
    ] * 2
    reviews += [
        dropped | {"is_spare": True, "reviewed_type": "Scroll"},
        ambiguous | {"decl_date": "?"},
    ]
    data_dir = data(declarations=lines, reviewed_lines=reviews)
    assert sorted(hand_labels.reconcile_reviewed_lines(spark, data_dir).collect()) == [
        ("Scroll", "Screw", 2, 1_600_000),
        ("spare", "dropped", 1, 800_000),
        ("unlabelled", "no_line", 1, 800_000),
    ]


def test_original_among_duplicates_is_earliest_delivery_then_lowest_line_id(
    spark, data
):
    early = datetime(2025, 1, 20)
    lines = [
        line(file_id=1),
        *(line(file_id=file_id, delivered_at=early) for file_id in (3, 2, 3)),
    ]
    lines += [line(file_id=4, decl_date="2025/01/06")]
    assert sorted(
        arrivals.repeated_lines_by_file(spark, data(declarations=lines)).collect()
    ) == [
        (1, 0, 0, 1, 10_000),
        (2, 0, 0, 1, 10_000),
        (3, 1, 1, 0, 10_000),
        (4, 1, 0, 0, 0),
    ]


def test_lag_thresholds_are_inclusive_and_p95_is_an_observed_value(spark, data):
    lags = [-1, *[0] * 15, 30, 31, 90, 91, 200]
    lines = [
        line(delivered_at=datetime(2025, 1, 6, 23) + timedelta(lag)) for lag in lags
    ]
    monthly_df = arrivals.delivery_completeness(spark, data(declarations=lines))
    assert monthly_df.collect() == [(2025, 1, 20, 0.8, 0.9, 91, 200)]


def test_quantity_density_excludes_5000_and_extends_three_bandwidths(spark, data):
    lines = [line(quantity=quantity) for quantity in (-1, 0, 1, 5000, None)]
    data_dir = data(declarations=[*lines, line(foreign_exporter="Oxford")])
    curve = sorted(exploration.quantity_density(spark, data_dir).collect())
    bandwidth = 3**-0.2
    grid_max = 1 + 3 * bandwidth
    kernel_sum = sum(
        math.exp(-(((grid_max - value) / bandwidth) ** 2) / 2) for value in (-1, 0, 1)
    )
    assert curve[0].quantity == pytest.approx(-grid_max)
    assert curve[-1] == pytest.approx(
        (199, grid_max, kernel_sum / (3 * bandwidth * math.sqrt(math.tau)))
    )


def test_load_starts_after_watermark_and_quarantines_invalid_dates(
    spark, data, tmp_path
):
    lines = [
        line(decl_date=day) for day in ("2024/12/31", "2025/1/1", "2025/2/30", None)
    ]
    lines += [line(foreign_exporter="Oxford")]
    history = [
        make_history_row(),
        make_history_row(),
        make_history_row(decl_date="2026-1-1"),
    ]
    data_dir = data(declarations=lines, import_history=history)
    output_dir = str(tmp_path / "out")
    assert [
        row.line_id
        for row in runs.load_new_batch(spark, data_dir, output_dir).collect()
    ] == [2]
    transaction = Outputs(spark, output_dir)
    assert transaction.notes == {"mark": "2024-12-31", "old_rows": 2, "new_rows": 1}
    quarantine_df = spark.read.parquet(transaction.current("quarantine")).select(
        "line_id", "reason"
    )
    assert sorted(quarantine_df.collect()) == [(3, "bad_date"), (4, "bad_date")]


def test_drift_is_normalized_by_model_days_not_importer_days(spark, data):
    history = [make_sale_row("2024-12-30", 1, indian_importer=" a")]
    history += [make_sale_row("2024-12-31", 1, indian_importer=None)]
    lines = [
        line(indian_importer="A", quantity=3),
        line(indian_importer="B", quantity=None),
    ]
    contributions_df = runs.explain_drift_by_importer(
        spark, data(declarations=lines, import_history=history)
    )
    assert sorted(row[2:] for row in contributions_df.collect()) == [
        ("", "gone", 1, 0, 5000, 0),
        ("A", "both", 1, 3, 5000, 10_000),
        ("B", "new", 0, 0, 0, 10_000),
    ]


def test_routes_count_every_line_regardless_of_file_schema(spark, data):
    def make_cells(*extra, **overrides) -> list:
        return [*map(line(**overrides).get, TRADE_HEADERS), *extra]

    extra_headers = ["印度目的港", "运输方式", "卢比总税费"]
    rows = [make_cells(" chennai", "Sea", tax) for tax in (400_000.9, 0, "none")]
    rows += [
        make_cells("CHENNAI", "SEA ", 5, total_rupees_amount=0),
        [None] * 17 + ["only a port"],
    ]
    header = [*TRADE_HEADERS.values(), *extra_headers]
    files = [
        make_archive_row("2025/a.xlsx", make_sheet([[]] * 7 + [header, *rows])),
        make_archive_row("2025/b.xlsx", make_workbook([line()])),
        make_archive_row(
            "2025/c.xlsx", make_sheet([[]] * 7 + [extra_headers, ["PORT", "AIR", 1]])
        ),
    ]
    assert sorted(import_routes_and_taxes(spark, data(workbooks=files)).collect()) == [
        (2025, "Nordal", "", "", 1, 10_000, 0, None),
        (2025, "Nordal", "CHENNAI", "SEA", 4, 40_000, 2, 0.25),
    ]
