"""Enrichment edge cases with hand-computed expected results."""

import random
import string
from datetime import date

import pytest
from pyspark.errors import PySparkException

from coldledger.functions.patterns import MAX_PRECOMPILED_PATTERNS
from coldledger.operators.matching import LongestFamilyMatcher
from coldledger.operators.phrases import with_competitor
from coldledger.operators.rates import daily_rates
from coldledger.plans import stages
from coldledger.plans.enrichment import prepare_lines
from coldledger.plans.rulebook import Rulebook
from coldledger.sinks.outputs import Outputs
from coldledger.sources.csv_files import read_csv
from coldledger.sources.rule_files import RuleFiles
from coldledger.sources.tables import read_table
from tests.helpers import collect_column, line


def make_exporter_line(
    exporter: str | None, description: str | None, **overrides
) -> dict:
    return line(
        foreign_exporter=exporter, detailed_description=description, **overrides
    )


def test_screening_reports_first_failure_and_quarantines_rows(spark, data, tmp_path):
    cases = [
        ("ok", line(decl_date="2025/01/06", foreign_exporter=None, quantity=None)),
        ("bad_date", line(decl_date="2025/2/29", foreign_exporter="Volvo")),
        ("bad_date", line(decl_date="２０２５/1/6")),
        ("bad_date", line(decl_date="0000/1/6")),
        ("car_maker", line(decl_date="2052/1/1", foreign_exporter="Oxford Cooling")),
        ("no_rate", line(decl_date="2025/7/1", quantity=0)),
        ("bad_quantity", line(decl_date="2025/6/30", quantity=0)),
    ]
    folder = data(declarations=[row for _, row in cases])
    screened_df = stages.screen_declarations(spark, folder, str(tmp_path / "out"))
    assert collect_column(screened_df, "status") == [status for status, _ in cases]
    outputs = Outputs(spark, str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(outputs.current("quarantine"))
    assert collect_column(quarantine_df, "decl_date") == [
        row["decl_date"] for _, row in cases[1:]
    ]
    assert outputs.notes["lines_by_status"]["bad_date"] == 3


def test_euro_conversion_uses_double_division_and_truncates(spark, data, tmp_path):
    amounts = [
        ("2025/2/28", 110),
        ("2025/3/1", 101),
        ("2025/3/2", -101),
        ("2023/12/1", 7),
    ]
    lines = [line(decl_date=day, total_dollar_amount=usd) for day, usd in amounts]
    folder = data(declarations=[*lines, line(decl_date="2023/11/30")])
    converted_df = stages.convert_to_euros(spark, folder, str(tmp_path / "out"))
    assert collect_column(converted_df, "total_euro_amount") == [99, 80, -80, 7, None]
    report_path = Outputs(spark, str(tmp_path / "out")).current("dates_without_rate")
    assert read_csv(spark, report_path).collect() == [("2023/11/30", "1", "true")]


def test_fills_rate_gaps_per_series(spark):
    quotes = [("a", 1, None), ("a", 3, 2.0), ("b", 2, 5.0), ("b", 3, -1.0)]
    rates_df = spark.createDataFrame(
        [(series, date(2025, 1, day), rate) for series, day, rate in quotes],
        "series string, rate_date date, usd_per_eur double",
    )
    filled = sorted(daily_rates(rates_df, ["series"]).collect())
    assert [row.usd_per_eur for row in filled] == [2.0, 2.0, 2.0, 5.0, 5.0]
    with pytest.raises(PySparkException, match="Repeated rate date 2025-01-03"):
        daily_rates(rates_df).collect()


def test_longest_family_and_token_matcher_edge_cases(spark, data):
    cases = [
        ("Vortag", "screw comp vqz95", "VQZ", "VQZ"),
        ("Vortag", "VQW65", "VQ", "VQ"),
        ("Vortag", "4 WES-3", "4...WES", "4...WES"),
        ("Vortag", "WES 4WES", "Unknown_Model", "Unknown_Model"),
        ("Vortag", "open compressor x", "COMPRESSOR_X", "COMPRESSOR_X"),
        ("Nordal", "ZJ144TC", "ZJ...TC", "ZJ"),
        ("Nordal", "ZJ190 TC", "ZJ...TC", "ZJ"),
        ("Nordal", "TC ZJ160TC", "ZJ", "ZJ"),
        ("Nordal", "VMV300\xa0QD120", "VMV300", "QD"),
        ("Nordal", None, "Unknown_Model", "Unknown_Model"),
        ("Tavo", "model", "OD", "Unknown_Model"),
        ("Tavo", "XJ1 model", "XJ", "XJ"),
        ("Tavo", "XJ1 models", "XJ", "OD"),
        ("P & Q (UK)", "TC", "Unknown_Model", "Unknown_Model"),
        ("Okiruna", "VQZ95", "Unknown_Company", "Unknown_Model"),
        (None, "VQZ95", "Unknown_Company", "Unknown_Company"),
    ]
    folder = data(declarations=[make_exporter_line(*case[:2]) for case in cases])
    assert collect_column(stages.match_models(spark, folder), "models") == [
        case[2] for case in cases
    ]
    token_matched_df = stages.match_models_by_token(spark, folder)
    assert collect_column(token_matched_df, "models") == [case[3] for case in cases]


def test_matches_injected_models_and_ignores_noise(spark, folders):
    catalog_df = read_table(spark, folders["sample"], "model_catalog")
    rules = catalog_df.filter("company IS NOT NULL AND model_family != ''").collect()
    initials = {
        text[0] for r in rules for text in (r.model_family, r.model_details) if text
    }
    rng = random.Random(1)
    letters = sorted(set(string.ascii_uppercase) - initials)

    def noise(max_length: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(0, max_length)))

    cases = []
    for rule in rules:
        model_text = (
            noise(5)
            + rule.model_family
            + noise(5)
            + (rule.model_details or "")
            + noise(5)
        )
        cases += [(rule.company, model_text, True), (rule.company, noise(15), False)]
    lines_df = spark.createDataFrame(
        cases, "competitor string, match_text string, planted boolean"
    )
    matched = LongestFamilyMatcher(catalog_df).match(lines_df).collect()
    assert len(matched) == len(cases)
    assert all((row.models != "Unknown_Model") == row.planted for row in matched)


@pytest.mark.parametrize("job", [stages.match_models, stages.match_models_by_token])
def test_catalog_without_families_yields_unknown_model(spark, data, job):
    folder = data(
        declarations=[line()], model_catalog=[{}, {"company": "Nordal"}], maker_rules=[]
    )
    assert collect_column(job(spark, folder), "models") == ["Unknown_Model"]


def test_matches_model_at_end_of_long_description(spark, data):
    folder = data(
        declarations=[
            make_exporter_line("Nordal", "serial 1234567, " * 20_000 + "vmv300")
        ]
    )
    assert collect_column(stages.match_models(spark, folder), "models") == ["VMV300"]
    assert collect_column(stages.match_models_by_token(spark, folder), "models") == [
        "VMV300"
    ]


def test_spares_exclusion_edge_cases(spark, data, tmp_path):
    cases = [
        ("Vortag", "gasket set", 1499, False),
        ("Vortag", "gasket set", 1500, True),
        ("Vortag", "gasket set", None, True),
        ("Vortag", "VQZ95", 100, True),
        ("Vortag", "shaft seal kit", 9999, False),
        ("Vortag", "sealed unit", 1, True),
        ("Brekka", "BQ22", 300, False),
        ("Brekka", "BQ22", None, False),
        ("Brekka", "seal (kit", 301, True),
        ("Nordal", "spare QD120", 99_999, False),
        ("Tavo", "spare kit", 1, True),
        ("Okiruna", "unit", 5000, False),
    ]
    folder = data(
        declarations=[
            make_exporter_line(name, text, usd_unit_price=price)
            for name, text, price, _ in cases
        ]
    )
    line_ids = collect_column(
        stages.exclude_spares(spark, folder, str(tmp_path / "out")), "line_id"
    )
    assert line_ids == [line_id for line_id, case in enumerate(cases, 1) if case[-1]]
    report_path = Outputs(spark, str(tmp_path / "out")).current("invalid_patterns")
    assert read_csv(spark, report_path).collect() == [("6", "Brekk", "SEAL (KIT")]


def test_handles_rule_tables_too_large_to_inline(spark, data):
    patterns = [rf"PART{number}\b" for number in range(2 * MAX_PRECOMPILED_PATTERNS)]
    patterns.append("|".join(f"ITEM{number}X" for number in range(600)))
    catalog = [
        {"company": "Nordal", "model_family": "QD", "spares_pattern": p}
        for p in patterns
    ]
    aliases = [(n, "Nordal", f"BRANCH {n}.") for n in range(1000)]
    descriptions = ["QD part0", "QD part99", "QD item599x", "QD part999"]
    lines = [make_exporter_line("Branch 200.", text) for text in descriptions]
    folder = data(declarations=lines, model_catalog=catalog, competitor_aliases=aliases)
    assert collect_column(stages.enrich_declarations(spark, folder), "line_id") == [4]


def test_conflicting_types_are_concatenated(spark, data):
    cases = [
        ("Nordal", "screw QD1", "Scroll"),
        ("Nordal", "screw recip", "Recip"),
        ("Nordal", "unit", "Unknown Type"),
        ("Tavo", "scroll XJ1", "Unknown Type"),
        ("Brekka", "38817", "Unknown Type"),
        ("Merca", "rotary KB2", "ACPRotary"),
        ("Nordal", "screw VMV300", "CentrifugalScrew"),
    ]
    types_df = stages.consolidate_types(
        spark,
        data(declarations=[make_exporter_line(name, text) for name, text, _ in cases]),
    )
    assert collect_column(types_df, "comp_types") == [case[-1] for case in cases]


def test_weight_medians_are_computed_before_price_filter(spark, data):
    cases = [
        ("KGS", 10, 5),
        ("KGS ", 15, 5),
        ("kgs", 99, 91),
        ("NOS", 1, 90),
        (None, 1, 90),
    ]
    lines = [
        line(quantity_units=u, quantity=q, usd_unit_price=price)
        for u, q, price in cases
    ]
    lines += [line(quantity_units="KGS ", quantity=None, usd_unit_price=None)]
    enriched_df = stages.enrich_declarations(spark, data(declarations=lines))
    quantities = dict(enriched_df.select("line_id", "quantity").collect())
    assert quantities == {1: 12.5, 3: 99, 6: 12.5}


def test_rulebook_defaults_to_built_in_rules(spark):
    rules = Rulebook(spark, RuleFiles("unused", "unused"))
    # Synthetic exporter names that contain built-in aliases.
    exporters = [
        "Siam Daikin Sales",
        "GEA Bock Works",
        "GEA Refrigeration Bock",
        "Comercial Sur",
    ]
    df = spark.createDataFrame(
        [(line_id, name, "x14456 a") for line_id, name in enumerate(exporters)],
        "line_id int, foreign_exporter string, detailed_description string",
    )
    competitors = collect_column(with_competitor(df, rules.aliases), "competitor")
    assert competitors == ["Daikin", "Bock", "GEA", "Hanbell"]
    assert collect_column(prepare_lines(df, rules), "match_text")[:2] == [
        "X14456 A",
        "X HG 56 A",
    ]
    assert rules.lexicon.count() == 7
