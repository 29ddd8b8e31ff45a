"""Tests that spares patterns follow Python regex semantics in every job and for any text length.

All descriptions and patterns are synthetic test data.
"""

import random
import sys
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from coldledger.functions import patterns as spelling
from coldledger.functions.patterns import (
    MAX_PRECOMPILED_PATTERNS,
    PatternMatcher,
    compiled,
    to_java,
)
from coldledger.operators.spares import SparesRules
from coldledger.plans import maintenance, stages
from coldledger.plans.rulebook import Rulebook
from coldledger.plans.spares_trials import (
    DEFAULT_PROPOSALS,
    trial_spares_patterns,
    evaluate_patterns,
)
from coldledger.runtime import run_concurrently
from coldledger.sources.tables import read_table
from coldledger.streaming import replay
from tests.helpers import collect_column, make_history_row, line
from tests.test_plans import get_query_plan

SIMPLE_PATTERNS = [
    "KIT|O-RING",
    r"\bKIT\b",
    "^A.*T$",
    r"KIT\Z",
    "KIT$",
    r"M\d{1,2}X",
    "(A|O)-?(RING)?",
]
SIMPLE_PATTERNS += [r"[^\w\s-]", r"A.*?\S+T", r"\(KIT\.\)"]
COMPLEX_PATTERNS = [
    r"(?P<x>\d)(?P=x)",
    r"M\d{,2}X",
    "(?i)kit",
    "(?P<part_no>KIT)",
    "KIT(?#spares)",
]
COMPLEX_PATTERNS += [
    "KIT{",
    "[[]KIT",
    "(?#all)",
    "(?x) K I T  # spaced",
    "[A&&K]IT",
    r"(Ä)?(?(1)KIT|O-)",
]
COMPLEX_PATTERNS += [
    r"(?<=(?:A |O-){1})[KR]",
    r"(?a)\bKIT",
    r"[^\W\d]\s",
    "(?m)^T$",
    "(?s)A.T",
    r"\B",
]
COMPLEX_PATTERNS += [
    r"\N{DIGIT ONE}\061",
    r"\v",
    r"(A)X(?<=\1X)",
    "(A𠀀|X)+T",
    *DEFAULT_PROPOSALS,
]
INVALID_PATTERNS = ["(", "*A", "[B-A]", r"\p{L}", "(?<x>A)", "A{99999999999999999999}"]
SAMPLE_TEXTS = [
    "A KIT",
    "ÄKIT",
    "KITS",
    "A\rT",
    "A\nT",
    "11",
    "M٣X",
    "O-RING",
    "",
    "A KIT\n",
    "KIT{",
]
SAMPLE_TEXTS += ["[KIT", "A\x1cT", "𠀀KIT", "(KIT.)", "TAX", "A" + "X𠀀" * 4000 + "T"]
SAMPLE_TEXTS += ["SEAL" + " RING\n" * 20_000 + "KIT"]


def matches_python_regex(pattern: str, text: str) -> bool:
    return bool(compiled(pattern) and compiled(pattern).search(text))


@pytest.mark.parametrize("are_listed", [True, False])
def test_pattern_matcher_follows_python_regex_semantics(spark, are_listed):
    patterns = SIMPLE_PATTERNS + COMPLEX_PATTERNS + INVALID_PATTERNS
    assert list(filter(to_java, patterns)) == SIMPLE_PATTERNS
    matcher = PatternMatcher(patterns if are_listed else None)
    text_col = F.col("text")
    texts_df = spark.createDataFrame(enumerate(SAMPLE_TEXTS), "number int, text string")
    prepared_df = matcher.prepare(
        texts_df, text_col, matcher.left_to_python(F.lit(patterns))
    )
    pattern_col = F.col("pattern")
    result_df = prepared_df.withColumn("pattern", F.explode(F.lit(patterns))).select(
        "number",
        pattern_col,
        matcher.is_valid(pattern_col),
        matcher.match(text_col, pattern_col),
    )
    assert set(result_df.collect()) == {
        (
            index,
            pattern,
            pattern not in INVALID_PATTERNS,
            matches_python_regex(pattern, SAMPLE_TEXTS[index]),
        )
        for index, pattern in product(range(len(SAMPLE_TEXTS)), patterns)
    }


def test_java_translations_of_random_patterns_match_python(spark):
    rng = random.Random(0)
    tokens = [*"AAB1 .^$|()*+?-&#Ä𠀀\n", "(?:", ")?", "{2}", "{0,2}"]
    tokens += ["[A-C]", "[^A]", "[.,-]", "[ -]", r"[^\d\s]", r"[\w-]", "[0-Z]"]
    tokens += [rf"\{char}" for char in "bAZdswDSWnt.-(\\ Ä𠀀"]
    patterns = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(6000)}
    translations = [
        (pattern, java) for pattern in sorted(patterns) if (java := to_java(pattern))
    ]
    alphabet = "AAB1٣²_ .-&#(\\\n\r\t\x1c\x85\xa0Ä́𠀀🙂"
    texts = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(150)}
    )
    assert len(translations) > 2000

    patterns_df = spark.createDataFrame(translations, "pattern string, java string")
    matches_col = F.filter(F.lit(texts), lambda text: F.regexp_like(text, "java"))
    for pattern, matches in patterns_df.select("pattern", matches_col).collect():
        assert matches == [
            text for text in texts if matches_python_regex(pattern, text)
        ], pattern


def test_character_classes_match_python_regardless_of_jvm_unicode_version(spark):
    chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isprintable() or char < "一"
    ]
    patterns = [r"\w", r"\W", r"\d", r"\S", r"[^\w\s-]", r"[\d.,]", r"\b"]
    text_df = spark.range(1).select(F.lit("".join(chars)).alias("text"))
    chars_df = text_df.select(
        F.explode(F.regexp_extract_all("text", F.lit("(?s)."), 0))
    )
    matcher = PatternMatcher(patterns)
    char_col = F.col("col")
    aggs = (
        F.collect_list(F.when(matcher.match(char_col, F.lit(regex)), char_col))
        for regex in patterns
    )
    for pattern, matches in zip(patterns, chars_df.agg(*aggs).first()):
        assert (
            set(matches) ^ set(filter(compiled(pattern).search, chars)) == set()
        ), pattern


def test_character_classes_exclude_jvm_only_characters(spark, monkeypatch):
    monkeypatch.setitem(spelling._CHARACTER_CLASSES, "d", r"\p{N}")
    monkeypatch.setattr(spelling, "_members", spelling._members.__wrapped__)
    texts = ["7", "٣", "²", "½", "A"]
    patterns = [r"\d", r"\D", r"[^A\d]"]
    match_cols = (
        F.lit(text).rlike(to_java(pattern))
        for pattern, text in product(patterns, texts)
    )
    (matches,) = spark.range(1).select(F.array(*match_cols)).first()
    assert matches == [matches_python_regex(*pair) for pair in product(patterns, texts)]


def test_longest_translatable_word_boundary_pattern_runs(spark):
    pattern = "|".join(rf"\b{number}\b" for number in range(10, 38))
    assert to_java(pattern)
    numbers_df = spark.range(1000).selectExpr("string(id) AS text")
    assert (
        numbers_df.filter(
            PatternMatcher([pattern]).match(F.col("text"), F.lit(pattern))
        ).count()
        == 28
    )


def test_all_jobs_match_python_regex_on_long_descriptions(spark, data):
    patterns = [r"SEAL(.|\n)*KIT", r"(A)X(?<=\1X)"]
    padding = "RING\n" * 1600
    texts = [
        f"SEAL {padding} KIT",
        f"KIT {padding} SEAL",
        f"{padding} AX",
        f"SEAL {padding} BX",
    ]
    catalog = [{"company": "Nordal", "spares_pattern": pattern} for pattern in patterns]
    lines = [line(detailed_description=text) for text in texts]
    data_dir = data(
        model_catalog=[*catalog, {"company": "Tavo", "spares_pattern": "SPARE"}],
        declarations=[*lines, lines[0] | {"foreign_exporter": "Tavo"}],
        import_history=[make_history_row(detailed_description=text) for text in texts],
    )
    jobs = [
        stages.exclude_spares,
        stages.enrich_declarations,
        replay.stream_label_lines,
    ]
    jobs += [
        maintenance.purge_history_spares,
        partial(trial_spares_patterns, proposals=[]),
    ]
    *filtered_dfs, purge_df, trial_df = run_concurrently(
        spark, *(partial(job, spark, data_dir) for job in jobs)
    )

    assert get_query_plan(filtered_dfs[1]).count("ArrowEvalPython") == 1
    assert [collect_column(df, "line_id") for df in filtered_dfs] == [[2, 4, 5]] * 3
    assert sorted(purge_df["rule_id", "deleted_rows"].collect()) == [(1, 1), (2, 1)]
    match_counts_df = trial_df.filter("in_use AND matched_lines > 0")[
        "spares_pattern", "matched_lines"
    ]
    assert dict(match_counts_df.collect()) == dict.fromkeys(patterns, 1)


def test_reports_all_invalid_patterns_without_python_worker(spark, data, caplog):
    invalid_patterns = [f"PART({i}" for i in range(3 * MAX_PRECOMPILED_PATTERNS)]
    data_dir = data(
        model_catalog=[
            {"spares_pattern": regex} for regex in ["KIT", None, "", *invalid_patterns]
        ]
    )
    rules = SparesRules(read_table(spark, data_dir, "model_catalog"))
    assert (
        collect_column(rules.invalid, "spares_pattern", "rule_id") == invalid_patterns
    )
    assert all(repr(pattern) in caplog.text for pattern in invalid_patterns)
    assert "Python" not in get_query_plan(rules.invalid)


def test_evaluation_counts_matches_and_review_outcomes_per_pattern(spark, data):
    def make_review(
        text: str | None, is_spare: bool | None, exporter: str = "Brekka"
    ) -> dict:
        return line(
            detailed_description=text, is_spare=is_spare, foreign_exporter=exporter
        )

    reviews = [make_review("kit", True)] * 2 + [
        make_review("kit", False),
        make_review("kit", None),
    ]
    reviews += [
        make_review(None, True),
        make_review("388", False),
        make_review("kit", None, "Acme"),
    ]
    data_dir = data(
        declarations=[make_review("kit 388", None) | {"decl_date": "someday"}] * 3,
        reviewed_lines=reviews,
        model_catalog=[
            {"company": "Brekk", "spares_pattern": pattern}
            for pattern in ("KIT", "KIT", "(")
        ],
    )
    tables = (
        read_table(spark, data_dir, name) for name in ("declarations", "reviewed_lines")
    )
    result_df = evaluate_patterns(
        *tables, Rulebook.in_folder(spark, data_dir), ["(B|Q){2}", "KIT", ""], 2
    )
    assert sorted(result_df.collect()) == [
        ("(", "Brekk", False, True, 0, 0, 3, 0),
        ("(", "Other", False, False, 0, 0, 0, 0),
        ("(B|Q){2}", "Brekk", True, False, 3, 0, 3, 1),
        ("(B|Q){2}", "Other", True, False, 0, 0, 0, 0),
        ("KIT", "Brekk", True, True, 3, 2, 1, 1),
        ("KIT", "Other", True, False, 0, 0, 0, 0),
    ]


def test_evaluation_without_patterns_returns_no_rows(spark, data):
    data_dir = data(declarations=[line()], model_catalog=[])
    assert trial_spares_patterns(spark, data_dir, []).collect() == []
