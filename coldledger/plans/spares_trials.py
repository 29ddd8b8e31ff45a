"""Evaluate spare-part patterns against lines and manual labels before adding them to the rules."""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.functions.patterns import PatternMatcher
from coldledger.plans.enrichment import prepare_lines
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import checkpoint
from coldledger.sinks.outputs import Outputs
from coldledger.sources.tables import read_table, rebalance_scan

log = logging.getLogger(__name__)

# Default candidate patterns: SEAL followed by KIT (possibly across newlines), KIT with no
# preceding WITH, and SEAL.
DEFAULT_PROPOSALS = (r"SEAL(.|\n)*KIT", r"^((?!WITH)(.|\n))*KIT", r"(S)E(?<=\1E)AL")

PATTERNS_PER_PASS = 200


def trial_spares_patterns(
    spark: SparkSession,
    data_dir: str,
    proposals: Iterable[str] = DEFAULT_PROPOSALS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count matches per competitor for catalog and proposed patterns, and report invalid ones."""
    evaluation = evaluate_patterns(
        rebalance_scan(read_table(spark, data_dir, "declarations")),
        read_table(spark, data_dir, "reviewed_lines"),
        Rulebook.in_folder(spark, data_dir),
        proposals,
    )
    invalid_patterns = evaluation.filter("NOT is_valid").groupBy("spares_pattern")
    with Outputs.of(spark, "trial", output_dir) as outputs:
        outputs.write_csv(
            "invalid_patterns", invalid_patterns.agg(F.max("in_use").alias("in_use"))
        )
    return evaluation


def evaluate_patterns(
    lines: DataFrame,
    reviews: DataFrame,
    rules: Rulebook,
    proposals: Iterable[str],
    patterns_per_pass: int = PATTERNS_PER_PASS,
) -> DataFrame:
    """Return one row per catalog or proposed pattern and competitor in the lines or reviews.

    ``matched_lines`` counts the lines matching the pattern. ``spares_caught``, ``spares_missed``
    and ``compressors_hit`` count true positives, false negatives and false positives among the
    reviews, ignoring unlabeled ones. ``in_use`` indicates whether the competitor already uses the
    pattern. Text preprocessing and matching share the main pipeline's code, but dates and prices
    are ignored. Invalid patterns are logged and match nothing; empty patterns are skipped.

    Descriptions are not shuffled. They are scanned once per ``patterns_per_pass`` patterns.
    """
    spark = rules.spark
    input_cols = ["foreign_exporter", "detailed_description"]
    combined = lines.selectExpr(
        *input_cols, "true AS is_line", "boolean(NULL) AS is_spare"
    ).union(reviews.selectExpr(*input_cols, "false", "is_spare"))
    descriptions = prepare_lines(combined, rules.preload("aliases", "replacements"))

    proposed_patterns = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(["", *proposals]))
    )
    patterns = (
        rules.catalog.select("spares_pattern")
        .union(proposed_patterns)
        .filter("spares_pattern != ''")
    )
    batches = batched(
        (pattern for (pattern,) in patterns.distinct().toLocalIterator()),
        patterns_per_pass,
    )
    counts = [checkpoint(_count_hits(descriptions, batch)) for batch in batches] or [
        _count_hits(descriptions, ())
    ]

    join_keys = ["spares_pattern", "competitor"]
    active_patterns = rules.catalog.selectExpr(
        "spares_pattern", "company AS competitor", "true AS in_use"
    )
    return (
        reduce(DataFrame.union, counts)
        .join(active_patterns.distinct(), join_keys, "left")
        .fillna(False, "in_use")
        .select(
            *join_keys,
            "is_valid",
            "in_use",
            *counts[0].drop(*join_keys, "is_valid").columns
        )
    )


def _count_hits(descriptions: DataFrame, patterns: Sequence[str]) -> DataFrame:
    matcher = PatternMatcher(patterns)
    text_col = F.col("rewritten_text")
    pattern_col = F.col("spares_pattern")
    for invalid_pattern in matcher.invalid:
        log.warning(
            "This spares pattern is invalid and hits nothing: %r", invalid_pattern
        )
    pattern_array = F.lit(list(patterns)).cast("array<string>")
    return (
        matcher.prepare(descriptions, text_col, matcher.left_to_python(pattern_array))
        .withColumn("spares_pattern", F.explode(pattern_array))
        .withColumn("is_hit", matcher.match(text_col, pattern_col))
        .groupBy("spares_pattern", "competitor")
        .agg(
            matcher.is_valid(pattern_col).alias("is_valid"),
            F.expr("count_if(is_hit AND is_line) AS matched_lines"),
            F.expr("count_if(is_hit AND is_spare) AS spares_caught"),
            F.expr("count_if(NOT is_hit AND is_spare) AS spares_missed"),
            F.expr("count_if(is_hit AND NOT is_spare) AS compressors_hit"),
        )
    )
