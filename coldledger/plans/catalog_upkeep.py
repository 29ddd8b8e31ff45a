"""Maintenance reports for the manually curated catalog: rule usage and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.labels import is_known_model, format_model_label
from coldledger.functions.numbers import total, sum_if
from coldledger.functions.text import extract_character_runs
from coldledger.operators.cover import greedy_cover
from coldledger.operators.matching import get_single_token_makers, tokenize_match_text
from coldledger.operators.near_copies import find_similar_texts
from coldledger.operators.screening import filter_accepted
from coldledger.operators.spares import prepare_spares_rules
from coldledger.operators.typos import join_similar_words
from coldledger.plans.data_folder import (
    load_prepared_declarations,
    load_validated_declarations,
)
from coldledger.plans.enrichment import prepare_lines
from coldledger.runtime import broadcast_if_small
from coldledger.sources.tables import read_table, rebalance_scan


def catalog_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rules and matching history rows per company and model family."""
    catalog = read_table(spark, data_dir, "model_catalog")
    rules = catalog.filter("company IS NOT NULL AND model_family != ''")
    rule_counts = rules.groupBy(
        F.col("company").alias("competitor"),
        "model_family",
        format_model_label(F.col("model_family"), F.col("model_details")).alias(
            "models"
        ),
    ).agg(F.count("*").alias("rules"))
    history = read_table(spark, data_dir, "import_history")
    shipment_counts = history.groupBy("competitor", "models").count()
    return (
        rule_counts.join(shipment_counts, ["competitor", "models"], "left")
        .groupBy("competitor", "model_family")
        .agg(F.sum("rules").alias("rule_count"), total("count").alias("row_count"))
    )


def compare_matchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the longest-family and token matchers disagree, and the amount affected."""
    lines, rules = load_prepared_declarations(
        spark, data_dir, "family_matcher", "token_matcher"
    )
    passthrough_cols = ["line_id", "competitor", "match_text", "total_dollar_amount"]
    family_matches = rules.family_matcher.match(lines).selectExpr(
        *passthrough_cols, "models AS longest_model"
    )
    return (
        rules.token_matcher.match(family_matches)
        .filter("models != longest_model")
        .groupBy("competitor", "longest_model", F.col("models").alias("token_model"))
        .agg(
            F.count("*").alias("line_count"),
            total("total_dollar_amount").alias("total_dollar_amount"),
            F.min("line_id").alias("example_line_id"),
        )
    )


def catalog_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each model rule matches and ranks first; flag unused and shadowed rules."""
    lines, rules = load_prepared_declarations(spark, data_dir, "family_matcher")
    usage = (
        rules.family_matcher.all_matches(lines)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("matched_lines"),
            F.expr("count_if(place = 0) AS won_lines"),
        )
    )
    return _join_rule_metrics(rules.catalog, usage).selectExpr(
        "*",
        """CASE WHEN matched_lines = 0 THEN 'unused'
                WHEN won_lines = 0 THEN 'shadowed'
                ELSE 'used' END AS rule_status""",
    )


def spares_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each spares rule excludes, and the lines and euros that only it excludes."""
    validated, rules = load_validated_declarations(spark, data_dir)
    impact = (
        rules.spares.mark(prepare_lines(filter_accepted(validated), rules))
        .groupBy("hit_by")
        .agg(F.count("*").alias("lines"), F.sum("total_euro_amount").alias("euros"))
        .selectExpr(
            "*", "size(hit_by) = 1 AS is_sole", "explode_outer(hit_by) AS rule_id"
        )
        .groupBy("rule_id")
        .agg(
            F.sum("lines").alias("hit_lines"),
            sum_if(F.col("is_sole"), "lines").alias("sole_lines"),
            sum_if(F.col("is_sole"), "euros").alias("sole_euros"),
        )
    )
    return _join_rule_metrics(
        prepare_spares_rules(rules.catalog).filter("spares_kind != 'none'"), impact
    )


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens evaluated by the token matcher per competitor, excluding lexicon words."""
    lines, rules = load_prepared_declarations(spark, data_dir)
    return (
        lines.filter(F.col("competitor") != presets.OTHER)
        .join(
            broadcast_if_small(get_single_token_makers(rules.maker_rules)),
            "competitor",
            "left",
        )
        .select(
            "competitor",
            F.explode(F.array_remove(tokenize_match_text(), "")).alias("token"),
        )
        .groupBy("competitor", "token")
        .agg(F.count("*").alias("occurrences"))
        .join(broadcast_if_small(rules.lexicon), F.expr("token = word"), "left_anti")
    )


def fuzzy_lexicon_words(
    spark: SparkSession, data_dir: str, threshold: int = 80
) -> DataFrame:
    """Find description tokens that are misspelt lexicon words rather than model codes."""
    words = (
        read_table(spark, data_dir, "lexicon")
        .select(F.lower("word").alias("word"))
        .distinct()
    )
    vocabulary = (
        rebalance_scan(read_table(spark, data_dir, "declarations"))
        .select(
            F.explode(
                extract_character_runs(F.lower("detailed_description"), "a-z")
            ).alias("token")
        )
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    # A token already in the lexicon is its own best match, so it is filtered out.
    return (
        join_similar_words(vocabulary, words, threshold)
        .groupBy("token", "occurrences")
        .agg(F.min(F.struct(-F.col("similarity"), "word", "similarity")).alias("best"))
        .filter("best.word != token")
        .selectExpr(
            "token", "best.word AS closest_word", "best.similarity", "occurrences"
        )
    )


def pick_catalog_additions(
    spark: SparkSession, data_dir: str, max_stems: int = 10
) -> DataFrame:
    """Greedily select the code stems covering the most unknown-model shipments per competitor."""
    pattern = F.lit("(?<![A-Z0-9])([A-Z]{2,}+)[0-9]")
    unknown = read_table(spark, data_dir, "import_history").filter(
        F.isnotnull("competitor") & (F.col("models") == presets.UNKNOWN_MODEL)
    )
    stems = unknown.withColumn(
        "items", F.regexp_extract_all(F.upper("detailed_description"), pattern)
    )
    return greedy_cover(stems, "competitor", max_stems).withColumnRenamed(
        "item", "stem"
    )


def similar_known_descriptions(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Suggest models for unmatched descriptions using near-duplicates from the same competitor."""
    history = (
        read_table(spark, data_dir, "import_history")
        .filter("competitor IS NOT NULL AND detailed_description IS NOT NULL")
        .selectExpr("competitor", "detailed_description AS text", "models")
    )
    unknown = (
        history.filter(F.col("models") == presets.UNKNOWN_MODEL)
        .drop("models")
        .distinct()
    )
    known = (
        history.filter(is_known_model())
        .groupBy("competitor", F.col("text").alias("partner"))
        .agg(F.min("models").alias("suggested_model"))
    )
    return find_similar_texts(unknown, known, ["competitor"], threshold).selectExpr(
        "competitor",
        "text AS detailed_description",
        "partner AS partner_description",
        "similarity",
        "suggested_model",
    )


def _join_rule_metrics(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join metrics to every catalog rule, filling missing values with 0."""
    return (
        catalog.select("rule_id", "company").join(metrics, "rule_id", "left").fillna(0)
    )
