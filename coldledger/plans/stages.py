"""Run each enrichment stage in isolation to inspect its effect on every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.functions.dates import parse_trade_date
from coldledger.functions.labels import (
    is_sold_by_weight,
    meets_price_floor,
    consolidate_type,
)
from coldledger.functions.numbers import total
from coldledger.operators.matching import MATCH_COLUMNS
from coldledger.operators.phrases import with_competitor
from coldledger.operators.quantiles import medians
from coldledger.operators.rates import euro_amounts, with_rate
from coldledger.operators.screening import (
    REJECTION_REASONS,
    filter_accepted,
    filter_rejected,
    validate_lines,
)
from coldledger.operators.weights import WEIGHT_GROUP_KEYS
from coldledger.plans.data_folder import (
    load_prepared_declarations,
    load_validated_declarations,
)
from coldledger.plans.enrichment import STANDARD_POLICY, prepare_lines, enrich, label
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import checkpoint, run_concurrently
from coldledger.sinks.outputs import Outputs
from coldledger.sources.tables import read_table

STAGE_NAMES = (
    "read",
    "dated",
    "not_car",
    "rated",
    "positive",
    "in_catalog",
    "not_spares",
    "above_floor",
)


def screen_declarations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each line's date and status, quarantine rejected lines and report counts by status."""
    rates = Rulebook.in_folder(spark, data_dir).rates
    validated = validate_lines(read_table(spark, data_dir, "declarations"), rates)
    with Outputs.of(spark, "screening", output_dir) as outputs:
        _, counts = run_concurrently(
            spark,
            lambda: outputs.write_table(
                "quarantine", filter_rejected(validated, REJECTION_REASONS)
            ),
            validated.groupBy("status").count().collect,
        )
        outputs.report(
            lines_by_status=dict.fromkeys(("ok", *REJECTION_REASONS), 0) | dict(counts)
        )
    return validated.selectExpr("line_id", "decl_day AS decl_date", "status")


def convert_to_euros(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert amounts to euros at the daily exchange rate and report dates with no rate."""
    rates = Rulebook.in_folder(spark, data_dir).rates
    lines = read_table(spark, data_dir, "declarations")
    parsed_date = parse_trade_date("decl_date")
    daily_counts = lines.groupBy("decl_date").agg(F.count("*").alias("line_count"))
    missing_rates = (
        with_rate(daily_counts, rates, parsed_date)
        .filter("usd_per_eur IS NULL")
        .drop("usd_per_eur")
    )
    with Outputs.of(spark, "conversion", output_dir) as outputs:
        outputs.write_csv(
            "dates_without_rate",
            missing_rates.withColumn("is_valid", F.isnotnull(parsed_date)),
        )
    converted = with_rate(lines, rates, parsed_date).withColumns(euro_amounts())
    return converted.select("line_id", "usd_per_eur", *schemas.EUROS)


def classify_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's competitor and the alias that matched."""
    aliases = Rulebook.in_folder(spark, data_dir).aliases
    lines = with_competitor(read_table(spark, data_dir, "declarations"), aliases)
    return lines.select("line_id", "foreign_exporter", "competitor", "alias_id")


def prepare_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's keyword type and its text after per-manufacturer replacements."""
    lines, _ = load_prepared_declarations(spark, data_dir)
    return lines.select(
        "line_id", "competitor", "keyword_type", "rewritten_text", "match_text"
    )


def exclude_spares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return catalog companies' accepted lines, excluding spares, and report invalid patterns."""
    validated, rules = load_validated_declarations(spark, data_dir)
    with Outputs.of(spark, "spares", output_dir) as outputs:
        outputs.write_csv("invalid_patterns", rules.spares.invalid)
    non_spares = rules.spares.exclude(prepare_lines(filter_accepted(validated), rules))
    return non_spares.select("line_id", "competitor", "euros_unit_price")


def match_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each line to the longest of its manufacturer's catalog families found in its text."""
    lines, rules = load_prepared_declarations(spark, data_dir, "family_matcher")
    return rules.family_matcher.match(lines).select(
        "line_id", "competitor", *MATCH_COLUMNS
    )


def match_models_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each line on the last token that identifies a model and is not in the lexicon."""
    lines, rules = load_prepared_declarations(spark, data_dir, "token_matcher")
    return rules.token_matcher.match(lines).select(
        "line_id", "competitor", *MATCH_COLUMNS
    )


def consolidate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's catalog type, keyword type and consolidated type."""
    lines, rules = load_prepared_declarations(spark, data_dir, "family_matcher")
    final_type = consolidate_type("catalog_type", "keyword_type").alias("comp_types")
    matched = rules.family_matcher.match(lines)
    return matched.select("line_id", "catalog_type", "keyword_type", final_type)


def weight_quantity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """For lines sold by weight, return the imputed medians and counts meeting the price floor."""
    counts = checkpoint(
        label(*load_validated_declarations(spark, data_dir))
        .filter(is_sold_by_weight())
        .groupBy(*WEIGHT_GROUP_KEYS, "quantity")
        .agg(
            F.count("*").alias("count"),
            F.count_if(meets_price_floor(STANDARD_POLICY.floor_exempt_units)).alias(
                "kept"
            ),
        )
    )
    return (
        counts.groupBy(*WEIGHT_GROUP_KEYS)
        .agg(
            F.sum("count").alias("weight_lines"),
            total(F.expr("quantity * count")).alias("declared_quantity"),
            F.sum("kept").alias("kept_lines"),
        )
        .join(
            medians(counts, WEIGHT_GROUP_KEYS, "quantity", "median_quantity"),
            WEIGHT_GROUP_KEYS,
            "left",
        )
        .select(
            *WEIGHT_GROUP_KEYS,
            "weight_lines",
            "declared_quantity",
            "median_quantity",
            "kept_lines",
        )
    )


def enrich_declarations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich all declarations in one batch, quarantining lines with no date or exchange rate."""
    validated, rules = load_validated_declarations(spark, data_dir)
    with Outputs.of(spark, "enrichment", output_dir) as outputs:
        enriched, *_ = run_concurrently(
            spark,
            lambda: enrich(validated, rules),
            lambda: outputs.write_table("quarantine", filter_rejected(validated)),
            lambda: outputs.write_csv("invalid_patterns", rules.spares.invalid),
        )
    return enriched.selectExpr("line_id", *schemas.ENRICHED)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count and dollar amount remaining after each filter, in a single pass."""
    validated, rules = load_validated_declarations(spark, data_dir)
    flagged = rules.spares.mark(
        prepare_lines(validated.withColumns(euro_amounts()), rules)
    )
    status = F.col("status")
    stages_passed = (
        F.when(status != "ok", F.array_position(F.lit(list(REJECTION_REASONS)), status))
        .when(F.isnull("hit_by"), STAGE_NAMES.index("in_catalog"))
        .when(F.size("hit_by") > 0, STAGE_NAMES.index("not_spares"))
        .when(
            ~meets_price_floor(STANDARD_POLICY.floor_exempt_units),
            STAGE_NAMES.index("above_floor"),
        )
        .otherwise(len(STAGE_NAMES))
    )
    totals_by_last_stage = flagged.groupBy(stages_passed.alias("passed")).agg(
        F.count("*").alias("lines"), F.sum("total_dollar_amount").alias("dollars")
    )
    stage_metrics = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage_name).alias("stage_name"),
            total(F.expr(f"IF(passed >= {stage_no}, lines, 0)")).alias("lines_left"),
            total(F.expr(f"IF(passed = {stage_no - 1}, lines, 0)")).alias(
                "lines_dropped"
            ),
            total(F.expr(f"IF(passed >= {stage_no}, dollars, 0)")).alias(
                "dollars_left"
            ),
        )
        for stage_no, stage_name in enumerate(STAGE_NAMES, 1)
    )
    return totals_by_last_stage.agg(F.array(*stage_metrics).alias("stages")).select(
        F.inline("stages")
    )
