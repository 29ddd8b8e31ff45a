"""Sample lines for manual labelling and compare analyst labels with rule-based labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.functions.dates import parse_trade_date
from coldledger.functions.numbers import total
from coldledger.operators.ordering import top_per_group
from coldledger.plans.data_folder import load_validated_declarations
from coldledger.plans.enrichment import label_compressor_lines
from coldledger.runtime import broadcast_if_small, stage
from coldledger.sources.tables import read_table


def draw_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample enriched lines, stratified by competitor and type, and add sampling weights.

    Each stratum keeps the lines with the lowest seeded hash of ``line_id``, so the sample is
    independent of row order and deterministic across task retries.
    """
    strata = ["competitor", "comp_types"]
    lines = stage(
        label_compressor_lines(*load_validated_declarations(spark, data_dir)).select(
            "line_id", *strata, "models", "detailed_description"
        )
    )
    sample_order = [F.xxhash64(F.lit(seed), "line_id"), "line_id"]
    weight = F.col("count") / F.least("count", F.lit(per_stratum))
    return (
        top_per_group(lines, strata, sample_order, per_stratum, "draw_no")
        .join(lines.groupBy(*strata).count(), strata)
        .select(*lines.columns, weight.alias("sample_weight"))
    )


def reconcile_reviewed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and rupee totals per analyst label and rule-based outcome.

    Reviewed lines have no ID, so they are matched on a composite key. Only declarations that may
    match a review are enriched, and both sides are aggregated by key before the join.
    """
    label = F.expr("IF(is_spare, 'spare', coalesce(reviewed_type, 'unlabelled'))")
    reviews = read_table(spark, data_dir, "reviewed_lines").select(
        _line_key(parse_trade_date("decl_date")),
        label.alias("hand_label"),
        "total_rupees_amount",
    )
    declarations, rules = load_validated_declarations(spark, data_dir)
    key_hashes = broadcast_if_small(
        reviews.select(F.xxhash64("key").alias("wanted")).distinct()
    )
    candidates = stage(
        declarations.filter("decl_day IS NOT NULL")
        .select("*", _line_key(F.col("decl_day")))
        .join(key_hashes, F.xxhash64("key") == F.col("wanted"), "left_semi")
    )
    labelled = label_compressor_lines(candidates, rules).select(
        "key", "line_id", "comp_types"
    )
    outcomes = (
        labelled.unionByName(candidates.select("key"), allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.coalesce(F.min_by("comp_types", "line_id"), F.lit("dropped")).alias(
                "outcome"
            )
        )
    )
    return (
        reviews.groupBy("key", "hand_label")
        .agg(
            F.count("*").alias("reviews"), F.sum("total_rupees_amount").alias("rupees")
        )
        .join(outcomes, "key", "left")
        .groupBy(
            "hand_label", F.coalesce("outcome", F.lit("no_line")).alias("rule_outcome")
        )
        .agg(
            F.sum("reviews").alias("review_count"),
            total("rupees").alias("total_rupees_amount"),
        )
    )


def _line_key(decl_date: Column) -> Column:
    """Build the composite join key. A struct is used so that null fields compare as equal."""
    description = F.upper("detailed_description").alias("text")
    return F.struct(
        decl_date.alias("day"), "hs_code", "total_rupees_amount", description
    ).alias("key")
