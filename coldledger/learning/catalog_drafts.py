"""Draft catalog rules generated from unmatched lines and analyst labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.labels import is_known_model, is_priced_per_piece
from coldledger.functions.text import extract_character_runs
from coldledger.operators.screening import filter_accepted
from coldledger.plans.data_folder import load_validated_declarations
from coldledger.plans.enrichment import prepare_lines
from coldledger.runtime import broadcast_if_small, checkpoint, stage, run_concurrently
from coldledger.sources.tables import read_table

# A model code: a letter stem for the product range, a numeric size, and optional variant letters.
_MODEL_CODE_PATTERN = "(?<![A-Z0-9])([A-Z]{2,}+)([0-9]{2,}+)([A-Z]*+)"

# A word indicates spares if at least this share of hand-labelled lines containing it are spares.
_MIN_SPARES_SHARE = 0.8


def draft_catalog_rules(
    spark: SparkSession, data_dir: str, min_lines: int = 3
) -> DataFrame:
    """Draft one catalog row per model code that recurs in a competitor's unmatched lines.

    The code becomes the model family, and its variant letters become the details if all lines
    agree on them. The type is the most frequent analyst label for the product range, falling back
    to description keywords. The spares pattern lists all words that indicate the company's
    hand-labelled spares.

    Spares rules apply company-wide, so a minimum price is only drafted together with a pattern.
    It is the median price, excluding known spares, of the company's cheapest drafted model. A line
    is then dropped only if it both matches the pattern and costs less than a typical compressor.
    """
    validated_df, rules = load_validated_declarations(spark, data_dir)
    matched_df = rules.family_matcher.match(
        prepare_lines(filter_accepted(validated_df), rules)
    )
    unmatched_df = _explode_model_families(
        _filter_known_companies(rules.spares.mark(matched_df.filter(~is_known_model())))
    )
    reviews_df = _filter_known_companies(
        prepare_lines(read_table(spark, data_dir, "reviewed_lines"), rules)
    )
    is_compressor = F.coalesce(F.array_size("hit_by") == 0, F.lit(True))
    price = F.when(
        is_priced_per_piece() & is_compressor, F.col("euros_unit_price")
    ).alias("price")
    line_columns = [
        "company",
        "stem",
        "model_family",
        "variant",
        "keyword_type",
        "total_euro_amount",
    ]
    lines_df, labels_df = run_concurrently(
        spark,
        lambda: stage(unmatched_df.select(*line_columns, price)),
        lambda: stage(
            reviews_df.select(
                "company", "match_text", "rewritten_text", "reviewed_type", "is_spare"
            )
        ),
    )

    model_stats_df = checkpoint(
        lines_df.groupBy("company", "stem", "model_family")
        .agg(
            F.expr(
                "IF(min(variant) = max(variant), nullif(min(variant), ''), NULL) model_details"
            ),
            F.expr("double(percentile_approx(price, 0.5)) AS median_price"),
            F.expr("count(*) AS unmatched_lines"),
            F.expr("coalesce(sum(total_euro_amount), 0) AS unmatched_euros"),
        )
        .filter(F.col("unmatched_lines") >= min_lines)
    )
    min_median_price = F.min(
        F.expr(f"IF(median_price > {presets.PRICE_FLOOR}, median_price, NULL)")
    )
    min_unit_price = F.when(
        F.isnotnull("spares_pattern"),
        min_median_price.over(Window.partitionBy("company")),
    )
    return (
        model_stats_df.join(
            _infer_range_types(lines_df, _explode_model_families(labels_df)),
            ["company", "stem"],
            "left",
        )
        .join(
            broadcast_if_small(_infer_spares_patterns(labels_df, min_lines)),
            "company",
            "left",
        )
        .select(
            "company",
            "model_family",
            "model_details",
            "compressor_type",
            "spares_pattern",
            min_unit_price.alias("min_unit_price"),
            "type_source",
            "median_price",
            "unmatched_lines",
            "unmatched_euros",
        )
    )


def _filter_known_companies(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumnRenamed("competitor", "company").filter(
        F.col("company") != presets.OTHER
    )


def _explode_model_families(lines_df: DataFrame) -> DataFrame:
    """Explode each line into one row per model family, setting ``variant`` if it is unambiguous."""
    code_parts = (
        F.regexp_extract_all("match_text", F.lit(_MODEL_CODE_PATTERN), group).alias(
            name
        )
        for group, name in enumerate(("stem", "size", "variant"), 1)
    )
    families_sql = "array_distinct(transform(codes, c -> struct(c.stem, c.stem || c.size AS family)))"
    variants_sql = (
        "array_distinct(filter(codes, c -> c.stem || c.size = model_family).variant)"
    )
    return (
        lines_df.withColumn("codes", F.arrays_zip(*code_parts))
        .selectExpr("*", f"inline({families_sql}) AS (stem, model_family)")
        .withColumn(
            "variant", F.expr(f"if(size({variants_sql}) = 1, {variants_sql}[0], '')")
        )
    )


def _infer_range_types(lines_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the most frequent type per company and range; any hand label overrides keywords."""
    manual_types_df = labels_df.selectExpr(
        "company", "stem", "reviewed_type AS kind", "true AS by_hand"
    )
    keyword_types_df = lines_df.selectExpr(
        "company", "stem", "keyword_type AS kind", "false AS by_hand"
    )
    type_counts_df = (
        manual_types_df.union(keyword_types_df)
        .filter("kind != ''")
        .groupBy(*manual_types_df.columns)
        .count()
    )
    return (
        type_counts_df.groupBy("company", "stem")
        .agg(F.max(F.struct("by_hand", "count", "kind")).alias("winner"))
        .selectExpr(
            "company",
            "stem",
            "winner.kind AS compressor_type",
            "IF(winner.by_hand, 'hand_labels', 'keywords') AS type_source",
        )
    )


def _infer_spares_patterns(labels_df: DataFrame, min_lines: int) -> DataFrame:
    spares_keywords_df = (
        labels_df.filter("is_spare IS NOT NULL")
        .withColumn(
            "word",
            F.explode(
                F.array_distinct(extract_character_runs("rewritten_text", "A-Z"))
            ),
        )
        .filter("length(word) >= 4")
        .groupBy("company", "word")
        .agg(F.count_if("is_spare").alias("spares"), F.count("*").alias("lines"))
        .filter(f"spares >= {min_lines} AND spares >= {_MIN_SPARES_SHARE} * lines")
    )
    alternation = F.array_join(F.sort_array(F.collect_list("word")), "|")
    pattern = F.format_string(r"\b(%s)\b", alternation)
    return spares_keywords_df.groupBy("company").agg(pattern.alias("spares_pattern"))
