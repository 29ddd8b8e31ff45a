"""Data quality checks for the history table and its labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldledger import presets, schemas
from coldledger.functions.dates import parse_iso_date, to_month_index, split_month_index
from coldledger.functions.numbers import sum_if
from coldledger.functions.text import null_to_empty
from coldledger.operators import drift
from coldledger.operators.incremental import get_latest_date
from coldledger.operators.maker_rules import filter_by_codes, filter_rules_by_kind
from coldledger.operators.ordering import top_per_group
from coldledger.operators.profiling import column_profile, rank_frequencies
from coldledger.plans.data_folder import read_dated_history
from coldledger.sources.tables import read_table, rebalance_scan


def assess_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates of unknown models and types in each competitor's shipments."""
    competitor_counts = (
        read_table(spark, data_dir, "import_history")
        .filter(F.col("competitor") != presets.OTHER)
        .groupBy("competitor")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(F.col("models") == presets.UNKNOWN_MODEL).alias("without_model"),
            F.count_if(F.col("comp_types") == presets.UNKNOWN_TYPE).alias(
                "without_type"
            ),
        )
    )
    rank_window = Window.orderBy(F.desc_nulls_last("unknown_type_ratio"), "competitor")
    return competitor_counts.selectExpr(
        "competitor",
        "shipments",
        "shipments / sum(shipments) OVER () AS shipment_share",
        "100 * without_model / shipments AS unknown_model_pct",
        "nullif(without_type, 0) / shipments AS unknown_type_ratio",
    ).withColumn("type_rank", F.row_number().over(rank_window))


def label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables for types, models, competitors and models per competitor."""
    counts = (
        read_table(spark, data_dir, "import_history")
        .groupBy("competitor", "models", "comp_types")
        .count()
        .selectExpr(
            """stack(4,
                'comp_types', '', comp_types,
                'models', '', models,
                'competitor', '', competitor,
                'competitor_models', competitor, models
            ) AS (breakdown, within_competitor, label_text)""",
            "count",
        )
        .dropna()
        .groupBy("breakdown", "within_competitor", "label_text")
        .agg(F.sum("count").alias("row_count"))
    )
    return rank_frequencies(counts, ["breakdown", "within_competitor"], "label_text")


def unexpected_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows whose type is null or not an expected value."""
    is_expected = F.col("comp_types").isin(*presets.EXPECTED_TYPES)
    return (
        read_table(spark, data_dir, "import_history")
        .filter(~is_expected | F.isnull("comp_types"))
        .select(
            "decl_date", "competitor", "models", "comp_types", "detailed_description"
        )
    )


def distrusted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows per model with a type that the manufacturer is known not to build."""
    rules = filter_rules_by_kind(
        read_table(spark, data_dir, "maker_rules"), "void_type"
    )
    invalid_types = rules.selectExpr("competitor", "find_text AS comp_types")
    return (
        read_table(spark, data_dir, "import_history")
        .groupBy("competitor", "comp_types", "models")
        .agg(F.count("*").alias("row_count"))
        .join(invalid_types, ["competitor", "comp_types"], "left_semi")
    )


def watched_model_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each distinct row for watchlist models, ignoring rows with nulls."""
    codes = filter_rules_by_kind(
        read_table(spark, data_dir, "maker_rules"), "watch_model"
    )
    history = read_table(spark, data_dir, "import_history")
    row_counts = (
        filter_by_codes(history.dropna(), codes, "models", present=True)
        .groupBy(*schemas.FLAT_HISTORY)
        .agg(F.count("*").alias("copies"))
    )
    total_count = row_counts.agg(F.sum("copies")).scalar()
    return row_counts.withColumn("row_share", F.col("copies") / total_count)


def descriptions_without_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per description that contains none of the manufacturer's known model codes."""
    codes = filter_rules_by_kind(
        read_table(spark, data_dir, "maker_rules"), "known_code"
    )
    history = read_table(spark, data_dir, "import_history").fillna(
        "", ["detailed_description"]
    )
    return (
        filter_by_codes(history, codes, "detailed_description", present=False)
        .groupBy("competitor", "detailed_description")
        .agg(F.count("*").alias("row_count"))
    )


def model_before_after(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 30)
) -> DataFrame:
    """Compare each model's shipments and earliest description before and after ``cutoff``.

    Rows on the cutoff date are excluded from both periods.
    """
    decl_date = F.col("decl_date")
    dated_description = F.struct(
        decl_date, null_to_empty("detailed_description").alias("text")
    )

    def build_aggs(suffix: str, in_period: Column) -> list[Column]:
        return [
            F.count_if(in_period).alias(f"rows_{suffix}"),
            sum_if(in_period, "total_euro_amount").alias(f"euros_{suffix}"),
            F.min(F.when(in_period, dated_description)).text.alias(
                f"first_description_{suffix}"
            ),
        ]

    return (
        read_dated_history(spark, data_dir)
        .filter("competitor IS NOT NULL AND models IS NOT NULL")
        .filter(decl_date != cutoff)
        .groupBy(*drift.MODEL_KEYS)
        .agg(
            *build_aggs("before", decl_date < cutoff),
            *build_aggs("after", decl_date > cutoff),
        )
    )


def first_shipments(
    spark: SparkSession, data_dir: str, per_model: int = 5
) -> DataFrame:
    """Return each model's earliest distinct descriptions for manual review of rule matches."""
    descriptions = (
        read_dated_history(spark, data_dir)
        .dropna(subset=[*drift.MODEL_KEYS, "detailed_description"])
        .groupBy(*drift.MODEL_KEYS, "detailed_description")
        .agg(F.min("decl_date").alias("first_date"))
    )
    order_by = ["first_date", "detailed_description"]
    return top_per_group(
        descriptions, drift.MODEL_KEYS, order_by, per_model, "wording_no"
    )


def history_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated and undated row counts, date range and report label before the next update."""
    decl_date = parse_iso_date("decl_date")
    return (
        read_table(spark, data_dir, "import_history")
        .select(decl_date.alias("day"))
        .selectExpr(
            "count(day) AS dated_rows",
            "count(*) - count(day) AS undated_rows",
            "min(day) AS first_date",
            "max(day) AS last_date",
            "month(max(day)) || '_' || year(max(day)) AS report_label",
        )
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, completeness, cardinality and range of each history column."""
    return column_profile(rebalance_scan(read_table(spark, data_dir, "import_history")))


def history_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily line count, quantity and dollar total per model used by the drift check."""
    return drift.compute_daily_totals(read_dated_history(spark, data_dir))


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline means and standard deviations used to check the next batch for drift."""
    history = read_dated_history(spark, data_dir)
    return drift.compute_baseline_stats(history, get_latest_date(history))


def drift_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models that the drift check would have flagged in each past month.

    Each daily total is exploded into its own month's batch and the following months' baselines,
    so all months are checked in one aggregation.
    """
    agg_exprs = [
        F.expr("count_if(age = 0) > 0 AND count_if(age > 0) > 1 AS is_compared")
    ]
    for measure in drift.MEASURES:
        agg_exprs += [
            F.expr(f"avg({measure}) FILTER (WHERE age = 0) AS {measure}_mean_new"),
            F.expr(f"avg({measure}) FILTER (WHERE age > 0) AS {measure}_mean_old"),
            F.expr(f"stddev({measure}) FILTER (WHERE age > 0) AS {measure}_std_old"),
        ]
    has_quantity_drift, has_dollar_drift = map(drift.measure_drifts, drift.MEASURES)
    return (
        history_daily_totals(spark, data_dir)
        .withColumn("age", F.expr(f"explode(sequence(0, {drift.BASELINE_MONTHS}))"))
        .groupBy(*split_month_index(to_month_index() + F.col("age")), *drift.MODEL_KEYS)
        .agg(*agg_exprs)
        .filter("is_compared")
        .groupBy(*schemas.MONTH, "competitor")
        .agg(
            F.count("*").alias("compared_models"),
            F.count_if(has_quantity_drift).alias("quantity_drifts"),
            F.count_if(has_dollar_drift).alias("dollar_drifts"),
            F.count_if(has_quantity_drift | has_dollar_drift).alias("flagged_models"),
        )
    )
