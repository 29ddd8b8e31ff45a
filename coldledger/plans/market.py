"""Market metrics per competitor: import value, share, importers, growth and origin."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.dates import (
    to_month_index,
    split_month_index,
    year_month_columns,
)
from coldledger.functions.labels import is_priced_per_piece
from coldledger.functions.numbers import to_euros, total
from coldledger.operators.ordering import top_per_group
from coldledger.operators.phrases import with_competitor
from coldledger.operators.rates import with_rate
from coldledger.operators.screening import filter_accepted, validate_lines
from coldledger.plans.data_folder import read_dated_history, load_validated_declarations
from coldledger.plans.enrichment import label_compressor_lines, enrich
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import checkpoint
from coldledger.sources.tables import read_table

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def monthly_competitor_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metric, monthly import value per competitor, from raw declarations."""
    lines, _ = _attributed_lines(spark, data_dir)
    return lines.groupBy(*year_month_columns(), "competitor").agg(
        F.count("*").alias("line_count"),
        total("total_dollar_amount").alias("total_dollar_amount"),
        total("total_euro_amount").alias("total_euro_amount"),
    )


def monthly_type_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly value by competitor and compressor type, excluding spares and low-price lines."""
    return (
        label_compressor_lines(*load_validated_declarations(spark, data_dir))
        .groupBy(*year_month_columns(), "competitor", "comp_types")
        .agg(
            F.count("*").alias("line_count"),
            total("total_euro_amount").alias("total_euro_amount"),
        )
    )


def currency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of year-over-year exchange rate changes on monthly euro value."""
    lines, rates = _attributed_lines(spark, data_dir)
    return (
        with_rate(lines, rates, F.add_months("decl_date", -12), "earlier_rate")
        .filter("earlier_rate IS NOT NULL")
        .groupBy(*year_month_columns(), "competitor")
        .agg(
            total("total_euro_amount").alias("euros_actual"),
            total(to_euros("total_dollar_amount", "earlier_rate")).alias(
                "euros_at_earlier_rate"
            ),
        )
        .selectExpr("*", "euros_actual - euros_at_earlier_rate AS rate_effect")
    )


def monthly_euros(history: DataFrame) -> DataFrame:
    """Return total ``euros`` per named competitor and ``month``, filling missing months with 0."""
    monthly_totals = checkpoint(
        history.filter(F.col("competitor") != presets.OTHER)
        .groupBy("competitor", to_month_index().alias("month"))
        .agg(total("total_euro_amount").alias("euros"))
    )
    first_month, last_month = monthly_totals.agg(F.min("month"), F.max("month")).first()
    months_expr = f"explode(sequence({first_month or 0}, {last_month or 0})) AS month"
    calendar = (
        monthly_totals.select("competitor")
        .distinct()
        .selectExpr("competitor", months_expr)
    )
    return calendar.join(monthly_totals, ["competitor", "month"], "left").fillna(
        0, ["euros"]
    )


def market_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's monthly, trailing 12-month and year-ago market share."""
    competitor_window = Window.partitionBy("competitor").orderBy("month")
    trailing_year = competitor_window.rowsBetween(-11, 0)
    share = F.try_divide("euros", "market")
    return (
        monthly_euros(read_dated_history(spark, data_dir))
        .withColumn("market", F.sum("euros").over(Window.partitionBy("month")))
        .select(
            "competitor",
            *split_month_index(F.col("month")),
            "euros",
            share.alias("market_share"),
            F.try_divide(
                F.sum("euros").over(trailing_year), F.sum("market").over(trailing_year)
            ).alias("trailing_share"),
            F.lag(share, 12).over(competitor_window).alias("share_year_ago"),
        )
    )


def market_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly volume, value and importer counts by competitor, type and family.

    Lines are pre-aggregated per importer so that the four grouping sets expand the aggregates
    rather than the individual lines.
    """
    dimensions = ["competitor", "comp_types", "comp_family"]
    importer_totals = (
        enrich(*load_validated_declarations(spark, data_dir))
        .groupBy(F.year("decl_date").alias("decl_year"), *dimensions, "indian_importer")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("pieces"),
            F.sum("total_euro_amount").alias("euros"),
        )
    )
    grouping_sets = [
        ["decl_year", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    return (
        importer_totals.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth_no"),
            F.sum("lines").alias("line_count"),
            total("pieces").alias("quantity"),
            total("euros").alias("total_euro_amount"),
            F.count_distinct("indian_importer").alias("importers"),
        )
        .fillna("", dimensions)
        .select(
            "depth_no",
            *grouping_sets[-1],
            "line_count",
            "quantity",
            "total_euro_amount",
            "importers",
        )
    )


def top_importers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each competitor's top importers per year and their share of its euro value."""
    keys = ["decl_year", "competitor"]
    purchases = _yearly_purchases(read_dated_history(spark, data_dir))
    totals = purchases.groupBy(*keys).agg(F.sum("euros").alias("all_euros"))
    ranked = top_per_group(
        purchases, keys, [F.desc("euros"), "indian_importer"], limit, "importer_rank"
    )
    running_total = F.sum("euros").over(
        Window.partitionBy(*keys).orderBy("importer_rank")
    )
    return ranked.join(totals, keys).select(
        *keys,
        "importer_rank",
        "indian_importer",
        "euros",
        F.try_divide("euros", "all_euros").alias("euro_share"),
        F.try_divide(running_total, "all_euros").alias("cumulative_share"),
    )


def importer_supplier_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count importers that kept or switched their primary supplier between consecutive years."""
    history = read_dated_history(spark, data_dir).filter(
        F.col("competitor") != presets.OTHER
    )
    primary_supplier = F.min(
        F.struct(-F.col("euros"), "competitor", "euros", "decl_year")
    )
    return (
        _yearly_purchases(history)
        .repartition("indian_importer")
        .groupBy("indian_importer", "decl_year")
        .agg(primary_supplier.alias("main"))
        .selectExpr(
            "*",
            "lag(main) OVER (PARTITION BY indian_importer ORDER BY decl_year) before",
        )
        .filter("before.decl_year = decl_year - 1")
        .groupBy(
            "decl_year",
            F.col("before.competitor").alias("from_competitor"),
            F.col("main.competitor").alias("to_competitor"),
        )
        .agg(F.count("*").alias("importers"), F.sum("main.euros").alias("euros"))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose quarterly year-over-year growth into price, volume and new/dropped model effects.

    To avoid a full outer self-join, each model's quarterly total is exploded into two rows: one
    for its own year and one as the next year's baseline.
    """
    quarter_keys = ["competitor", "decl_year", "decl_quarter"]
    year_over_year = (
        read_dated_history(spark, data_dir)
        .dropna(subset=["competitor", "models", "total_euro_amount"])
        .filter((F.col("quantity") > 0) & is_priced_per_piece())
        .withColumn("decl_quarter", F.quarter("decl_date"))
        .groupBy(*quarter_keys, "models")
        .agg(
            F.sum("total_euro_amount").alias("euros"), F.sum("quantity").alias("pieces")
        )
        .selectExpr("*", "explode(array(0, 1)) AS age")
        .withColumn("decl_year", F.expr("decl_year + age"))
        .groupBy(*quarter_keys, "models")
        .agg(
            F.expr("sum(euros) FILTER (WHERE age = 0) AS euros"),
            F.expr("sum(pieces) FILTER (WHERE age = 0) AS pieces"),
            F.expr("sum(euros) FILTER (WHERE age = 1) AS old_euros"),
            F.expr("sum(pieces) FILTER (WHERE age = 1) AS old_pieces"),
        )
        .selectExpr(
            "*", "euros / pieces AS price", "old_euros / old_pieces AS old_price"
        )
    )
    return (
        year_over_year.groupBy(*quarter_keys)
        .agg(
            F.expr("sum(euros) - sum(old_euros) AS euros_change"),
            total(F.expr("(pieces - old_pieces) * old_price")).alias("volume_effect"),
            total(F.expr("(price - old_price) * pieces")).alias("price_effect"),
            total(F.expr("IF(old_euros IS NULL, euros, 0)")).alias("new_euros"),
            total(F.expr("IF(euros IS NULL, old_euros, 0)")).alias("dropped_euros"),
        )
        .filter("euros_change IS NOT NULL")
    )


def origin_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's top origin country and origin concentration (HHI) per year."""
    origin = F.nullif(F.upper(F.trim("origin_country")), F.lit(""))
    return (
        read_dated_history(spark, data_dir)
        .filter("competitor IS NOT NULL AND total_euro_amount > 0")
        .groupBy("decl_year", "competitor", origin.alias("origin"))
        .agg(F.sum("total_euro_amount").alias("euros"))
        .selectExpr("*", "IF(origin IS NULL, NULL, euros) AS known")
        .groupBy("decl_year", "competitor")
        .agg(
            F.expr(
                "(sum(euros) - coalesce(sum(known), 0)) / sum(euros) AS unknown_share"
            ),
            F.expr("int(count(origin)) AS countries"),
            F.expr(
                "min(IF(origin IS NULL, NULL, struct(-euros, origin))).origin AS top_origin"
            ),
            F.expr("max(known) / sum(known) AS top_share"),
            F.expr("sum(pow(known, 2)) / pow(sum(known), 2) AS concentration"),
        )
    )


def approx_importer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct importers per competitor for each month and the trailing 12 months.

    The history is scanned once to build monthly HyperLogLog sketches, which are then merged for
    the trailing counts.
    """
    return (
        read_dated_history(spark, data_dir)
        .filter("competitor IS NOT NULL AND indian_importer IS NOT NULL")
        .groupBy("competitor", to_month_index().alias("month"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("indian_importer"), _SKETCH_BITS).alias(
                "buyers"
            )
        )
        .selectExpr("*", "explode(sequence(0, 11)) AS age")
        .groupBy("competitor", *split_month_index(F.expr("month + age")))
        .agg(
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(buyers), NULL)) AS month_importers"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS trailing_importers"),
        )
        .filter("month_importers IS NOT NULL")
    )


def _attributed_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted declarations with a competitor column, and the daily exchange rates."""
    rules = Rulebook.in_folder(spark, data_dir).preload("rates", "aliases")
    lines = filter_accepted(
        validate_lines(read_table(spark, data_dir, "declarations"), rules.rates)
    )
    return with_competitor(lines, rules.aliases), rules.rates


def _yearly_purchases(history: DataFrame) -> DataFrame:
    return (
        history.filter("competitor IS NOT NULL AND indian_importer IS NOT NULL")
        .groupBy("decl_year", "competitor", "indian_importer")
        .agg(total("total_euro_amount").alias("euros"))
    )
