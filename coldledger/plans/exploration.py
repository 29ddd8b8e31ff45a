"""Exploratory analysis of the raw declarations, before any catalog is applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets, schemas
from coldledger.functions.dates import parse_trade_date
from coldledger.functions.labels import has_invalid_quantity
from coldledger.functions.numbers import sum_if
from coldledger.operators.maker_rules import filter_rules_by_kind
from coldledger.operators.ordering import SortedFiles
from coldledger.operators.phrases import PhraseTable, with_competitor
from coldledger.operators.profiling import column_profile, kernel_density
from coldledger.plans.data_folder import read_market_lines
from coldledger.plans.rulebook import Rulebook
from coldledger.sinks.outputs import Outputs
from coldledger.sources.tables import read_table, rebalance_scan


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, completeness, cardinality and range of each raw trade column."""
    lines = rebalance_scan(read_table(spark, data_dir, "declarations"))
    return column_profile(lines.selectExpr(*schemas.TRADE))


def unit_quantity_stats(
    spark: SparkSession, data_dir: str, unit: str = "SET"
) -> DataFrame:
    """Compare quantities in ``unit`` with all other units, e.g. to check if a set is one piece."""
    unit_group = F.when(F.col("quantity_units") == unit, unit).otherwise("other")
    return (
        read_market_lines(spark, data_dir)
        .groupBy(unit_group.alias("unit_group"))
        .agg(
            F.count("*").alias("line_count"),
            F.avg("quantity").alias("quantity_mean"),
            F.stddev("quantity").alias("quantity_std"),
        )
    )


def quantity_density(
    spark: SparkSession, data_dir: str, upper_bound: int = 5000
) -> DataFrame:
    """Return the points of a kernel density estimate for quantities below ``upper_bound``."""
    lines = read_market_lines(spark, data_dir)
    return kernel_density(lines.filter(F.col("quantity") < upper_bound), "quantity")


def nonpositive_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines with ``quantity <= 0`` (returns and corrections), which enrichment drops."""
    lines = read_market_lines(spark, data_dir)
    return lines.filter("quantity <= 0").selectExpr("line_id", *schemas.TRADE)


def major_exporter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of lines from major exporters, overall and per main tariff code."""
    name_rules = filter_rules_by_kind(
        read_table(spark, data_dir, "maker_rules"), "major_name"
    )
    major_exporters = PhraseTable(
        name_rules.selectExpr(
            "rule_no AS priority", "upper(find_text) AS phrase", "true AS is_major"
        )
    )
    counts = _count_by_tariff_and_exporter(spark, data_dir)
    exporters = major_exporters.label(counts, F.col("foreign_exporter"))
    scopes = {"all": F.lit(True)}
    scopes.update(
        {str(code): F.col("hs_code") == code for code in presets.MAIN_TARIFF_CODES}
    )
    scope_metrics = (
        F.struct(
            F.lit(scope).alias("tariff_scope"),
            sum_if(in_scope, "lines").alias("line_count"),
            sum_if(in_scope & F.col("is_major"), "lines").alias("major_lines"),
        )
        for scope, in_scope in scopes.items()
    )
    return (
        exporters.agg(F.array(*scope_metrics).alias("scopes"))
        .select(F.inline("scopes"))
        .withColumn("major_share", F.try_divide("major_lines", "line_count"))
    )


def unidentified_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and exporters that no alias maps to a competitor, per tariff code."""
    aliases = Rulebook.in_folder(spark, data_dir).aliases
    is_other = F.col("competitor") == presets.OTHER
    return (
        with_competitor(_count_by_tariff_and_exporter(spark, data_dir), aliases)
        .filter("hs_code IS NOT NULL")
        .groupBy("hs_code")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if(is_other, "lines").alias("other_lines"),
            F.count(F.when(is_other, F.col("foreign_exporter"))).alias(
                "other_exporters"
            ),
        )
    )


def sort_lines_by_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preview_lines: int = 10,
) -> DataFrame:
    """Write all lines sorted by date, nulls last, and return each line's position."""
    lines = read_table(spark, data_dir, "declarations")
    parsed = lines.withColumn("decl_day", parse_trade_date("decl_date"))
    sort_keys = [F.asc_nulls_last("decl_day"), F.asc("line_id")]
    with Outputs.of(spark, "sorted", output_dir) as outputs:
        files = SortedFiles(parsed, sort_keys, outputs.new("lines_by_date"))
        outputs.write_csv("preview", files.first(preview_lines))
    return files.numbered().selectExpr(
        "line_id", "decl_day AS decl_date", "position_no"
    )


def _count_by_tariff_and_exporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by tariff code and exporter, so that names are matched once per group."""
    return (
        read_market_lines(spark, data_dir)
        .filter(~has_invalid_quantity())
        .groupBy("hs_code", F.upper("foreign_exporter").alias("foreign_exporter"))
        .agg(F.count("*").alias("lines"))
    )
