"""Entity resolution and alias coverage reports for exporter and importer names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.numbers import total
from coldledger.functions.text import (
    extract_character_runs,
    normalize_name,
    contains_whole_phrase,
)
from coldledger.operators.components import connected_components, assign_group_names
from coldledger.operators.phrases import PhraseTable, join_on_substring, with_competitor
from coldledger.operators.screening import without_car_makers
from coldledger.operators.typos import join_one_edit, one_edit_edges
from coldledger.plans.ingest import load_supplier_aliases
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import checkpoint
from coldledger.sources.tables import read_table


def doubtful_exporter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exporters that match several competitors, or whose alias only matches inside a word."""
    aliases = read_table(spark, data_dir, "competitor_aliases")
    match_cols = ["competitor", "alias_text", "rival_count", "inside_word"]
    return (
        join_on_substring(
            _exporter_totals(spark, data_dir), "foreign_exporter", aliases, "alias_text"
        )
        .groupBy("foreign_exporter", "line_count")
        .agg(
            F.min_by("competitor", "alias_id").alias("competitor"),
            F.min_by("alias_text", "alias_id").alias("alias_text"),
            (F.size(F.collect_set("competitor")) - 1).alias("rival_count"),
        )
        .withColumn(
            "inside_word", ~contains_whole_phrase("alias_text", "foreign_exporter")
        )
        .filter("rival_count > 0 OR inside_word")
        .select("foreign_exporter", *match_cols, "line_count")
    )


def supplier_sheet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum lines and dollars by supplier (from the manual sheet) and competitor (from aliases)."""
    supplier_phrases = (
        load_supplier_aliases(spark, data_dir)
        .selectExpr(
            "shiftleft(bigint(column_no), 32) + alias_no AS priority",
            "upper(trim(alias_text)) AS phrase",
            "supplier AS sheet_supplier",
        )
        .filter("phrase != ''")
    )
    return (
        PhraseTable(supplier_phrases)
        .label(_classified_exporters(spark, data_dir), F.col("foreign_exporter"))
        .fillna(presets.OTHER, ["sheet_supplier"])
        .groupBy("sheet_supplier", "competitor")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_dollar_amount").alias("total_dollar_amount"),
        )
    )


def suggest_misspelt_competitors(
    spark: SparkSession, data_dir: str, min_alias_length: int = 6
) -> DataFrame:
    """Suggest competitors for unidentified exporters with a word one edit away from an alias."""
    aliases = read_table(spark, data_dir, "competitor_aliases")
    long_aliases = aliases.filter(F.length("alias_text") >= min_alias_length)
    metric_cols = ["line_count", "total_dollar_amount"]
    words = _unidentified_exporters(spark, data_dir).select(
        "foreign_exporter",
        *metric_cols,
        F.explode(extract_character_runs("foreign_exporter", "A-Z")).alias("word")
    )
    return (
        join_one_edit(words, "word", long_aliases, "alias_text")
        .groupBy("foreign_exporter", *metric_cols)
        .agg(
            F.min_by("competitor", "alias_id").alias("suggested_competitor"),
            F.min_by("alias_text", "alias_id").alias("alias_text"),
        )
        .select("foreign_exporter", "suggested_competitor", "alias_text", *metric_cols)
    )


def approx_top_unknown_exporters(
    spark: SparkSession, data_dir: str, min_per_mille: int = 5
) -> DataFrame:
    """Find frequent exporters that match no alias and may be new competitors or resellers.

    The counts are exact. Counting by name uses a map-side combine and stays parallel, whereas a
    frequent-items sketch would need a single task to merge one sketch per input partition.
    """
    exporters = _unidentified_exporters(spark, data_dir).select(
        "foreign_exporter", "line_count"
    )
    unknown = checkpoint(without_car_makers(exporters))
    total_lines = unknown.agg(F.sum("line_count")).scalar()
    frequent = unknown.filter(1000 * F.col("line_count") >= min_per_mille * total_lines)
    return frequent.withColumnRenamed("line_count", "estimated_lines")


def cluster_exporter_spellings(
    spark: SparkSession, data_dir: str, min_length: int = 8
) -> DataFrame:
    """Cluster exporter names by edit distance, as a draft for the supplier sheet."""
    spellings = checkpoint(
        _exporter_totals(spark, data_dir)
        .groupBy(normalize_name("foreign_exporter").alias("skeleton"))
        .agg(F.sum("line_count").alias("line_count"))
    ).filter("skeleton != ''")
    edges = one_edit_edges(
        spellings.filter(F.length("skeleton") >= min_length), "skeleton"
    )
    return assign_group_names(_with_component(spellings, edges), "skeleton").selectExpr(
        "skeleton",
        "line_count",
        "group_name AS cluster_name",
        "group_size AS cluster_size",
    )


def resolve_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve importer names to firms, linking them by normalized name and registration code."""
    name_code_counts = checkpoint(
        read_table(spark, data_dir, "declarations")
        .groupBy("indian_importer", "importer_company_code")
        .agg(
            F.count("*").alias("lines"),
            normalize_name("indian_importer").alias("skeleton"),
        )
    ).filter("skeleton != ''")
    # Model codes as nodes, so a code shared by many names needs only one edge per name. Normalized
    # names never contain '#', so the prefix prevents collisions.
    edges = name_code_counts.selectExpr("skeleton", "'#' || importer_company_code")
    names = name_code_counts.groupBy("indian_importer", "skeleton").agg(
        F.sum("lines").alias("line_count")
    )
    return assign_group_names(
        _with_component(names, edges), "indian_importer"
    ).selectExpr(
        "indian_importer",
        "group_name AS firm_name",
        "group_size AS firm_spellings",
        "group_lines AS firm_lines",
    )


def _exporter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines and dollars by upper-cased exporter, so each name is processed only once."""
    return (
        read_table(spark, data_dir, "declarations")
        .groupBy(F.upper("foreign_exporter").alias("foreign_exporter"))
        .agg(
            F.count("*").alias("line_count"),
            total("total_dollar_amount").alias("total_dollar_amount"),
        )
    )


def _classified_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_competitor(
        _exporter_totals(spark, data_dir), Rulebook.in_folder(spark, data_dir).aliases
    )


def _unidentified_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    exporters = _classified_exporters(spark, data_dir)
    return exporters.filter("foreign_exporter IS NOT NULL AND alias_id IS NULL")


def _with_component(names: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "skeleton")
    return checkpoint(
        names.join(components, "skeleton", "left").withColumn(
            "component", F.coalesce("component", "skeleton")
        )
    )
