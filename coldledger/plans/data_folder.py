"""Data folder loaders shared by several reports."""

from pyspark.sql import DataFrame, SparkSession

from coldledger.operators.incremental import parse_history_dates
from coldledger.operators.screening import validate_lines, without_car_makers
from coldledger.plans.enrichment import STANDARD_POLICY, prepare_lines
from coldledger.plans.rulebook import Rulebook
from coldledger.sources.tables import read_table, rebalance_scan


def read_dated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the import history, keeping only rows with a valid date."""
    return parse_history_dates(read_table(spark, data_dir, "import_history"))


def read_market_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declarations, excluding car makers. Dates are not validated."""
    return without_car_makers(read_table(spark, data_dir, "declarations"))


def load_validated_declarations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Rulebook]:
    """Load the declarations with their validation status, and the rulebook for enrichment."""
    rules = Rulebook.in_folder(spark, data_dir).preload(*STANDARD_POLICY.rule_parts)
    return (
        validate_lines(
            rebalance_scan(read_table(spark, data_dir, "declarations")), rules.rates
        ),
        rules,
    )


def load_prepared_declarations(
    spark: SparkSession, data_dir: str, *rule_parts: str
) -> tuple[DataFrame, Rulebook]:
    """Load all declarations with competitor and preprocessed text columns, and the rulebook."""
    rules = Rulebook.in_folder(spark, data_dir).preload(
        "aliases", "replacements", *rule_parts
    )
    return (
        prepare_lines(
            rebalance_scan(read_table(spark, data_dir, "declarations")), rules
        ),
        rules,
    )
