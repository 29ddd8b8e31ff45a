"""Import route and tax analysis, using workbook columns that the main pipeline drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.functions.numbers import total
from coldledger.functions.text import null_to_empty
from coldledger.operators.screening import validate_lines
from coldledger.plans.enrichment import STANDARD_POLICY, label_compressor_lines
from coldledger.plans.rulebook import Rulebook
from coldledger.sources.deliveries import is_delivery, parse_deliveries
from coldledger.sources.tables import read_table, rebalance_scan

_ROUTE_SCHEMA = {"entry_port": "string", "transport_method": "string"}
_EXTRA_SCHEMA = {**_ROUTE_SCHEMA, "rupees_total_taxes": "bigint"}


def import_routes_and_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return import totals and effective tax rate by year, competitor, port and transport method."""
    rules = Rulebook.in_folder(spark, data_dir).preload(*STANDARD_POLICY.rule_parts)
    files = rebalance_scan(read_table(spark, data_dir, "workbooks")).filter(
        is_delivery("file_path")
    )
    lines = (
        parse_deliveries(files.select("file_bytes"), _EXTRA_SCHEMA)
        .filter("sheet_row IS NOT NULL AND reason IS NULL")
        .select(*schemas.TRADE, *_EXTRA_SCHEMA)
    )
    is_taxed = F.expr("rupees_total_taxes IS NOT NULL AND total_rupees_amount > 0")
    total_taxes, taxed_amount = (
        F.sum(F.when(is_taxed, F.col(name).cast("decimal(19, 0)"))).cast("double")
        for name in ("rupees_total_taxes", "total_rupees_amount")
    )
    route_cols = (
        F.upper(F.trim(null_to_empty(name))).alias(name) for name in _ROUTE_SCHEMA
    )
    return (
        label_compressor_lines(validate_lines(lines, rules.rates), rules)
        .groupBy(F.year("decl_date").alias("decl_year"), "competitor", *route_cols)
        .agg(
            F.count("*").alias("line_count"),
            total("total_euro_amount").alias("total_euro_amount"),
            F.count_if(is_taxed).alias("taxed_lines"),
            (total_taxes / taxed_amount).alias("tax_rate"),
        )
    )
