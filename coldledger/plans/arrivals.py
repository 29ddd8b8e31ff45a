"""Reports on duplicate deliveries and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.functions.dates import parse_trade_date, year_month_columns
from coldledger.functions.numbers import total, sum_if
from coldledger.functions.text import row_digest
from coldledger.operators.quantiles import with_cumulative_counts
from coldledger.sources.tables import read_table, rebalance_scan


def with_delivery_dates(lines: DataFrame) -> DataFrame:
    """Parse both dates and keep lines with a valid ``decl_date`` on or before ``delivery_date``."""
    dates = {
        "decl_date": parse_trade_date("decl_date"),
        "delivery_date": F.to_date("delivered_at"),
    }
    return lines.withColumns(dates).filter("decl_date <= delivery_date")


def repeated_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new lines, within-file duplicates and redelivered lines for each delivered file.

    Lines are counted per file and row hash, then deduplicated to their first occurrence. The
    remaining metrics are derived by subtraction, which avoids joining a line to its duplicates,
    however many there are.
    """
    lines = read_table(spark, data_dir, "declarations")
    originals = (
        rebalance_scan(lines)
        .groupBy(
            row_digest(schemas.TRADE).alias("digest"), "total_dollar_amount", "file_id"
        )
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(struct(delivered_at, line_id)) AS first"),
        )
        .groupBy("digest", "total_dollar_amount")
        .agg(F.min(F.struct("first", "file_id", "copies")).alias("original"))
        .groupBy("original.file_id")
        .agg(
            F.count("*").alias("original_lines"),
            F.expr("sum(original.copies - 1) AS same_file_repeats"),
            total("total_dollar_amount").alias("original_dollars"),
        )
    )
    return (
        lines.groupBy("file_id")
        .agg(F.count("*").alias("lines"), total("total_dollar_amount").alias("dollars"))
        .join(originals, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "file_id",
            "original_lines",
            "same_file_repeats",
            "lines - original_lines - same_file_repeats AS redelivered_lines",
            "dollars - original_dollars AS repeated_dollars",
        )
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery lag by month, to help decide when a month is safe to close."""
    lag_counts = (
        with_delivery_dates(read_table(spark, data_dir, "declarations"))
        .groupBy(
            *year_month_columns(), F.datediff("delivery_date", "decl_date").alias("lag")
        )
        .count()
    )
    on_time_shares = (
        (sum_if(F.col("lag") <= days, "count") / F.sum("count")).alias(
            f"within_{days}_days"
        )
        for days in (30, 90)
    )
    return (
        with_cumulative_counts(lag_counts, list(schemas.MONTH), "lag")
        .groupBy(*schemas.MONTH)
        .agg(
            F.sum("count").alias("line_count"),
            *on_time_shares,
            F.expr("min(lag) FILTER (WHERE 100 * up_to >= 95 * size) AS lag_p95"),
            F.max("lag").alias("lag_max"),
        )
    )
