"""Incremental loading: identify new rows and merge them into the history."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger import schemas
from coldledger.functions.dates import parse_iso_date, subtract_months, parse_trade_date
from coldledger.operators.dealing import repartition_by_month
from coldledger.operators.screening import without_car_makers
from coldledger.runtime import checkpoint

# Source files use either null or '' for missing values here, which would hide duplicates.
NULL_TO_EMPTY_COLUMNS = ["detailed_description", "origin_country"]

# A task holds the rows that it merges and writes in memory, at about 1.5 KB each.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class DateWindow:
    """A date range from ``cutoff`` (exclusive) to ``last`` (inclusive)."""

    cutoff: date
    last: date

    @classmethod
    def trailing(cls, end_date: date | None, months: int) -> Self:
        """Return a window of calendar months ending on ``end_date``; empty if that is None."""
        return (
            cls(subtract_months(end_date, months), end_date)
            if end_date
            else cls(date.max, date.max)
        )

    def holds(self, date_col: str) -> Column:
        return F.expr(
            f"{date_col} > DATE'{self.cutoff}' AND {date_col} <= DATE'{self.last}'"
        )

    def months(self) -> list[tuple[int, int]]:
        """Return the sorted (year, month) pairs that overlap the window."""
        days = map(
            date.fromordinal,
            range(self.cutoff.toordinal() + 1, self.last.toordinal() + 1),
        )
        return sorted({(day.year, day.month) for day in days})


class LoadResult(NamedTuple):
    """Load stage output: the new lines, the history with parsed dates, and its high watermark."""

    batch: DataFrame
    history: DataFrame
    mark: date | None


def load_batch(lines: DataFrame, flat_history: DataFrame) -> LoadResult:
    """Clean the lines dated after the history's high watermark, excluding car makers."""
    history = parse_history_dates(flat_history)
    watermark = get_latest_date(history)
    batch = (
        lines.withColumn("decl_date", parse_trade_date("decl_date"))
        .filter(is_after("decl_date", watermark))
        .transform(without_car_makers)
        .fillna("", ["detailed_description"])
    )
    return LoadResult(batch, history, watermark)


def get_latest_date(df: DataFrame, date_col: str = "decl_date") -> date | None:
    """Collect the latest date to the driver, so that filters on it can be pushed down."""
    return df.agg(F.max(date_col)).first()[0]


def is_after(date_col: str, watermark: date | None) -> Column:
    """Return whether the date is strictly after the watermark, or non-null if there is none."""
    return (
        F.expr(f"{date_col} > DATE'{watermark}'")
        if watermark
        else F.isnotnull(date_col)
    )


def parse_history_dates(flat_history: DataFrame) -> DataFrame:
    """Parse ``decl_date``, drop rows with invalid dates, and derive the year and month."""
    parsed = flat_history.withColumn("decl_date", parse_iso_date("decl_date"))
    return with_year_month(parsed.filter("decl_date IS NOT NULL"))


def with_year_month(df: DataFrame) -> DataFrame:
    """Set ``decl_year`` and ``decl_month`` from ``decl_date``."""
    return df.withColumns(
        {"decl_year": F.year("decl_date"), "decl_month": F.month("decl_date")}
    )


def to_history_schema(enriched: DataFrame) -> DataFrame:
    """Normalize enriched rows to the history schema for storage and comparison."""
    return (
        with_year_month(enriched)
        .fillna("", NULL_TO_EMPTY_COLUMNS)
        .selectExpr(*schemas.HISTORY)
    )


def merge_rows(
    history: DataFrame, batch: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated union and the monthly ``old_rows`` and ``batch_rows`` counts.

    Rows have no primary key, so identical shipments are deduplicated too. A single shuffle by
    month and row hash both co-locates duplicates and partitions the output for writing. The count
    that sizes the shuffle reads only a few columns. Combinations of those columns with more than
    ``rows_per_task`` rows are hot keys that may be duplicates, and only those rows are
    deduplicated before the shuffle.
    """
    digest = F.xxhash64("decl_date", "hs_code", "quantity", "total_rupees_amount")
    history = to_history_schema(history)
    batch = to_history_schema(batch)
    monthly_stats = checkpoint(
        history.withColumn("is_old", F.lit(True))
        .union(batch.withColumn("is_old", F.lit(False)))
        .withColumn("digest", digest)
        .groupBy(*schemas.MONTH)
        .agg(
            F.expr("count_if(is_old) AS old_rows"),
            F.expr("count_if(NOT is_old) AS batch_rows"),
            F.expr(
                f"filter(approx_top_k(digest, 100, 1000), d -> d.count > {rows_per_task}) hot"
            ),
        )
    )
    monthly_totals = monthly_stats.selectExpr(
        *schemas.MONTH, "old_rows + batch_rows", "hot.item"
    )
    row_counts, hot_keys = {}, []
    for year, month, row_count, digests in monthly_totals.collect():
        row_counts[year, month] = row_count
        hot_keys += digests

    df = history.union(batch)
    if hot_keys:
        df = df.filter(~digest.isin(hot_keys)).union(
            df.filter(digest.isin(hot_keys)).distinct()
        )
    partitioned = repartition_by_month(
        df, row_counts, F.xxhash64(*schemas.HISTORY), rows_per_task
    )
    return partitioned.drop("part").distinct().drop("task"), monthly_stats.drop("hot")


def find_new_rows(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct batch rows that are not already in the history.

    Uses an aggregation instead of an anti-join, so duplicates are combined before the shuffle.
    """
    batch_rows = to_history_schema(batch).withColumn("is_old", F.lit(False))
    history_rows = to_history_schema(history).withColumn("is_old", F.lit(True))
    grouped = batch_rows.union(history_rows).groupBy(*schemas.HISTORY)
    return (
        grouped.agg(F.max("is_old").alias("is_old")).filter("NOT is_old").drop("is_old")
    )
