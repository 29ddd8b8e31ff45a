"""Exchange rates, resampled to daily frequency so that an as-of lookup becomes an equi-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.functions.numbers import finite_or_null, to_euros


def daily_rates(quotes: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per calendar day between the first and last quote of each series.

    Missing or invalid rates are forward-filled, and leading gaps are back-filled. ``quoted_on``
    records the date of the source quote. The window has at most one row per day, regardless of how
    many lines are converted. A duplicate date raises an error that includes the date.
    """
    day = F.col("rate_date")
    rate = F.col("usd_per_eur")
    window = Window.partitionBy(*series_keys).orderBy(day)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    valid = F.when(finite_or_null(rate) > 0, F.struct(rate, day.alias("quoted_on")))
    quote = F.coalesce(
        F.last(valid, True).over(running), F.first(valid, True).over(unbounded)
    )
    intervals = quotes.withColumns(
        {"quote": quote, "next_day": F.lead(day).over(window)}
    )

    dup_error = F.raise_error(
        F.concat(F.lit("Repeated rate date "), day.cast("string"))
    )
    last_day = F.when(day == F.col("next_day"), dup_error).otherwise(
        F.date_sub("next_day", 1)
    )
    days = F.explode(F.sequence(day, F.coalesce(last_day, day)))
    return intervals.select(*series_keys, days.alias("rate_date"), "quote.*")


def with_rate(
    df: DataFrame, rates: DataFrame, day: Column, output_col: str = "usd_per_eur"
) -> DataFrame:
    """Add the exchange rate effective on ``day``, or null if ``rates`` does not cover that date."""
    lookup = rates.selectExpr("rate_date AS rate_day", f"usd_per_eur AS {output_col}")
    return df.join(lookup, day == F.col("rate_day"), "left").drop("rate_day")


def euro_amounts() -> dict[str, Column]:
    """Return the two euro columns, each converted independently at the row's ``usd_per_eur``."""
    return {
        "total_euro_amount": to_euros("total_dollar_amount"),
        "euros_unit_price": to_euros("usd_unit_price"),
    }
