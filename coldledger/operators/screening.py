"""The checks that a line must pass before it is enriched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.functions.dates import parse_trade_date
from coldledger.functions.labels import has_invalid_quantity, is_car_maker
from coldledger.operators.rates import euro_amounts, with_rate

# Reasons for rejection, in the order in which they are tested.
REJECTION_REASONS = ("bad_date", "car_maker", "no_rate", "bad_quantity")

# Rejections that someone can put right, by correcting the date or downloading newer rates.
REPAIRABLE_REASONS = ("bad_date", "no_rate")


def without_car_makers(rows: DataFrame) -> DataFrame:
    """The rows whose exporter is no car maker, or is missing.

    The generator upper-cases the name once per row; a plain filter would, once per car maker.
    """
    named = rows.withColumn("seller", F.explode(F.array(F.upper("foreign_exporter"))))
    return named.filter(~is_car_maker(F.col("seller"))).drop("seller")


def validate_lines(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the parsed ``decl_day``, its ``usd_per_eur`` and a ``status``; change nothing else.

    ``decl_date`` may be text as delivered, or a date already.
    """
    is_parsed = ("decl_date", "date") in lines.dtypes
    day = F.col("decl_date") if is_parsed else parse_trade_date("decl_date")
    dated = lines.withColumns({"decl_day": day, "seller": F.upper("foreign_exporter")})
    status = (
        F.when(F.isnull("decl_day"), "bad_date")
        .when(is_car_maker(F.col("seller")), "car_maker")
        .when(F.isnull("usd_per_eur"), "no_rate")
        .when(has_invalid_quantity(), "bad_quantity")
        .otherwise("ok")
    )
    return (
        with_rate(dated, rates, F.col("decl_day"))
        .withColumn("status", status)
        .drop("seller")
    )


def filter_accepted(screened: DataFrame) -> DataFrame:
    """The lines that passed, with ``decl_date`` as a date and their amounts in euros."""
    return (
        screened.filter("status = 'ok'")
        .withColumns({"decl_date": F.col("decl_day"), **euro_amounts()})
        .drop("decl_day", "status")
    )


def filter_rejected(
    screened: DataFrame, reasons: tuple[str, ...] = REPAIRABLE_REASONS
) -> DataFrame:
    """The lines rejected for one of ``reasons``, with their original values and the ``reason``."""
    return (
        screened.filter(F.col("status").isin(*reasons))
        .withColumnRenamed("status", "reason")
        .drop("decl_day", "usd_per_eur")
    )
