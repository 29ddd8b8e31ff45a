"""Strict date parsing and calendar-month arithmetic."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_trade_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy/M/d`` date. Return null for invalid dates or extra characters."""
    is_well_formed = F.regexp_like(text, F.lit(r"\A(?!0000)\d{4}/\d{1,2}/\d{1,2}\z"))
    return F.when(
        is_well_formed, F.replace(text, F.lit("/"), F.lit("-")).try_cast("date")
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for invalid dates or extra characters."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def parse_iso_date_prefix(text: Column | str) -> Column:
    """Parse a date like :func:`parse_iso_date`, ignoring an optional time component."""
    return parse_iso_date(
        F.regexp_replace(text, r"[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?\z", "")
    )


def year_month_columns(date_col: Column | str = "decl_date") -> list[Column]:
    """Derive the ``decl_year`` and ``decl_month`` columns from a date."""
    return [F.year(date_col).alias("decl_year"), F.month(date_col).alias("decl_month")]


def to_month_index(date_col: Column | str = "decl_date") -> Column:
    """Convert a date to months since January of year 0, for integer arithmetic and comparison."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def split_month_index(month_index: Column) -> list[Column]:
    """Split a :func:`to_month_index` value into ``decl_year`` and ``decl_month`` columns."""
    return [
        (month_index / 12).cast("int").alias("decl_year"),
        (month_index % 12 + 1).alias("decl_month"),
    ]


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months, clamping the day to the end of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    if year < date.min.year:
        return date.min
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def format_month_label(day: date | None) -> str | None:
    """Format a date as the month label used in report names, such as ``1_2025``."""
    return None if day is None else f"{day.month}_{day.year}"
