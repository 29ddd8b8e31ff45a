"""Null-safe arithmetic on amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})? *\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, column_name: str) -> Column:
    """Compute the :func:`total` of a column over the rows that meet a condition."""
    return total(F.when(condition, F.col(column_name)))


def to_euros(
    usd_amount: Column | str, usd_per_eur: Column | str = "usd_per_eur"
) -> Column:
    """Convert USD to whole euros, dividing in double precision and truncating toward zero."""
    return F.try_divide(usd_amount, usd_per_eur).try_cast("bigint")


def parse_cell(text: Column, data_type: str) -> Column:
    """Parse cell text as the given data type. Integer types truncate toward zero."""
    if data_type == "string":
        return text
    numeric_text = F.regexp_extract(text, _DECIMAL_PATTERN, 0)
    if data_type == "double":
        return finite_or_null(numeric_text.try_cast("double"))
    return numeric_text.try_cast("decimal(38, 18)").try_cast(data_type)
