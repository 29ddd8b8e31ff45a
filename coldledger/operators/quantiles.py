"""Exact order statistics computed from value counts.

Quantities, prices and lags are integers with many duplicates. Pre-aggregating them with a map-side
combine reduces even a heavily skewed group to one row per distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's running sum of ``count`` as ``up_to`` and its total as ``size``.

    Each group is processed by a single task, so use this for low-cardinality values such as days.
    """
    size = F.sum("count").over(Window.partitionBy(*keys))
    return counts.withColumns({"up_to": _running_count(keys, value_col), "size": size})


def medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group that has non-null values.

    Even-sized groups use the mean of the two middle values. ``counts`` has a ``count`` per value
    and is read twice. Values are bucketed by square root, and only the median buckets are sorted.
    A task therefore handles about sqrt(max value) rows, even if all values are distinct.
    """
    bucket = F.expr(f"sign({value_col}) * floor(sqrt(abs(double({value_col}))))")
    bucketed = counts.filter(F.isnotnull(value_col)).withColumn(
        "band", bucket.cast("bigint")
    )
    bucket_counts = bucketed.groupBy(*keys, "band").agg(F.sum("count").alias("count"))
    median_buckets = (
        with_cumulative_counts(bucket_counts, keys, "band")
        .selectExpr(*keys, "band", "size", "up_to", "up_to - count AS before")
        .filter("2 * before <= size AND size <= 2 * up_to")
    )
    lower, upper = (
        f"min({value_col}) FILTER (WHERE 2 * up_to {op} size)" for op in (">=", ">")
    )
    return (
        bucketed.join(median_buckets, [*keys, "band"])
        .withColumn(
            "up_to", F.col("before") + _running_count([*keys, "band"], value_col)
        )
        .groupBy(*keys)
        .agg(F.expr(f"{lower} / 2 + {upper} / 2").alias(output_col))
    )


def _running_count(keys: Sequence[str], value_col: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(value_col)
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
