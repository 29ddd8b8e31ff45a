"""Quantity imputation for lines declared by weight, whose quantity is not a compressor count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.functions.labels import is_sold_by_weight
from coldledger.operators.quantiles import medians
from coldledger.runtime import broadcast_if_small, checkpoint

WEIGHT_GROUP_KEYS = ["competitor", "comp_types"]


def count_weight_quantities(lines: DataFrame) -> DataFrame:
    """Count lines declared by weight per competitor, type and quantity."""
    return (
        lines.filter(is_sold_by_weight())
        .groupBy(*WEIGHT_GROUP_KEYS, "quantity")
        .count()
    )


def replace_weight_quantities(lines: DataFrame) -> DataFrame:
    """Replace the quantity of each line declared by weight with its group's median.

    Medians are computed in a separate pass, with the unit filter pushed down to the scan. This is
    much cheaper than shuffling all lines into a few heavily skewed groups.
    """
    group_medians = medians(
        checkpoint(count_weight_quantities(lines)),
        WEIGHT_GROUP_KEYS,
        "quantity",
        "median_quantity",
    )
    quantity = F.when(is_sold_by_weight(), F.col("median_quantity")).otherwise(
        F.col("quantity")
    )
    return (
        lines.join(broadcast_if_small(group_medians), WEIGHT_GROUP_KEYS, "left")
        .withColumn("quantity", quantity)
        .drop("median_quantity")
    )
