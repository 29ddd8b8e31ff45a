"""Greedy set cover: select a small set of items that together cover the most rows."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldledger.runtime import checkpoint, stage


def greedy_cover(df: DataFrame, group_col: str, max_picks: int) -> DataFrame:
    """Per group, repeatedly pick the ``item`` found in the ``items`` of the most uncovered rows.

    Ties go to the smallest item. Returns each pick's ``pick_no``, ``item``, ``rows_gained`` and
    the group's cumulative ``covered_share``. Rows with the same items are pre-aggregated, and
    each iteration processes all groups at once.
    """
    items = F.sort_array(F.array_distinct("items")).alias("items")
    uncovered = checkpoint(df.groupBy(group_col, items).count())
    group_sizes = uncovered.groupBy(group_col).agg(F.sum("count").alias("size"))
    picks = []
    for pick_no in range(1, max_picks + 1):
        best_items = (
            uncovered.select(group_col, "count", F.explode("items").alias("item"))
            .groupBy(group_col, "item")
            .agg(F.sum("count").alias("gain"))
            .groupBy(group_col)
            .agg(F.expr("min(struct(-gain, item, gain)) AS best"))
            .selectExpr(
                group_col,
                f"{pick_no} AS pick_no",
                "best.item",
                "best.gain AS rows_gained",
            )
        )
        best_items = stage(best_items)
        picks.append(best_items)
        if pick_no == max_picks or best_items.isEmpty():
            break
        remaining = uncovered.join(best_items, group_col).filter(
            "NOT array_contains(items, item)"
        )
        uncovered = checkpoint(remaining.select(*uncovered.columns))
    covered_rows = F.sum("rows_gained").over(
        Window.partitionBy(group_col).orderBy("pick_no")
    )
    with_sizes = reduce(DataFrame.union, picks).join(group_sizes, group_col)
    return with_sizes.withColumn("covered_share", covered_rows / F.col("size")).drop(
        "size"
    )
