"""Repartition skewed monthly data into partitions of bounded size."""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger import schemas


def repartition_by_month(
    df: DataFrame,
    row_counts: Mapping[tuple[int, int], int],
    salt: Column,
    rows_per_task: int,
) -> DataFrame:
    """Repartition into enough tasks that each gets at most ``rows_per_task`` rows.

    ``row_counts`` maps each (year, month) to its row count. Months over the limit are split into
    parts by the integer ``salt``, one task per part, so the parts are only as even as the salt.
    Smaller months are not split and share tasks. Adds zero-based ``part`` and ``task`` columns.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    task_capacity = min(
        rows_per_task, math.ceil(sum(row_counts.values()) / parallelism)
    )
    layout, num_tasks, remaining_capacity = {}, 0, 0
    for (year, month), row_count in sorted(row_counts.items()):
        num_parts = math.ceil(row_count / rows_per_task)
        if row_count > remaining_capacity:
            num_tasks = num_tasks + num_parts
            remaining_capacity = task_capacity
        remaining_capacity -= row_count
        layout[f"{year}-{month}"] = {"first": num_tasks - num_parts, "parts": num_parts}

    layout_map = F.from_json(
        F.lit(json.dumps(layout)), "map<string, struct<first int, parts int>>"
    )
    month_layout = layout_map[F.concat_ws("-", *schemas.MONTH)]
    # Assign partition IDs explicitly, since hash partitioning would put several parts in one task.
    return (
        df.withColumn("part", F.pmod(salt, month_layout["parts"]).cast("int"))
        .withColumn("task", month_layout["first"] + F.col("part"))
        .repartitionById(max(num_tasks, 1), F.col("task"))
    )
