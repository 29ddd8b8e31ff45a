"""Sort and number a whole table without moving it into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.runtime import broadcast_if_small, checkpoint, stage


class SortedFiles:
    """A DataFrame written to files in a global sort order.

    Uses Spark's range-partitioned sort. A row's position is its index within its file plus the
    row count of all earlier files, so the only window runs over one row per file. Positions come
    from the written files, so they are stable across task retries.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[Column], path: str):
        self._columns = rows.columns
        self._order = order_by
        self._stored = stage(rows.orderBy(*order_by), path).selectExpr(
            "*", "_metadata.file_name AS file_name", "_metadata.row_index AS row_index"
        )
        partition_id = F.regexp_extract("file_name", r"part-(\d+)", 1).cast("bigint")
        running_total = F.sum("count").over(Window.orderBy(partition_id, "file_name"))
        row_counts = self._stored.groupBy("file_name").count()
        self._offsets = checkpoint(
            row_counts.withColumn("offset", running_total - F.col("count")).drop(
                "count"
            )
        )

    def numbered(self) -> DataFrame:
        """Return all rows with a one-based ``position_no``."""
        with_offsets = self._stored.join(broadcast_if_small(self._offsets), "file_name")
        return with_offsets.selectExpr(
            *self._columns, "offset + row_index + 1 AS position_no"
        )

    def first(self, limit: int) -> DataFrame:
        """Return the first ``limit`` rows in order, reading only the files that contain them."""
        files = self._offsets.filter(F.col("offset") < limit).collect()
        rows = self._stored.filter(
            F.col("file_name").isin([file.file_name for file in files])
        )
        return rows.select(*self._columns).orderBy(*self._order).limit(limit)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a skewed group is
    already truncated when it reaches its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
