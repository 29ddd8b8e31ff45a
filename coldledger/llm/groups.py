"""Per-group row numbers and aggregates for data with skewed keys.

Each group is split into salt buckets. Partial aggregates are computed per bucket, merged per group,
and joined back on the key and salt, so that no single task has to process an entire group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.runtime import quoted

NUM_SALT_BUCKETS = 1024


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_group_row_number(
    df: DataFrame, key: str, order_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each non-null key.

    The ordering is pseudorandom and determined by ``order_columns``. The input is scanned twice.
    """
    salt_column = unique_column_name(df, "salt")
    offset_column = unique_column_name(df, "before")
    salted_df = df.withColumn(
        salt_column, F.pmod(F.xxhash64(*order_columns), F.lit(NUM_SALT_BUCKETS))
    )
    running_total = F.sum(offset_column).over(
        Window.partitionBy(key).orderBy(salt_column)
    )
    offsets_df = (
        salted_df.groupBy(key, salt_column)
        .agg(F.count("*").alias(offset_column))
        .withColumn(offset_column, running_total - F.col(offset_column))
    )
    row_number = F.row_number().over(
        Window.partitionBy(key, salt_column).orderBy(*order_columns)
    )
    return (
        salted_df.join(offsets_df, [key, salt_column])
        .select(
            *map(quoted, df.columns),
            (F.col(offset_column) + row_number - 1).alias(offset_column),
        )
        .withColumn(output_column, F.col(offset_column))
        .drop(offset_column)
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: tuple[Callable, Column | str]
) -> DataFrame:
    """Add aggregates such as ``first=(F.min, "id")`` over all rows with the same non-null key.

    Each function must be able to merge its own partial results: ``min``, ``max`` or ``sum``.
    ``salt_by`` should have high cardinality within each group. The input is scanned twice.
    """
    salt_column = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_column, F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    aggregated_df = (
        salted_df.groupBy(key, salt_column)
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregates.items()
            )
        )
        .groupBy(key)
        .agg(
            F.collect_list(salt_column).alias(salt_column),
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()),
        )
        .withColumn(salt_column, F.explode(salt_column))
    )
    return salted_df.join(aggregated_df, [key, salt_column]).drop(salt_column)
