"""Data profiling: column statistics, frequency tables and density estimates."""

import math
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from coldledger.functions.numbers import sum_if
from coldledger.runtime import checkpoint


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, completeness, exact distinct count and range.

    Value counts for all columns take one scan and one shuffle. Each row is unpivoted into one
    struct per column, with the value in the field for its data type and the other fields null.
    """
    dtypes = dict.fromkeys(field.dataType for field in df.schema)
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}

    def build_cell(position: int, field: StructField) -> Column:
        values = (
            f"`{field.name}` {name}" if dtype == field.dataType else f"NULL {name}"
            for dtype, name in value_cols.items()
        )
        return F.expr(f"struct({position} AS position, {', '.join(values)})")

    cells = F.inline(F.array(*starmap(build_cell, enumerate(df.schema))))
    counts = df.select(cells).groupBy("position", *value_cols.values()).count()
    positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    zero_counts = positions.selectExpr("int(id) AS position", "0L AS count")

    numeric_cols = (
        name for dtype, name in value_cols.items() if isinstance(dtype, NumericType)
    )
    numeric_value = F.coalesce(F.lit(None).cast("double"), *numeric_cols)
    is_not_null = F.expr(
        " OR ".join(f"{name} IS NOT NULL" for name in value_cols.values())
    )
    is_blank = (
        F.trim(value_cols[StringType()]) == ""
        if StringType() in value_cols
        else F.lit(False)
    )
    column_names, column_types = map(list, zip(*df.dtypes))
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.get(F.lit(column_names), "position").alias("column_name"),
            F.get(F.lit(column_types), "position").alias("column_type"),
            sum_if(is_not_null, "count").alias("filled_values"),
            sum_if(~is_not_null, "count").alias("null_values"),
            sum_if(is_blank, "count").alias("blank_values"),
            F.count_if(is_not_null).alias("distinct_values"),
            F.min(numeric_value).alias("smallest"),
            F.max(numeric_value).alias("largest"),
        )
        .drop("position")
    )


def rank_frequencies(
    counts: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add each label's share of its group's ``row_count`` and its rank, most frequent first."""
    window = Window.partitionBy(*group_cols)
    return counts.withColumns(
        {
            "row_share": F.col("row_count") / F.sum("row_count").over(window),
            "frequency_rank": F.row_number().over(
                window.orderBy(F.desc("row_count"), label_col)
            ),
        }
    )


def kernel_density(df: DataFrame, value_col: str, num_points: int = 200) -> DataFrame:
    """Compute a column's Gaussian kernel density estimate, using Scott's rule for the bandwidth.

    The grid extends three bandwidths beyond the minimum and maximum. Kernels are summed per
    distinct value rather than per row. Returns no rows for fewer than two distinct values.
    """
    counts = checkpoint(
        df.groupBy(F.col(value_col).cast("double").alias("x")).count().dropna()
    )
    distinct_count, row_count, mean, min_value, max_value = counts.selectExpr(
        "count(*)", "sum(count)", "sum(x * count) / sum(count)", "min(x)", "max(x)"
    ).first()
    if distinct_count < 2:
        return counts.limit(0).selectExpr(
            "0 AS point_no", f"x AS {value_col}", "x AS density"
        )
    sum_of_squares = counts.agg(
        F.sum((F.col("x") - mean) ** 2 * F.col("count"))
    ).first()[0]
    bandwidth = math.sqrt(sum_of_squares / (row_count - 1)) * row_count**-0.2
    step = (max_value - min_value + 6 * bandwidth) / (num_points - 1)

    grid_point = (min_value - 3 * bandwidth) + F.col("point_no") * step
    kernel = F.exp(-0.5 * ((grid_point - F.col("x")) / bandwidth) ** 2)
    density = F.sum(kernel * F.col("count")) / (
        row_count * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        counts.withColumn("point_no", F.expr(f"explode(sequence(0, {num_points - 1}))"))
        .groupBy("point_no")
        .agg(grid_point.alias(value_col), density.alias("density"))
    )
