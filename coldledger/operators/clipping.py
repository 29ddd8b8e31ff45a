"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from collections.abc import Sequence
from functools import reduce
from math import isqrt, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldledger.runtime import broadcast_if_small, register_pickle_by_value, stage


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value_column: str, num_stddevs: int = 3
) -> DataFrame:
    """Sigma-clip each group and return its summary statistics.

    ``start_rows`` is the row count before clipping; ``kept_rows``, ``mean``, ``std`` and ``lowest``
    describe the remaining rows. ``value_column`` must contain integers. A value exactly on a bound
    is kept, regardless of its magnitude.
    """
    return clip_counts(
        df.groupBy(*keys, F.col(value_column).alias("value")).count(), keys, num_stddevs
    )


def clip_counts(
    counts: DataFrame, keys: Sequence[str], num_stddevs: int = 3
) -> DataFrame:
    """Like :func:`clip_outliers`, for input pre-aggregated to a ``count`` per group and ``value``.

    The retained values always form a range, so each iteration carries forward one row per group,
    and only groups that have not converged are processed again.
    """
    keys = list(keys)
    counts = stage(counts.filter("value IS NOT NULL"))
    inliers = counts.withColumn("start_rows", F.lit(None).cast("bigint"))
    converged_dfs = []
    is_converged = F.expr("least_allowed = lowest AND most_allowed = highest")
    while True:
        group_stats = stage(_compute_group_stats(inliers, keys, num_stddevs))
        converged_dfs.append(group_stats.filter(is_converged))
        if group_stats.filter(~is_converged).isEmpty():
            break
        inliers = counts.join(
            broadcast_if_small(group_stats.filter(~is_converged)), keys
        ).filter("value BETWEEN least_allowed AND most_allowed")
    results = reduce(DataFrame.union, converged_dfs)
    return results.select(*keys, "start_rows", "kept_rows", "mean", "std", "lowest")


def compute_clip_bounds(
    count: int, total: int, sum_squares: int, num_stddevs: int
) -> tuple[int, int]:
    """Return the min and max integers within ``num_stddevs`` sample std devs of the mean."""
    scaled_variance = count * sum_squares - total**2
    scaled_margin = isqrt(num_stddevs**2 * count * scaled_variance // max(count - 1, 1))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _compute_group_stats(
    inliers: DataFrame, keys: list[str], num_stddevs: int
) -> DataFrame:
    """Compute each group's statistics and its clipping bounds for the next iteration.

    Spark's decimal sums are limited to 38 digits, so the sum of squares is built from the high and
    low 32 bits of each value. Only these sums, one row per group, are sent to Python, where
    integers have arbitrary precision.
    """
    register_pickle_by_value()

    @F.arrow_udf("least_allowed bigint, most_allowed bigint, mean double, std double")
    def finalize_stats(groups: pa.Array) -> pa.Array:
        rows = []
        for count, min_value, max_value, *sums in zip(
            *(field.to_pylist() for field in groups.flatten())
        ):
            total, high_squares, cross_products, low_squares = map(int, sums)
            sum_squares = (high_squares << 64) + (cross_products << 33) + low_squares
            lower, upper = compute_clip_bounds(count, total, sum_squares, num_stddevs)
            std = (
                sqrt((count * sum_squares - total**2) / (count**2 - count))
                if count > 1
                else None
            )
            rows.append(
                (max(lower, min_value), min(upper, max_value), total / count, std)
            )
        int64, float64 = pa.int64(), pa.float64()
        fields = {
            "least_allowed": int64,
            "most_allowed": int64,
            "mean": float64,
            "std": float64,
        }
        return pa.array(rows, pa.struct(fields))

    high_bits = "shiftright(bigint(value), 32)"
    low_bits = f"(value & {2**32 - 1})"
    products = (
        ["value"],
        [high_bits, high_bits],
        [high_bits, low_bits],
        [low_bits, low_bits],
    )
    sums_sql = ", ".join(
        f"sum({' * '.join(f'CAST({term} AS decimal(19, 0))' for term in ['count', *factors])})"
        for factors in products
    )
    stats = finalize_stats(
        F.expr(f"struct(sum(count), min(value), max(value), {sums_sql})")
    )
    return (
        inliers.groupBy(*keys)
        .agg(
            F.expr("coalesce(max(start_rows), sum(count)) AS start_rows"),
            F.expr("sum(count) AS kept_rows"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
            stats.alias("figures"),
        )
        .select("*", "figures.*")
        .drop("figures")
    )
