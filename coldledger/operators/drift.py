"""Detect drift in a batch's daily volumes against a baseline of the preceding months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.functions.numbers import total
from coldledger.functions.text import null_to_empty
from coldledger.operators.incremental import DateWindow, get_latest_date
from coldledger.runtime import broadcast_if_small, stage

MODEL_KEYS = ["competitor", "models"]
MEASURES = ("quantity", "total_dollar_amount")
BASELINE_MONTHS = 3

# Floating-point sums vary slightly with summation order. Without this tolerance, a mean exactly
# one standard deviation away would be flagged under some partitionings but not others.
_RELATIVE_TOLERANCE = 1e-12


def compute_daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and dollars per model and day, omitting days without lines."""
    return (
        lines.filter("competitor IS NOT NULL AND models IS NOT NULL")
        .groupBy(*MODEL_KEYS, "decl_date")
        .agg(
            F.count("*").alias("line_count"),
            *(total(name).alias(name) for name in MEASURES),
        )
    )


def filter_baseline_period(df: DataFrame, end_date: date | None) -> DataFrame:
    """Filter to the baseline months ending on ``end_date``."""
    return df.filter(DateWindow.trailing(end_date, BASELINE_MONTHS).holds("decl_date"))


def compute_baseline_stats(df: DataFrame, end_date: date | None) -> DataFrame:
    """Compute the baseline mean and sample standard deviation of each model's daily totals."""
    stats = []
    for name in MEASURES:
        stats += [
            F.avg(name).alias(f"{name}_mean_old"),
            F.stddev(name).alias(f"{name}_std_old"),
        ]
    return (
        compute_daily_totals(filter_baseline_period(df, end_date))
        .groupBy(*MODEL_KEYS)
        .agg(*stats)
    )


def compute_batch_means(batch: DataFrame) -> DataFrame:
    """Compute the mean of each model's daily totals over the whole batch."""
    means = (F.avg(name).alias(f"{name}_mean_new") for name in MEASURES)
    return compute_daily_totals(batch).groupBy(*MODEL_KEYS).agg(*means)


def has_drifted(new_mean: Column, old_mean: Column, stddev: Column) -> Column:
    """Return whether the means differ by strictly more than ``stddev``; false if it is null."""
    tolerance = _RELATIVE_TOLERANCE * F.greatest(F.abs(new_mean), F.abs(old_mean))
    return F.coalesce(F.abs(new_mean - old_mean) > stddev + tolerance, F.lit(False))


def measure_drifts(name: str) -> Column:
    """Apply :func:`has_drifted` to a measure's columns from :func:`compare_periods`."""
    return has_drifted(
        *(F.col(f"{name}_{stat}") for stat in ("mean_new", "mean_old", "std_old"))
    )


def compare_periods(
    batch: DataFrame, history: DataFrame, watermark: date | None
) -> DataFrame:
    """Join baseline and batch statistics for the models present in both.

    ``watermark`` is the latest date in the history. If it is None, the last months of the batch
    itself are used as the baseline.
    """
    baseline = (
        compute_baseline_stats(history, watermark)
        if watermark
        else compute_baseline_stats(batch, get_latest_date(batch))
    )
    return baseline.join(compute_batch_means(batch), MODEL_KEYS)


def drift_outliers(
    batch: DataFrame, history: DataFrame, watermark: date | None
) -> DataFrame:
    """Return the rows of :func:`compare_periods` that drift in quantity or dollars."""
    quantity_drifted, dollars_drifted = map(measure_drifts, MEASURES)
    return compare_periods(batch, history, watermark).filter(
        quantity_drifted | dollars_drifted
    )


def compute_drift_by_importer(
    batch: DataFrame, history: DataFrame, watermark: date | None
) -> DataFrame:
    """Break down the baseline and batch daily means of drifted models by importer.

    Both periods are pre-aggregated by model, importer and day, and all later steps reuse that.
    """
    importer = F.upper(F.trim(null_to_empty("indian_importer"))).alias("importer")
    sums = [total(name).alias(name) for name in MEASURES]

    def aggregate_daily(lines: DataFrame) -> DataFrame:
        return stage(lines.groupBy(*MODEL_KEYS, importer, "decl_date").agg(*sums))

    new = aggregate_daily(batch)
    old = (
        aggregate_daily(filter_baseline_period(history, watermark))
        if watermark
        else filter_baseline_period(new, get_latest_date(new))
    )
    drifted_models = broadcast_if_small(
        drift_outliers(new, old, watermark).select(*MODEL_KEYS)
    )

    def compute_contributions(daily: DataFrame, suffix: str) -> DataFrame:
        daily = daily.join(drifted_models, MODEL_KEYS)
        day_counts = daily.groupBy(*MODEL_KEYS).agg(
            F.count_distinct("decl_date").alias("days")
        )
        importer_totals = (
            daily.groupBy(*MODEL_KEYS, "importer")
            .agg(*sums)
            .join(broadcast_if_small(day_counts), MODEL_KEYS)
        )
        return importer_totals.selectExpr(
            *MODEL_KEYS,
            "importer",
            f"quantity / days AS daily_quantity_{suffix}",
            f"total_dollar_amount / days AS daily_dollars_{suffix}",
        )

    status_sql = """CASE WHEN daily_dollars_new IS NULL THEN 'gone'
                     WHEN daily_dollars_old IS NULL THEN 'new' ELSE 'both' END AS buyer_status"""
    means = [
        "daily_quantity_old",
        "daily_quantity_new",
        "daily_dollars_old",
        "daily_dollars_new",
    ]
    joined = compute_contributions(old, "old").join(
        compute_contributions(new, "new"), [*MODEL_KEYS, "importer"], "full"
    )
    return joined.selectExpr(*MODEL_KEYS, "importer", status_sql, *means).fillna(
        0.0, means
    )
