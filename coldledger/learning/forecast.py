"""Monthly import value forecasts from per-competitor trends and market-wide seasonality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.functions.dates import split_month_index
from coldledger.plans.data_folder import read_dated_history
from coldledger.plans.market import monthly_euros
from coldledger.runtime import broadcast_if_small, checkpoint
from coldledger.sinks.outputs import Outputs

HOLDOUT_MONTHS = 3
FORECAST_HORIZON_MONTHS = 3


def compute_seasonal_factors(train_df: DataFrame) -> DataFrame:
    """Compute a market-wide ratio-to-trend ``factor`` for each ``season`` (month of the year).

    A single competitor's series is too noisy to estimate seasonality, so all competitors share the
    market's factors. Each factor is shrunk toward 1 by adding one pseudo-observation of 1.
    """
    market_df = train_df.groupBy("month").agg(F.sum("euros").alias("euros"))
    slope, intercept, num_months = market_df.selectExpr(
        "regr_slope(euros, month)", "regr_intercept(euros, month)", "count(*)"
    ).first()
    trend = F.lit(intercept) + F.lit(slope) * F.col("month")
    ratio = F.when(
        F.lit(num_months >= 24) & (trend > 0),
        F.greatest(F.col("euros") / trend, F.lit(0)),
    )
    return market_df.groupBy(F.expr("month % 12 AS season")).agg(
        ((F.sum(ratio) + 1) / (F.count(ratio) + 1)).alias("factor")
    )


def forecast(train_df: DataFrame, last_month: int, horizon: int) -> DataFrame:
    """Return ``forecast_euros`` and a ``mean_euros`` baseline for the months after ``last_month``.

    The level is the mean of the last 12 months and the slope is fitted to the last 24, both on
    seasonally adjusted values. The slope is damped by its R-squared, so that a few large shipments
    from a small competitor are not mistaken for growth.
    """
    factors_df = broadcast_if_small(compute_seasonal_factors(train_df))

    def join_seasonal_factors(df: DataFrame) -> DataFrame:
        return df.join(factors_df, F.expr("season = month % 12"), "left").fillna(
            1.0, ["factor"]
        )

    def trailing_agg(agg_sql: str, num_months: int) -> str:
        return f"{agg_sql} FILTER (WHERE month > {last_month - num_months})"

    trends_df = (
        join_seasonal_factors(train_df)
        .groupBy("competitor")
        .agg(
            F.avg("euros").alias("mean_euros"),
            F.expr(trailing_agg("avg(euros / factor)", 12)).alias("level"),
            F.expr(trailing_agg("avg(month)", 12)).alias("centre"),
            F.expr(trailing_agg("regr_slope(euros / factor, month)", 24)).alias(
                "slope"
            ),
            F.expr(trailing_agg("regr_r2(euros / factor, month)", 24)).alias(
                "explained"
            ),
        )
        .withColumn(
            "month",
            F.expr(f"explode(sequence({last_month + 1}, {last_month + horizon}))"),
        )
    )
    forecast_sql = (
        "(level + coalesce(explained * slope, 0) * (month - centre)) * factor"
    )
    return join_seasonal_factors(trends_df).selectExpr(
        "competitor",
        "month",
        "mean_euros",
        f"greatest({forecast_sql}, 0) AS forecast_euros",
    )


def forecast_monthly_imports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each competitor's imports for the holdout months (a backtest) and future months."""
    monthly_df = checkpoint(monthly_euros(read_dated_history(spark, data_dir)))
    train_end = (monthly_df.agg(F.max("month")).first()[0] or 0) - HOLDOUT_MONTHS
    train_df = monthly_df.filter(F.col("month") <= train_end)
    horizon = HOLDOUT_MONTHS + FORECAST_HORIZON_MONTHS
    join_keys = ["competitor", "month"]
    months_sql = f"explode(sequence({train_end + 1}, {train_end + horizon})) AS month"
    result_df = checkpoint(
        monthly_df.select("competitor")
        .distinct()
        .selectExpr("competitor", months_sql)
        .join(monthly_df, join_keys, "left")
        .join(forecast(train_df, train_end, horizon), join_keys, "left")
        .fillna(0.0, ["mean_euros", "forecast_euros"])
    )
    metrics_df = result_df.selectExpr(
        "sum(abs(forecast_euros - euros)) AS held_out_error",
        "sum(abs(mean_euros - euros)) AS mean_forecast_error",
    )
    with Outputs.of(spark, "forecast", output_dir) as outputs:
        outputs.report(**metrics_df.first().asDict())
    return result_df.withColumnRenamed("euros", "actual_euros").select(
        "competitor",
        *split_month_index(F.col("month")),
        "actual_euros",
        "forecast_euros",
    )
