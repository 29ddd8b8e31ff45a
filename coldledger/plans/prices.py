"""Compressor price statistics and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.functions.labels import is_known_model, is_priced_per_piece
from coldledger.operators.clipping import clip_outliers
from coldledger.operators.drift import MODEL_KEYS
from coldledger.operators.quantiles import medians
from coldledger.plans.data_folder import load_validated_declarations
from coldledger.plans.enrichment import label_compressor_lines
from coldledger.runtime import broadcast_if_small, checkpoint, stage
from coldledger.sources.tables import read_table

PERCENTILES = (5, 25, 50, 75, 95)

# The rank error of an approximate percentile is at most the group's row count / accuracy.
_PERCENTILE_ACCURACY = 1000


def unit_price_outliers(
    spark: SparkSession, data_dir: str, mad_threshold: float = 5, min_lines: int = 10
) -> DataFrame:
    """Return enriched lines whose unit price is an outlier for their model.

    Outliers are more than ``mad_threshold`` median absolute deviations (MAD) from the median
    price. They suggest undetected spares or data entry errors.
    """
    prices = stage(
        label_compressor_lines(*load_validated_declarations(spark, data_dir))
        .filter(
            F.isnotnull("euros_unit_price") & is_known_model() & is_priced_per_piece()
        )
        .select("line_id", *MODEL_KEYS, "euros_unit_price")
    )
    abs_deviation = F.abs(F.col("euros_unit_price") - F.col("median_price"))
    price_counts = checkpoint(prices.groupBy(*MODEL_KEYS, "euros_unit_price").count())
    model_counts = price_counts.groupBy(*MODEL_KEYS).agg(F.sum("count").alias("lines"))
    eligible_models = model_counts.filter(F.col("lines") >= min_lines)
    median_prices = broadcast_if_small(
        medians(price_counts, MODEL_KEYS, "euros_unit_price", "median_price").join(
            eligible_models, MODEL_KEYS, "left_semi"
        )
    )
    deviations = price_counts.join(median_prices, MODEL_KEYS).withColumn(
        "distance", abs_deviation
    )
    price_stats = medians(
        deviations, [*MODEL_KEYS, "median_price"], "distance", "median_deviation"
    )
    return (
        prices.join(
            broadcast_if_small(price_stats.filter("median_deviation > 0")), MODEL_KEYS
        )
        .filter(abs_deviation > mad_threshold * F.col("median_deviation"))
        .select(*prices.columns, "median_price", "median_deviation")
    )


def clipped_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per model, excluding outliers, to inform catalog minimum prices."""
    prices = read_table(spark, data_dir, "import_history").filter(
        F.expr("competitor IS NOT NULL AND euros_unit_price > 0")
        & is_known_model()
        & is_priced_per_piece()
    )
    return clip_outliers(prices, MODEL_KEYS, "euros_unit_price").withColumnsRenamed(
        {"mean": "price_mean", "std": "price_std", "lowest": "lowest_price"}
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price percentiles per competitor and type.

    Used to review the price floor and spares thresholds.
    """
    keys = ["competitor", "comp_types"]
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = F.percentile_approx("euros_unit_price", fractions, _PERCENTILE_ACCURACY)
    return (
        read_table(spark, data_dir, "import_history")
        .dropna(subset=[*keys, "euros_unit_price"])
        .filter(is_priced_per_piece())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[i].alias(f"p{percent:02}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )
