"""Compressor unit price model, trained on declaration lines priced per piece."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.functions.labels import is_priced_per_piece
from coldledger.learning import features
from coldledger.plans.data_folder import load_validated_declarations
from coldledger.plans.enrichment import label_compressor_lines
from coldledger.runtime import checkpoint, stage
from coldledger.sinks.outputs import Outputs


def predict_prices(train_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to ``lines_df`` using a regression of log price on ``terms``.

    Training rows with the same terms are aggregated into one weighted mean, which gives the same
    least squares fit while the optimiser reads only distinct term sets. Predictions are clipped to
    the range of those means, so they are finite and positive for any input.
    """
    term_sets_df = checkpoint(
        train_df.groupBy(F.sort_array(F.array_distinct("terms")).alias("terms")).agg(
            F.count("*").alias("lines"), F.avg(F.log("euros_unit_price")).alias("label")
        )
    )
    min_label, max_label = term_sets_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lines_df.withColumn("predicted_price", F.exp(F.lit(min_label)))
    regression = LinearRegression(
        solver="l-bfgs", maxIter=15, regParam=0.01, weightCol="lines"
    )
    model = regression.fit(features.with_features(term_sets_df, F.col("terms")))
    price = F.exp(F.greatest(F.least("prediction", F.lit(max_label)), F.lit(min_label)))
    predictions_df = model.transform(features.with_features(lines_df, F.col("terms")))
    return predictions_df.select(*lines_df.columns, price.alias("predicted_price"))


def learn_pieces_from_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the compressor count of each line declared by weight from its total value."""
    terms = F.concat(
        features.words(),
        features.tag_array_terms("code", features.extract_model_codes(), "competitor"),
        features.tag_array_terms("stem", features.extract_model_stems(), "competitor"),
        features.tag_terms(
            model=F.concat("competitor", "models"),
            range=F.concat("competitor", "comp_types"),
            kind="comp_types",
        ),
    )
    split = F.when(
        F.col("decl_date") >= features.HOLDOUT_START_DATE, "held_out"
    ).otherwise("train")
    role = F.when(~is_priced_per_piece(), "weight").when(
        F.col("euros_unit_price") > 0, split
    )
    lines_df = stage(
        label_compressor_lines(*load_validated_declarations(spark, data_dir))
        .withColumns({"line_role": role, "terms": terms})
        .filter("line_role IS NOT NULL")
        .select(
            "line_id", "line_role", "euros_unit_price", "total_euro_amount", "terms"
        )
    )
    piece_count = F.expr(
        "IF(line_role = 'weight', total_euro_amount / predicted_price, NULL)"
    )
    predictions_df = (
        predict_prices(lines_df.filter("line_role = 'train'"), lines_df)
        .withColumn("estimated_pieces", piece_count)
        .drop("terms")
    )
    with Outputs.of(spark, "pieces", output_dir) as outputs:
        written_df = outputs.write_table("predictions", predictions_df)
        median_error = F.expr(
            "percentile_approx(abs(predicted_price / euros_unit_price - 1), 0.5)"
        )
        holdout_df = written_df.filter("line_role = 'held_out'")
        outputs.report(
            held_out_median_relative_error=holdout_df.agg(median_error).first()[0]
        )
    return written_df
