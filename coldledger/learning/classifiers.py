"""Text classifiers for compressor type, spare parts and the manufacturer of traded goods."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger import presets
from coldledger.functions.dates import parse_trade_date
from coldledger.learning import features
from coldledger.operators.phrases import with_competitor
from coldledger.operators.screening import without_car_makers
from coldledger.plans.rulebook import Rulebook
from coldledger.runtime import collect_if_small, run_concurrently
from coldledger.sinks.outputs import Outputs
from coldledger.sources.tables import read_table, rebalance_scan


class TermClassifier:
    """Naive Bayes classifier over the given terms, fitted on construction.

    Fitting takes a single counting pass, whereas an iterative algorithm would scan the data dozens
    of times for similar accuracy on texts this short. The model holds one weight per class and
    hash bucket, regardless of the number of training rows.
    """

    def __init__(self, training_df: DataFrame, label: str, terms: Column):
        self._terms = terms
        self._label_type = training_df.schema[label].dataType
        class_rows = collect_if_small(training_df.select(label).distinct())
        if class_rows is None:
            raise ValueError(f"{label} has too many different values to be a class.")
        self._classes = sorted(value for (value,) in class_rows)
        self._model = None
        if self._classes:
            label_index = F.array_position(F.lit(self._classes), F.col(label)) - 1
            features_df = features.with_features(training_df, terms).withColumn(
                "label", label_index
            )
            self._model = NaiveBayes(smoothing=0.05).fit(features_df)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class as ``output_col`` and its ``confidence``; nulls if untrained."""
        max_probability = F.array_max("chances")
        classes = F.lit(self._classes).cast(f"array<{self._label_type.simpleString()}>")
        prediction = F.get(
            classes, F.array_position("chances", max_probability).cast("int") - 1
        )
        scored_df = self._with_chances(df)
        return scored_df.select(
            *df.columns,
            prediction.alias(output_col),
            max_probability.alias("confidence"),
        )

    def score(self, df: DataFrame, target_class: object, output_col: str) -> DataFrame:
        """Add the probability of ``target_class`` as ``output_col``; 0.5 if untrained."""
        if target_class not in self._classes:
            return df.withColumn(output_col, F.lit(0.0 if self._classes else 0.5))
        probability = F.get("chances", self._classes.index(target_class))
        return self._with_chances(df).select(*df.columns, probability.alias(output_col))

    def _with_chances(self, df: DataFrame) -> DataFrame:
        if self._model is None:
            return df.withColumn("chances", F.lit(None).cast("array<double>"))
        scored_df = self._model.transform(features.with_features(df, self._terms))
        return scored_df.withColumn("chances", vector_to_array("probability"))


def learn_compressor_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on hand-labelled lines and write predicted types for history rows of unknown type."""
    terms = F.concat(
        features.words(),
        features.tag_array_terms("code", features.extract_model_codes()),
        features.tag_array_terms("stem", features.extract_model_stems()),
        features.tag_array_terms(
            "range", features.extract_model_stems(), "foreign_exporter"
        ),
        features.tag_terms(tariff="hs_code"),
    )
    reviews_df = _load_dated_reviews(spark, data_dir, "reviewed_type")
    model = TermClassifier(reviews_df.filter("NOT held_out"), "reviewed_type", terms)
    history_df = read_table(spark, data_dir, "import_history")
    unknown_type_df = history_df.filter(F.col("comp_types") == presets.UNKNOWN_TYPE)
    predictions_df = model.predict(reviews_df, "predicted_type").select(
        "review_id", "held_out", "reviewed_type", "predicted_type", "confidence"
    )
    with Outputs.of(spark, "types", output_dir) as outputs:
        saved_df, _ = run_concurrently(
            spark,
            lambda: outputs.write_table("predictions", predictions_df),
            lambda: outputs.write_table(
                "history_types", model.predict(unknown_type_df, "predicted_type")
            ),
        )
        accuracy = _compute_accuracy(
            saved_df.filter("held_out"), "reviewed_type", "predicted_type"
        )
        outputs.report(held_out_accuracy=accuracy)
    return saved_df


def learn_spares_flag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a spare-versus-compressor classifier and write a score for every declaration line."""
    value_bucket = F.floor(F.log2("total_rupees_amount"))
    terms = F.concat(
        features.words(),
        features.extract_bigrams(),
        features.tag_terms(tariff="hs_code", value=value_bucket),
    )
    reviews_df = _load_dated_reviews(spark, data_dir, "is_spare")
    model = TermClassifier(reviews_df.filter("NOT held_out"), "is_spare", terms)
    lines_df = rebalance_scan(read_table(spark, data_dir, "declarations"))

    def score_spares(df: DataFrame, *columns: str) -> DataFrame:
        return model.score(df, True, "spare_score").select(*columns, "spare_score")

    with Outputs.of(spark, "spare-scores", output_dir) as outputs:
        predictions_df = score_spares(reviews_df, "review_id", "held_out", "is_spare")
        saved_df, _ = run_concurrently(
            spark,
            lambda: outputs.write_table("predictions", predictions_df),
            lambda: outputs.write_table(
                "line_scores", score_spares(lines_df, "line_id")
            ),
        )
        outputs.report(held_out_auc=_compute_roc_auc(saved_df.filter("held_out")))
    return saved_df


def learn_maker_behind_trader(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on descriptions and model codes to predict the maker of goods shipped by traders."""
    terms = F.concat(
        features.words(),
        features.tag_array_terms("code", features.extract_model_codes()),
        features.tag_array_terms("stem", features.extract_model_stems()),
        features.tag_terms(origin="origin_country", tariff="hs_code"),
    )
    dataset_split = (
        F.when(F.col("competitor") == presets.OTHER, "unlabelled")
        .when(F.col("day") >= features.HOLDOUT_START_DATE, "held_out")
        .otherwise("train")
    )
    declarations_df = (
        rebalance_scan(read_table(spark, data_dir, "declarations"))
        .withColumn("day", parse_trade_date("decl_date"))
        .filter("day IS NOT NULL")
        .transform(without_car_makers)
    )
    aliases = Rulebook.in_folder(spark, data_dir).aliases
    lines_df = with_competitor(declarations_df, aliases).withColumn(
        "line_role", dataset_split
    )
    model = TermClassifier(lines_df.filter("line_role = 'train'"), "competitor", terms)
    predictions_df = model.predict(lines_df, "predicted_competitor").select(
        "line_id", "line_role", "competitor", "predicted_competitor", "confidence"
    )
    with Outputs.of(spark, "makers", output_dir) as outputs:
        saved_df = outputs.write_table("predictions", predictions_df)
        holdout_df = saved_df.filter("line_role = 'held_out'")
        outputs.report(
            held_out_accuracy=_compute_accuracy(
                holdout_df, "competitor", "predicted_competitor"
            )
        )
    return saved_df


def _load_dated_reviews(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    is_holdout = parse_trade_date("decl_date") >= features.HOLDOUT_START_DATE
    reviews_df = read_table(spark, data_dir, "reviewed_lines").withColumn(
        "held_out", is_holdout
    )
    return reviews_df.dropna(subset=["held_out", label])


def _compute_accuracy(
    df: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    return df.selectExpr(f"avg(int({label_col} = {prediction_col}))").first()[0]


def _compute_roc_auc(df: DataFrame) -> float | None:
    if df.select("is_spare").distinct().count() < 2:
        return None
    scored_df = df.selectExpr(
        "double(is_spare) AS label", "spare_score AS rawPrediction"
    )
    return BinaryClassificationEvaluator().evaluate(scored_df)
