"""Language identification with a byte-level convolutional network trained on labelled text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.llm.arrays import Texts, split_batches
from coldledger.llm.byte_network import ByteNetwork, train_network
from coldledger.llm.groups import unique_column_name
from coldledger.runtime import broadcast_if_small, register_pickle_by_value

UNDETERMINED = "und"
_BATCH_BYTES = 2**20
_GIBBERISH_EXAMPLES = 4000
_ASCII_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)


class LanguageModel(NamedTuple):
    languages: list[str]
    network: ByteNetwork | None


def has_letter(text: Column | str) -> Column:
    """Check whether a text contains a letter in any script; without one it has no language."""
    return F.regexp_like(text, F.lit(r"\p{L}"))


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 8000,
    example_chars: int = 512,
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 0,
    reject_foreign: bool = False,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a classifier on a sample of the labelled rows whose text contains a letter.

    The sample has at most ``max_examples`` excerpts of ``example_chars`` characters, stratified
    equally by language. A hash of the text selects the rows and excerpt offsets, so duplicates
    count once and the result is independent of partitioning. If no rows qualify, the model has no
    languages.

    A softmax assigns every text to some class, so ``reject_foreign`` adds an ``und`` class, trained
    on :func:`generate_gibberish` output, to catch unseen scripts and junk.
    """
    labelled = (
        docs.select(text_column, F.col(label_column).cast("string"))
        .toDF("text", "label")
        .filter(F.isnotnull("label") & has_letter("text"))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1))
    )
    label_stats = broadcast_if_small(
        labelled.groupBy("label").agg(
            F.count("*").alias("size"), F.min("draw").alias("lowest")
        )
    )
    quota = max_examples / max(label_stats.count(), 1)
    # Sampling could miss a language with few distinct texts, so always include its minimum hash.
    is_min_hash = F.col("draw") == F.col("lowest")
    start = (
        F.col("draw") % F.greatest(F.length("text") - example_chars + 1, F.lit(1)) + 1
    )
    sample = (
        labelled.join(label_stats, "label")
        .filter((F.col("draw") / 2.0**63 * F.col("size") < quota) | is_min_hash)
        .withColumn("text", F.substring("text", start.cast("int"), example_chars))
        .distinct()
        .orderBy(~is_min_hash, F.xxhash64("draw"), "label")
        .limit(max_examples)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel([], None)
    texts = sample["text"].to_pylist()
    labels = sample["label"].to_pylist()
    if reject_foreign:
        rng = np.random.default_rng(seed)
        texts += [generate_gibberish(rng) for _ in range(_GIBBERISH_EXAMPLES)]
        labels += [UNDETERMINED] * _GIBBERISH_EXAMPLES
    languages, class_ids = np.unique(labels, return_inverse=True)
    network = train_network(
        Texts.of(pa.array(texts)), class_ids, filters_per_width, steps, seed
    )
    return LanguageModel(languages.tolist(), network)


def generate_gibberish(rng: np.random.Generator, length: int = 96) -> str:
    """Generate text by sampling uniformly from random ASCII classes or a random Unicode range."""
    if rng.random() < 0.5:
        char_classes = rng.choice(
            _ASCII_CLASSES, rng.integers(1, len(_ASCII_CLASSES)), replace=False
        )
        alphabet = rng.permutation(list("".join(char_classes).encode()))
        alphabet = alphabet[: rng.integers(len(alphabet) // 2, len(alphabet)) + 1]
    else:
        range_start = int(2 ** rng.uniform(8, 17))
        alphabet = np.arange(range_start, range_start + int(2 ** rng.uniform(4, 10)))
    is_space = rng.random(length) < rng.choice([0, 0.1, 0.2])
    code_points = np.where(is_space, ord(" "), rng.choice(alphabet, length))
    return code_points.astype("<u4").tobytes().decode("utf-32-le", errors="replace")


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over all windows of the text.

    A text that is null or has no letter gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the first language in code point order. Rows are classified
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    """
    if model.network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    register_pickle_by_value()

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        probs = np.vstack(
            [model.network.classify(Texts.of(batch["text"])) for batch in batches]
        )
        languages = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, probs.max(axis=1)], ["language", "score"]
        )

    pred_column = unique_column_name(docs, "guess")
    is_classifiable = has_letter(text_column)
    # Mark the UDF nondeterministic so Spark runs it once, even if a later filter reads both fields.
    return (
        docs.withColumn(pred_column, predict.asNondeterministic()(text_column))
        .withColumn(
            "lang_pred",
            F.when(is_classifiable, F.col(pred_column).language).otherwise(
                UNDETERMINED
            ),
        )
        .withColumn(
            "score", F.when(is_classifiable, F.col(pred_column).score).otherwise(0.0)
        )
        .drop(pred_column)
    )
