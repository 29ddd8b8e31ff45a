"""Term features for declaration lines, using feature hashing so that no vocabulary is needed."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.functions.text import null_to_empty, extract_character_runs

# Lines on or after this date are excluded from training and used for out-of-time validation.
HOLDOUT_START_DATE = date(2026, 1, 1)

_HASH_BUCKETS = 2**15
_MODEL_CODE_PATTERN = "(?<![A-Z])([A-Z]{2,}+)[0-9]+"


def normalized_description() -> Column:
    return F.upper(null_to_empty("detailed_description"))


def words() -> Column:
    """Extract the description's alphabetic tokens, keeping code letters but not serial numbers."""
    return extract_character_runs(normalized_description(), "A-Z")


def extract_bigrams() -> Column:
    """Extract word bigrams, which distinguish a 'KIT FOR' a compressor from one 'WITH KIT'."""
    return F.regexp_extract_all(
        normalized_description(), F.lit("(?=([A-Z]++[^A-Z]*+[A-Z]*+))[A-Z]+")
    )


def extract_model_codes() -> Column:
    """Extract candidate model codes (letters followed by digits) from the description."""
    return F.regexp_extract_all(normalized_description(), F.lit(_MODEL_CODE_PATTERN), 0)


def extract_model_stems() -> Column:
    """Extract the letter prefix of each code found by :func:`extract_model_codes`."""
    return F.regexp_extract_all(normalized_description(), F.lit(_MODEL_CODE_PATTERN), 1)


def tag_terms(**values: Column | str) -> Column:
    """Build one upper-case term per value, prefixed with its name to avoid term collisions."""
    return F.array(*(_format_term(name, value) for name, value in values.items()))


def tag_array_terms(name: str, values: Column, *context_cols: str) -> Column:
    """Tag each array element like :func:`tag_terms`, including the values of ``context_cols``."""
    return F.transform(values, lambda value: _format_term(name, *context_cols, value))


def with_features(df: DataFrame, terms: Column) -> DataFrame:
    """Add a binary ``features`` vector that marks which hash buckets contain a term."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms))


def _format_term(name: str, *values: Column | str) -> Column:
    return F.upper(F.concat_ws("=", F.lit(f"#{name}"), *values))
