"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns. Each result is materialised as Parquet and read back, so losing an
executor requires recomputing at most part of one stage.

Every stage processes texts without truncation, returns empty output for empty input, and leaves
extra columns untouched regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.llm import jaccard_join, language, mixing, packing, passages, queries
from coldledger.runtime import quoted, session_defaults, stage

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")
# A default Arrow batch of 10,000 rows is tens of MiB of text, held off-heap by both JVM and Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those it cannot identify.

    A text is dropped if it is null, has no letters, or is closer to an unknown script or noise than
    to any known language. Missing labels are filled with the prediction, with ties broken by code
    point order. Duplicate rows are kept or dropped together. If no document has a label, there is
    no training data and only texts without letters are dropped.
    """
    model = language.train_language_model(docs_df, reject_foreign=True)
    if not model.languages:
        return docs_df.filter(language.has_letter("text"))
    predictions_df = language.identify_language(_pack_extra_columns(docs_df), model)
    identified_df = predictions_df.filter(F.col("lang_pred") != language.UNDETERMINED)
    return _restore_document_columns(
        identified_df, docs_df, lang=F.coalesce("others.lang", "lang_pred")
    )


def drop_near_copies(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each connected component.

    Documents match at a Jaccard similarity threshold of 0.8 on five-word shingles. One copy of a
    duplicate row is kept. Null and empty texts never match, and null ids rank last.
    """
    with session_defaults(spark, _SMALL_BATCH_CONF):
        groups = jaccard_join.JaccardJoin(docs_df, width=5, threshold=0.8).groups()
    return jaccard_join.deduplicate_by_group(docs_df, groups)


def cut_repeated_passages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop any documents that become empty as a result.

    Passages in duplicate rows count as repeated. Null, empty and short texts are left unchanged.
    """
    cleaned_df = passages.remove_repeated_passages(
        _pack_extra_columns(docs_df), queries.PASSAGE_WORDS
    )
    filtered_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    return _restore_document_columns(filtered_df, docs_df, n_chars=n_chars)


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix. Repeated documents keep their id.

    Duplicate rows count separately. Null is treated as its own source; a null text has zero words.
    """
    return _restore_document_columns(
        mixing.repeat_documents(
            queries.build_training_mix(_pack_extra_columns(docs_df))
        ),
        docs_df,
    )


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return one row per piece, with its token ids, sequence and offset.

    Duplicate rows are packed separately. A null or empty text yields only the end-of-text token.
    """
    with session_defaults(spark, _SMALL_BATCH_CONF):
        return packing.pack_pieces(
            queries.build_training_pieces(docs_df), queries.SEQUENCE_LENGTH
        )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    df = queries.read_documents(spark, sf_dir)
    with session_defaults(spark, _SMALL_BATCH_CONF):
        for _, apply_stage in STAGES:
            df = stage(apply_stage(spark, df, sf_dir))
    return df


def _pack_extra_columns(docs_df: DataFrame) -> DataFrame:
    """Nest the extra columns in a struct so that operator output cannot overwrite them."""
    extra_columns = (
        quoted(name) for name in docs_df.columns if name not in _OPERATOR_INPUT_COLUMNS
    )
    return docs_df.select(
        *_OPERATOR_INPUT_COLUMNS, F.struct(*extra_columns).alias("others")
    )


def _restore_document_columns(
    result_df: DataFrame, docs_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Project an operator's result back to the columns of ``docs_df``, applying ``overrides``."""
    columns = {name: F.col("others")[name] for name in docs_df.columns}
    columns |= {name: F.col(name) for name in _OPERATOR_INPUT_COLUMNS} | overrides
    return result_df.select(*(column.alias(name) for name, column in columns.items()))
