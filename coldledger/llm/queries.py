"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldledger.llm import (
    byte_bpe,
    jaccard_join,
    language,
    lexical_search,
    mixing,
    packing,
    passages,
    sharding,
    token_files,
    vector_copies,
)
from coldledger.llm.tokenizing import resolve_tokenizer_path
from coldledger.runtime import scratch_folder
from coldledger.sources.tables import rebalance_scan, table_path

SEQUENCE_LENGTH = 4096
PASSAGE_WORDS = 35
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence."""
    return packing.tokenize_and_split(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), 1, SEQUENCE_LENGTH
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Return documents with their copy counts in a 1.5-epoch mix, capped at two copies each."""
    weighting = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weighting, total_epochs=1.5, max_epochs=2)


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer, end_id=2
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        "n_tokens",
        token_files.ids_checksum("ids").alias("ids_crc32"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, offset and token id checksum of each document piece."""
    pieces = build_training_pieces(rebalance_scan(read_documents(spark, data_dir)))
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_LENGTH)


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard in a layout with one extra shard."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_slots(
        sharding.assign_shards(docs, sharding.build_uniform_layout(SHARDS))
    )
    resharded = sharding.assign_shards(
        sharded, sharding.build_uniform_layout(SHARDS + 1), prefix="grown_"
    )
    return resharded.select(
        *docs.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def byte_network_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(0))
    model = language.train_language_model(docs.filter(fold != 0))
    predictions = language.identify_language(rebalance_scan(docs), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def capped_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    return build_training_mix(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shingle_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity of their three-word shingles."""
    join = jaccard_join.JaccardJoin(
        read_documents(spark, data_dir), width=3, threshold=0.9
    )
    return join.groups().select("doc_id", "n_shingles", "component_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and cleaned text digest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return passages.remove_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label at 0.98 cosine similarity."""
    return vector_copies.group_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings")), 0.98
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    codec = byte_bpe.ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = codec.encode(
        rebalance_scan(read_documents(spark, data_dir).select("doc_id", "text"))
    )
    with_stats = encoded.selectExpr(
        "*", "length(ids) DIV 4 AS n_tokens", "sha2(ids, 256) ids_sha256"
    )
    return codec.decode(with_stats).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def ranked_benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    index = lexical_search.LexicalIndex.build(
        rebalance_scan(read_documents(spark, data_dir))
    )
    return index.search(spark.read.parquet(table_path(data_dir, "benchmark")), limit=10)
