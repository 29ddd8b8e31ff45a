"""Near-duplicate detection using an exact similarity join on each text's rarest trigrams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldledger.functions.text import char_ngrams
from coldledger.runtime import (
    broadcast_if_small,
    checkpoint,
    repartition_across_cores,
    stage,
    run_concurrently,
)

# A trigram that indexes more partners than this is split into blocks to spread it across tasks.
MEMBERS_PER_BLOCK = 20_000
# Partner sizes in the same bucket are within this factor of each other.
_SIZE_BUCKET_RATIO = 1.09

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(6)]
# Filters tolerate this much rounding error, so that they never discard a pair at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def trigram_similarity(first: str, second: str) -> Column:
    """Return the Jaccard similarity of two texts' character trigram sets."""
    trigrams = char_ngrams(first, 3), char_ngrams(second, 3)
    return F.try_divide(
        F.size(F.array_intersect(*trigrams)), F.size(F.array_union(*trigrams))
    )


def find_similar_texts(
    texts: DataFrame, partners: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    """Return one matching in-scope ``partner`` and its ``similarity`` per distinct ``text``.

    Texts with no partner at or above ``threshold`` are omitted.

    Uses prefix filtering: with trigrams sorted from rare to frequent, two similar texts must share
    one in their prefixes, so only those are join keys, which excludes most boilerplate. Each text
    is first paired with one representative per key, which resolves large clusters of near
    duplicates in linear time. The remaining texts get their most similar partner. For that search,
    each key's partners are bucketed by size, and a text scans only buckets that can hold a match.

    The join carries sizes and trigram bitmaps instead of the texts. Each differing bit implies an
    unshared trigram, so the join prunes nearly all false positives with no false negatives
    (Sandes, Teodoro and Melo, "Bitmap filter", 2020). A text is then scored against its most
    promising candidate, and after that only against candidates that could reach the same score.
    """
    spark = texts.sparkSession
    texts, partners = run_concurrently(
        spark,
        lambda: _with_stable_ids(texts, "text"),
        lambda: _with_stable_ids(partners, "partner"),
    )
    frequencies = broadcast_if_small(
        _hashed_trigrams(partners, "partner", scope).groupBy("key").count()
    )
    text_signatures, partner_signatures = run_concurrently(
        spark,
        lambda: _build_signatures(
            _hashed_trigrams(texts, "text", scope), frequencies, threshold
        ),
        lambda: _build_signatures(
            _hashed_trigrams(partners, "partner", scope), frequencies, threshold
        ),
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(texts, "text_id").join(partners, [*scope, "partner_id"])
        return joined.withColumn("similarity", trigram_similarity("text", "partner"))

    def select_best_matches(pairs: DataFrame) -> DataFrame:
        return (
            score_pairs(pairs)
            .groupBy("text_id")
            .agg(
                F.max_by(F.struct("*"), F.struct("similarity", "partner")).alias("best")
            )
            .select("best.*")
            .filter(F.col("similarity") >= threshold)
        )

    overlap_ratio = _share(F.lit(threshold))
    postings = _explode_prefix_keys(partner_signatures, "partner")
    representatives = _key_representatives(postings)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    initial_pairs = (
        _build_probe_side(text_signatures, overlap_ratio)
        .join(representatives.hint("merge"), "key")
        .filter(_may_match())
    )
    best_partner_id = F.min(
        F.struct(_min_jaccard_distance(), "partner_id")
    ).partner_id.alias("partner_id")
    initial_matches = checkpoint(
        select_best_matches(initial_pairs.groupBy("text_id").agg(best_partner_id))
    )

    block_counts = representatives.selectExpr(
        "key", f"ceil(members / {MEMBERS_PER_BLOCK}) AS blocks"
    )
    hot_keys = broadcast_if_small(block_counts.filter("blocks > 1"))
    buckets = _build_index_buckets(postings, hot_keys, overlap_ratio)
    unmatched = text_signatures.join(
        initial_matches.selectExpr("text_id AS id"), "id", "left_anti"
    )
    # Searching twice is cheaper than materializing the pairs, whose number grows quadratically.
    top_candidates = (
        _candidate_pairs(_build_probe_side(unmatched, overlap_ratio), buckets, hot_keys)
        .groupBy("text_id")
        .agg(F.min_by("partner_id", _min_jaccard_distance()).alias("partner_id"))
    )
    scored = text_signatures.join(
        score_pairs(top_candidates).selectExpr("text_id AS id", "similarity"), "id"
    )
    tightened_ratio = _share(F.greatest("similarity", F.lit(threshold)))
    final_pairs = _candidate_pairs(
        _build_probe_side(scored, tightened_ratio), buckets, hot_keys
    )
    remaining_matches = select_best_matches(
        final_pairs.select("text_id", "partner_id").distinct()
    )
    return initial_matches.unionByName(remaining_matches).drop("text_id", "partner_id")


def _with_stable_ids(rows: DataFrame, side: str) -> DataFrame:
    """Add an ID to each text and stage the result so that the IDs stay stable."""
    return stage(
        repartition_across_cores(rows, side).withColumn(
            f"{side}_id", F.monotonically_increasing_id()
        )
    )


def _hashed_trigrams(rows: DataFrame, side: str, scope: Sequence[str]) -> DataFrame:
    exploded = rows.withColumn(
        "trigram", F.explode(F.array_distinct(char_ngrams(side, 3)))
    )
    return exploded.select(
        F.col(f"{side}_id").alias("id"), F.xxhash64("trigram", *scope).alias("key")
    )


def _build_signatures(
    trigrams: DataFrame, frequencies: DataFrame, threshold: float
) -> DataFrame:
    """Compute each text's trigram count, bitmap and prefix of rarest keys.

    The prefix has one more key than a matching partner could be missing.
    """
    bitmap_exprs = (
        f"bit_xor(if(pmod(key >> 6, {len(_BITMAP_COLUMNS)}) = {word}, 1L << int(key & 63), 0)) AS {name}"
        for word, name in enumerate(_BITMAP_COLUMNS)
    )
    prefix_sql = f"slice(ranked, 1, int(size - ceil(size * {threshold - _ROUNDING_TOLERANCE}D) + 1))"
    return stage(
        trigrams.join(frequencies, "key", "left")
        .groupBy("id")
        .agg(
            F.count("*").alias("size"),
            *map(F.expr, bitmap_exprs),
            F.sort_array(F.collect_list(F.struct("count", "key"))).key.alias("ranked"),
        )
        .withColumn("ranked", F.expr(prefix_sql))
    )


def _explode_prefix_keys(
    signatures: DataFrame, side: str, *extra_cols: str
) -> DataFrame:
    return signatures.selectExpr(
        f"posexplode(ranked) AS ({side}_rarer, key)",
        *(f"{name} AS {side}_{name}" for name in ["id", "size", *_BITMAP_COLUMNS]),
        *extra_cols,
    )


def _share(similarity: Column) -> Column:
    """Return the overlap needed to reach ``similarity``, as a fraction of the summed set sizes."""
    return similarity / (1 + similarity) - _ROUNDING_TOLERANCE


def _build_probe_side(signatures: DataFrame, overlap_ratio: Column) -> DataFrame:
    """Explode texts by prefix key, keeping keys with enough trigrams left to reach the overlap."""
    exploded = _explode_prefix_keys(
        signatures.withColumn("share", overlap_ratio), "text", "share"
    )
    return exploded.filter(
        "text_size - text_rarer >= share * (2 * text_size - text_rarer)"
    )


def _min_jaccard_distance() -> Column:
    """Return a lower bound on the trigram sets' symmetric difference over their summed sizes."""
    hamming_distance = " + ".join(
        f"bit_count(text_{name} ^ partner_{name})" for name in _BITMAP_COLUMNS
    )
    min_difference = f"greatest({hamming_distance}, abs(text_size - partner_size))"
    return F.expr(f"{min_difference} / (text_size + partner_size)")


def _may_match() -> Column:
    """Return whether a pair can reach the required overlap if this is its rarest shared key."""
    max_overlap = F.expr("least(text_size - text_rarer, partner_size - partner_rarer)")
    required_overlap = F.expr("share * (text_size + partner_size)")
    return (max_overlap >= required_overlap) & (
        _min_jaccard_distance() <= F.expr("1 - 2 * share")
    )


def _key_representatives(postings: DataFrame) -> DataFrame:
    """Return each key's partner with the fewest trigrams, and its partner count as ``members``."""
    sort_key = F.expr(
        "shiftleft(partner_size, 32) + pmod(xxhash64(key, partner_id), 4294967296)"
    )
    fields = (
        F.min_by(name, sort_key).alias(name)
        for name in postings.columns
        if name != "key"
    )
    return checkpoint(
        postings.groupBy("key").agg(*fields, F.count("*").alias("members"))
    )


def _build_index_buckets(
    postings: DataFrame, hot_keys: DataFrame, overlap_ratio: Column
) -> DataFrame:
    """Bucket the partners of each key and block by size and slack, one row per bucket.

    A partner's slack is its trigram count from this key onward, minus its part of the required
    overlap. It can match a text only if it is small enough and its slack covers the text's part.
    Each bucket stores its minimum size (``smallest``) and maximum slack (``spare``) for pruning.
    """
    slack = F.expr("partner_size - partner_rarer") - overlap_ratio * F.col(
        "partner_size"
    )
    bucket_keys = (
        F.floor(F.log(_SIZE_BUCKET_RATIO, measure))
        for measure in (F.col("partner_size"), slack)
    )
    return (
        _with_block(postings, hot_keys, "pmod(xxhash64(partner_id), blocks)")
        .groupBy("key", "block", *bucket_keys)
        .agg(
            F.min("partner_size").alias("smallest"),
            F.max(slack).alias("spare"),
            F.collect_list(F.struct(*postings.drop("key").columns)).alias("members"),
        )
        .select("key", "block", "smallest", "spare", "members")
    )


def _candidate_pairs(
    probes: DataFrame, buckets: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Generate candidate pairs, replicating each probe row to every block of its key."""
    return (
        _with_block(probes, hot_keys, "explode(sequence(0, blocks - 1))")
        .join(buckets.hint("merge"), ["key", "block"])
        .filter("text_size - text_rarer >= share * (text_size + smallest)")
        .filter("spare >= share * text_size")
        .selectExpr("*", "inline(members)")
        .filter(_may_match())
    )


def _with_block(rows: DataFrame, hot_keys: DataFrame, block_sql: str) -> DataFrame:
    """Add a ``block`` salt computed from the key's ``blocks`` count (1 except for hot keys)."""
    return (
        rows.join(hot_keys, "key", "left")
        .fillna(1, ["blocks"])
        .withColumn("block", F.expr(block_sql))
    )
