"""Fuzzy word matching with equi-joins. Results are exact: no match is missed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldledger.functions.text import char_ngrams
from coldledger.runtime import broadcast_if_small, repartition_across_cores


def one_edit_edges(words: DataFrame, word_col: str) -> DataFrame:
    """Return edges with the same connected components as the graph of words one edit apart.

    Words must be distinct and must not contain ``?``. Each is expanded into every wildcard mask
    that substitutes or inserts a single ``?``. Two words are one edit apart if and only if they
    share a mask, so linking each word to the minimum word per mask preserves connectivity without
    generating all pairs. A mask matches at most one word per character of the alphabet, and is
    shuffled as a fixed-size hash.
    """
    mask_indices = f"explode(sequence(0, 2 * length({word_col}))) AS way"
    mask = f"left({word_col}, int(way DIV 2)) || '?' || substr({word_col}, int((way + 1) DIV 2) + 1)"
    digest = F.unhex(F.md5(F.expr(mask)))
    masked = (
        repartition_across_cores(words, word_col)
        .selectExpr(word_col, mask_indices)
        .withColumn("mask", digest)
    )
    min_word = F.min(word_col).over(Window.partitionBy("mask"))
    return masked.select(word_col, min_word.alias("linked")).filter(
        f"{word_col} != linked"
    )


def join_one_edit(
    words: DataFrame, word_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Join each word to every target at edit distance 1. The result may contain duplicate pairs.

    Uses symmetric deletion: such strings are equal after deleting at most one character from each.
    """

    def explode_deletion_variants(col_name: str) -> Column:
        variant = f"left({col_name}, i) || substr({col_name}, i + 2)"
        variants = F.expr(f"transform(sequence(0, length({col_name})), i -> {variant})")
        return F.explode(F.array_distinct(variants))

    max_target_length = targets.agg(F.max(F.length(target_col))).first()[0] or 0
    return (
        words.filter(F.length(word_col) <= max_target_length + 1)
        .withColumn("variant", explode_deletion_variants(word_col))
        .join(
            broadcast_if_small(
                targets.withColumn("variant", explode_deletion_variants(target_col))
            ),
            "variant",
        )
        .filter(F.levenshtein(word_col, target_col, 1) == 1)
        .drop("variant")
    )


def join_similar_words(
    tokens: DataFrame, words: DataFrame, threshold: int
) -> DataFrame:
    """Join each distinct ``token`` to every distinct ``word`` with ``similarity >= threshold``.

    Similarity is 200 * L / S, where L is the length of the longest common subsequence and S is the
    sum of the two string lengths. With both ends padded, the subsequence has L + 1 adjacent pairs,
    and each of the S - 2L unmatched characters breaks at most one of them. Similar words therefore
    share at least 3L - S + 1 bigrams, so a bigram equi-join finds them all for thresholds >= 67.
    """
    if threshold < 67:
        raise ValueError(
            "Below a similarity of 67, similar words need not share a bigram."
        )

    def extract_bigrams(col_name: str) -> Column:
        return char_ngrams(F.concat(F.lit(" "), col_name, F.lit(" ")), 2)

    total_length = F.length("token") + F.length("word")
    candidate_lengths = F.expr(
        f"""explode(sequence(int(ceil(length(word) * {threshold} / {200 - threshold})),
                             int(length(word) * {200 - threshold} DIV {threshold})))"""
    )
    index = words.withColumn(
        "bigram", F.explode(F.array_distinct(extract_bigrams("word")))
    ).withColumn("token_length", candidate_lengths)
    candidates = (
        tokens.withColumn("token_length", F.length("token"))
        .withColumn("bigram", F.explode(extract_bigrams("token")))
        .join(broadcast_if_small(index), ["token_length", "bigram"])
        .groupBy(*tokens.columns, "word")
        .agg(F.count("*").alias("shared"))
        .filter(200 * (F.col("shared") - 1) >= (3 * threshold - 200) * total_length)
        .drop("shared")
    )
    # Prefilter on edit distance, which is at most S - 2L and is cheaper to compute.
    max_edits = f"int((length(token) + length(word)) * {100 - threshold} DIV 100)"
    return (
        candidates.filter(f"levenshtein(token, word, {max_edits}) >= 0")
        .withColumn(
            "common", F.explode(F.array(common_subsequence_length("token", "word")))
        )
        .filter(200 * F.col("common") >= threshold * total_length)
        .withColumn("similarity", 200 * F.col("common") / total_length)
        .drop("common")
    )


def common_subsequence_length(left_col: str, right_col: str) -> Column:
    """Compute the longest common subsequence length of two columns (Hunt-Szymanski algorithm).

    While scanning ``left_col``, entry k of the accumulator holds the earliest position in
    ``right_col`` where a common subsequence of length k + 1 ends, or null if there is none.
    """

    def update_ends(ends: Column, char: Column) -> Column:
        def update_end(end: Column, k: Column) -> Column:
            pos = F.position(
                char, right_col, F.when(k == 0, 1).otherwise(ends[k - 1] + 1)
            )
            return F.least(end, F.when(pos > 0, pos))

        return F.transform(ends, update_end)

    initial_ends = F.array_repeat(F.lit(None).cast("int"), F.length(right_col))
    return F.size(
        F.array_compact(
            F.aggregate(char_ngrams(left_col, 1), initial_ends, update_ends)
        )
    )
