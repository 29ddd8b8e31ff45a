"""Automaton-based passage deduplication removes the same words as brute-force window counting."""

import random
from collections import Counter

import pytest

from coldledger.llm import passages
from coldledger.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split_words,
)


def brute_force_windows(rows: list[tuple], width: int) -> Counter:
    tokenized = [tuple(split_words(text)) for _, text in rows]
    window_counts = Counter(
        words[i : i + width]
        for words in tokenized
        for i in range(len(words) - width + 1)
    )
    results = Counter()
    for (doc_id, _), words in zip(rows, tokenized):
        starts = [
            i for i in range(len(words)) if window_counts[words[i : i + width]] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def make_repetitive_texts(rng: random.Random, width: int) -> list[str]:
    """Generate source excerpts, a shared passage, near-duplicates, periodic texts and long words."""
    source = random_text(rng, 3000).split()
    shared_passage = random_text(rng, width + 9)
    texts = []
    for _ in range(80):
        start = rng.randrange(len(source))
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            source[start : start + rng.randint(1, 3 * width)]
        )
        texts.append(
            f"{random_text(rng, rng.randrange(40))} {excerpt} {random_text(rng, rng.randrange(40))}"
        )
        texts.append(
            f"{random_text(rng, rng.randrange(40))} {shared_passage}  {random_text(rng, rng.randrange(3))}"
        )
    original = random_text(rng, 1500)
    repeated = random_text(rng, width)
    long_word = "x" * 100_000
    texts += [
        original,
        *(apply_random_edits(rng, original, 12) for _ in range(3)),
        f"{repeated} and {repeated}",
    ]
    texts += ["p " * width, "q " * (width + 1), "r s " * (width // 2 + 2), "t " * 2000]
    return texts + [
        f"{long_word}{suffix} {' '.join(source[: width - 1])}" for suffix in "aab"
    ]


@pytest.mark.parametrize(
    "width, shard_bytes, hot, block",
    [(35, 2**21, 12, 4096), (35, 60_000, 3, 4), (35, 30_000, 1, 1), (4, 90_000, 4, 2)]
    + [(1, 200_000, 5, 4096)],
)
def test_passage_removal_matches_brute_force(
    spark, monkeypatch, width, shard_bytes, hot, block
):
    monkeypatch.setattr(passages, "AUTOMATON_BYTES", 20_000)
    rows = edge_case_rows() + list(
        enumerate(make_repetitive_texts(random.Random(width), width))
    )
    options = {
        "shard_bytes": shard_bytes,
        "hot_magnitude": hot,
        "shards_per_block": block,
    }
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), width, **options
    )
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (*split_words(r.text),))
        for r in cleaned_df.collect()
    ]
    assert Counter(actual) == brute_force_windows(rows, width)


def test_preserves_whitespace_and_other_columns_and_windows_do_not_span_documents(
    spark,
):
    texts = [
        " One,\ta b\nc  two\n\na b c",
        "a b c ",
        "0 a",
        "1 B C",
        "A b c",
        "a x a",
        "b c",
    ]
    texts += [None, ""]
    docs_df = make_documents_df(spark, list(enumerate(texts)), True).selectExpr(
        "*", "'old' AS n_words"
    )
    docs_df = docs_df.withColumnRenamed("text", "body").selectExpr(
        "*", "array(1) AS text"
    )
    actual = (
        remove_repeated_passages(docs_df, 3, text_column="body")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.body for row in actual] == [" One,\ttwo\n\n", "", *texts[2:]]
    assert [row.removed for row in actual[:3]] == [[(1, 3), (5, 3)], [(0, 3)], []]
    assert [row.n_words for row in actual] == [8, 3, 2, 3, 3, 3, 2, 0, 0]
    assert all(
        row.text == [1] and row[name] == name
        for row in actual
        for name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_corpora_without_windows_are_unchanged(spark, rows):
    assert [
        row[:2]
        for row in remove_repeated_passages(make_documents_df(spark, rows)).collect()
    ] == rows
