"""Source targets match a reference water-filling allocation, and the sampled mix approximates them."""

import random
from collections import Counter

import pytest

from coldledger.llm.mixing import (
    named_weights,
    plan_mix,
    repeat_documents,
    round_robin_weights,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    split_words,
)


def water_filling(
    sizes: dict, weights: dict, word_budget: float, max_epochs: float
) -> dict:
    total_weight = sum(weights.values())
    targets = {
        source: word_budget * weight / total_weight
        for source, weight in weights.items()
    }
    capped = {
        s: max_epochs * sizes[s] for s in weights if targets[s] > max_epochs * sizes[s]
    }
    if not capped:
        return targets
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | water_filling(
        sizes, uncapped_weights, word_budget - sum(capped.values()), max_epochs
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "w " * 10, None, "a"),
        (2, "w " * 30, None, "b"),
        (3, "w " * 60, None, "c"),
    ]
    plan_df = plan_mix(
        make_documents_df(spark, rows), round_robin_weights([5, 2, 1]), total_epochs=1.5
    )
    assert {row.source: (row.target, row.copies) for row in plan_df.collect()} == {
        "a": (20, 2),
        "b": (60, 2),
        "c": (70, 1),
    }


def test_every_source_is_within_half_a_document_of_its_target(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + [
        "B",
        "a",
        "a",
        "a10",
        "a2",
        "a2",
        "a2",
        "é",
        "",
        None,
        None,
    ]
    rows = [
        (1000 + n, "w " * rng.randrange(80), None, rng.choice(sources))
        for n in range(4000)
    ]
    rows += [(*row, None, "odd") for row in edge_case_rows()] + [
        (1, None, None, "wordless")
    ]
    docs_df = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "'old' AS size"
    )
    plan_df = plan_mix(docs_df, round_robin_weights([5, 2, 1]), total_epochs=1.5)
    actual = plan_df.collect()

    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = water_filling(sizes, weights, 1.5 * sizes.total(), 2)

    assert Counter(row[:4] for row in actual) == Counter(rows)
    assert all(
        row.size == len(split_words(row.text)) and 0 <= row.copies <= 2
        for row in actual
    )
    assert all(actual[0][name] == name for name in CONFLICTING_COLUMNS)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - target) <= max(row.size for row in source_rows) / 2
    assert repeat_documents(plan_df).count() == sum(row.copies for row in actual)
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, "one two", None, "abc"[n % 3]) for n in range(300)] + [(-1, "x")]
    )

    def sample_mix(df, seed: int) -> Counter:
        weighting = named_weights({"a": 3, "b": 1, None: 0})
        mix_df = repeat_documents(plan_mix(df, weighting, total_epochs=0.8, seed=seed))
        return Counter((row.doc_id, row.source) for row in mix_df.collect())

    baseline = sample_mix(docs_df, 1)
    assert Counter(source for _, source in baseline.elements()) == {"a": 180, "b": 60}
    assert baseline == sample_mix(docs_df.repartition(5), 1) != sample_mix(docs_df, 2)


def test_mix_is_capped_at_max_epochs(spark):
    docs_df = make_documents_df(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    plan_df = plan_mix(
        docs_df, named_weights({}, default=1), total_epochs=9, max_epochs=3
    )
    assert sorted((row.target, row.copies) for row in plan_df.collect()) == [
        (3, 3),
        (6, 3),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_mix(make_documents_df(spark, []), round_robin_weights([1])).collect() == []
    )
