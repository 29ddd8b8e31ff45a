"""The multi-index has high recall and no false positives compared with brute-force search."""

from collections import Counter

import numpy as np
import pytest

from coldledger.llm.multi_index import fit_index, l2_normalize
from coldledger.llm.vector_copies import group_near_duplicate_vectors
from tests.llm.corpora import reference_component_ids

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
NAN, INFINITY = float("nan"), float("inf")


def make_clustered_vectors(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Generate small clusters and a large one, with cosines around 0.98 and exact duplicates."""
    cluster_ids = np.append(rng.integers(1, 500, 1600), np.zeros(800, int))
    centroids = l2_normalize(rng.normal(size=(500, 32)))
    vectors = centroids[cluster_ids] + rng.normal(0, 0.025, (len(cluster_ids), 32))
    indices = np.append(
        np.arange(len(cluster_ids)), rng.integers(len(cluster_ids), size=300)
    )
    return vectors[indices] * rng.choice([1, 8], (len(indices), 1)), rng.integers(
        2, size=len(indices)
    )


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(labels), dtype=bool)


def test_cells_within_slack_are_probed_nearest_first():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(300, 7)))
    index = fit_index(vectors, 6, 0.98, 0.99, seed=0)._replace(slack=0.4)
    cells, offsets = index.visit(vectors)
    for vector, probed in zip(vectors, np.split(cells, offsets[1:-1])):
        distances = {
            row << 32 | column: ((vector - np.append(first, second)) ** 2).sum()
            for row, first in enumerate(index.codebooks[0])
            for column, second in enumerate(index.codebooks[1])
        }
        ranked = sorted(distances, key=distances.get)
        assert [*probed] == [
            c for c in ranked if distances[c] <= distances[ranked[0]] + 0.4
        ]


@pytest.mark.parametrize("target", [0.9, 0.99])
def test_slack_achieves_target_recall_on_held_out_borderline_pairs(target):
    rng = np.random.default_rng(1)
    sample, queries, noise = (
        l2_normalize(rng.normal(size=(4000, 64))) for _ in range(3)
    )
    index = fit_index(sample, 16, 0.98, target, seed=0)
    required_slack = index.needed_slack(
        queries, l2_normalize(0.98 * queries + 0.199 * noise)
    )
    assert (required_slack <= index.slack).mean() == pytest.approx(target, abs=0.02)
    assert len(index.visit(queries)[0]) < 0.05 * 16**2 * len(queries)


@pytest.mark.parametrize("nodes_per_tile", [1024, 100])
def test_links_and_components_match_brute_force(spark, nodes_per_tile):
    vectors, labels = make_clustered_vectors(np.random.default_rng(2))
    ids = list(range(len(labels)))
    vectors_df = spark.createDataFrame(
        zip(ids, vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    groups_df = group_near_duplicate_vectors(
        vectors_df, sample_rows=1000, nodes_per_tile=nodes_per_tile
    )
    actual = groups_df.orderBy("vec_id").toPandas()

    adjacency = brute_force_adjacency(vectors, labels)
    component_ids = reference_component_ids(ids, np.argwhere(adjacency).tolist())
    assert (actual.n_links <= adjacency.sum(axis=1)).all() and (
        actual.component_id >= component_ids
    ).all()
    assert actual.n_links.sum() >= 0.99 * adjacency.sum()
    assert actual.n_links[:1600].sum() >= 0.99 * adjacency[:1600].sum() > 1000
    assert (actual.component_id == component_ids).mean() >= 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_target_recall_of_one_finds_all_links_with_small_sample(spark):
    rng = np.random.default_rng(3)
    matrices = [
        rng.normal(size=(1500, 5)),
        rng.normal(size=(300, 3)),
        rng.normal(size=(300, 6)),
    ]
    vectors = [vector for matrix in matrices for vector in matrix.tolist()]
    vectors_df = spark.createDataFrame(
        [(i, vector, 0) for i, vector in enumerate(vectors)], VECTORS_SCHEMA
    )
    actual = (
        group_near_duplicate_vectors(vectors_df, target_recall=1, sample_rows=64)
        .orderBy("vec_id")
        .collect()
    )
    expected = np.concatenate(
        [
            brute_force_adjacency(matrix, np.zeros(len(matrix))).sum(1)
            for matrix in matrices
        ]
    )
    assert [row.n_links for row in actual] == expected.tolist() and expected[
        -300:
    ].any()


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
        [-INFINITY, 1.0],
    ]
    isolated = [(vector, 1) for vector in invalid] * 2 + [([3.0, 4.0], None)] * 2
    isolated += [([3.0, 4.0], 2), ([-3.0, -4.0], 1), ([3.0, 4.0, 0.0], 1), ([5.0], 1)]
    rows = [(100 + i, *row) for i, row in enumerate(isolated)]
    duplicates = [
        (7, [3.0, 4.0]),
        (7, [3.0, 4.0]),
        (None, [3e300, 4e300]),
        (9, [3e-300, 4e-300]),
    ]
    vectors_df = spark.createDataFrame(
        rows + [(*row, 1) for row in duplicates], VECTORS_SCHEMA
    )
    actual_df = group_near_duplicate_vectors(
        vectors_df.selectExpr("*", "1 AS node", "2 AS vector", "3 AS kept")
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
        + [(vec_id, 3, 7, vec_id == 7) for vec_id, _ in duplicates]
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0], 0)]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    actual_df = group_near_duplicate_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA)
    )
    assert actual_df.collect() == [(1, 0, 1, True)] * len(rows)
