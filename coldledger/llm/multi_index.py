"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and a cell is a pair of centroids, one
from each. Two small codebooks therefore give a fine-grained partitioning of the space.
"""

from typing import NamedTuple

import numpy as np

from coldledger.llm.arrays import lengths_to_offsets

_KMEANS_ITERATIONS = 8
_BATCH_SIZE = 1024


class MultiIndex(NamedTuple):
    """An index that probes cells whose squared distance is within ``slack`` of the nearest cell's.

    With ``to_borders``, distance is measured to a cell's boundaries with the vector's own cell
    instead of to its centroids. This is a lower bound on the distance to any vector in that cell.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float
    to_borders: bool = False

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def visit(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells to probe for each vector, nearest first, and per-vector offsets.

        This is the multi-sequence algorithm, vectorized over all inputs. The centroids of both
        halves are ranked by distance. For each rank of the first half, the frontier holds the
        nearest unvisited cell, and the nearest frontier cell is visited next.
        """
        distances = self.distances(vectors)
        first_ids, second_ids = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        cursors = np.zeros(first_dists.shape, np.int64)

        rows = np.arange(len(vectors))
        vector_ids = []
        cells = []
        while len(rows):
            ranks = len(cells) + 1
            frontier = (
                first_dists[rows, :ranks]
                + second_dists[rows[:, None], cursors[rows, :ranks]]
            )
            within_slack = frontier.min(axis=1) <= self.slack
            rows = rows[within_slack]
            rank = frontier.argmin(axis=1)[within_slack]
            vector_ids.append(rows)
            cells.append(
                first_ids[rows, rank] << 32 | second_ids[rows, cursors[rows, rank]]
            )
            cursors[rows, rank] += 1
        vector_ids = np.concatenate(vector_ids)
        order = np.argsort(vector_ids, kind="stable")
        return np.concatenate(cells)[order], lengths_to_offsets(np.bincount(vector_ids))

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per half, the squared distance to each centroid minus that to the nearest.

        With ``to_borders``, return the squared distances to the cell boundaries instead.
        """
        halves = np.hsplit(vectors, [self.codebooks[0].shape[1]])
        distance_fn = _boundary_distances if self.to_borders else _excess_distances
        return [distance_fn(*pair) for pair in zip(halves, self.codebooks)]

    def needed_slack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, per pair, the minimum slack at which either vector probes the other's cell."""
        rows = np.arange(len(left))
        left_dists = self.distances(left)
        right_dists = self.distances(right)
        left_to_right = sum(
            a[rows, b.argmin(axis=1)] for a, b in zip(left_dists, right_dists)
        )
        right_to_left = sum(
            b[rows, a.argmin(axis=1)] for a, b in zip(left_dists, right_dists)
        )
        return np.minimum(left_to_right, right_to_left)


def fit_index(
    sample: np.ndarray,
    num_centroids: int,
    threshold: float,
    target_recall: float,
    seed: int,
) -> MultiIndex:
    """Train both codebooks on half of a sample of unit vectors and calibrate slack on the rest.

    The target recall must hold on two sets of pairs. The first pairs each held-out vector with a
    synthetic neighbour exactly at the threshold, the worst case. The second pairs it with its
    farthest real match in the sample, found by brute force.

    A target recall of 1 uses an exact bound instead. Two matching vectors lie on opposite sides of
    the same two boundaries, so their squared distances to those boundaries sum to at most the
    squared distance between the vectors, and one of them is within half of that.
    """
    rng = np.random.default_rng(seed)
    train_size = (len(sample) + 1) // 2
    halves = np.hsplit(sample[:train_size], [sample.shape[1] // 2])
    index = MultiIndex(
        tuple(_fit_kmeans(half, num_centroids, rng) for half in halves), 0.0
    )
    if target_recall == 1:
        return index._replace(slack=1 - threshold + 1e-9, to_borders=True)

    synthetic_slacks, real_slacks = [], []
    for start in range(train_size, len(sample), _BATCH_SIZE // 4):
        batch = sample[start : start + _BATCH_SIZE // 4]
        tangents = rng.choice(sample, len(batch)) + rng.normal(0, 1e-3, batch.shape)
        tangents = l2_normalize(
            tangents - batch * (tangents * batch).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * batch + (1 - threshold**2) ** 0.5 * tangents
        synthetic_slacks.extend(index.needed_slack(batch, neighbours))

        cosines = batch @ sample.T
        farthest = np.where(cosines >= threshold, cosines, np.inf).argmin(axis=1)
        rows = np.arange(len(batch))
        has_match = (farthest != start + rows) & (cosines[rows, farthest] >= threshold)
        real_slacks.extend(
            index.needed_slack(batch[has_match], sample[farthest[has_match]])
        )
    slack = max(
        np.quantile(s or [0], target_recall, method="higher")
        for s in (synthetic_slacks, real_slacks)
    )
    return index._replace(slack=float(slack) + 1e-9)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length without overflow or underflow. All-zero rows are unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, min(num_clusters, len(points)), replace=False)
    batches = np.array_split(points, len(points) // _BATCH_SIZE + 1)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_excess_distances(b, centroids).argmin(axis=1) for b in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _excess_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _boundary_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the bisectors between the nearest centroid and all others."""
    excess = _excess_distances(points, centroids)
    nearest = centroids[excess.argmin(axis=1)]
    sq_norms = (centroids**2).sum(axis=1)
    centroid_dists = (
        sq_norms + (nearest**2).sum(axis=1, keepdims=True) - 2 * nearest @ centroids.T
    )
    return excess**2 / (4 * centroid_dists + 1e-12)
