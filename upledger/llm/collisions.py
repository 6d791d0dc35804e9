"""Vector similarity search by LSH collision counting on sorted projections (Huang et al., 2015).

Projected onto a Gaussian direction, two unit vectors at distance ``r`` differ by ``r`` times a
standard normal variable. They collide if one is within a window centred on the other. A pair's
collision count over many directions is binomial, so the target recall determines the minimum count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PROJECTIONS = 32
# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
WINDOW_REACH = 1.5
QUERY_BATCH_SIZE = 128

_ROUNDING_TOLERANCE = 1e-9
_WINDOW_SEED, _CUT_SEED = 1, 2


@dataclass(frozen=True)
class Search:
    """Search parameters that find a pair with cosine similarity ``threshold`` at a target recall.

    A window holds a fixed fraction of all vectors, so counting globally would be quadratic.
    The space is therefore partitioned by ``cuts`` random hyperplanes, and collisions are counted
    within each cell. This is repeated for ``layouts`` independent sets of hyperplanes.
    """

    threshold: float
    reach: float
    min_collisions: int
    cuts: int
    layouts: int

    @classmethod
    def calibrate(cls, threshold: float, recall: float, cells: float) -> "Search":
        """Derive parameters, splitting the miss rate evenly between partitioning and counting."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must be between 0 and 1")
        miss_budget = (1 - recall) / 2
        cuts = math.ceil(math.log2(max(cells, 1)))
        split_prob = 1 - (1 - math.acos(threshold) / math.pi) ** cuts
        layouts = math.ceil(math.log(miss_budget) / math.log(split_prob)) if cuts else 1
        collision_prob = math.erf(WINDOW_REACH / math.sqrt(2))
        binomial_pmf = [
            math.comb(PROJECTIONS, k)
            * collision_prob**k
            * (1 - collision_prob) ** (PROJECTIONS - k)
            for k in range(PROJECTIONS + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), miss_budget, side="right")
        )
        reach = WINDOW_REACH * math.sqrt(2 - 2 * threshold)
        return cls(threshold, reach, min_collisions, cuts, layouts)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each layout."""
        sign_bits = _project(_rescale(vectors), self.layouts * self.cuts, _CUT_SEED) > 0
        return sign_bits.reshape(len(vectors), self.layouts, self.cuts) @ (
            1 << np.arange(self.cuts)
        )

    def close_pairs(
        self, queries: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs that meet both the collision and exact cosine thresholds."""
        queries = _rescale(queries)
        points = _rescale(points)
        query_norms = np.linalg.norm(queries, axis=1)
        point_norms = np.linalg.norm(points, axis=1)
        for offset, counts in self._collisions(queries, points):
            is_candidate = counts >= self.min_collisions
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            dot_products = queries[offset + rows] @ points[columns].T
            cosines = dot_products / np.outer(
                query_norms[offset + rows], point_norms[columns]
            )
            row, column = np.nonzero(
                is_candidate[np.ix_(rows, columns)] & (cosines >= self.threshold)
            )
            yield offset + rows[row], columns[column]

    def clique_centres(self, sample: np.ndarray, min_members: int) -> list[np.ndarray]:
        """Return the centroids of dense clusters with at least ``min_members`` sampled vectors."""
        unit_vectors, centres = _normalize(sample), []
        adjacency = unit_vectors @ unit_vectors.T >= self.threshold
        while (sizes := adjacency.sum(axis=1)).max() >= min_members:
            members = adjacency[sizes.argmax()].copy()
            centres.append(unit_vectors[members].mean(axis=0))
            adjacency[members] = adjacency[:, members] = False
        return centres

    def cliques(self, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the index of each vector's first centre within half the threshold angle, or -1.

        By the triangle inequality, any two vectors with the same centre meet the threshold.
        """
        min_cosine = math.cos(math.acos(self.threshold) / 2) + _ROUNDING_TOLERANCE
        is_member = _normalize(vectors) @ _normalize(centres).T >= min_cosine
        return np.where(is_member.any(axis=1), is_member.argmax(axis=1), -1)

    def _collisions(
        self, queries: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query batch's offset and its query-by-point matrix of collision counts."""
        rank_type = np.min_scalar_type(len(points))
        windows = []
        projections = (
            _project(_normalize(vectors), PROJECTIONS, _WINDOW_SEED).T
            for vectors in (queries, points)
        )
        for query_proj, point_proj in zip(*projections):
            order = np.argsort(point_proj)
            low, high = np.searchsorted(
                point_proj[order], [query_proj - self.reach, query_proj + self.reach]
            )
            windows.append(
                [part.astype(rank_type) for part in (order.argsort(), low, high - low)]
            )
        for offset in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(offset, offset + QUERY_BATCH_SIZE)
            counts = np.zeros((len(queries[batch]), len(points)), np.uint8)
            for ranks, low, size in windows:
                # Unsigned subtraction wraps around, so ranks below the window also fail this check.
                counts += (ranks - low[batch, None] < size[batch, None]).view(np.uint8)
            yield offset, counts


def _project(vectors: np.ndarray, num_projections: int, seed: int) -> np.ndarray:
    return vectors @ np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], num_projections)
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines and avoiding overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
