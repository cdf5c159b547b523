"""K-means with multiple restarts and Ward's agglomerative clustering, in a few passes over the data.

Both first summarise all rows into *cells*: a fixed number of micro-clusters, each stored as a mean
and a row count (Zhang et al. 1996). Restarts and merges run on the cells, where they are cheap.
K-means then converges on the full dataset, with all candidates sharing the same passes.
Restarting MLlib's k-means instead would take about twenty full table scans per restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fitmill.functions.vectors import array_to_columns
from fitmill.models.base import FEATURES, Fitted, Learner
from fitmill.models.shares import DRAW, Block, Shares, map_features

CELLS = 1024
_CHUNK_ENTRIES = 1 << 18


@dataclass(eq=False)
class ClusterModel(Fitted):
    """Adds the nearest centre's ``cluster_id`` and the ``squared_distance`` to the cluster mean.

    ``means`` holds the mean of the training rows assigned to each centre and equals ``centres`` at
    full convergence. ``wcss`` is the within-cluster sum of squared distances to the centres.
    """

    centres: np.ndarray
    means: np.ndarray
    wcss: float

    def _transform(self, df: DataFrame) -> DataFrame:
        centres, means = self.centres, self.means

        def assign_clusters(points: np.ndarray) -> np.ndarray:
            cluster_ids = np.argmin(
                [_squared_norms(points - centre) for centre in centres], axis=0
            )
            return np.column_stack(
                [cluster_ids, _squared_norms(points - means[cluster_ids])]
            )

        cluster_col, distance_col = array_to_columns("cluster_id", 2)
        return df.withColumn(
            "cluster_id", map_features(df, assign_clusters)
        ).withColumns(
            {"cluster_id": cluster_col.cast("int"), "squared_distance": distance_col}
        )


@dataclass(frozen=True)
class Clusterer:
    """Holds a cached dataset and its cells for reuse across multiple clustering fits."""

    shares: Shares
    means: np.ndarray
    sizes: np.ndarray
    seed: int

    @classmethod
    @contextmanager
    def over(
        cls, df: DataFrame, key_col: str, num_cells: int = CELLS, seed: int = 0
    ) -> Iterator[Clusterer]:
        """Yield a clusterer, seeding half the cells at random rows and the rest far from those."""
        with Shares.of(df, key_col, seed=seed) as dataset:
            random_seeds = np.unique(dataset.sample(num_cells // 2)[FEATURES], axis=0)
            seeds = np.vstack(
                [
                    random_seeds,
                    _sample_distant_rows(
                        dataset, random_seeds, num_cells - len(random_seeds)
                    ),
                ]
            )
            sizes, sums, _ = dataset.reduce(
                lambda block: _compute_cluster_stats(block[FEATURES], seeds)
            )
            non_empty = sizes > 0
            yield cls(
                dataset,
                sums[non_empty] / sizes[non_empty, None],
                sizes[non_empty],
                seed,
            )

    def k_means(
        self,
        k_values: Sequence[int],
        starts: int = 10,
        max_iterations: int = 300,
        tolerance: float = 1e-5,
        finalists: int = 3,
    ) -> list[ClusterModel]:
        """Return the best k-means model found for each number of clusters in ``k_values``.

        The top ``finalists`` restarts are refined on the full dataset until updating the centres
        would reduce the WCSS by a fraction of at most ``tolerance``. One extra run is warm-started
        from the next smaller k, so that adding clusters does not worsen the fit.
        """
        rng = np.random.default_rng(self.seed)
        candidates_by_k, prev_centres = {}, None
        for k in sorted(set(k_values)):
            initial_centres = [self._seed(k, rng) for _ in range(starts)]
            if prev_centres is not None:
                initial_centres.append(self._seed(k, rng, prev_centres))
            cell_models = _run_lloyd(
                self._tally_cells, initial_centres, max_iterations, tolerance / 10
            )
            centres_by_wcss = {model.wcss: model.centres for model in cell_models}
            candidates_by_k[k] = [
                centres_by_wcss[wcss] for wcss in sorted(centres_by_wcss)[:finalists]
            ]
            prev_centres = candidates_by_k[k][0]

        candidates = [
            centres for group in candidates_by_k.values() for centres in group
        ]
        models = iter(
            _run_lloyd(self._tally_rows, candidates, max_iterations, tolerance)
        )
        best_by_k = {
            k: min((next(models) for _ in group), key=lambda model: model.wcss)
            for k, group in candidates_by_k.items()
        }
        return [best_by_k[k] for k in k_values]

    def ward(self, k: int) -> ClusterModel:
        """Merge cells into ``k`` clusters by Ward linkage (1963); assign rows by nearest centre."""
        centres = ward_centres(self.means, self.sizes, k)
        return _run_lloyd(self._tally_rows, [centres], max_iterations=1, tolerance=0.0)[
            0
        ]

    def _seed(
        self, k: int, rng: np.random.Generator, initial_centres=None
    ) -> np.ndarray:
        """Run k-means++ initialisation on the cells, extending ``initial_centres`` if given."""
        if initial_centres is None:
            initial_centres = self.means[
                [rng.choice(len(self.sizes), p=self.sizes / self.sizes.sum())]
            ]
        centres = list(initial_centres)
        sq_distances = _find_nearest_centres(self.means, initial_centres)[1]
        while len(centres) < k and sq_distances.any():
            weights = sq_distances * self.sizes
            centres.append(
                self.means[rng.choice(len(sq_distances), p=weights / weights.sum())]
            )
            sq_distances = np.minimum(
                sq_distances, _squared_norms(self.means - centres[-1])
            )
        return np.array(centres)

    def _tally_cells(self, candidates: Sequence[np.ndarray]) -> list:
        return [
            _compute_cluster_stats(self.means, centres, self.sizes)
            for centres in candidates
        ]

    def _tally_rows(self, candidates: Sequence[np.ndarray]) -> list:
        return self.shares.reduce(
            lambda block: [
                _compute_cluster_stats(block[FEATURES], centres)
                for centres in candidates
            ]
        )


@dataclass(eq=False)
class KMeans(Learner):
    """K-means estimator that keeps the best of ``starts`` k-means++ initialisations."""

    key: str
    clusters: int
    starts: int = 10
    max_iterations: int = 300
    seed: int = 0

    def _fit(self, df: DataFrame) -> ClusterModel:
        with Clusterer.over(df, self.key, seed=self.seed) as clusterer:
            return clusterer.k_means([self.clusters], self.starts, self.max_iterations)[
                0
            ]


@dataclass(eq=False)
class Ward(Learner):
    """Estimator for Ward's minimum-variance clustering over ``cells`` micro-clusters."""

    key: str
    clusters: int
    cells: int = CELLS
    seed: int = 0

    def _fit(self, df: DataFrame) -> ClusterModel:
        with Clusterer.over(df, self.key, self.cells, self.seed) as clusterer:
            return clusterer.ward(self.clusters)


def ward_centres(means: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Reduce weighted points to ``k`` centres, merging the pair with the least WCSS increase first."""
    means = means.astype(float)
    sizes = sizes.astype(float)
    is_active = np.ones(len(sizes), bool)
    nearest = np.zeros(len(sizes), int)
    merge_cost = np.full(len(sizes), np.inf)
    stale_indices = np.flatnonzero(is_active)
    for _ in range(len(sizes) - k):
        for i in stale_indices:
            wcss_increase = (
                _squared_norms(means - means[i]) * sizes * sizes[i] / (sizes + sizes[i])
            )
            wcss_increase[~is_active] = wcss_increase[i] = np.inf
            nearest[i], merge_cost[i] = wcss_increase.argmin(), wcss_increase.min()
        target = merge_cost.argmin()
        pair = [target, nearest[target]]
        means[target] = np.average(means[pair], axis=0, weights=sizes[pair])
        sizes[target] = sizes[pair].sum()
        is_active[pair[1]], merge_cost[pair[1]] = False, np.inf
        # A merged cluster is never cheaper to join than both parts, so other neighbours stay valid.
        stale_indices = np.flatnonzero(is_active & np.isin(nearest, pair))
    return means[is_active]


def _run_lloyd(
    compute_stats: Callable,
    candidates: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[ClusterModel]:
    """Run Lloyd's algorithm on all candidates, calling ``compute_stats`` once per iteration."""
    states = {}
    active = dict(enumerate(map(_sort_centres, candidates)))
    for _ in range(max_iterations):
        if not active:
            break
        stats = compute_stats(list(active.values()))
        current = active
        active = {}
        for (i, centres), (sizes, sums, wcss) in zip(current.items(), stats):
            new_centres = np.where(
                sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres
            )
            states[i] = (centres, new_centres, float(wcss))
            if sizes @ _squared_norms(new_centres - centres) > tolerance * wcss:
                active[i] = _sort_centres(new_centres)
    return [ClusterModel(*state) for state in states.values()]


def _sample_distant_rows(
    dataset: Shares, seeds: np.ndarray, max_rows: int
) -> np.ndarray:
    """Sample up to ``max_rows`` distinct rows, weighted by squared distance to the nearest seed."""

    def merge_samples(
        *samples: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        sort_keys, points = map(np.concatenate, zip(*samples))
        order = np.argsort(sort_keys)
        selected = order[
            np.sort(np.unique(points[order], axis=0, return_index=True)[1])[:max_rows]
        ]
        return sort_keys[selected], points[selected]

    def sample_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
        weights = _find_nearest_centres(block[FEATURES], seeds)[1]
        exp_variates = -np.log((block[DRAW] % 2**32 + 1) / 2**32)
        return merge_samples(
            (
                exp_variates[weights > 0] / weights[weights > 0],
                block[FEATURES][weights > 0],
            )
        )

    return dataset.reduce(sample_block, merge_samples)[1]


def _compute_cluster_stats(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray | None = None
) -> list:
    """Return the per-cluster sizes and coordinate sums, and the total WCSS."""
    weights = np.ones(len(points)) if weights is None else weights
    cluster_ids, sq_distances = _find_nearest_centres(points, centres)
    sums = [
        np.bincount(cluster_ids, weights * column, len(centres)) for column in points.T
    ]
    return [
        np.bincount(cluster_ids, weights, len(centres)),
        np.column_stack(sums),
        sq_distances @ weights,
    ]


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    origin = np.median(centres, axis=0)
    shifted = centres - origin
    half_norms = _squared_norms(shifted) / 2
    chunks = np.array_split(
        points - origin, len(points) * len(centres) // _CHUNK_ENTRIES + 1
    )
    cluster_ids = np.concatenate(
        [(chunk @ shifted.T - half_norms).argmax(axis=1) for chunk in chunks]
    )
    return cluster_ids, _squared_norms(points - centres[cluster_ids])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    """Sort centres lexicographically so that identical clusterings get the same cluster IDs."""
    return centres[np.lexsort(centres.T[::-1])]
