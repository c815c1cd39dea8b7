"""Overlapping spherical k-means cells, with the overlap calibrated so that similar vectors share a cell.

A vector is assigned to its nearest cell and to every other cell whose centroid is within a margin of the nearest.
The margin is calibrated on the sample: each held-out point is paired with a synthetic point exactly at the similarity
threshold, along the direction of its nearest held-out neighbour. The smallest margin at which enough of these pairs
share a cell is chosen.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import acos, cos, sin

import numpy as np

# Tolerance for rounding error, since cells and candidate pairs are selected in single precision.
COSINE_EPSILON = 1e-4

_KMEANS_ITERATIONS = 8
_PRODUCTS_AT_ONCE = 1 << 21
_MIN_PROBES, _MAX_PROBES = 64, 4_096
_N_STRATA = 4
_N_NEIGHBOURS = 16
# A split that still requires comparing more than this fraction of all pairs is not worth the replication cost.
_MAX_WORK_FRACTION = 0.7


@dataclass(frozen=True)
class VoronoiCells:
    """Assigns a vector to the cells whose cosine is within a margin of the best: the `reach` of its nearest cell."""

    centroids: np.ndarray
    reach: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, threshold: float, miss_rate: float
    ) -> VoronoiCells | None:
        """Fit cells that miss about `miss_rate` of the pairs at the threshold. Return None if they prune too few pairs.

        `sample` must contain unit vectors in random order. Cells are sorted by descending core size.
        """
        probes, points = np.split(sample, [min(_MAX_PROBES, len(sample) // 4)])
        if len(probes) < 2:
            return None
        centroids = spherical_kmeans(points, n_cells, threshold)
        labels, max_cosines = find_nearest(points, centroids)
        core_sizes = np.bincount(
            labels[max_cosines >= _core_cosine_threshold(threshold)],
            minlength=len(centroids),
        )
        order = np.argsort(-core_sizes, kind="stable")
        cells = cls(
            centroids[order], np.full(len(order), np.inf, np.float32), threshold
        )
        if miss_rate and len(order) > 1:
            cells = cells._calibrated(
                probes, _cell_spreads(points, labels, centroids)[order], miss_rate
            )
        return cells if cells._work_share(probes) <= _MAX_WORK_FRACTION else None

    def enter(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign unit vectors to cells.

        Returns the flattened cell ids (ascending for each point), the number of cells per point, and whether each
        point is in the core of its first cell. A core is the region within half the threshold angle of the centroid,
        so any two points in it meet the threshold.
        """
        results = []
        for chunk in row_slices(len(points), len(self.centroids)):
            labels, max_cosines, gaps = self._gaps(points[chunk])
            # One point of a matching pair is within half the pair's angle of the cell boundary, which caps the margin.
            distances = np.sqrt(
                2 + COSINE_EPSILON - 2 * self.centroids[labels] @ self.centroids.T
            )
            in_cell = gaps <= np.minimum(
                self.reach[labels, None],
                sin(acos(self.threshold) / 2) * distances + COSINE_EPSILON,
            )
            in_core = (max_cosines >= _core_cosine_threshold(self.threshold)) & (
                in_cell.argmax(axis=1) == labels
            )
            results.append((np.nonzero(in_cell)[1], in_cell.sum(axis=1), in_core))
        cell_ids, counts, in_core = map(np.concatenate, zip(*results))
        return cell_ids, counts, in_core

    def _gaps(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cosines = points @ self.centroids.T
        max_cosines = cosines.max(axis=1)
        return cosines.argmax(axis=1), max_cosines, max_cosines[:, None] - cosines

    def _calibrated(
        self, probes: np.ndarray, spreads: np.ndarray, miss_rate: float
    ) -> VoronoiCells:
        """Calibrate `reach` to meet `miss_rate` in every density stratum, as matches concentrate in dense regions."""
        probes = probes[
            find_nearest(probes, self.centroids)[1]
            < _core_cosine_threshold(self.threshold)
        ]
        if len(probes) < _MIN_PROBES:
            return self
        neighbours, similarities = find_nearest(
            probes, probes, below=1 - COSINE_EPSILON
        )
        tangents = _orthogonal_component(probes[neighbours], probes)
        tangents[::2] *= -1
        tangents /= np.maximum(
            np.linalg.norm(tangents, axis=1, keepdims=True), COSINE_EPSILON
        )
        synthetic = self.threshold * probes + sin(acos(self.threshold)) * tangents

        def scaled_gaps(points: np.ndarray) -> np.ndarray:
            labels, _, gaps = self._gaps(points)
            return gaps / spreads[labels, None]

        chunks = row_slices(len(probes), len(self.centroids))
        min_margins = np.concatenate(
            [
                np.maximum(scaled_gaps(probes[c]), scaled_gaps(synthetic[c])).min(
                    axis=1
                )
                for c in chunks
            ]
        )
        strata = np.array_split(min_margins[np.argsort(similarities)], _N_STRATA)
        return replace(
            self,
            reach=spreads
            * max(
                np.quantile(stratum, 1 - miss_rate, method="higher")
                for stratum in strata
            ),
        )

    def _work_share(self, probes: np.ndarray) -> float:
        cell_ids, counts, in_core = self.enter(probes)
        cell_sizes = np.bincount(cell_ids)
        core_sizes = np.bincount(cell_ids[(counts.cumsum() - counts)[in_core]])
        return (cell_sizes @ (cell_sizes - 1) - core_sizes @ (core_sizes - 1)) / (
            len(probes) * (len(probes) - 1)
        )


def spherical_kmeans(points: np.ndarray, n_cells: int, max_cosine: float) -> np.ndarray:
    """Return up to `n_cells` unit centroids. `points` must be unit vectors in random order.

    Centroids with a cosine above `max_cosine` are deduplicated, so that a cluster of near-duplicates is not split.
    """
    centroids = _deduplicate_centroids(points[:n_cells], max_cosine)
    for _ in range(_KMEANS_ITERATIONS):
        labels = find_nearest(points, centroids)[0]
        order = np.argsort(labels, kind="stable")
        sums = np.add.reduceat(
            points[order], np.unique(labels[order], return_index=True)[1]
        )
        new_centroids = normalize_rows(sums[sums.any(axis=1)]).astype(np.float32)
        centroids = (
            _deduplicate_centroids(new_centroids, max_cosine)
            if len(new_centroids)
            else centroids
        )
    return centroids


def find_nearest(
    points: np.ndarray, candidates: np.ndarray, below: float | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cosine of each point's nearest candidate, excluding cosines of `below` or more if given."""
    indices = np.empty(len(points), np.int64)
    max_cosines = np.empty(len(points), np.float32)
    for chunk in row_slices(len(points), len(candidates)):
        cosines = points[chunk] @ candidates.T
        if below is not None:
            cosines[cosines >= below] = -1
        indices[chunk], max_cosines[chunk] = cosines.argmax(axis=1), cosines.max(axis=1)
    return indices, max_cosines


def normalize_rows(points: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first dividing by its largest absolute component to avoid overflow when squaring."""
    points = points.astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points


def row_slices(n_rows: int, n_columns: int) -> list[slice]:
    step = max(1, _PRODUCTS_AT_ONCE // max(1, n_columns))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _cell_spreads(
    points: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Estimate, per cell, the RMS change in cosine to nearby centroids for a unit step toward one of its points."""
    k = min(_N_NEIGHBOURS, len(centroids) - 1)
    chunks = row_slices(len(centroids), len(centroids))
    neighbours = np.concatenate(
        [
            np.argpartition(-centroids[chunk] @ centroids.T, k)[:, : k + 1]
            for chunk in chunks
        ]
    )
    # Use a small isotropic step as a prior, in case all of a cell's points are identical.
    squared_norms = np.full(len(centroids), 0.1)
    squared_changes = squared_norms / points.shape[1]
    for chunk in row_slices(len(points), max(centroids.shape)):
        residuals = _orthogonal_component(points[chunk], centroids[labels[chunk]])
        projections = np.take_along_axis(
            residuals @ centroids.T, neighbours[labels[chunk]], axis=1
        )
        np.add.at(squared_changes, labels[chunk], (projections**2).sum(axis=1) / k)
        np.add.at(squared_norms, labels[chunk], (residuals**2).sum(axis=1))
    return np.sqrt(squared_changes / squared_norms).astype(np.float32)


def _orthogonal_component(points: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return the component of each point orthogonal to the corresponding unit vector in `axes`."""
    return points - axes * (points * axes).sum(axis=1, keepdims=True)


def _core_cosine_threshold(threshold: float) -> float:
    return cos(acos(threshold) / 2) + COSINE_EPSILON


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), bool)
    for chunk in row_slices(len(centroids), len(centroids)):
        for row, is_close in enumerate(
            centroids[chunk] @ centroids.T > max_cosine, chunk.start
        ):
            keep_mask[row] = not (is_close[:row] & keep_mask[:row]).any()
    return centroids[keep_mask]
