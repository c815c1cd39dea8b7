"""Single-machine reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def compute_strassen_products(a_entries, b_entries) -> list[tuple]:
    """Return rows of `i, j`, the seven Strassen products, and the four quadrants of the standard matrix product."""
    size = 2 ** max(
        1, *(max(i, j).bit_length() for i, j, _ in [*a_entries, *b_entries])
    )
    a, b = np.zeros((2, size, size))
    for dense, entries in ((a, a_entries), (b, b_entries)):
        for i, j, v in entries:
            dense[i, j] = v if is_finite(v) else 0

    def split_quadrants(matrix):
        return [
            quadrant for rows in np.vsplit(matrix, 2) for quadrant in np.hsplit(rows, 2)
        ]

    (a11, a12, a21, a22), (b11, b12, b21, b22) = split_quadrants(a), split_quadrants(b)
    products = [
        (a11 + a22) @ (b11 + b22),
        (a21 + a22) @ b11,
        a11 @ (b12 - b22),
        a22 @ (b21 - b11),
        (a11 + a12) @ b22,
        (a21 - a11) @ (b11 + b12),
        (a12 - a22) @ (b21 + b22),
        *split_quadrants(a @ b),
    ]
    return [
        (i, j, *(product[i, j] for product in products))
        for i, j in np.ndindex(size // 2, size // 2)
    ]


def rank_linked_lists(successors: dict[int, int]) -> list[tuple]:
    """Rank nodes by traversing backwards from the tail of each list, then from the smallest index of each cycle."""
    predecessors = {next_idx: idx for idx, next_idx in successors.items()}
    ranks = {}
    for tail in [*(predecessors.keys() - successors.keys()), *sorted(successors)]:
        if tail in ranks:
            continue
        on_cycle, idx, distance = tail in successors, predecessors.get(tail), 1
        if on_cycle:
            ranks[tail] = (True, tail, 0)
        while idx is not None and idx not in ranks:
            ranks[idx] = (on_cycle, tail, distance)
            idx, distance = predecessors.get(idx), distance + 1
    return [(idx, *rank_info) for idx, rank_info in ranks.items()]


def build_positive_weight_matrix(entries) -> tuple[list[int], np.ndarray]:
    valid_entries = [(i, j, v) for i, j, v in entries if is_finite(v) and v > 0]
    indices = sorted({index for i, j, _ in valid_entries for index in (i, j)})
    positions = {index: n for n, index in enumerate(indices)}
    weights = np.zeros((len(indices), len(indices)))
    for i, j, v in valid_entries:
        weights[positions[i], positions[j]] += v
    return indices, weights


def run_power_iteration(entries, iterations: int) -> list[tuple]:
    indices, weights = build_positive_weight_matrix(entries)
    x, eigenvalue = np.ones(len(indices)), 0.0
    for _ in range(iterations):
        x = weights @ x
        eigenvalue = x.max(initial=0)
        x = x / (eigenvalue or 1)
    return [(index, value, eigenvalue) for index, value in zip(indices, x)]


def solve_stationary_distribution(entries, damping: float) -> dict[int, float]:
    indices, weights = build_positive_weight_matrix(entries)
    n = len(indices)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0,
        damping * weights / np.where(out_weights > 0, out_weights, 1)
        + (1 - damping) / n,
        1 / n,
    )
    return dict(
        zip(indices, np.linalg.solve(transitions.T - np.eye(n) + 1, np.ones(n)))
    )


def filter_complete_rows(rows, width: int) -> list:
    return [
        row
        for row in rows
        if row.vals is not None
        and len(row.vals) == width
        and all(map(is_finite, row.vals))
    ]


def fit_ridge(rows, width: int, penalty: float) -> np.ndarray:
    """Return the ridge intercept and weights, using least squares augmented with one row per penalised weight."""
    labelled = [
        row for row in filter_complete_rows(rows, width) if is_finite(row.response)
    ]
    design = np.vstack(
        [
            [[1.0, *row.vals] for row in labelled],
            math.sqrt(penalty) * np.eye(width + 1)[1:],
        ]
    )
    return np.linalg.lstsq(design, [*(row.response for row in labelled), *[0] * width])[
        0
    ]


def compute_principal_components(rows, width: int, n_components: int) -> list[tuple]:
    """Return (component, column, loading, eigenvalue) rows, computed by singular value decomposition."""
    data = np.array([row.vals for row in filter_complete_rows(rows, width)])
    _, singular_values, components = np.linalg.svd(
        data - data.mean(axis=0), full_matrices=False
    )
    return [
        (
            n + 1,
            j,
            loading * np.sign(max(components[n], key=abs)),
            singular_values[n] ** 2 / (len(data) - 1),
        )
        for n in range(n_components)
        for j, loading in enumerate(components[n])
    ]


def isotonic(points) -> dict[float, float]:
    """Return the isotonic regression fit per score, using the closed-form max-min formula over interval means."""
    groups = [
        (score, [outcome for _, outcome in group])
        for score, group in groupby(sorted(points), key=lambda p: p[0])
    ]
    cum_counts, cum_positives = (
        np.cumsum([0, *(agg(outcomes) for _, outcomes in groups)]) for agg in (len, sum)
    )
    fit = np.zeros(len(groups))
    for start in range(len(groups)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    return {score: value for (score, _), value in zip(groups, fit)}
