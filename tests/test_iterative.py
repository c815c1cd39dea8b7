"""Tests for list ranking, power iteration and random walks on small edge-case graphs."""

import random
from itertools import pairwise

import pytest

from ordinal.operators.links import rank_links
from ordinal.operators.spectral import power_iteration, stationary_distribution
from tests import brute_force
from tests.support import CELL_SCHEMA, INF, NAN, assert_rows_equal, table

LINK_SCHEMA = "idx bigint, new_idx bigint"

# Covers a skewed column, duplicate entries, an absorbing self-loop, a closed cycle, an empty row and invalid weights.
ENTRIES = [
    *((i, 0, 1.0 + i % 3) for i in range(1, 14)),
    *((i, (5 * i + 1) % 14, 0.5) for i in range(14)),
    *[(3, 4, 2.0)] * 3,
    *[
        (2, 20, 1.0),
        (20, 20, 1.5),
        (5, 30, 1.0),
        (30, 31, 0.5),
        (31, 30, 2.0),
        (6, 10**12, 1.0),
        (7, 7, 1.0),
    ],
    *[(40, 41, 0.0), (1, 42, -1.0), (1, 43, NAN), (1, 44, INF), (1, 45, None)],
]


def test_ranks_chains_and_cycles_of_varying_length(spark, tiny_tasks):
    positions = random.Random(0).sample(range(10**12), 200)
    links = {}
    for length in (1, 2, 3, 7, 45):
        chain, cycle = (
            [positions.pop() for _ in range(n)] for n in (length + 1, length)
        )
        links |= dict(pairwise(chain)) | dict(pairwise([*cycle, cycle[0]]))
    assert_rows_equal(
        rank_links(table(spark, links.items(), LINK_SCHEMA)),
        brute_force.rank_linked_lists(links),
    )


@pytest.mark.parametrize(
    "links", [{}, {n: n for n in range(20)}, {0: 1, 1: 2, 2: 3, 3: 4}]
)
def test_ranks_degenerate_lists(spark, tiny_tasks, links):
    assert_rows_equal(
        rank_links(table(spark, links.items(), LINK_SCHEMA)),
        brute_force.rank_linked_lists(links),
    )


def test_rejects_links_with_duplicate_target(spark, tiny_tasks):
    with pytest.raises(Exception, match="two links start or end at position 5"):
        rank_links(table(spark, [*pairwise(range(20)), (99, 5)], LINK_SCHEMA))


def test_power_iteration_with_split_columns(spark, tiny_tasks):
    assert_rows_equal(
        power_iteration(table(spark, ENTRIES, CELL_SCHEMA), 6),
        brute_force.run_power_iteration(ENTRIES, 6),
    )


@pytest.mark.parametrize(
    "entries",
    [
        pytest.param([(0, 1, 2.0), (1, 2, 3.0)], id="dies out"),
        pytest.param([(0, 1, 1e250), (2, 3, 1e-3), (3, 2, 2e-3)], id="extreme weights"),
        pytest.param([(0, 0, NAN)], id="nothing usable"),
    ],
)
def test_power_iteration_edge_cases(spark, entries):
    assert_rows_equal(
        power_iteration(table(spark, entries, CELL_SCHEMA), 5),
        brute_force.run_power_iteration(entries, 5),
    )


def test_stationary_distribution_with_split_rows(spark, tiny_tasks):
    actual = dict(stationary_distribution(table(spark, ENTRIES, CELL_SCHEMA)).collect())
    assert actual == pytest.approx(
        brute_force.solve_stationary_distribution(ENTRIES, 0.85), rel=1e-8
    )


def test_stationary_distribution_handles_empty_graph_and_non_convergence(spark):
    assert_rows_equal(
        stationary_distribution(table(spark, [(0, 1, -1.0)], CELL_SCHEMA)), []
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        stationary_distribution(table(spark, ENTRIES, CELL_SCHEMA), max_sweeps=1)
