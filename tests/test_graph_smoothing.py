"""Tests for the sparse solver, using NumPy's dense solver as the reference."""

import numpy as np
import pytest

from ordinal.jobs.sparse import smooth_labels
from ordinal.models.graph_smoothing import SmoothingSystem
from ordinal.plans.sizing import ROWS_PER_TASK
from tests.event_log import EventLog
from tests.support import CELL_SCHEMA, assert_rows_equal, collect_sorted_rows, table

LABEL_SCHEMA = "i bigint, y double"


def test_iterations_do_not_shuffle_one_record_per_vertex(
    spark, configure, scalable_plans
):
    """The input is a path graph with every vertex also connected to a hub, whose row is split across tasks."""
    configure(ROWS_PER_TASK, 400)
    y = np.random.default_rng(0).normal(size=1_200)
    edges = [edge for i in range(1, len(y)) for edge in ((i - 1, i, 3.0), (i, 0, 0.5))]
    system = SmoothingSystem.of(
        table(spark, edges, CELL_SCHEMA),
        table(spark, enumerate(y.tolist()), LABEL_SCHEMA),
    )
    log = EventLog(spark)
    indices, x = np.array(collect_sorted_rows(system.solve(5e-7, 100))).T
    assert log.total("Shuffle Write Metrics", "Shuffle Records Written") < 15 * len(y)

    dense = np.eye(len(y))
    for i, j, v in edges:
        dense[np.ix_([i, j], [i, j])] += [[v, -v], [-v, v]]
    assert indices.tolist() == list(range(len(y)))
    assert abs(x - np.linalg.solve(dense, y)).max() <= 1e-6 * abs(y).max()


@pytest.mark.parametrize("labels", [[], [(3, 2.0), (10**12, -1.0)]])
def test_labels_are_unchanged_without_edges(spark, tmp_path, labels):
    assert_rows_equal(
        smooth_labels(
            table(spark, [], CELL_SCHEMA),
            table(spark, labels, LABEL_SCHEMA),
            str(tmp_path),
        ),
        labels,
    )


def test_unconverged_solution_is_not_written(spark, tmp_path):
    edges = table(spark, [(0, 1, 1.0), (1, 2, 5.0)], CELL_SCHEMA)
    labels = table(spark, [(0, 1.0)], LABEL_SCHEMA)
    with pytest.raises(RuntimeError, match="did not converge"):
        smooth_labels(edges, labels, str(tmp_path), max_iterations=1)
    assert not list(tmp_path.iterdir())
