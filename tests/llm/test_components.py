import random

from ordinal.llm.components import EDGE_SCHEMA, connected_components
from ordinal.plans.sizing import ROWS_PER_TASK
from tests.llm.support import find_component_ids
from tests.support import assert_rows_equal, table


def test_path_star_and_random_graphs_across_multiple_batches(spark, configure):
    configure(ROWS_PER_TASK, 16)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((159, leaf) for leaf in range(60, 159)),
        (200, 200),
        (201, 202),
        (202, 201),
    ]
    edges += [(rng.randrange(160, 200), rng.randrange(160, 200)) for _ in range(25)]
    roots = find_component_ids(list(range(203)), edges)
    expected = [(node, root) for node, root in enumerate(roots) if node != root]
    assert_rows_equal(connected_components(table(spark, edges, EDGE_SCHEMA)), expected)
