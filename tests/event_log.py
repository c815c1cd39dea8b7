"""Read executed plans and task metrics from the Spark event log, including those run inside jobs and streams."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_WHOLE_GROUP_OPERATORS = ("Window", "FlatMapGroupsIn", "FlatMapCoGroupsIn")


class EventLog:
    """Reader for the Spark events logged after this object is created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        (self._path,) = Path(spark.conf.get("spark.eventLog.dir")).glob(
            f"{spark.sparkContext.applicationId}*"
        )
        self._flush()
        self._start = self._path.stat().st_size

    def plans(self) -> list[dict]:
        """Return the final physical plan of each query, which is the one that was executed."""
        final_plans = {
            event["executionId"]: event["sparkPlanInfo"]
            for event in self._events(b'"sparkPlanInfo"')
        }
        return list(final_plans.values())

    def total(self, group: str, metric: str) -> int:
        """A metric added up over all tasks, such as the `Records Read` of the `Input Metrics`."""
        return sum(
            event["Task Metrics"][group][metric]
            for event in self._events(b'"Task Metrics"')
        )

    def n_tasks(self) -> int:
        return sum(1 for _ in self._events(b'"SparkListenerTaskEnd"'))

    def assert_plans_scale(self) -> None:
        """Assert that no plan has a cross or nested loop join, a row-at-a-time Python UDF, or a global window or grouped map."""
        plans = self.plans()
        assert plans
        for plan in plans:
            _assert_plan_scales(plan, needs_groups=False)

    def _events(self, marker: bytes) -> Iterator[dict]:
        self._flush()
        with self._path.open("rb") as log_file:
            log_file.seek(self._start)
            yield from (json.loads(line) for line in log_file if marker in line)

    def _flush(self) -> None:
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)


def _assert_plan_scales(node: dict, needs_groups: bool) -> None:
    name = node["nodeName"]
    assert not name.startswith(_UNSCALABLE_OPERATORS), name
    if name == "Exchange" and needs_groups:
        assert (
            "SinglePartition, ENSURE_REQUIREMENTS" not in node["simpleString"]
        ), "one task gets all"
    for child in node["children"]:
        _assert_plan_scales(
            child,
            name != "Exchange"
            and (needs_groups or name.startswith(_WHOLE_GROUP_OPERATORS)),
        )
