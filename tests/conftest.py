from __future__ import annotations

import os

import pytest

from ordinal.plans.sizing import ROWS_PER_TASK
from ordinal.session import get_session
from tests.event_log import EventLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "ordinal tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": 8,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": tmp_path_factory.mktemp("events"),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            # The suite runs many short queries, so favour fast startup and small memory pages over peak throughput.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn500m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
                " -XX:MetaspaceSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": 2_000,
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def dataset() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(configure):
    """Make a few dozen rows behave like a large table: many range partitions, hot keys and 3x3 tiles."""
    configure(ROWS_PER_TASK, 9)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def scalable_plans(spark):
    """Assert that every query plan executed during the test is scalable."""
    event_log = EventLog(spark)
    yield
    event_log.assert_plans_scale()
