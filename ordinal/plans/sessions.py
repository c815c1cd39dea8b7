"""Isolated Spark sessions for setting the shuffle partition count without changing the caller's configuration."""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordinal.plans.sizing import SHUFFLE_PARTITIONS, task_count


def create_sized_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Create a session with the configuration of `spark` and a shuffle partition count sized for `n_rows`.

    Use this for shuffles that adaptive query execution cannot resize: those that must match the partitioning
    of a cached table or a streaming state store.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave application-level configs in a session. They have no effect and cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(SHUFFLE_PARTITIONS, task_count(spark, n_rows))
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to run with the configuration of `session`. A union inherits the session of its first input."""
    return session.createDataFrame([], df.schema).limit(0).union(df)
