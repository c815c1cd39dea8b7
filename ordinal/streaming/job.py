"""Base classes for exactly-once micro-batch jobs, and a helper to replay a stored table as a stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from ordinal.functions.sql import constant_array, quote, to_json
from ordinal.plans.sessions import create_sized_session
from ordinal.plans.staging import cached, create_scratch_folder


class StreamJob(ABC):
    """A job that incrementally updates the tables under `folder` from a stream.

    Spark's checkpoint, also under `folder`, gives a batch the same ID and rows when it is retried after a
    restart, and each batch overwrites only its own output. Every row is therefore processed exactly
    once. To resume, recreate the job with the same folder and start it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last committed batch."""

    def start(self, stream: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the query. `trigger_options` are passed to Spark's `trigger` and default to `availableNow=True`."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._run_batch)
        triggered_writer = writer.trigger(**(trigger_options or {"availableNow": True}))
        return triggered_writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # Consume the whole batch first so that every partition commits its streaming state.
            cached_df.count()
            self.absorb(cached_df, batch_id)


class DeduplicatingStreamJob(StreamJob):
    """A job that deduplicates an at-least-once feed by `element_id`. Duplicates must be equal in all columns.

    Every ID is kept in state, so elements may arrive out of order and arbitrarily late. A watermark would bound
    that state, but it would also silently drop new elements that arrive behind it.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_first = arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
        return stream.where(is_first("element_id")).dropDuplicates(["element_id"])


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    """Flag each ID's first occurrence, to limit hot-key skew. Spark does not deduplicate a stream before the shuffle."""
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)


def replay_as_stream(
    df: DataFrame, job: StreamJob, n_batches: int = 3, arrival_col: str = "arrived_at"
) -> DataFrame:
    """Replay a stored table through a new job as a file stream, ordered by the non-null column `arrival_col`.

    Batches are roughly equal in size, and rows with the same arrival time share a batch. The job is
    stopped after each batch and resumed from its checkpoint. Returns the job's final result.
    """
    spark = df.sparkSession
    arrival_expr = quote(arrival_col)
    quantiles = constant_array(
        [n / n_batches for n in range(1, n_batches + 1)], "double"
    )
    n_rows, boundaries_json = df.selectExpr(
        "count(1)", to_json(f"percentile_approx({arrival_expr}, {quantiles}, 100)")
    ).first()
    boundaries = constant_array(
        [boundaries_json], f"array<{df.schema[arrival_col].dataType.simpleString()}>"
    )
    cutoff_filters = [
        "false",
        *(f"{arrival_expr} <= {boundaries}[0][{n}]" for n in range(n_batches - 1)),
        "true",
    ]

    source_dir = create_scratch_folder(spark, "inbox")
    stream = (
        create_sized_session(spark, n_rows)
        .readStream.schema(df.schema)
        .parquet(source_dir)
    )
    for previous_filter, current_filter in pairwise(cutoff_filters):
        df.where(f"{current_filter} AND NOT ({previous_filter})").write.mode(
            "append"
        ).parquet(source_dir)
        job.start(stream).awaitTermination()
    return job.result()
