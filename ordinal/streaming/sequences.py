"""Stored sequences built incrementally from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import (
    WIDE_INTEGER_TYPE,
    add_ignoring_nulls,
    checked_bigint,
)
from ordinal.functions.sql import named_columns
from ordinal.operators.aggregates import Position, Sum
from ordinal.operators.scan import scan
from ordinal.operators.sequence import to_sequence
from ordinal.sources.batch_tables import AppendTable, TieredTable
from ordinal.streaming.job import DeduplicatingStreamJob


class AppendSequence(DeduplicatingStreamJob):
    """Assign each incoming element the next position `idx` and its `running_sum`. Written rows are immutable.

    A batch only needs the tail of the stored sequence, so its cost does not grow with the sequence length.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "element_id bigint, idx bigint, val bigint, running_sum bigint"
        self.sequence = AppendTable(spark, f"{folder}/sequence", schema)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        n_stored, total = self._end_before(batch_id)
        initial_sum = (
            f"CAST({'NULL' if total is None else total} AS {WIDE_INTEGER_TYPE})"
        )
        indexed_df = scan(
            batch_df,
            ["arrived_at", "element_id"],
            place=Position(),
            added=Sum("val", may_widen=True),
        )
        columns = named_columns(
            idx=f"place + {n_stored}",
            val="val",
            running_sum=checked_bigint(add_ignoring_nulls("added", initial_sum)),
        )
        self.sequence.write(batch_id, indexed_df.select("element_id", *columns))

    def result(self) -> DataFrame:
        return self.sequence.read().drop("val")

    def _end_before(self, batch_id: int) -> tuple[int, int | None]:
        """Return the length and total of the stored sequence, read from the last non-empty batch before `batch_id`."""
        for previous_id in reversed(range(batch_id)):
            appended_df = self.sequence.written_by(previous_id)
            length, total = appended_df.selectExpr(
                "max(idx) + 1", "max_by(running_sum, idx)"
            ).first()
            if length is not None:
                return length, total
        return 0, None


class SortedSequence(DeduplicatingStreamJob):
    """Merge incoming elements into stored sorted runs to provide each element's exact rank `idx`.

    Inserting one small value shifts every later rank, so ranks are stored per run and the few runs are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.runs = TieredTable(
            spark,
            f"{folder}/runs",
            "element_id bigint, idx bigint, val bigint",
            _rank_elements,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.runs.write(batch_id, batch_df.select("element_id", "val"))

    def result(self) -> DataFrame:
        return self.runs.read()


def _rank_elements(elements: DataFrame) -> DataFrame:
    return to_sequence(elements, ["val", "element_id"]).select(
        "element_id", "idx", "val"
    )
