"""Validate each row of a sequence against the previous row, without a full sort or shuffle.

Rows are validated locally within runs of consecutive positions, and only the first and last row of each run are
exchanged to validate the boundaries. `RunningSumValidator` does this while scan output is being written, and
`find_first_invalid_position` does it for a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import MAX_PREC, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation

from ordinal.functions.sql import named_columns, quote, quote_all
from ordinal.operators.aggregates import WindowFrames
from ordinal.plans.ranges import Ranges


class RunningSumValidator:
    """Validates during the write that each `running_sum` equals the sum at the previous `idx` plus the row's `val`."""

    _MARKS = ("_opens", "_closes", "_is_right")

    def __init__(self, ranges: Ranges) -> None:
        self._window = WindowFrames(ranges).ordered
        self._observation = Observation()

    def mark(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select `columns` and add range-boundary and validity flags. `df` must still be partitioned by range."""
        over_clause = self._window
        return df.selectExpr(
            *quote_all(columns),
            f"lag(false, 1, true) {over_clause} AS _opens",
            f"lead(false, 1, true) {over_clause} AS _closes",
            f"idx = lag(idx) {over_clause} + 1 AND running_sum = lag(running_sum) {over_clause} + val AS _is_right",
        )

    def watch(self, flagged_df: DataFrame) -> DataFrame:
        """Observe and drop the flags. The first action collects the metrics, including two boundary rows per range."""
        metrics = named_columns(
            n_rows="count(1)",
            first_wrong="min(if(_opens OR _is_right, NULL, idx))",
            firsts="collect_list(if(_opens, struct(idx, val, running_sum), NULL))",
            lasts="collect_list(if(_closes, struct(idx, running_sum), NULL))",
        )
        return flagged_df.observe(self._observation, *metrics).drop(*self._MARKS)

    def result(self) -> tuple[int, int | None]:
        """Return the row count and the first invalid position (or None). Call after an action on the observed rows."""
        metrics = self._observation.get
        invalid_positions = (
            [] if metrics["first_wrong"] is None else [metrics["first_wrong"]]
        )
        with localcontext(prec=MAX_PREC):
            for first_row, (prev_idx, prev_sum) in zip(
                sorted(metrics["firsts"]), [(-1, 0), *sorted(metrics["lasts"])]
            ):
                if (first_row.idx, first_row.running_sum) != (
                    prev_idx + 1,
                    prev_sum + first_row.val,
                ):
                    invalid_positions.append(first_row.idx)
        return metrics["n_rows"], min(invalid_positions, default=None)


def find_first_invalid_position(
    seq: DataFrame, column: str, condition: str
) -> int | None:
    """Return the first position that is duplicated, follows a gap or fails `condition`, or None.

    Positions must start at 0. `condition` is a SQL predicate over a row and `before`, the value of `column` at the
    previous position. A table not written in order has shorter runs and shuffles more rows, but the result is the same.
    """

    def flag_run_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_boundary = np.diff(batch["idx"].to_numpy(zero_copy_only=False)) != 1
            prev_values = batch[column].take(np.maximum(np.arange(len(batch)) - 1, 0))
            new_columns = {
                "before": prev_values,
                "opens": np.append(True, is_boundary),
                "closes": np.append(is_boundary, True),
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | new_columns
            )

    schema = seq.selectExpr(
        "*",
        f"nullif({quote(column)}, NULL) AS before",
        "true AS opens",
        "true AS closes",
    ).schema
    row_struct = f"struct({', '.join(quote_all(seq.columns))})"
    # `seam` is the grouping key for the boundary just before a position. Emit a record for the rows on both sides
    # of each run boundary, and for any invalid row inside a run.
    boundary_records = f"""inline(array(
        struct(opens AS is_sent, idx AS seam, 'after' AS side, {row_struct} AS row),
        struct(closes AS is_sent, idx + 1 AS seam, 'before' AS side, {row_struct} AS row),
        struct(is_wrong AS is_sent, idx AS seam, 'wrong' AS side, {row_struct} AS row)))"""
    boundaries_df = (
        seq.mapInArrow(flag_run_boundaries, schema)
        .selectExpr("*", f"NOT opens AND ({condition}) IS NOT TRUE AS is_wrong")
        .where("opens OR closes OR is_wrong")
        .selectExpr(boundary_records)
        .where("is_sent")
        .groupBy("seam")
        .agg(
            *named_columns(
                **{
                    f"n_{side}": f"count_if(side = '{side}')"
                    for side in ("before", "after", "wrong")
                }
            ),
            *named_columns(
                before=f"first(if(side = 'before', row.{quote(column)}, NULL), true)"
            ),
            *named_columns(row="first(if(side = 'after', row, NULL), true)"),
        )
        .selectExpr("seam", "n_before", "n_after", "n_wrong", "before", "row.*")
    )
    is_valid_boundary = f"n_after = 1 AND n_before = int(seam != 0) AND ({condition})"
    invalid_df = boundaries_df.where(
        f"n_wrong > 0 OR n_before > 1 OR (n_after > 0 AND ({is_valid_boundary}) IS NOT TRUE)"
    )
    return invalid_df.selectExpr("min(coalesce(seam, -1))").first()[0]
