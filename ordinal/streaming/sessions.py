"""Streaming sessionization using keyed state with event-time timeouts.

The watermark is the latest arrival time seen so far. Once it passes a session's end by the gap plus the grace
period, no on-time element can join that session, and a timeout closes it even if its series stays idle.
Elements are pre-aggregated into partial sessions before the shuffle by series, which keeps hot keys cheap.
Adjacent series IDs are grouped into a *state bucket* (the `cohort` column) that shares one state entry and one
Python call, which keeps large numbers of low-volume series cheap too.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordinal.functions.numbers import (
    LONG_MAX,
    LONG_MIN,
    WIDE_INTEGER_TYPE,
    checked_bigint,
)
from ordinal.functions.sql import named_columns
from ordinal.plans.pieces import pieces
from ordinal.plans.sizing import rows_per_task
from ordinal.sources.batch_tables import AppendTable, SnapshotTable
from ordinal.sources.tables import SCHEMAS
from ordinal.streaming.job import DeduplicatingStreamJob

# Times are microseconds since the epoch. A cast would depend on the Spark session's time zone.
_EPOCH = "timestamp_ntz '1970-01-01'"
_TICK = "INTERVAL '0.000001' SECOND"

# A state bucket holds at most 2 ** _STATE_BUCKET_BITS series.
_STATE_BUCKET_BITS = 6

_PARTIAL_SESSION_SCHEMA = f"series string, first_at bigint, last_at bigint, n bigint, total {WIDE_INTEGER_TYPE}, arrival bigint"
_SESSION_UPDATE_SCHEMA = (
    "series string, status string, session_no bigint, first_at bigint, last_at bigint, n bigint,"
    " own string, running string"
)
_SESSION_SCHEMA = (
    "series_id bigint, session_no bigint, first_at timestamp_ntz, last_at timestamp_ntz, n bigint,"
    f" session_sum {WIDE_INTEGER_TYPE}, running_sum {WIDE_INTEGER_TYPE}"
)


class Sessions(DeduplicatingStreamJob):
    """Split each series into sessions wherever event times are `gap` or more apart. Null IDs form their own series.

    Each session has a zero-based `session_no`, `first_at`, `last_at`, an element count `n`, a `session_sum`, and the
    series' `running_sum` up to and including it. Every element is counted in exactly one of four tables:

    * `closed`: finalized sessions, each written once;
    * `open`: the remaining sessions, as of the last batch;
    * `set_aside`: elements with no event time, and those that arrived `grace` or more after their event time;
    * `overtaken`: partial sessions that arrived too late to join a closed session. It stays empty as long as
      elements are first delivered in `arrived_at` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        grace: timedelta = timedelta(hours=1),
    ) -> None:
        if gap <= timedelta(0):
            raise ValueError(f"the gap must be positive, not {gap}")
        super().__init__(spark, folder)
        self.closed = AppendTable(spark, f"{folder}/closed", _SESSION_SCHEMA)
        self.open = SnapshotTable(spark, f"{folder}/open", _SESSION_SCHEMA)
        self.set_aside = AppendTable(
            spark, f"{folder}/set_aside", SCHEMAS["element_feed"]
        )
        self.overtaken = AppendTable(spark, f"{folder}/overtaken", _SESSION_SCHEMA)
        self._gap, self._grace = (
            duration // timedelta(microseconds=1) for duration in (gap, grace)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        gap, grace = self._gap, self._grace
        event_us, arrival_us = (
            f"(({time_col} - {_EPOCH}) div {_TICK})"
            for time_col in ("event_at", "arrived_at")
        )
        is_on_time = f"({arrival_us} - {event_us} < {grace}) IS TRUE"
        on_time_df = super().prepare(stream.where(is_on_time))
        rejected_df = super().prepare(stream.where(f"NOT ({is_on_time})"))

        columns = named_columns(
            series="coalesce(string(series_id), '')",
            slot=f"{event_us} - pmod({event_us}, {gap})",
            at=event_us,
        )
        elements = on_time_df.select(
            *columns,
            *named_columns(
                val=f"CAST(coalesce(val, 0) AS {WIDE_INTEGER_TYPE})", arrival=arrival_us
            ),
        )
        partial_sessions = elements.mapInArrow(
            partial(_preaggregate_by_slot, rows_per_task(self.spark)),
            _PARTIAL_SESSION_SCHEMA,
        )
        # Spark silently drops rows behind the watermark, so advance it with copies and keep only the null-`clock` rows.
        watermarked_df = partial_sessions.selectExpr(
            "*", "explode(array(timestamp_micros(arrival), NULL)) AS clock"
        )
        watermarked_df = watermarked_df.withWatermark("clock", "0 seconds").where(
            "clock IS NULL"
        )
        bucket_expr = f"coalesce(shiftright(try_cast(series AS bigint), {_STATE_BUCKET_BITS}), {LONG_MAX}) AS cohort"
        by_bucket = watermarked_df.selectExpr("*", bucket_expr).groupBy("cohort")

        def update_state(
            key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            yield _update_session_state(gap, grace, pdf_iter, state)

        updates = by_bucket.applyInPandasWithState(
            update_state,
            _SESSION_UPDATE_SCHEMA,
            "json string",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        session_columns = named_columns(
            series_id="try_cast(series AS bigint)",
            session_no="session_no",
            **{
                time_col: f"{_EPOCH} + {time_col} * {_TICK}"
                for time_col in ("first_at", "last_at")
            },
            n="n",
            session_sum=f"CAST(own AS {WIDE_INTEGER_TYPE})",
            running_sum=f"CAST(running AS {WIDE_INTEGER_TYPE})",
        )
        sessions = updates.select("status", struct(*session_columns).alias("session"))
        return sessions.unionByName(
            rejected_df.selectExpr("struct(*) AS element"), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def select_sessions(status: str) -> DataFrame:
            return batch_df.where(f"status = '{status}'").select("session.*")

        self.set_aside.write(
            batch_id, batch_df.where("status IS NULL").select("element.*")
        )
        self.overtaken.write(batch_id, select_sessions("overtaken"))
        self.closed.write(batch_id, select_sessions("closed"))
        # An updated series emits all of its open sessions, so they replace its stored rows.
        updated_series = (
            batch_df.where("status IS NOT NULL")
            .selectExpr("session.series_id AS reporting")
            .distinct()
        )
        unchanged_df = self.open.before(batch_id).join(
            updated_series, expr("series_id <=> reporting"), "anti"
        )
        self.open.write(batch_id, unchanged_df.union(select_sessions("open")))

    def result(self) -> DataFrame:
        """Return all closed and open sessions. A sum that overflows 64 bits raises an error."""
        n_batches = self.open.n_batches()
        sessions = self.closed.before(n_batches).union(self.open.before(n_batches))
        return sessions.withColumns(
            {
                name: expr(checked_bigint(name))
                for name in ("session_sum", "running_sum")
            }
        )


@dataclass
class _SeriesState:
    """The state of one series. Sessions and partial sessions are stored as `[first_at, last_at, n, total]`."""

    n_closed: int = 0
    closed_sum: int = 0
    closed_until: int = LONG_MIN
    open: list[list[int]] = field(default_factory=list)

    def merge(self, partial_sessions: Iterable[list[int]], gap: int) -> Iterator[tuple]:
        """Merge partial sessions into the open sessions, and emit those starting before `closed_until` as overtaken."""
        sorted_sessions, self.open = sorted([*self.open, *partial_sessions]), []
        for first_at, last_at, n, total in sorted_sessions:
            if first_at < self.closed_until:
                yield "overtaken", None, first_at, last_at, n, str(total), None
            elif self.open and first_at - self.open[-1][1] < gap:
                prev_first_at, prev_last_at, prev_n, prev_total = self.open[-1]
                self.open[-1] = [
                    prev_first_at,
                    max(prev_last_at, last_at),
                    prev_n + n,
                    prev_total + total,
                ]
            else:
                self.open.append([first_at, last_at, n, total])

    def close(self, idle_cutoff: int, gap: int) -> Iterator[tuple]:
        """Emit all sessions in state, closing and evicting those whose last event is at or before `idle_cutoff`."""
        sessions, self.open, running_sum = self.open, [], self.closed_sum
        for session_no, (first_at, last_at, n, total) in enumerate(
            sessions, self.n_closed
        ):
            running_sum += total
            if last_at <= idle_cutoff:
                self.n_closed, self.closed_sum, self.closed_until = (
                    session_no + 1,
                    running_sum,
                    last_at + gap,
                )
            else:
                self.open.append([first_at, last_at, n, total])
            yield (
                "open" if self.open else "closed"
            ), session_no, first_at, last_at, n, str(total), str(running_sum)


def _update_session_state(
    gap: int, grace: int, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> pd.DataFrame:
    """Update one state bucket, and return updates for the series that received elements or have a session to close."""
    stored_state = json.loads(state.get[0]) if state.exists else {}
    series_states = defaultdict(
        _SeriesState,
        {key: _SeriesState(**fields) for key, fields in stored_state.items()},
    )
    updates, active_keys = [], set()
    for pdf in filter(len, pdf_iter):
        partials_by_key = defaultdict(list)
        for key, *partial_session in zip(
            *(
                pdf[column].tolist()
                for column in ("series", "first_at", "last_at", "n", "total")
            )
        ):
            partials_by_key[key].append([*map(int, partial_session)])
        updates += (
            (key, *update)
            for key in partials_by_key
            for update in series_states[key].merge(partials_by_key[key], gap)
        )
        active_keys.update(partials_by_key)

    # A value of 0 means that the watermark has not been set yet.
    watermark_ms = state.getCurrentWatermarkMs()
    idle_cutoff = 1_000 * watermark_ms - grace - gap if watermark_ms else LONG_MIN
    for key, series in series_states.items():
        if key in active_keys or (series.open and series.open[0][1] <= idle_cutoff):
            updates += ((key, *update) for update in series.close(idle_cutoff, gap))
    state.update(
        (json.dumps({key: vars(series) for key, series in series_states.items()}),)
    )
    if session_ends := [
        series.open[0][1] for series in series_states.values() if series.open
    ]:
        state.setTimeoutTimestamp(
            max((min(session_ends) + gap + grace) // 1_000, watermark_ms + 1)
        )
    return pd.DataFrame(
        updates,
        columns=[column.split()[0] for column in _SESSION_UPDATE_SCHEMA.split(",")],
        dtype=object,
    )


def _preaggregate_by_slot(
    n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate elements by series and time slot. A slot is one gap long, so each group falls in one session."""
    aggregations = [
        ("at", "min"),
        ("at", "max"),
        ("at", "count"),
        ("val", "sum"),
        ("arrival", "max"),
    ]
    aliases = {
        "at_min": "first_at",
        "at_max": "last_at",
        "at_count": "n",
        "val_sum": "total",
        "arrival_max": "arrival",
    }
    for chunk in pieces(batches, n_rows):
        partial_sessions = chunk.group_by(
            ["series", "slot"], use_threads=False
        ).aggregate(aggregations)
        yield from partial_sessions.select(["series", *aliases]).rename_columns(
            aliases
        ).to_batches()
