"""Event-time totals and order statistics of a feed, where late elements update earlier results.

Each result has one row per minute, hour or day. Its size depends on the time range rather than the data
volume, so every batch rewrites it in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import checked_sum
from ordinal.functions.sql import named_columns
from ordinal.operators.scan import cumulative_weights, prefix_sum
from ordinal.plans.staging import cached
from ordinal.sources.batch_tables import AppendTable, SnapshotTable
from ordinal.sources.tables import SCHEMAS
from ordinal.streaming.job import DeduplicatingStreamJob

# The accuracy parameter of the KLL sketches. It gives rank errors of about 0.1%.
_SKETCH_SIZE = 2_048


def _truncate_event_time_sql(unit: str) -> str:
    """Return SQL that truncates `event_at` to the minute or hour. `date_trunc` would depend on the session time zone."""
    minutes = "minute(event_at)" if unit == "HOUR" else "0"
    return (
        f"event_at - make_dt_interval(0, 0, {minutes}, extract(SECOND FROM event_at))"
    )


# Hours are stored as integers because Parquet predicate pushdown does not work on `timestamp_ntz` columns.
_EPOCH_SQL = "timestamp_ntz '1970-01-01'"
_EPOCH_HOUR_SQL = (
    f"({_truncate_event_time_sql('HOUR')} - {_EPOCH_SQL}) div INTERVAL 1 HOUR"
)


class RunningTotal(DeduplicatingStreamJob):
    """Maintain the element count `n`, the `minute_sum` and the inclusive `running_sum` for each event-time minute.

    Elements with no event time are written to the `undated` table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "minute_start timestamp_ntz, n bigint, minute_sum bigint, running_sum bigint"
        self.totals = SnapshotTable(spark, f"{folder}/totals", schema)
        self.undated = AppendTable(spark, f"{folder}/undated", SCHEMAS["element_feed"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.undated.write(batch_id, batch_df.where("event_at IS NULL"))
        dated_df = batch_df.where("event_at IS NOT NULL").selectExpr(
            _truncate_event_time_sql("MINUTE"), "1L", "coalesce(val, 0)"
        )
        combined_df = self.totals.before(batch_id).drop("running_sum").union(dated_df)
        aggregates = named_columns(n="sum(n)", minute_sum=checked_sum("minute_sum"))
        with cached(
            combined_df.groupBy("minute_start").agg(*aggregates)
        ) as minute_totals:
            self.totals.write(
                batch_id, prefix_sum(minute_totals, "minute_sum", "minute_start")
            )

    def result(self) -> DataFrame:
        return self.totals.read()


class HourlyMedian(DeduplicatingStreamJob):
    """Maintain the exact `median_val` of the `n_on_time` values, and the late count `n_late`, per event-time hour.

    An element is late if it arrived `grace_hours` or more after its hour ended, and is then written to the
    `late` table. Lateness depends only on the element, unlike a watermark, which depends on batch boundaries.

    Each hour tracks the IDs of the batches that added values to it, and each batch's values are stored sorted by
    epoch hour. A batch therefore reads only the values of the hours it affects, however long the history is.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_hours: int = 1) -> None:
        super().__init__(spark, folder)
        schema = "hour bigint, n_on_time bigint, n_late bigint, median_val bigint, batch_ids array<bigint>"
        self.hours = SnapshotTable(spark, f"{folder}/hours", schema)
        self.on_time = AppendTable(
            spark, f"{folder}/on_time", "hour bigint, val bigint, n bigint"
        )
        self.late = AppendTable(spark, f"{folder}/late", SCHEMAS["element_feed"])
        self._is_late = f"arrived_at >= {_truncate_event_time_sql('HOUR')} + INTERVAL {1 + grace_hours:d} HOURS"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.dropna(subset=["val", "event_at"]))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.where(self._is_late)
        self.late.write(batch_id, late_df)
        grouped_values = batch_df.where(f"NOT ({self._is_late})").groupBy(
            *named_columns(hour=_EPOCH_HOUR_SQL), "val"
        )
        self.on_time.write(
            batch_id,
            grouped_values.agg(*named_columns(n="count(1)")).sortWithinPartitions(
                "hour"
            ),
        )

        median_rank = "(n_total + 1) div 2"
        with cached(self.values_of_touched_hours(batch_id)) as value_counts:
            cumulative_counts = cumulative_weights(
                value_counts, "val", by=["hour"], n="n"
            )
            medians = cumulative_counts.where(
                f"n_through - n < {median_rank} AND {median_rank} <= n_through"
            )
            combined_df = (
                self.hours.before(batch_id)
                .union(
                    medians.selectExpr(
                        "hour", "n_total", "0L", "val", f"array({batch_id}L)"
                    )
                )
                .union(late_df.selectExpr(_EPOCH_HOUR_SQL, "0L", "1L", "NULL", "NULL"))
            )
            aggregates = named_columns(
                n_on_time="max(n_on_time)",
                n_late="sum(n_late)",
                median_val="max_by(median_val, n_on_time)",
                batch_ids="flatten(collect_list(batch_ids))",
            )
            self.hours.write(batch_id, combined_df.groupBy("hour").agg(*aggregates))

    def values_of_touched_hours(self, batch_id: int) -> DataFrame:
        """Return all values so far, with their counts `n`, for the hours that stored batch `batch_id` added to."""
        affected_hours = self.on_time.written_by(batch_id).select("hour").distinct()
        existing_hours = (
            self.hours.before(batch_id)
            .where("n_on_time > 0")
            .join(affected_hours, "hour", "semi")
        )
        source_batches = existing_hours.selectExpr(
            "hour", "explode(batch_ids) AS batch_id"
        )
        batch_ids, min_hour, max_hour = source_batches.selectExpr(
            "collect_set(batch_id)", "min(hour)", "max(hour)"
        ).first()
        previous_values = self.on_time.written_by(*batch_ids).where(
            f"hour BETWEEN {min_hour or 0} AND {max_hour or 0}"
        )
        return previous_values.join(affected_hours, "hour", "semi").union(
            self.on_time.written_by(batch_id)
        )

    def result(self) -> DataFrame:
        hour_start = f"{_EPOCH_SQL} + hour * INTERVAL 1 HOUR AS hour_start"
        return self.hours.read().selectExpr(
            hour_start, "n_on_time", "n_late", "median_val"
        )


class DailyPercentiles(DeduplicatingStreamJob):
    """Maintain the exact count `n` and the approximate value `val` of each percentile `p`, per event-time day.

    Each day keeps one mergeable KLL sketch (Karnin, Lang and Liberty, "Optimal Quantile Approximation in
    Streams", 2016), so raw values are never stored or reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        percentiles: Sequence[int] = (50, 90, 99),
    ) -> None:
        super().__init__(spark, folder)
        schema = "event_day date, n bigint, sketch binary, percentiles array<struct<p:int,val:bigint>>"
        self.days = SnapshotTable(spark, f"{folder}/days", schema)
        self._wanted = percentiles

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(stream)
            .selectExpr("date(event_at) AS event_day", "val")
            .dropna()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_sketches = batch_df.groupBy("event_day").agg(
            *named_columns(
                n="count(1)", sketch=f"kll_sketch_agg_bigint(val, {_SKETCH_SIZE})"
            )
        )
        combined_df = (
            self.days.before(batch_id).drop("percentiles").union(batch_sketches)
        )
        daily_sketches = combined_df.groupBy("event_day").agg(
            *named_columns(
                n="sum(n)", sketch=f"kll_merge_agg_bigint(sketch, {_SKETCH_SIZE})"
            )
        )
        percentile_exprs = (
            f"struct({p:d} AS p, kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS val)"
            for p in self._wanted
        )
        self.days.write(
            batch_id,
            daily_sketches.selectExpr(
                "*", f"array({', '.join(percentile_exprs)}) AS percentiles"
            ),
        )

    def result(self) -> DataFrame:
        return (
            self.days.read()
            .selectExpr("event_day", "n", "inline(percentiles)")
            .select("event_day", "p", "n", "val")
        )
