"""Streaming upserts into a sequence stored as a partitioned Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from ordinal.functions.sql import named_columns
from ordinal.operators.changes import get_latest_changes
from ordinal.plans.sizing import MAX_TASKS, rows_per_task
from ordinal.plans.staging import glob_paths, store_table
from ordinal.streaming.job import StreamJob

_DATA_SCHEMA = "idx bigint, series_id bigint, val bigint, is_deleted boolean, changed_at timestamp_ntz, change_id bigint"
_PARTITION_SCHEMA = "batch bigint, part bigint"
_MAX_BROADCAST_PARTITIONS = 1 << 21


class UpsertSequence(StreamJob):
    """Upsert a change stream into a sequence, handling late, duplicate and delete events.

    `sequence` is a single Parquet table partitioned by `batch` and `part`. Each `part` spans `rows_per_task` positions,
    so a partition always fits in one task, however the positions are distributed. Each batch rewrites the parts it
    affects (copy-on-write), and the current version of a part is the one in the latest committed batch that wrote it.

    Each row stores the version of its latest change, and deletes are kept as tombstones, so that a late-arriving older
    change can neither overwrite nor restore a row. Initial rows have a null version, so any change supersedes them.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self._path = f"{base_path}/sequence"

    def load(self, initial_df: DataFrame) -> UpsertSequence:
        """Write the initial sequence as batch 0, unless a previous run already committed it."""
        if not glob_paths(self.spark, f"{self._path}/batch=0/_SUCCESS"):
            layout_df = self.spark.range(1, numPartitions=1).selectExpr(
                f"{rows_per_task(self.spark)}L AS width"
            )
            store_table(layout_df, self.folder, "layout")
            data_cols = named_columns(
                **{name: f"bigint({name})" for name in ("idx", "series_id", "val")}
            )
            version_cols = named_columns(
                is_deleted="false",
                changed_at="CAST(NULL AS timestamp_ntz)",
                change_id="bigint(NULL)",
            )
            self._write(
                0,
                initial_df.select(
                    *data_cols, *version_cols, *named_columns(part=self._part())
                ).repartition("part"),
            )
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.load(self.spark.createDataFrame([], _DATA_SCHEMA))
        return stream.select(
            "idx", "series_id", "val", "is_deleted", "changed_at", "change_id"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.select("*", *named_columns(part=self._part()))
        affected_parts = changes_df.select("part").distinct()
        existing_df = self._rows_of(
            self._newest(batch_id).join(affected_parts, "part", "semi")
        )
        combined_df = existing_df.unionByName(
            get_latest_changes(changes_df)
        ).repartition(min(affected_parts.count() + 1, MAX_TASKS), "part")
        self._write(batch_id + 1, get_latest_changes(combined_df, by=["part"]))

    def result(self) -> DataFrame:
        current_df = self._rows_of(self._newest(self._last_batch()))
        return current_df.where("NOT is_deleted").select("idx", "series_id", "val")

    def superseded(self) -> DataFrame:
        """Return the partitions a retention job can expire: those not needed by readers or a retry of the last batch."""
        previous_batch = self._last_batch() - 1
        return self._copies(previous_batch).subtract(self._newest(previous_batch))

    def _part(self) -> str:
        return f"idx div {self.spark.read.schema('width bigint').parquet(f'{self.folder}/layout').first().width}"

    def _write(self, batch: int, df: DataFrame) -> None:
        store_table(
            df.sortWithinPartitions("part", "idx"),
            self._path,
            f"batch={batch}",
            folders=["part"],
        )

    def _last_batch(self) -> int:
        markers = glob_paths(self.spark, f"{self._path}/batch=*/_SUCCESS")
        return max(
            (int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers),
            default=-1,
        )

    def _copies(self, last_batch: int) -> DataFrame:
        """List the `part` and `batch` of each file up to `last_batch` without opening it. An empty table has no files."""
        files_df = self.spark.read.format("binaryFile").load(self._path)
        if "part" not in files_df.columns:
            files_df = self.spark.createDataFrame([], _PARTITION_SCHEMA)
        return files_df.where(f"batch <= {last_batch}").select(
            *named_columns(part="bigint(part)", batch="bigint(batch)")
        )

    def _newest(self, last_batch: int) -> DataFrame:
        return (
            self._copies(last_batch)
            .groupBy("part")
            .agg(*named_columns(batch="max(batch)"))
        )

    def _rows_of(self, partitions_df: DataFrame) -> DataFrame:
        """Read the given partitions, relying on dynamic partition pruning to skip the rest.

        Pruning considers each join key separately, so `batch` and `part` are hashed into a single composite key.
        """
        n_partitions, last_batch = partitions_df.selectExpr(
            "count(1)", "coalesce(max(batch), -1)"
        ).first()
        table_df = (
            self.spark.read.schema(f"{_DATA_SCHEMA}, {_PARTITION_SCHEMA}")
            .parquet(self._path)
            .where(f"batch <= {last_batch}")
        )
        table_df, partitions_df = (
            df.withColumn("copy", xxhash64("batch", "part"))
            for df in (table_df, partitions_df)
        )
        filter_df = (
            broadcast(partitions_df)
            if n_partitions <= _MAX_BROADCAST_PARTITIONS
            else partitions_df
        )
        return table_df.join(filter_df, ["copy", "batch", "part"], "semi").drop(
            "copy", "batch"
        )
