"""Parquet tables that are updated one numbered batch at a time.

Batch n writes only the folder `batch-n`, derived from its own rows and from earlier folders. Writes are
therefore idempotent: a batch retried after a restart overwrites only its own output. Readers stop at the
last folder with a `_SUCCESS` marker, so they never see a partially written batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordinal.plans.staging import glob_paths


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, read as the union of all its batch folders."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self._folder(batch_id))

    def before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before batch `batch_id`."""
        return self._read(self._live(batch_id))

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self.before(self.n_batches())

    def written_by(self, *batch_ids: int) -> DataFrame:
        return self._read(batch_ids)

    def n_batches(self) -> int:
        markers = glob_paths(self.spark, f"{self._folder('*')}/_SUCCESS")
        return max(
            (
                int(marker.split("/")[-2].removeprefix("batch-")) + 1
                for marker in markers
            ),
            default=0,
        )

    def superseded(self) -> list[str]:
        """List the folders a retention job can expire: those needed by neither readers nor a retry of the last batch."""
        n_batches = self.n_batches()
        retained_ids = {*self._live(n_batches), *self._live(max(0, n_batches - 1))}
        return [
            self._folder(batch_id)
            for batch_id in range(n_batches)
            if batch_id not in retained_ids
        ]

    def _live(self, n_batches: int) -> Sequence[int]:
        return range(n_batches)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch-{batch_id}"

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )


@dataclass(frozen=True)
class SnapshotTable(AppendTable):
    """A table that every batch rewrites in full. Suited to small tables, or those where a batch changes most rows."""

    def _live(self, n_batches: int) -> Sequence[int]:
        return range(n_batches)[-1:]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TieredTable(AppendTable):
    """A large table that uses tiered compaction to merge in batches without a full rewrite each time.

    `merge` reduces any union of stored and new rows to table rows. Folders that cover the same number of
    batches are compacted like carries in a binary counter (Bentley and Saxe, "Decomposable Searching
    Problems", 1980). After n batches a row has been rewritten at most log2(n) times, and a reader
    merges at most that many folders.
    """

    merge: Callable[[DataFrame], DataFrame] = _identity

    def write(self, batch_id: int, rows: DataFrame) -> None:
        ids_to_compact = sorted(
            set(self._live(batch_id)) - set(self._live(batch_id + 1))
        )
        super().write(
            batch_id,
            self.merge(
                self._read(ids_to_compact).unionByName(rows, allowMissingColumns=True)
            ),
        )

    def before(self, batch_id: int) -> DataFrame:
        tiers = self._live(batch_id)
        return self.merge(self._read(tiers)) if len(tiers) > 1 else self._read(tiers)

    def _live(self, n_batches: int) -> Sequence[int]:
        return [
            (n_batches >> bit << bit) - 1
            for bit in range(n_batches.bit_length())
            if n_batches >> bit & 1
        ]
