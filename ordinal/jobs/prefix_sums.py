"""Jobs that compute running sums from text files and apply corrections to stored running sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordinal.jobs.checks import RunningSumValidator, find_first_invalid_position
from ordinal.jobs.errors import ValidationError
from ordinal.operators.aggregates import Position, Sum
from ordinal.operators.changes import running_totals, update_running_totals
from ordinal.operators.scan import Scan
from ordinal.plans.ranges import plan_ranges
from ordinal.plans.staging import cached, store_table
from ordinal.sources.batch_tables import SnapshotTable
from ordinal.sources.lines import write_parts
from ordinal.sources.sequence_text import read_integer_files


def prefix_sum_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compute exact running sums, which may exceed 64 bits, over the numbered files under `source` as one sequence.

    Writes three outputs under `output`, each overwriting that of any previous run:

    * `quarantine`: the lines that do not parse as an integer, with their file and line number,
    * `sums`: the returned table of `idx`, `file_id`, `val` and `running_sum`,
    * `text`: the running sums, one per line in order. Written only if all stored sums pass validation.
    """
    lines_df = read_integer_files(spark, source)
    store_table(lines_df.where("val IS NULL").drop("val"), output, "quarantine")

    valid_df = lines_df.where("val IS NOT NULL")
    n_valid = valid_df.count()
    ranges = plan_ranges(valid_df, ["file_id", "line_no"], known_rows=n_valid)
    scanned_df = Scan(valid_df, ranges, idx=Position(), running_sum=Sum("val")).apply(
        ranges.distribute(valid_df)
    )
    validator = RunningSumValidator(ranges)
    # Cache the ordered rows so that both outputs reuse a single shuffle.
    with cached(
        validator.mark(scanned_df, "idx", "file_id", "val", "running_sum")
    ) as ordered_df:
        sums_df = store_table(validator.watch(ordered_df), output, "sums")
        _raise_on_invalid_sums(n_valid, *validator.result())
        write_parts(
            ordered_df, "string(running_sum)", "idx", f"{output}/text", mode="overwrite"
        )
    return sums_df


def validate_running_sums(sums_df: DataFrame, n_expected: int) -> None:
    """Raise ValidationError unless there are `n_expected` contiguous sums, each the previous sum plus its `val`."""
    projected_df = sums_df.select("idx", "val", "running_sum")
    invalid_position = find_first_invalid_position(
        projected_df, "running_sum", "running_sum = coalesce(before, 0) + val"
    )
    _raise_on_invalid_sums(n_expected, sums_df.count(), invalid_position)


def _raise_on_invalid_sums(
    n_expected: int, n_sums: int, invalid_position: int | None
) -> None:
    if n_sums != n_expected:
        raise ValidationError(f"{n_expected} numbers gave {n_sums} running sums")
    if invalid_position is not None:
        raise ValidationError(f"wrong running sum at position {invalid_position}")


class VersionedTotalsTable:
    """A versioned table of running totals. Writing a version is idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(
            spark, path, "idx bigint, dense_idx bigint, val bigint, running_sum bigint"
        )

    def create(self, seq: DataFrame) -> None:
        """Write the running totals of a sequence as version 0."""
        self._table.write(0, running_totals(seq))

    def correct(self, changes: DataFrame, version: int) -> None:
        """Write `version` by merging inserts, updates and deletes into the previous one, which remains readable."""
        if version < 1:
            raise ValueError(f"corrections start at version 1, not {version}")
        self._table.write(
            version, update_running_totals(self._table.before(version), changes)
        )

    def read(self) -> DataFrame:
        """Return the latest complete version."""
        return self._table.read()
