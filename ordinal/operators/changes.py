"""Apply a change data capture (CDC) log of inserts, updates and deletes to a sequence.

Each change contains the full new row for a position, an `is_deleted` flag and a version (`changed_at, change_id`).
Only the latest version is applied, so duplicate and out-of-order changes do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.aggregates import Position, Sum
from ordinal.operators.scan import scan
from ordinal.plans.staging import materialize


def get_latest_changes(changes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each position. Partial aggregation reduces hot keys before the shuffle."""
    key_cols = [*by, "idx"]
    version_cols = ["changed_at", "change_id"]
    fields = quote_all(
        [
            *version_cols,
            *(
                name
                for name in changes_df.columns
                if name not in (*key_cols, *version_cols)
            ),
        ]
    )
    latest_df = changes_df.groupBy(*quote_all(key_cols)).agg(
        *named_columns(latest=f"max(struct({', '.join(fields)}))")
    )
    return latest_df.selectExpr(*quote_all(key_cols), "latest.*").selectExpr(
        *quote_all(changes_df.columns)
    )


def apply_changes(seq: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in `latest_df`, which must contain at most one change per position."""
    unchanged_df = seq.join(latest_df, "idx", "left_anti")
    return unchanged_df.unionByName(
        latest_df.where("NOT is_deleted").select(quote_all(seq.columns))
    )


def running_totals(seq: DataFrame) -> DataFrame:
    """Return each element with its gap-free position `dense_idx` and its `running_sum`."""
    totals_df = scan(seq, dense_idx=Position(), running_sum=Sum("val"))
    return totals_df.select("idx", "dense_idx", "val", "running_sum")


def update_running_totals(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Incrementally update the result of `running_totals`. Rows before the first change are not reshuffled."""
    latest_df = materialize(
        get_latest_changes(
            changes_df.select("idx", "val", "is_deleted", "changed_at", "change_id")
        )
    )
    first_changed_idx = latest_df.selectExpr("min(idx)").first()[0]
    if first_changed_idx is None:
        return totals_df

    prefix_df = totals_df.where(f"idx < {first_changed_idx}")
    # Seed the scan with one row, just before the first change, holding the sum and row count of the unchanged prefix.
    seed_df = prefix_df.selectExpr(
        f"{first_changed_idx - 1}L AS idx",
        "max_by(running_sum, idx) AS val",
        "count(1) AS rows",
    )
    suffix_df = apply_changes(
        totals_df.where(f"idx >= {first_changed_idx}").select("idx", "val"), latest_df
    )
    seeded_df = materialize(
        seed_df.union(suffix_df.selectExpr("idx", "val", "1L AS rows"))
    )
    updated_df = scan(seeded_df, rows=Sum("rows"), running_sum=Sum("val")).where(
        f"idx >= {first_changed_idx}"
    )
    return prefix_df.unionByName(
        updated_df.selectExpr("idx", "rows - 1 AS dense_idx", "val", "running_sum")
    )
