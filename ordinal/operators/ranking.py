"""Tie-aware ranking, within one table or against a reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.functions.sql import constant_array, named_columns, quote, quote_all
from ordinal.operators.aggregates import Sum
from ordinal.operators.scan import Scan
from ordinal.plans.ranges import RANGE, SLOT, Ranges, plan_ranges
from ordinal.plans.staging import materialize


class Ranking:
    """Rank rows by a non-null `key` column, where `tie_breaker` is unique among equal keys.

    Rows with a skewed key are spread over many ranges. Each range ranks its rows locally, and the
    per-slot counts give the number of ties in the preceding and following ranges, so no join is needed.
    """

    def __init__(self, df: DataFrame, key: str, tie_breaker: str = "idx") -> None:
        self._ranges = plan_ranges(df, tie_breaker, by=[key])
        self._offset, self.n_rows = _slot_offsets(self._ranges, df)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add each row's `position` and the row counts `n_below` (smaller key) and `n_through` (smaller or equal)."""
        return _add_slot_ranks(self._ranges, df).selectExpr(
            *quote_all(df.columns),
            f"_rows + {self._offset}.rows AS position",
            f"_below + {self._offset}.below AS n_below",
            f"_through + {self._offset}.through AS n_through",
        )


def tie_aware_ranks(seq: DataFrame) -> DataFrame:
    """Add rank columns to each non-null element, giving equal values the same ranks.

    `low_rank` and `high_rank` are the value's 1-based minimum and maximum rank, `distinct_rank` is its
    dense rank, and `share_through` is the fraction of elements at or below it (`cume_dist`).
    """
    values = seq.where("val IS NOT NULL")
    ranges = plan_ranges(values, "idx", by=["val"])
    # Read the distinct counts from the sorted slots; computing them up front would need an extra shuffle.
    ranked = materialize(_add_slot_ranks(ranges, values).drop("_rows"))
    offset, n_rows = _slot_offsets(ranges, ranked, n_keys="max(_keys) + 1")
    return ranked.selectExpr(
        *quote_all(seq.columns),
        f"_below + {offset}.below + 1 AS low_rank",
        f"_through + {offset}.through AS high_rank",
        f"_keys + {offset}.keys + 1 AS distinct_rank",
        f"(_through + {offset}.through) / {max(1, n_rows)} AS share_through",
    )


def rank_against(probes: DataFrame, reference: DataFrame) -> DataFrame:
    """Add `n_below`, the count of strictly smaller values in `reference`, to each non-null element of `probes`.

    The tables are unioned and sorted, probes first on ties, and a running count is taken over the
    reference values. No join is involved, so neither table needs to be small.
    """
    probe_rows = probes.where("val IS NOT NULL").selectExpr("*", "0L AS _copies")
    values = reference.where("val IS NOT NULL").selectExpr("val", "1L AS _copies")
    value_counts = values.groupBy("val").agg(*named_columns(_copies="count(1)"))
    # Reference rows have a null position, so they sort after probes with the same value.
    combined = probe_rows.unionByName(values, allowMissingColumns=True)
    count_scan = Scan(
        combined, plan_ranges(combined, ["val", "idx"]), n_below=Sum("_copies")
    )
    counted = count_scan.apply(
        probe_rows.unionByName(value_counts, allowMissingColumns=True)
    )
    return counted.where("_copies = 0").drop("_copies")


def _add_slot_ranks(ranges: Ranges, df: DataFrame) -> DataFrame:
    """Add slot-local ranks.

    `_rows` counts preceding rows, `_below` rows with a smaller key, `_through` rows with a smaller or
    equal key, and `_keys` distinct smaller keys.
    """
    window = f"PARTITION BY {RANGE}, {SLOT} ORDER BY {quote(ranges.by[0])}"
    return ranges.distribute(df).selectExpr(
        "*",
        f"row_number() OVER ({window}, {quote(ranges.order[0].name)}) - 1 AS _rows",
        f"rank() OVER ({window}) - 1 AS _below",
        f"count(1) OVER ({window}) AS _through",
        f"dense_rank() OVER ({window}) - 1 AS _keys",
    )


def _slot_offsets(ranges: Ranges, df: DataFrame, n_keys: str = "0") -> tuple[str, int]:
    """Return SQL for the offsets that convert slot-local ranks to global ranks, and the total row count."""
    slot_stats = ranges.summarise(df, n="count(1)", n_keys=n_keys)
    offsets, row_count, key_count = [], 0, 0
    for slot_group in ranges.stretches():
        sizes = [slot_stats[slot].n if slot_stats[slot] else 0 for slot in slot_group]
        group_start = row_count
        group_end = row_count + sum(sizes)
        for size in sizes:
            offsets.append(
                {
                    "rows": row_count,
                    "below": group_start,
                    "through": group_end - size,
                    "keys": key_count,
                }
            )
            row_count += size
        key_count += max(
            slot_stats[slot].n_keys if slot_stats[slot] else 0 for slot in slot_group
        )
    return (
        f"{constant_array(offsets, 'struct<rows:bigint,below:bigint,through:bigint,keys:bigint>')}[{SLOT}]",
        row_count,
    )
