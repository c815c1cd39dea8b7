"""Non-null join keys and skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ordinal.functions.sql import quote_all
from ordinal.plans.sizing import rows_per_task
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import materialize_with

# Join key that identifies a document across passes, even if its id is null or duplicated.
DOCUMENT_KEY = "xxhash64(doc_id, text)"

# Broadcast limit, in values per row of task capacity: 32 MB at the default task size.
_BROADCAST_VALUES_PER_ROW = 4


def group_key(columns: Sequence[str]) -> str:
    """Return a SQL expression that hashes `columns` into a single key, treating null as a distinct value."""
    return f"xxhash64({', '.join(['0', *(f'{name} IS NULL, {name}' for name in quote_all(columns))])})"


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `facts` to a lookup table that has unique keys and fixed-width columns.

    The lookup is materialized and counted. It is broadcast if small enough; otherwise hot keys are salted.
    """
    lookup, metrics = materialize_with(lookup, n_rows="count(1)")
    if metrics["n_rows"] * len(
        lookup.columns
    ) <= _BROADCAST_VALUES_PER_ROW * rows_per_task(facts.sparkSession):
        return facts.join(broadcast(lookup), list(on), how)
    return lookup_join(facts, lookup, on, how)
