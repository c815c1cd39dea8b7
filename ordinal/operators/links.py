"""List ranking: recover positions from an order stored as linked lists.

Pointer doubling would need one full self-join per bit of the longest chain's length. Instead, each pass
splices out the nodes whose hash is lower than both neighbours' (about a third of them), so the total work
is linear (Miller and Reif, "Parallel Tree Contraction", 1985). Once the remaining links fit in one task,
they are ranked in memory and the spliced nodes are reinserted.

A link represents the path from `idx` (inclusive) to `to` (exclusive). It stores the path's `length`, its
minimum position `least`, and the distance `to_least` to that position.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal.functions.sql import named_columns
from ordinal.plans.sizing import rows_per_task, task_count
from ordinal.plans.staging import materialize

_LINK_COLUMNS = ("idx", "to", "length", "least", "to_least")
_RANKED_SCHEMA = "idx bigint, on_cycle boolean, end_idx bigint, n_links bigint"


def rank_links(index_map: DataFrame) -> DataFrame:
    """Rank every linked position by following the links from `idx` to `new_idx`. Both columns must be unique.

    On a chain, `end_idx` is the position with no outgoing link. If `on_cycle` is true, it is the cycle's
    minimum position. `n_links` is the distance to `end_idx`.
    """
    spark = index_map.sparkSession
    links = index_map.selectExpr(
        "idx", "new_idx AS to", "1L AS length", "idx AS least", "0L AS to_least"
    )
    n_links = links.count()
    links_per_task = min(
        rows_per_task(spark), ceil(n_links / task_count(spark, n_links))
    )

    # Always run at least one pass, because it also rejects links that share a source or a target.
    removed_by_pass = []
    while n_links > links_per_task or not removed_by_pass:
        contracted = materialize(_contract_links(links, seed=len(removed_by_pass)))
        removed_by_pass.append(contracted.where("is_spliced"))
        links = contracted.where("NOT is_spliced")
        n_links = links.count()

    ranked = (
        links.select(*_LINK_COLUMNS)
        .repartition(1)
        .mapInArrow(_rank_by_pointer_doubling, _RANKED_SCHEMA)
    )
    known_ranks = None
    for removed in reversed(removed_by_pass):
        known_ranks = (
            materialize(ranked)
            if known_ranks is None
            else known_ranks.union(materialize(ranked))
        )
        ranked = _rank_removed_links(removed, known_ranks)
    return ranked if known_ranks is None else known_ranks.union(ranked)


def _contract_links(links: DataFrame, seed: int) -> DataFrame:
    """Splice out nodes whose hash is a local minimum: flag their outgoing links and extend their incoming links.

    Each link is shuffled to both of its endpoints, and the endpoint with the lower hash emits it.
    """
    endpoints = links.selectExpr(
        "posexplode(array(idx, to)) AS (is_incoming, node)", *_LINK_COLUMNS
    )
    nodes = endpoints.groupBy("node").agg(
        *named_columns(
            **{
                f"in_{name}": f"max(if(is_incoming = 1, {name}, NULL))"
                for name in _LINK_COLUMNS
            }
        ),
        *named_columns(
            **{
                f"out_{name}": f"max(if(is_incoming = 0, {name}, NULL))"
                for name in _LINK_COLUMNS
            }
        ),
        *named_columns(
            is_fork="greatest(count_if(is_incoming = 1), count_if(is_incoming = 0)) > 1"
        ),
    )
    validated = nodes.where(
        "if(is_fork, raise_error('two links start or end at position ' || node), true)"
    )
    flagged = validated.selectExpr(
        "*",
        f"in_idx IS NOT NULL AND xxhash64({seed}, node) < xxhash64({seed}, in_idx) AS owns_in",
        f"out_to IS NOT NULL AND xxhash64({seed}, node) <= xxhash64({seed}, out_to) AS owns_out",
        "owns_out AND (owns_in OR in_idx IS NULL OR in_idx = node) AS leaves",
    )
    incoming = """struct(
        owns_in AS is_owned, false AS is_spliced, in_idx AS idx,
        if(leaves, out_to, in_to) AS to,
        if(leaves, in_length + out_length, in_length) AS length,
        if(leaves, least(in_least, out_least), in_least) AS least,
        if(leaves AND out_least < in_least, in_length + out_to_least, in_to_least) AS to_least)"""
    outgoing = f"struct(owns_out AS is_owned, leaves AS is_spliced, {', '.join(f'out_{n} AS {n}' for n in _LINK_COLUMNS)})"
    return (
        flagged.selectExpr(f"inline(array({incoming}, {outgoing}))")
        .where("is_owned")
        .drop("is_owned")
    )


def _rank_removed_links(removed: DataFrame, known_ranks: DataFrame) -> DataFrame:
    """Rank spliced links from their targets' ranks. An unmatched target means the end of a chain or a self-loop."""
    targets = known_ranks.selectExpr(
        "idx AS to", "on_cycle AS to_cycle", "end_idx AS to_end", "n_links AS to_links"
    )
    return removed.join(targets, "to", "left").selectExpr(
        "idx",
        "coalesce(to_cycle, idx = to) AS on_cycle",
        "coalesce(to_end, if(idx = to, least, to)) AS end_idx",
        "if(on_cycle AND least = end_idx, to_least, length + coalesce(to_links, 0)) AS n_links",
    )


def _rank_by_pointer_doubling(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rank links in memory by pointer doubling. A link that still has a successor at the end is on a cycle."""
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches).sort_by("idx")
    idx, to, length, least, to_least = (
        links[name].to_numpy().copy() for name in _LINK_COLUMNS
    )
    successor = np.minimum(np.searchsorted(idx, to), len(idx) - 1)
    successor[idx[successor] != to] = -1

    for _ in range(len(idx).bit_length()):
        src = np.flatnonzero(successor >= 0)
        dst = successor[src]
        to_least[src] = np.where(
            least[dst] < least[src], length[src] + to_least[dst], to_least[src]
        )
        least[src] = np.minimum(least[src], least[dst])
        length[src] += length[dst]
        to[src], successor[src] = to[dst], successor[dst]

    on_cycle = successor >= 0
    yield pa.record_batch(
        {
            "idx": idx,
            "on_cycle": on_cycle,
            "end_idx": np.where(on_cycle, least, to),
            "n_links": np.where(on_cycle, to_least, length),
        }
    )
