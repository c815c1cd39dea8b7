"""Read and write text files while preserving line order.

A *file* is either a plain file or, as usual on a cluster, a folder of part files ordered by name.
Large files are written and read in parallel, and each task processes only its own partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ordinal.functions.sql import named_columns, quote, quote_all
from ordinal.operators.aggregates import WindowFrames, Sum
from ordinal.operators.scan import Scan
from ordinal.plans.ordering import Order, to_sort_keys
from ordinal.plans.ranges import plan_ranges
from ordinal.plans.sessions import bind_to_session, create_sized_session
from ordinal.plans.staging import materialize, materialize_with

_BYTE_ORDER_MARK = "decode(X'EFBBBF', 'UTF-8')"

_SPLIT_COLUMNS = ["_task", "_split"]

# At a few numbers per split, the broadcast is about 100 MB and covers 250 TB of text in 128 MB splits.
_MAX_BROADCAST_SPLITS = 2_000_000

# Opening a file takes about as long as parsing this much text. Spark's 4 MB default suits formats that are much
# faster to read, and would create a separate task and staged file for every few small files.
_OPEN_COST_BYTES = 64 * 1_024


def write_lines(
    df: DataFrame, path: str, text_col: str, order: Order, by: Sequence[str] = ()
) -> None:
    """Write `text_col` sorted by a unique `order`, as one file per group under `path/<key>=<value>/`."""
    ranges = plan_ranges(df, order, by)
    line_expr = quote(text_col)
    # Readers strip a byte order mark at the start of a part file, so escape one in the data by prepending another.
    has_leading_bom = f"row_number() {WindowFrames(ranges).ordered} = 1 AND startswith({line_expr}, {_BYTE_ORDER_MARK})"
    write_parts(
        ranges.distribute(df),
        f"if({has_leading_bom}, {_BYTE_ORDER_MARK} || {line_expr}, {line_expr})",
        order,
        path,
        by,
    )


def write_parts(
    df: DataFrame,
    line_expr: str,
    order: Order,
    path: str,
    by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """Write range-partitioned rows as one part file per partition and group. `mode` is Spark's save mode."""
    keys, order = quote_all(by), to_sort_keys(order)
    lines = df.selectExpr(
        *keys, *(quote(key.name) for key in order), f"{line_expr} AS _line"
    )
    sorted_lines = lines.sortWithinPartitions(*keys, *(key.column for key in order))
    writer = (
        sorted_lines.select(*keys, "_line")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*by).text(path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that `read_lines` reads, including empty ones. Spark holds the same list to plan any scan."""
    return _read_text(spark, path).inputFiles()


def read_lines(
    spark: SparkSession,
    path: str,
    keys: Mapping[str, str] | None = None,
    **column_exprs: str,
) -> DataFrame:
    """Read all text under `path`, numbering each file's lines from 0 in `line_no`, including blank lines.

    `keys` are SQL expressions over a part file's `path` that identify the file it belongs to; without them all
    parts form one file. `column_exprs` are the columns to return, as SQL expressions over `line`.

    A line number is the line's position in its input split plus the line counts of the preceding splits,
    which avoids sorting the lines. Spark may split files differently between scans, so the text is
    scanned and parsed exactly once.
    """
    keys = keys or {}
    raw_lines = _read_text(spark, path).selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS _start",
        "monotonically_increasing_id() AS _id",
        # A compact join key for the split. The hash only needs to be unique among the few splits of one task.
        "spark_partition_id() AS _task",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS _split",
    )
    lines = materialize(
        bind_to_session(spark, raw_lines).select(
            "path", "_start", "_id", *_SPLIT_COLUMNS, *named_columns(**column_exprs)
        )
    )

    splits = lines.groupBy(*_SPLIT_COLUMNS, "path", "_start").agg(
        *named_columns(_first_id="min(_id)", _size="count(1)")
    )
    splits, metrics = materialize_with(
        splits.select("*", *named_columns(**keys)), n_splits="count(1)"
    )
    ranges = plan_ranges(
        splits, ["path", "_start"], list(keys), known_rows=metrics["n_splits"]
    )
    split_ends = Scan(splits, ranges, _end=Sum("_size")).apply(splits)
    offsets = materialize(
        split_ends.selectExpr(
            *_SPLIT_COLUMNS, *quote_all(keys), "_end - _size - _first_id AS _shift"
        )
    )

    columns = [*quote_all(keys), "_id + _shift AS line_no", *quote_all(column_exprs)]
    if metrics["n_splits"] <= _MAX_BROADCAST_SPLITS:
        return lines.join(broadcast(offsets), _SPLIT_COLUMNS).selectExpr(*columns)
    return materialize(lines.join(offsets, _SPLIT_COLUMNS).selectExpr(*columns))


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text under `path` in a session tuned to list and scan many small files per task, with no shuffle."""
    session = create_sized_session(spark, n_rows=0)
    defaults = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    for key, default in defaults.items():
        session.conf.set(key, spark.conf.get(key, str(default)))
    return session.read.option("recursiveFileLookup", True).text(path)
