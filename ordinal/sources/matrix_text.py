"""Read and write matrices as text: one row per line, values separated by spaces or tabs, with no header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordinal.functions.numbers import is_finite
from ordinal.functions.parsing import is_blank, parse_row
from ordinal.functions.sql import named_columns, quote_all
from ordinal.operators.matrix import shape, to_matrix, join_summary
from ordinal.operators.scan import prefix_sum
from ordinal.plans.fanout import repeat_rows
from ordinal.plans.sizing import task_count
from ordinal.plans.skew import lookup_join
from ordinal.plans.staging import materialize, materialize_with
from ordinal.sources.lines import read_lines, write_parts

# An operand is a partition folder such as `pair_id=7/side=0` or a plain file such as `7/0.txt`.
_OPERAND_PATH_PATTERN = r"r'/(?:pair_id=)?(-?\d+)/(?:side=)?([01])(?:/[^/]+|\.[^/]*)$'"
OPERAND_KEYS = {
    "pair_id": f"try_cast(regexp_extract(path, {_OPERAND_PATH_PATTERN}, 1) AS bigint)",
    "side": f"try_cast(regexp_extract(path, {_OPERAND_PATH_PATTERN}, 2) AS int)",
}


@dataclass(frozen=True)
class MatrixFiles:
    """Parsed matrix files. `report` has each file's `n_rows`, `n_cols` and rejection `reason` (null if valid)."""

    by: tuple[str, ...]
    lines: DataFrame
    report: DataFrame

    def rows(self, accepted_keys: DataFrame) -> DataFrame:
        """Return rows `i, vals` of the files matching `accepted_keys`, whose columns are a subset of the file keys."""
        return lookup_join(
            self.lines.drop("is_blank"), accepted_keys, accepted_keys.columns
        ).withColumnRenamed("line_no", "i")

    def cells(self, accepted_keys: DataFrame) -> DataFrame:
        return to_matrix(self.rows(accepted_keys), by=self.by)


def read_matrix_files(
    spark: SparkSession, path: str, keys: Mapping[str, str] = OPERAND_KEYS
) -> MatrixFiles:
    """Parse and validate all matrix files under `path`, identified by `keys` as in `read_lines`."""
    lines = read_lines(
        spark, path, keys, vals=parse_row("line"), is_blank=is_blank("line")
    )
    has_null_key = " OR ".join(
        ["false", *(f"{key} IS NULL" for key in quote_all(keys))]
    )
    reason = f"""CASE
        WHEN {has_null_key} THEN 'unrecognised file name'
        WHEN any(is_blank) THEN 'blank line ' || min(if(is_blank, line_no, NULL))
        WHEN any(vals IS NULL) THEN 'bad token in line ' || min(if(vals IS NULL, line_no, NULL))
        WHEN min(size(vals)) != max(size(vals)) THEN 'rows of unequal length'
    END"""
    report = lines.groupBy(*quote_all(keys)).agg(
        *named_columns(n_rows="count(1)", n_cols="max(size(vals))", reason=reason)
    )
    return MatrixFiles(tuple(keys), lines, materialize(report))


def read_matrix(
    spark: SparkSession, path: str, keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the cells of one matrix file, or of several identified by `keys`. Raise ValueError if any is malformed."""
    files = read_matrix_files(spark, path, keys or {})
    malformed = files.report.where("reason IS NOT NULL").first()
    if malformed:
        raise ValueError(f"{path} holds a malformed matrix: {malformed.asDict()}")
    return to_matrix(files.lines, row="line_no", by=files.by)


def write_matrix(
    matrix: DataFrame, path: str, by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write each matrix in dense form under its own path, with zero for missing, null and non-finite cells.

    Tasks are balanced by the number of output values, however sparse the input is. Only the stored cells and one
    placeholder per line are shuffled; zeros are filled in when each line is formatted.
    """
    spark, keys = matrix.sparkSession, quote_all(by)
    sizes = shape(matrix, by).selectExpr(
        *keys, "n_rows", "n_cols", "n_rows * n_cols AS _size"
    )
    sizes, metrics = materialize_with(sizes, n_numbers="coalesce(sum(_size), 0)")
    layout = materialize(prefix_sum(sizes, "_size", [*by, "_size"], into="_end"))
    n_tasks = task_count(spark, metrics["n_numbers"])
    partition_expr = f"int((_end - _size + i * n_cols) div {metrics['n_numbers'] // n_tasks + 1}) AS _task"

    finite_cells = join_summary(
        matrix.where(is_finite("v")).select(*keys, "i", "j", "v"), layout, by
    )
    # Each matrix row is written as one string, so a single row is all that must fit in a task's memory.
    rows = (
        finite_cells.unionByName(
            repeat_rows(layout, "n_rows", "i"), allowMissingColumns=True
        )
        .selectExpr(partition_expr, *keys, "i", "n_cols", "j", "v")
        .repartitionById(n_tasks, "_task")
        .groupBy("_task", *keys, "i", "n_cols")
        .agg(
            *named_columns(
                cells="sort_array(collect_list(struct(j, v)) FILTER (WHERE j IS NOT NULL))"
            )
        )
    )
    zero_token = (
        f"string(CAST(0 AS {matrix.schema['v'].dataType.simpleString()})) || ' '"
    )
    padded_cell = f"repeat({zero_token}, int(cell.j - coalesce(get(cells, n - 1).j + 1, 0))) || string(cell.v) || ' '"
    trailing_zeros = f"repeat({zero_token}, int(n_cols - coalesce(try_element_at(cells, -1).j + 1, 0)))"
    line_expr = f"rtrim(array_join(transform(cells, (cell, n) -> {padded_cell}), '') || {trailing_zeros})"
    write_parts(rows, line_expr, "i", path, by, mode)
