"""Removes boilerplate, defined as lines shared by many distinct sites, using only Spark SQL functions.

Raw line frequency is a poor signal because one large site can repeat its own lines many times, so lines are
scored by distinct site count. A HyperLogLog sketch per line hash estimates that count in bounded space and
supports partial aggregation, so even the most frequent line shuffles only one small sketch per task. An exact
distinct count runs only for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, xxhash64

from ordinal.functions.sql import named_columns
from ordinal.llm.batches import unique_column_name
from ordinal.llm.joins import DOCUMENT_KEY, join_lookup, group_key
from ordinal.plans.staging import materialize

# Lines are keyed by two hashes because a single hash would collide in a corpus of billions of lines.
_LINE_KEY_COLUMNS = ("line_hash", "line_check")
_WHITESPACE_LITERAL = r"' \t\u000B\u000C\r'"
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites from `text`, and add `n_lines_removed`.

    Lines are split on line feeds and trimmed before comparison; blank lines are always kept.
    With `keep_first`, each such line is kept in the document with the smallest `doc_id`, so that a widely mirrored
    article is not removed entirely.

    All rows are returned, including duplicates. A null text stays null, and a text that is all boilerplate becomes
    empty. All null sites count as one site, and a null id never counts as the first occurrence.
    Texts are never truncated; a task needs a few times a text's size in memory.
    Empty input returns no rows. Existing columns with the same names as the output columns are overwritten.
    """
    lines = materialize(_lines(docs, site))
    lines_to_remove = join_lookup(
        lines, _find_boilerplate_lines(lines, min_sites, sketch_bits), _LINE_KEY_COLUMNS
    )
    if keep_first:
        lines_to_remove = lines_to_remove.where("(doc_id = first_id) IS NOT TRUE")

    key_col = unique_column_name(docs, "key")
    line_numbers_col = unique_column_name(docs, "numbers")
    removals = lines_to_remove.groupBy(col("document").alias(key_col)).agg(
        collect_set("number").alias(line_numbers_col)
    )
    retained_lines_expr = f"transform(array_except(sequence(0, size(lines) - 1), {line_numbers_col}), k -> lines[k])"
    cleaned_text_expr = rf"transform(array(split(text, '\n')), lines -> array_join({retained_lines_expr}, '\n'))[0]"
    return (
        docs.withColumn(key_col, expr(DOCUMENT_KEY))
        .join(removals, key_col, "left")
        .withColumn(
            "text", expr(f"if({line_numbers_col} IS NULL, text, {cleaned_text_expr})")
        )
        .withColumn(
            "n_lines_removed",
            expr(f"bigint(coalesce(array_size({line_numbers_col}), 0))"),
        )
        .drop(key_col, line_numbers_col)
    )


def _lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, with the line's hashes in place of its text."""
    return (
        docs.selectExpr(
            f"{DOCUMENT_KEY} AS document",
            "doc_id",
            f"{group_key([site_col])} AS site",
            "text",
        )
        .selectExpr(
            "document",
            "doc_id",
            "site",
            r"posexplode(split(text, '\n')) AS (number, line)",
        )
        .withColumn("line", expr(f"btrim(line, {_WHITESPACE_LITERAL})"))
        .where("line != ''")
        .withColumns({"line_hash": xxhash64("line"), "line_check": F.hash("line")})
        .drop("line")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the lines that occur on at least `min_sites` sites, each with its smallest `doc_id` as `first_id`."""
    error_margin = ceil(
        min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / sqrt(2**sketch_bits)
    )
    approx_counts = materialize(
        lines.groupBy(*_LINE_KEY_COLUMNS)
        .agg(
            *named_columns(
                n_sites=f"hll_sketch_estimate(hll_sketch_agg(site, {sketch_bits}))",
                first_id="min(doc_id)",
            )
        )
        .where(f"n_sites >= {min_sites - error_margin}")
    )
    is_above_margin = col("n_sites") >= min_sites + error_margin
    exact_counts = (
        join_lookup(
            lines.select(*_LINE_KEY_COLUMNS, "site"),
            approx_counts.where(~is_above_margin).drop("n_sites"),
            _LINE_KEY_COLUMNS,
        )
        .groupBy(*_LINE_KEY_COLUMNS, "first_id")
        .agg(*named_columns(n_sites="count(DISTINCT site)"))
        .where(f"n_sites >= {min_sites}")
    )
    return (
        approx_counts.where(is_above_margin).unionByName(exact_counts).drop("n_sites")
    )
