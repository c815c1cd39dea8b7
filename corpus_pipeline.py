"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last preserve the document schema, so each result can be
written to Parquet and read back as the next stage's input. Empty input produces empty output. Very long texts
are not split, and can take dozens of times their size in task memory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from ordinal.llm.line_dedup import remove_boilerplate
from ordinal.llm.minhash_dedup import drop_near_duplicates
from ordinal.llm.packing import pack_best_fit
from ordinal.llm.quality_rules import apply_quality_rules
from ordinal.llm.queries import SEQUENCE_TOKENS, tokenize_documents
from ordinal.llm.substring_dedup import remove_repeated_passages
from ordinal.llm.text import WORD_PATTERN
from ordinal.plans.staging import LoopStages, temporary_stages
from ordinal.sources.tables import load_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_input_columns(stage: Stage) -> Stage:
    """Make a stage return only its input columns. Extra columns are temporarily renamed to avoid name collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in COLUMNS else f"extra{i}"
            for i, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_input_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or blank text.

    A null language or source forms its own group. Duplicate rows are all counted, and are kept or dropped together.
    """
    return apply_quality_rules(docs).where("kept")


@_preserve_input_columns
def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and drop documents left without words.

    Null texts are kept, and null sources count as one source. All rows with the smallest id retain the line;
    rows with a null id never do.
    """
    return _refresh_lengths_and_drop_empty(
        remove_boilerplate(docs, keep_first=True), "n_lines_removed", docs.columns
    )


@_preserve_input_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Texts with no words are all kept.

    Null ids sort last, and ties on id are broken by a hash of the text.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


@_preserve_input_columns
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50+ words from all but their first document, and drop documents left without words.

    Null texts are kept. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching.
    """
    return _refresh_lengths_and_drop_empty(
        remove_repeated_passages(docs, min_words=50), "n_removed", docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a sequence.

    A null text yields only the end-of-text token. Duplicate rows are packed separately, and chunks of equal length
    are packed in input order.
    """
    return pack_best_fit(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("minhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, keeping only the latest result on disk. Empty input yields no rows."""
    docs = load_table(spark, sf_dir, "documents")
    checkpoints = LoopStages()
    for _, stage in STAGES:
        with temporary_stages(spark):
            docs = checkpoints.materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_lengths_and_drop_empty(
    docs: DataFrame, removed_count_col: str, columns: list[str]
) -> DataFrame:
    """Recompute `n_chars` for shortened texts, and drop those with no words left."""
    is_unchanged = col(removed_count_col) == 0
    updated_df = docs.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    # Avoid a filter here: predicate pushdown would compute the text removal twice.
    should_keep = is_unchanged | col("text").rlike(WORD_PATTERN)
    return updated_df.select(inline(when(should_keep, array(struct(*columns)))))
