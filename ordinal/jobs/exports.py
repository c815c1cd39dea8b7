"""Text export jobs. Each returns its output read back, and a rerun overwrites previous or partial output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal.sources.matrix_text import OPERAND_KEYS, read_matrix, write_matrix
from ordinal.sources.sequence_text import read_sequence, write_sequence


def export_sequence(seq: DataFrame, output: str) -> DataFrame:
    """Write the non-null values to `output/sequence`, one per line and in order."""
    path = f"{output}/sequence"
    write_sequence(seq, path, mode="overwrite")
    return read_sequence(
        seq.sparkSession, path, seq.schema["val"].dataType.simpleString()
    )


def export_matrices(cells: DataFrame, output: str) -> DataFrame:
    """Write each operand to `output/matrices/pair_id=<n>/side=<n>`, the layout the multiplication job reads."""
    path = f"{output}/matrices"
    write_matrix(cells, path, list(OPERAND_KEYS), mode="overwrite")
    return read_matrix(cells.sparkSession, path, OPERAND_KEYS)
