"""Smoke tests checking that each CLI command not covered elsewhere runs its job and writes output."""

import pytest

from ordinal.cli import main
from ordinal.sources.tables import load_table


@pytest.mark.parametrize(
    ("commands", "written"),
    [
        (
            [
                "store-totals {int_sequence} {out}",
                "correct-totals {sequence_changes} {out} --version 1",
            ],
            "batch-1",
        ),
        (
            ["export-sequence {int_sequence} {out}", "audit {out}/sequence {out}"],
            "audit",
        ),
        (
            [
                "export-matrices {matrix_cells} {out}",
                "multiply-pairs {out}/matrices {out}",
            ],
            "products",
        ),
        (["ridge {matrix_rows} {out} --width 24 --penalty 2"], "coefficients"),
        (["components {matrix_rows} {out} --width 24 --count 2"], "components"),
        (["normalize {matrix_rows} {out} --width 24"], "targets"),
        (["similar-columns {sparse_entries} {out} --count 2"], "neighbours"),
        (
            ["follow-changes {int_sequence} {sequence_changes} {out}"],
            "sequence/batch=1",
        ),
        (["range-statistics {float_sequence} {lookups} {out}"] * 2, "statistics"),
        (["autocorrelation {int_sequence} {out}"], "correlations"),
        (["qr {matrix_rows} {out} --width 24"], "q"),
        (["svd {sparse_entries} {out} --count 1"], "left"),
        (["follow-entries {vector} {sparse_entries} {out}"], "product/batch-0"),
    ],
    ids=lambda value: value if isinstance(value, str) else value[0].split()[0],
)
def test_command_writes_output(spark, dataset, tmp_path, commands, written):
    class LazyTablePaths(dict):
        def __missing__(self, name):
            vector_df = spark.range(50).selectExpr("id AS i", "0.5D AS x")
            (
                vector_df if name == "vector" else load_table(spark, dataset, name)
            ).write.parquet(f"{tmp_path}/{name}")
            return self.setdefault(name, tmp_path / name)

    paths = LazyTablePaths(out=tmp_path / "out")
    for command in commands:
        main([arg.format_map(paths) for arg in command.split()])
    assert spark.read.parquet(f"{tmp_path}/out/{written}").count() > 0
