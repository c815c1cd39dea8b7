"""Test that text I/O preserves line order and values regardless of how files are split."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from ordinal import read_matrix, read_sequence, write_matrix, write_sequence
from ordinal.functions.parsing import parse_integer, parse_row
from ordinal.jobs.exports import export_matrices
from ordinal.jobs.matrices import multiply_files
from ordinal.plans.sizing import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK
from ordinal.sources.lines import read_lines, write_lines
from ordinal.sources.sequence_text import audit_integer_files, read_integer_files
from tests.event_log import EventLog
from tests.support import (
    CELL_SCHEMA,
    NAN,
    assert_rows_equal,
    assert_sequence,
    array_to_cells,
    make_edge_case_floats,
    sequence,
    table,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks")

BYTE_ORDER_MARK = chr(0xFEFF)
LINE_SEPARATOR = chr(0x2028)
NO_BREAK_SPACE = chr(0xA0)


def test_integer_grammar(spark):
    # The malformed lines are synthetic test data.
    invalid = [
        "",
        " ",
        "1.0",
        "1e3",
        "--1",
        "- 1",
        "1 2",
        "1,000",
        "9" * 26,
        "−1",
        "１",
        "+",
    ]
    invalid += [f"1{LINE_SEPARATOR}", f"{NO_BREAK_SPACE}1", "1\f"]
    expected = {
        "7": 7,
        " \t+007 ": 7,
        "-0": 0,
        "-" + "9" * 25: Decimal(1 - 10**25),
    } | dict.fromkeys(invalid)
    lines_df = table(spark, [(line,) for line in expected], "line string")
    assert (
        dict(lines_df.selectExpr("line", parse_integer("line")).collect()) == expected
    )


def test_matrix_row_grammar(spark):
    # The malformed lines are synthetic test data.
    invalid = ["", "\t", "1 NaN", "inf", "1e999", "-1e999 1", "4f", "4d", "0x1p3"]
    invalid += ["1,5", "1e", ".", "1 - 2", "−3", "1..2"]
    expected = {
        "+3 -2. .5\t1E-3  2e+1 ": [3, -2, 0.5, 0.001, 20],
        "1 " * 20_000: [1] * 20_000,
    } | dict.fromkeys(invalid)
    lines_df = table(spark, [(line,) for line in expected], "line string")
    assert dict(lines_df.selectExpr("line", parse_row("line")).collect()) == expected


@pytest.mark.parametrize("too_many_to_broadcast", [False, True])
def test_lines_are_numbered_across_files_and_splits(
    spark, configure, monkeypatch, tmp_path, too_many_to_broadcast
):
    if too_many_to_broadcast:
        monkeypatch.setattr("ordinal.sources.lines._MAX_BROADCAST_SPLITS", 3)
    configure("spark.sql.files.maxPartitionBytes", 400)
    configure("spark.sql.files.openCostInBytes", 10)
    (tmp_path / "a.txt").write_text("".join(f"{n}\n" for n in range(30)))
    (tmp_path / "b.txt").write_bytes("\r\n".join(map(str, range(30, 1_500))).encode())
    assert_sequence(read_sequence(spark, str(tmp_path), "bigint"), range(1_500))


def test_small_files_are_packed_into_few_tasks(spark, configure, tmp_path):
    configure(ROWS_PER_TASK, DEFAULT_ROWS_PER_TASK)
    configure("spark.sql.files.maxPartitionBytes", "8m")
    for key in range(600):
        (tmp_path / f"key={key}").mkdir()
        (tmp_path / f"key={key}/part.txt").write_text(f"{key}\n\n")
    original_conf = spark.conf.getAll
    event_log = EventLog(spark)
    lines_df = read_lines(
        spark,
        str(tmp_path),
        {"key": r"int(regexp_extract(path, r'key=(\d+)'))"},
        text="line",
    )
    assert_rows_equal(
        lines_df,
        [(key, n, text) for key in range(600) for n, text in enumerate([str(key), ""])],
    )
    assert event_log.n_tasks() < 30 + 5 * spark.sparkContext.defaultParallelism
    assert lines_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_files_in_same_task_are_validated_independently(spark, configure, tmp_path):
    configure(ROWS_PER_TASK, DEFAULT_ROWS_PER_TASK)
    configure("spark.sql.files.minPartitionNum", 1)
    # The malformed files are synthetic test data.
    pairs = [
        ("1 2\n1 2", "3\n4\n"),
        ("", "1\n"),
        ("1\n\n", "1\n"),
        ("1\n", "x\n"),
        (f"{BYTE_ORDER_MARK}2", "3"),
    ]
    for pair_id, texts in enumerate(pairs):
        (tmp_path / f"in/{pair_id}").mkdir(parents=True)
        for side, text in enumerate(texts):
            (tmp_path / f"in/{pair_id}/{side}.txt").write_text(text)
    (tmp_path / "in/stray.txt").write_text("1\n")
    products_df = multiply_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(products_df, [(0, 0, 0, 11.0), (0, 1, 0, 11.0), (4, 0, 0, 6.0)])
    assert dict(spark.read.parquet(f"{tmp_path}/out/rejected").collect()) == {
        1: "missing left file",
        2: "left file: blank line 1",
        3: "right file: bad token in line 0",
        None: "unrecognised file name",
    }


def test_read_sequence_rejects_non_numeric_line(spark, tmp_path):
    (tmp_path / "values.txt").write_text("1\ntwo\n")
    with pytest.raises(Exception, match='not a number: "two"'):
        read_sequence(spark, f"{tmp_path}/values.txt")


def test_sequence_round_trips_and_requires_explicit_overwrite(spark, tmp_path):
    values = [*make_edge_case_floats(70), 0.1 + 0.2, -0.0, 1.7976931348623157e308]
    write_sequence(sequence(spark, [9.0] * 200), f"{tmp_path}/text")
    with pytest.raises(AnalysisException, match="already exists"):
        write_sequence(sequence(spark, [1.0]), f"{tmp_path}/text")
    write_sequence(
        sequence(spark, values, step=7), f"{tmp_path}/text", mode="overwrite"
    )
    expected = [repr(value) for value in values if value is not None]
    assert len(list((tmp_path / "text").glob("part-*"))) > 3
    assert [
        repr(float(line)) for line in read_output_lines(tmp_path / "text")
    ] == expected
    assert [
        repr(row.val)
        for row in sorted(read_sequence(spark, f"{tmp_path}/text").collect())
    ] == expected


def test_raw_lines_round_trip(spark, tmp_path):
    texts = ["", " ", '"quoted"', "a\\b", "é", *[f"{BYTE_ORDER_MARK}1"] * 25, ""]
    rows = [(key, 3 * n + 5, text) for key in (2, 10) for n, text in enumerate(texts)]
    write_lines(
        table(spark, rows, "key int, n int, text string"),
        f"{tmp_path}/text",
        "text",
        "n",
        ["key"],
    )
    lines_df = read_lines(
        spark,
        f"{tmp_path}/text",
        {"key": r"int(regexp_extract(path, r'key=(\d+)'))"},
        text="line",
    )
    assert_rows_equal(
        lines_df, [(key, n, text) for key in (2, 10) for n, text in enumerate(texts)]
    )


def test_audit_orders_files_by_number(spark, tmp_path):
    for name, text in {
        "10.txt": "1\n\nx\n2\ny\n",
        "9.txt": "5\n6\n7\n",
        "11.txt": " \n",
    }.items():
        (tmp_path / name).write_text(text)
    expected = [(9, 3, 0, 0, None, 0), (10, 2, 1, 2, 2, 3), (11, 0, 1, 0, None, 5)]
    assert_rows_equal(audit_integer_files(spark, str(tmp_path)), expected)


def test_matrix_round_trips_across_multiple_part_files(spark, tmp_path):
    array = np.random.default_rng(0).normal(size=(14, 5))
    array[3], array[-1], array[:, 1] = 0, 0, 0
    cells = [
        *(cell for cell in array_to_cells(array) if cell[2]),
        (13, 0, NAN),
        (3, 3, None),
    ]
    write_matrix(table(spark, cells, CELL_SCHEMA), f"{tmp_path}/text")
    assert len(list((tmp_path / "text").glob("part-*"))) > 3
    assert [
        list(map(float, line.split(" ")))
        for line in read_output_lines(tmp_path / "text")
    ] == array.tolist()
    assert_rows_equal(read_matrix(spark, f"{tmp_path}/text"), array_to_cells(array))


def test_export_of_many_small_matrices_uses_few_tasks(spark, configure, tmp_path):
    configure(ROWS_PER_TASK, DEFAULT_ROWS_PER_TASK)
    configure("spark.sql.files.maxPartitionBytes", "8m")
    matrix_keys = [(pair_id, side) for pair_id in range(120) for side in (0, 1)]
    cells = [
        (*key, *cell)
        for key in matrix_keys
        for cell in [(0, 0, key[0] / 7), (0, 1, NAN), (1, 1, None)]
    ]
    event_log = EventLog(spark)
    exported_df = export_matrices(
        table(spark, cells, f"pair_id bigint, side int, {CELL_SCHEMA}"), str(tmp_path)
    )
    assert_rows_equal(
        exported_df,
        [
            (*key, *cell)
            for key in matrix_keys
            for cell in array_to_cells(np.diag([key[0] / 7, 0]))
        ],
    )
    assert event_log.n_tasks() < 80 + 10 * spark.sparkContext.defaultParallelism


def test_export_rejects_duplicate_cell_and_empty_rerun_overwrites_output(
    spark, tmp_path
):
    cells = [(7, 0, 0, 0, 1.0), (7, 0, 1, 0, 2.0), (7, 0, 1, 0, 2.0)]
    cells_df = table(spark, cells, f"pair_id bigint, side int, {CELL_SCHEMA}")
    with pytest.raises(ValueError, match="unequal length"):
        export_matrices(cells_df, str(tmp_path))
    assert_rows_equal(export_matrices(cells_df.where("v < 0"), str(tmp_path)), [])


def test_read_matrix_rejects_ragged_rows(spark, tmp_path):
    (tmp_path / "ragged.txt").write_text("1 2\n3\n")
    with pytest.raises(ValueError, match="unequal length"):
        read_matrix(spark, f"{tmp_path}/ragged.txt")


@pytest.mark.parametrize(
    ("name", "reason"),
    [("notes.txt", "has no number"), ("0.bak", "have the same number")],
)
def test_read_integer_files_rejects_missing_or_duplicate_file_number(
    spark, tmp_path, name, reason
):
    (tmp_path / "0.txt").write_text("1\n2\n")
    (tmp_path / name).write_text("100\n")
    with pytest.raises(ValueError, match=reason):
        read_integer_files(spark, str(tmp_path))


def test_audit_includes_empty_files(spark, tmp_path):
    for name, text in {"0.txt": "1\n2\n", "1.txt": "", "2.txt": "3"}.items():
        (tmp_path / name).write_text(text)
    expected = [(0, 2, 0, 0, None, 0), (1, 0, 0, 0, None, 2), (2, 1, 0, 0, None, 2)]
    assert_rows_equal(audit_integer_files(spark, str(tmp_path)), expected)


def test_diagonal_matrix_is_written_in_parallel_without_shuffling_zeros(
    spark, configure, tmp_path
):
    configure(ROWS_PER_TASK, DEFAULT_ROWS_PER_TASK)
    event_log = EventLog(spark)
    write_matrix(
        spark.range(1_500).selectExpr("id AS i", "id AS j", "id + 0.5D AS v"),
        f"{tmp_path}/m",
    )
    assert event_log.total("Shuffle Write Metrics", "Shuffle Records Written") < 5_000
    assert len(list((tmp_path / "m").glob("part-*"))) >= 3
    actual = np.array(
        [line.split(" ") for line in read_output_lines(tmp_path / "m")], float
    )
    assert np.array_equal(actual, np.diag(np.arange(1_500) + 0.5))
