"""End-to-end tests for the batch jobs and their CLI commands, covering output files, validation and reruns."""

from datetime import datetime
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from ordinal.cli import main
from ordinal.jobs.checks import RunningSumValidator
from ordinal.jobs.errors import ValidationError
from ordinal.jobs.prefix_sums import (
    VersionedTotalsTable,
    validate_running_sums,
    prefix_sum_files,
)
from ordinal.jobs.sorting import validate_distinct_sort, write_buckets
from ordinal.jobs.sparse import smooth_labels
from ordinal.operators.aggregates import Sum
from ordinal.plans.ordering import to_sort_keys
from ordinal.plans.ranges import EqualWidthRanges
from tests.event_log import EventLog
from tests.support import (
    CELL_SCHEMA,
    assert_rows_equal,
    make_edge_case_floats,
    rank_of,
    sequence,
    table,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def write_files(base_dir, files):
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)


def test_prefix_sum_reads_and_writes_text_files(spark, tmp_path):
    numbers = [*range(25), 10**24, -7]
    write_files(
        tmp_path / "in",
        {
            "9.txt": "\n".join(map(str, numbers[:25])),
            "10.txt": f"\n{10**24}\nten\n -7\n",
        },
    )
    write_files(
        tmp_path / "out",
        {
            "text/part-99999.txt": "0\n",
            "sums/_temporary/0/part-0": "",
            "notes.txt": "mine",
        },
    )
    main(["prefix-sum", f"{tmp_path}/in", f"{tmp_path}/out"])

    assert read_output_lines(tmp_path / "out/text") == list(
        map(str, accumulate(numbers))
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), [(10, 0, ""), (10, 2, "ten")]
    )
    assert (tmp_path / "out/notes.txt").read_text() == "mine"


def test_incorrect_running_sums_are_not_published(spark, tmp_path, monkeypatch):
    write_files(tmp_path / "in", {"0.txt": "1\n" * 30})
    monkeypatch.setattr(
        "ordinal.jobs.prefix_sums.Sum", lambda term: Sum("val * if(line_no = 20, 2, 1)")
    )
    with pytest.raises(ValidationError, match="wrong running sum at position 20"):
        main(["prefix-sum", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert read_output_lines(tmp_path / "out/text") == []


@pytest.mark.parametrize("wrong", [0, 5, 9, 10, 29])
def test_detects_incorrect_sum_within_and_across_partitions(spark, wrong):
    sums_df = spark.range(0, 30, numPartitions=3).selectExpr(
        "id AS idx", "1L AS val", f"id + if(id < {wrong}, 1, 2)"
    )
    sums_df = sums_df.toDF("idx", "val", "running_sum")
    with pytest.raises(ValidationError, match="31 numbers gave 30"):
        validate_running_sums(sums_df, 31)
    for df in (sums_df, sums_df.repartition(4, "idx")):
        with pytest.raises(
            ValidationError, match=f"wrong running sum at position {wrong}$"
        ):
            validate_running_sums(df, 30)


@pytest.mark.parametrize("spoiled", ["idx", "running_sum"])
@pytest.mark.parametrize("wrong", [0, 4, 9, 10, 29, None])
def test_detects_incorrect_increment_during_write_within_and_across_ranges(
    spark, spoiled, wrong
):
    # Deliberately corrupted for the test: one column is too large by 1 from row `wrong` onward.
    large_decimal = f"CAST({10**30} AS decimal(38, 0))"
    df = spark.range(30).selectExpr(
        "id",
        "id AS idx",
        f"{large_decimal} AS val",
        f"{large_decimal} * int(id + 1) AS running_sum",
    )
    if wrong is not None:
        df = df.withColumn(spoiled, df[spoiled] + (df.id >= wrong).cast("int"))
    ranges = EqualWidthRanges((), to_sort_keys("id"), 30, count=3, low=0, width=10)
    validator = RunningSumValidator(ranges)
    log = EventLog(spark)
    validator.watch(validator.mark(ranges.distribute(df), *df.columns)).write.format(
        "noop"
    ).mode("append").save()
    assert validator.result() == (
        30,
        wrong if wrong is None or spoiled != "idx" else wrong + 1,
    )
    assert log.total("Shuffle Write Metrics", "Shuffle Records Written") == 30


def test_incorrect_carries_fail_job_before_text_is_written(
    spark, tmp_path, monkeypatch
):
    class SumWithoutCarry(Sum):
        def combine(self, local, carry):
            return local

    monkeypatch.setattr("ordinal.jobs.prefix_sums.Sum", SumWithoutCarry)
    write_files(tmp_path / "in", {"0.txt": "1\n" * 30})
    with pytest.raises(ValidationError, match="wrong running sum"):
        prefix_sum_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out/text").exists()


def test_validating_sorted_sums_shuffles_only_partition_boundaries(spark):
    sums_df = spark.range(0, 3_000, numPartitions=3).selectExpr(
        "id AS idx", "1L AS val", "id + 1 AS running_sum"
    )
    log = EventLog(spark)
    validate_running_sums(sums_df, 3_000)
    assert log.total("Shuffle Write Metrics", "Shuffle Records Written") < 30


def test_corrections_are_idempotent(spark, tmp_path):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    changes = [
        (1, 24, 100, False, late),
        (2, 24, 0, True, early),
        (3, 26, 0, False, late),
        (4, 26, 0, True, late),
    ]
    changes += [
        (5, 25, None, False, early),
        (5, 25, None, False, early),
        (6, 999, 0, True, late),
    ]
    changes = table(
        spark,
        changes,
        "change_id int, idx long, val long, is_deleted boolean, changed_at timestamp_ntz",
    )
    values = {idx: 1 for idx in range(0, 60, 2) if idx != 26} | {24: 100, 25: None}
    sums = accumulate(values[idx] or 0 for idx in sorted(values))
    expected = [
        (idx, n, values[idx], total)
        for n, (idx, total) in enumerate(zip(sorted(values), sums))
    ]

    totals = VersionedTotalsTable(spark, str(tmp_path))
    totals.create(sequence(spark, [1] * 30, "bigint", step=2))
    for version, batch in (
        (1, changes),
        (1, changes),
        (2, changes),
        (3, changes.limit(0)),
    ):
        totals.correct(batch, version)
        assert_rows_equal(totals.read(), expected)


@pytest.mark.parametrize(
    ("options", "folder", "kept"),
    [([], "sorted", list), (["--distinct"], "distinct", set)],
)
def test_sort_output_is_globally_ordered_by_file_name(
    spark, tmp_path, options, folder, kept
):
    values = make_edge_case_floats(120)
    sequence(spark, values).write.parquet(f"{tmp_path}/in")
    write_files(tmp_path / "out", {f"{folder}/part-00000-unfinished.parquet": ""})
    main(["sort", f"{tmp_path}/in", f"{tmp_path}/out", *options])

    part_files = sorted((tmp_path / "out" / folder).glob("part-*"))
    actual = [
        (row["idx"], rank_of(row["val"]))
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(part_files) > 3
    assert actual == list(enumerate(sorted(map(rank_of, kept(values)))))


@pytest.mark.parametrize(
    "result",
    [
        pytest.param([(0, 2.0), (1, 1.0), (2, None)], id="out of order"),
        pytest.param([(0, 1.0), (1, None)], id="missing value"),
        pytest.param([(0, 1.0), (1, 2.0), (2, 3.0), (3, None)], id="foreign value"),
        pytest.param([(0, 1.0), (1, 2.0), (2, 2.0), (3, None)], id="repeat"),
        pytest.param([(0, 1.0), (1, 2.0), (3, None)], id="gap"),
        pytest.param([(0, 1.0), (1, 2.0), (2, None)] * 2, id="stored twice"),
        pytest.param([(1, 1.0), (2, 2.0), (3, None)], id="late start"),
    ],
)
def test_distinct_sort_validation_rejects_invalid_output(spark, result):
    with pytest.raises(ValidationError):
        validate_distinct_sort(
            table(spark, result, "idx bigint, val double"),
            sequence(spark, [2.0, None, 1.0, 2.0]),
        )


def test_writes_one_partition_directory_per_bucket(spark, tmp_path):
    write_buckets(sequence(spark, [5] * 20, "bigint"), 4, str(tmp_path))
    assert [
        pq.read_table(tmp_path / f"buckets/bucket_no={n}").num_rows for n in range(4)
    ] == [5, 5, 5, 5]


def test_select_prints_validated_value_and_rejects_out_of_range_rank(
    spark, tmp_path, capsys
):
    sequence(spark, [30.0, 10.0, 20.0, 20.0, None]).write.parquet(f"{tmp_path}/in")
    main(["select", f"{tmp_path}/in", "-k", "3"])
    assert "|4|3|20.0|1|2|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(ValueError, match="k is 5"):
        main(["select", f"{tmp_path}/in", "-k", "5"])


@pytest.mark.parametrize("depth", ["0", "2"])
def test_multiply_writes_product_of_two_matrix_files(tmp_path, depth):
    write_files(tmp_path, {"a.txt": "1 2 \n", "b.txt": "3 4\n5\t6"})
    main(
        [
            "multiply",
            f"{tmp_path}/a.txt",
            f"{tmp_path}/b.txt",
            f"{tmp_path}/out",
            "--strassen-depth",
            depth,
        ]
    )
    assert read_output_lines(tmp_path / "out/product") == ["13.0 16.0"]


def test_rejected_files_and_pairs_are_listed_with_reasons(spark, tmp_path):
    # Every pair except the first is deliberately invalid.
    pairs = [
        ("1 0\n0 0", "2\n3"),
        ("1", None),
        (None, "1"),
        ("1\n\n1", "1"),
        ("1", "1\nx"),
    ]
    pairs += [("1 2\n3", "1"), ("1 2", "1")]
    files = {
        f"{pair_id}/{side}.txt": text
        for pair_id, texts in enumerate(pairs)
        for side, text in enumerate(texts)
        if text
    }
    write_files(tmp_path / "in", files | {"stray.txt": "1"})

    main(["multiply-pairs", f"{tmp_path}/in", f"{tmp_path}/products"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/products/products"),
        [(0, 0, 0, 2.0), (0, 1, 0, 0.0)],
    )
    assert dict(spark.read.parquet(f"{tmp_path}/products/rejected").collect()) == {
        1: "missing right file",
        2: "missing left file",
        3: "left file: blank line 1",
        4: "right file: bad token in line 1",
        5: "left file: rows of unequal length",
        6: "shapes do not fit: 2 columns on the left, 1 rows on the right",
        None: "unrecognised file name",
    }

    main(["import-matrices", f"{tmp_path}/in", f"{tmp_path}/cells"])
    rejected_df = spark.read.parquet(f"{tmp_path}/cells/rejected").drop("reason")
    assert_rows_equal(rejected_df, [(3, 0), (4, 1), (5, 0), (None, None)])
    assert spark.read.parquet(f"{tmp_path}/cells/cells").count() == 14


def test_smooth_labels_writes_solution_only_when_converged(spark, tmp_path):
    entries = table(
        spark, [(0, 1, 0.5), (1, 0, 0.5), (1, 1, 9.0), (2, 3, -1.0)], CELL_SCHEMA
    )
    labels = table(spark, [(0, 3.0), (2, 7.0), (4, None)], "i bigint, y double")
    with pytest.raises(RuntimeError, match="did not converge"):
        smooth_labels(entries, labels, f"{tmp_path}/out", max_iterations=1)
    assert not (tmp_path / "out").exists()

    entries.write.parquet(f"{tmp_path}/entries")
    labels.write.parquet(f"{tmp_path}/labels")
    main(
        [
            "smooth-labels",
            *(f"{tmp_path}/{name}" for name in ("entries", "labels", "out")),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/solution"),
        [(0, 2.0), (1, 1.0), (2, 7.0), (4, 0.0)],
    )
