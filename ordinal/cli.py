"""The command line: one subcommand per job. Tables are Parquet, and paths may be on any Hadoop file system."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import SparkSession

from ordinal.jobs import (
    exports,
    factors,
    indexes,
    matrices,
    normalizing,
    prefix_sums,
    sorting,
    sparse,
    training,
)
from ordinal.plans.staging import store_table
from ordinal.session import get_session
from ordinal.sources.sequence_text import audit_integer_files
from ordinal.sources.tables import SCHEMAS
from ordinal.streaming.job import StreamJob
from ordinal.streaming.products import MatrixVectorProduct
from ordinal.streaming.sequences import AppendSequence, SortedSequence
from ordinal.streaming.sessions import Sessions
from ordinal.streaming.summaries import DailyPercentiles, HourlyMedian, RunningTotal
from ordinal.streaming.upserts import UpsertSequence

STREAMING_JOBS = {
    "append": AppendSequence,
    "sorted": SortedSequence,
    "running-total": RunningTotal,
    "hourly-median": HourlyMedian,
    "daily-percentiles": DailyPercentiles,
    "sessions": Sessions,
}


def prefix_sum(spark: SparkSession, args: Namespace) -> None:
    """Write the checked running sums of text files with one integer per line."""
    prefix_sums.prefix_sum_files(spark, args.input, args.output)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report the valid, blank and bad lines of each integer file."""
    store_table(audit_integer_files(spark, args.input), args.output, "audit")


def store_totals(spark: SparkSession, args: Namespace) -> None:
    """Store the running totals of a sequence table as version 0."""
    prefix_sums.VersionedTotalsTable(spark, args.output).create(
        spark.read.parquet(args.input)
    )


def correct_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge a table of changes into stored running totals."""
    prefix_sums.VersionedTotalsTable(spark, args.output).correct(
        spark.read.parquet(args.input), args.version
    )


def sort(spark: SparkSession, args: Namespace) -> None:
    """Sort a sequence table and store it in order."""
    job = sorting.distinct_sort if args.distinct else sorting.stable_sort
    job(spark.read.parquet(args.input), args.output)


def select(spark: SparkSession, args: Namespace) -> None:
    """Print the k-th smallest value of a sequence table, with the counts that confirm it."""
    sorting.select_and_validate_kth(spark.read.parquet(args.input), args.k).show(
        truncate=False
    )


def range_statistics(spark: SparkSession, args: Namespace) -> None:
    """Store the least, median and greatest value of each lookup's range, and the rank of its probe."""
    indexes.write_range_statistics(
        spark.read.parquet(args.input), spark.read.parquet(args.lookups), args.output
    )


def suffix_array(spark: SparkSession, args: Namespace) -> None:
    """Store the sorted suffixes of a sequence table with their shared lengths."""
    indexes.write_suffix_array(spark.read.parquet(args.input), args.output)


def autocorrelation(spark: SparkSession, args: Namespace) -> None:
    """Store the correlation of a sequence table with itself at every lag."""
    indexes.write_autocorrelation(spark.read.parquet(args.input), args.output)


def export_sequence(spark: SparkSession, args: Namespace) -> None:
    """Write a sequence table as ordered text."""
    exports.export_sequence(spark.read.parquet(args.input), args.output)


def export_matrices(spark: SparkSession, args: Namespace) -> None:
    """Write a table of operand pairs as a folder of matrix files."""
    exports.export_matrices(spark.read.parquet(args.input), args.output)


def import_matrices(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of matrix files into a table of cells."""
    matrices.import_matrices(spark, args.input, args.output)


def multiply(spark: SparkSession, args: Namespace) -> None:
    """Multiply two matrix files, and write the product as text."""
    matrices.multiply_pair(
        spark, args.left, args.right, args.output, args.strassen_depth
    )


def multiply_pairs(spark: SparkSession, args: Namespace) -> None:
    """Store the products of all pairs in a folder of matrix files."""
    matrices.multiply_files(spark, args.input, args.output)


def invert(spark: SparkSession, args: Namespace) -> None:
    """Store the checked inverse or pseudoinverse of every matrix in a table of operand pairs."""
    matrices.invert_matrices(
        spark.read.parquet(args.input), args.output, args.max_condition
    )


def qr(spark: SparkSession, args: Namespace) -> None:
    """Store the checked QR factors of a tall matrix."""
    factors.write_qr(spark.read.parquet(args.input), args.width, args.output)


def svd(spark: SparkSession, args: Namespace) -> None:
    """Store the checked leading singular values and vectors of a sparse matrix."""
    factors.write_svd(spark.read.parquet(args.input), args.count, args.output)


def ridge(spark: SparkSession, args: Namespace) -> None:
    """Fit a ridge model on a tall matrix, and score its rows."""
    training.train_ridge(
        spark.read.parquet(args.input), args.width, args.output, args.penalty
    )


def components(spark: SparkSession, args: Namespace) -> None:
    """Learn the principal components of a tall matrix, and project its rows."""
    training.train_components(
        spark.read.parquet(args.input), args.width, args.output, args.count
    )


def normalize(spark: SparkSession, args: Namespace) -> None:
    """Give all columns of a tall matrix one common distribution."""
    normalizing.quantile_normalize(
        spark.read.parquet(args.input), args.width, args.output
    )


def similar_columns(spark: SparkSession, args: Namespace) -> None:
    """Store the most similar columns of each column of a sparse matrix."""
    sparse.write_similar_columns(
        spark.read.parquet(args.input), args.count, args.output
    )


def smooth_labels(spark: SparkSession, args: Namespace) -> None:
    """Smooth a table of labels `i, y` along a sparse matrix of weights."""
    sparse.smooth_labels(
        spark.read.parquet(args.input), spark.read.parquet(args.labels), args.output
    )


def follow_feed(spark: SparkSession, args: Namespace) -> None:
    """Keep a result up to date from a folder into which elements arrive."""
    _run_streaming_job(
        STREAMING_JOBS[args.job](spark, args.output), "element_feed", args
    )


def follow_changes(spark: SparkSession, args: Namespace) -> None:
    """Keep a sequence up to date from a folder into which changes arrive."""
    _run_streaming_job(
        UpsertSequence(spark, args.output).load(spark.read.parquet(args.sequence)),
        "sequence_changes",
        args,
    )


def follow_entries(spark: SparkSession, args: Namespace) -> None:
    """Keep a matrix-vector product up to date from a folder into which matrix entries arrive."""
    _run_streaming_job(
        MatrixVectorProduct(spark, args.output, spark.read.parquet(args.vector)),
        "sparse_entries",
        args,
    )


def _run_streaming_job(job: StreamJob, table: str, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(
        job.spark.readStream.schema(SCHEMAS[table]).parquet(args.input), **trigger
    ).awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordinal", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    for run in (
        prefix_sum,
        audit,
        store_totals,
        export_sequence,
        export_matrices,
        import_matrices,
        multiply_pairs,
    ):
        command(run, "input", "output")
    command(correct_totals, "input", "output").add_argument(
        "--version", type=int, required=True, help="from 1"
    )
    command(sort, "input", "output").add_argument(
        "--distinct", action="store_true", help="keep each value once"
    )
    command(select, "input").add_argument(
        "-k", type=int, default=Fraction(1, 2), help="from 1; else the lower median"
    )
    command(multiply, "left", "right", "output").add_argument(
        "--strassen-depth", type=int, default=0
    )
    command(invert, "input", "output").add_argument(
        "--max-condition", type=float, default=1e5
    )
    command(similar_columns, "input", "output").add_argument(
        "--count", type=int, default=10
    )
    command(smooth_labels, "input", "labels", "output")
    command(range_statistics, "input", "lookups", "output")
    command(suffix_array, "input", "output")
    command(autocorrelation, "input", "output")
    command(svd, "input", "output").add_argument("--count", type=int, default=10)

    trainers = [
        command(run, "input", "output") for run in (ridge, components, normalize, qr)
    ]
    for trainer in trainers:
        trainer.add_argument(
            "--width", type=int, required=True, help="the number of columns"
        )
    trainers[0].add_argument("--penalty", type=float, default=1.0)
    trainers[1].add_argument("--count", type=int, default=3)

    feed = command(follow_feed, "input", "output")
    feed.add_argument("--job", choices=STREAMING_JOBS, required=True)
    changes = command(follow_changes, "sequence", "input", "output")
    for follower in (
        feed,
        changes,
        command(follow_entries, "vector", "input", "output"),
    ):
        follower.add_argument(
            "--every",
            help="such as '1 minute'; without it, stop when nothing new is left",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(get_session(f"ordinal {args.run.__name__}"), args)
