"""Stage intermediate tables in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from ordinal.functions.sql import named_columns

_TEMPORARY_FOLDERS: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    on_cluster = not context.master.startswith("local")
    if checkpoint_dir:
        if (
            on_cluster
            and _get_file_system_and_path(spark, checkpoint_dir)[0].getUri().getScheme()
            == "file"
        ):
            warnings.warn(
                f"{checkpoint_dir} is a local path: it must be one mount that all executors share",
                stacklevel=2,
            )
        return checkpoint_dir.rstrip("/")
    if on_cluster:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ordinal-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder under the checkpoint folder. It is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/ordinal-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _get_file_system_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, on any file system that Spark can read."""
    file_system, path = _get_file_system_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in every process."""
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def store_table(
    df: DataFrame, output_dir: str, name: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as the Parquet table `name` under `output_dir`, partitioned by the `folders` columns, and read it back.

    Overwrites the same table from a previous or incomplete run. The rest of `output_dir` is left untouched.
    """
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *folders
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Checkpoint `df` to Parquet and truncate its lineage, for an expensive result that is read more than once.

    `options` are passed to the Parquet writer, such as a stronger `compression` for a large table.
    """
    folder = create_scratch_folder(df.sparkSession, "stage")
    _TEMPORARY_FOLDERS.get([]).append(folder)
    return _stage_to_parquet(df, folder, **options)


def materialize_with(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute SQL aggregates over it in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *named_columns(**aggregates))),
        observation.get,
    )


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged by `materialize` within the context on exit. Results must be written elsewhere first."""
    token = _TEMPORARY_FOLDERS.set(folders := [])
    try:
        yield
    finally:
        _TEMPORARY_FOLDERS.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


class LoopStages:
    """Checkpoints for an iterative algorithm. Only the latest `keep` staged tables are retained on disk."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: deque[str] = deque()

    def materialize(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        self._folders.append(create_scratch_folder(spark, "loop"))
        staged_df = _stage_to_parquet(df, self._folders[-1])
        if len(self._folders) > self._keep:
            _delete_folder(spark, self._folders.popleft())
        return staged_df

    def materialize_with(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        observation = Observation()
        return (
            self.materialize(df.observe(observation, *named_columns(**aggregates))),
            observation.get,
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _stage_to_parquet(df: DataFrame, folder: str, **options: str) -> DataFrame:
    df.write.mode("append").options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = _get_file_system_and_path(spark, scratch_folder)
    file_system.delete(path, True)


def _get_file_system_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
