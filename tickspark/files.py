"""Path utilities and temporary work folders for any file system that Spark supports.

All deletes in the library go through `Location.remove_if_own`, which only deletes within folders
created by this process.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress
from functools import cache, cached_property

from py4j.protocol import Py4JNetworkError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tickspark.schemas import create_empty_df

_made_in_this_run: set[str] = set()
_work_folders: list[Location] = []


class EmptyBatchError(ValueError):
    """Raised when a write is rejected because the batch is empty, which usually indicates a failed fetch."""


class Location:
    """A file or folder on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute, normalized path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def resolved(self) -> str:
        """Return the `qualified` path with mount points resolved. The path must exist."""
        return self._fs.resolvePath(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this folder does not exist."""
        statuses = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def new_folder(self, prefix: str) -> Location:
        """Return a unique subfolder path owned by this run. The folder is created on first write."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        _made_in_this_run.add(folder.qualified())
        return folder

    def claim_missing(self, names: Iterable[str]) -> set[str]:
        """Mark the missing subfolders in `names` as owned by this run and return them. Call before writing."""
        is_empty = not self.names()
        missing = {name for name in names if is_empty or not (self / name).exists()}
        root = self.qualified()
        _made_in_this_run.update(f"{root}/{name}" for name in missing)
        return missing

    def is_own(self) -> bool:
        """Return whether this path or one of its ancestors is a folder created by this run."""
        parts = self.qualified().split("/")
        return any(
            "/".join(parts[:length]) in _made_in_this_run
            for length in range(1, len(parts) + 1)
        )

    def remove_if_own(self) -> bool:
        """Recursively delete this path if `is_own` is true. Return whether it was deleted."""
        if not self.is_own():
            return False
        _made_in_this_run.discard(self.qualified())
        return self._fs.delete(self._hadoop_path, True)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")
        _made_in_this_run.discard(self.qualified())

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a small file to this path, which must not already exist."""
        temp_file = (
            Location(self.spark, self._hadoop_path.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)


def resolve_work_folder(
    spark: SparkSession, prefix: str, output_path: str | None = None
) -> Location:
    """Return `output_path` if given, otherwise a new temporary work folder in shared storage."""
    if output_path:
        return Location(spark, output_path)
    folder = _get_shared_folder(spark).new_folder(prefix)
    _work_folders.append(folder)
    return folder


def create_application_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a new shared folder, retained until process exit, for files that executors may fetch at any time."""
    folder = _get_shared_folder(spark).new_folder(prefix)
    atexit.register(_remove_all, [folder])
    return folder


@atexit.register
def remove_work_folders() -> None:
    """Delete the temporary folders from `resolve_work_folder`. DataFrames backed by them become unusable."""
    _remove_all(_work_folders)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once and survives executor loss."""
    folder = str(resolve_work_folder(df.sparkSession, "rows"))
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialized DataFrame, followed by the values of `aggregates` observed during the write."""
    observation = Observation()
    metrics = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        df.observe(
            observation, *(aggregate.alias(name) for name, aggregate in metrics.items())
        )
    )
    return materialized_df, *map(observation.get.get, metrics)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage. Unlike `materialize`, this preserves partitioning and row order."""
    spark_context = df.sparkSession.sparkContext
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(str(_get_shared_folder(df.sparkSession)))
    return df.checkpoint()


def read_parquet(
    spark: SparkSession, folders: Sequence[Location], schema: StructType
) -> DataFrame:
    """Read Parquet from `folders`, or return an empty DataFrame if none are given."""
    return (
        spark.read.schema(schema).parquet(*map(str, folders))
        if folders
        else create_empty_df(spark, schema)
    )


def write_atomically(df: DataFrame, folder: Location, root: Location) -> None:
    """Atomically write `df` as Parquet to a new `folder` under `root` by staging and then renaming it."""
    staging_folder = (root / "_staging").new_folder("rows")
    df.write.parquet(str(staging_folder))
    staging_folder.move_to(folder)


def publish(
    staging_folder: Location,
    target: Location,
    name_mapping: dict[str, str],
    stale_names: Iterable[str] = (),
) -> None:
    """Move completed files or folders from `staging_folder` to `target`.

    `name_mapping` maps staged names to target names. Conflicting entries and those in `stale_names`
    are archived under `target/_replaced`, which readers ignore.
    """
    archive_folder = target / "_replaced" / uuid.uuid4().hex

    def archive_if_exists(name: str) -> None:
        if (target / name).exists():
            (target / name).move_to(archive_folder / name)

    for name in stale_names:
        archive_if_exists(name)
    for staged_name, name in name_mapping.items():
        archive_if_exists(name)
        (staging_folder / staged_name).move_to(target / name)
    staging_folder.remove_if_own()


def _remove_all(folders: list[Location]) -> None:
    # The JVM may have already shut down by the time exit handlers run.
    with suppress(Py4JNetworkError, ConnectionError):
        while folders:
            folders.pop().remove_if_own()


def _get_shared_folder(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, f"file:{_get_local_temp_folder().name}")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickspark-", ignore_cleanup_errors=True)
