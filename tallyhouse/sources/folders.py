"""Utilities for managing folders and intermediate results on the cluster's shared file system.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks,
they survive executor loss and give the planner accurate sizes for choosing a join strategy.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import escape_glob_path

_SHUFFLE_CLEANUP_CONFIG = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, valid as a folder name and as an SQL identifier."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only local sessions may leave it unset; they fall back to a temp folder deleted at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_root()


@cache
def _local_root() -> str:
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{unique_name(label)}"


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def list_subfolders(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of immediate subfolders, or an empty set if ``folder`` does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return {entry.getPath().getName() for entry in entries if entry.isDirectory()}


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list paths whose basename starts with ``_`` or ``.``, relative to ``folder``."""
    root = qualify_path(spark, folder).rstrip("/")
    file_system, _ = _get_fs_and_path(spark, root)
    glob_prefix, paths = escape_glob_path(root), []
    while file_system.globStatus(_get_fs_and_path(spark, f"{glob_prefix}/*")[1]):
        entries = file_system.globStatus(
            _get_fs_and_path(spark, f"{glob_prefix}/[_.]*")[1]
        )
        paths += [
            entry.getPath().toString().removeprefix(f"{root}/") for entry in entries
        ]
        glob_prefix += "/[!_.]*"
    return paths


def change_file_extensions(
    spark: SparkSession, folder: str, old: str, new: str
) -> None:
    """Rename the output files in ``folder``, replacing the extension ``old`` with ``new``."""
    file_system, path = _get_fs_and_path(spark, folder)
    for entry in file_system.listStatus(path):
        if (name := entry.getPath().getName()).endswith(old):
            _, target = _get_fs_and_path(
                spark, f"{folder}/{name.removesuffix(old)}{new}"
            )
            if not file_system.rename(entry.getPath(), target):
                raise OSError(f"Cannot rename {name} in {folder}.")


class Scratch:
    """A temporary folder for intermediate results, deleted when its ``with`` block exits.

    ``compression`` overrides the session's Parquet codec.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        self._folder = new_temp_path(spark, "scratch")

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the result."""
        folder = f"{self._folder}/{unique_name('step')}"
        return _write_and_scan(
            self._spark, rows, folder, compression or self._compression
        )

    def nested(self) -> "Scratch":
        """Create a separate scratch folder with the same settings for shorter-lived results."""
        return Scratch(self._spark, self._compression)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = _get_fs_and_path(self._spark, self._folder)
        file_system.delete(path, True)


class PartitionedTempTable(Scratch):
    """A temporary table stored under ``scratch``, written and replaced one partition at a time."""

    def __init__(self, scratch: Scratch):
        super().__init__(scratch._spark, scratch._compression)
        self._folder = f"{scratch._folder}/{unique_name('parts')}"
        self._parts: dict[str, DataFrame] = {}

    def add(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new partition and return a DataFrame that reads it."""
        folder = f"{self._folder}/{unique_name('part')}"
        self._parts[folder] = _write_and_scan(
            self._spark, rows, folder, self._compression
        )
        return self._parts[folder]

    def rewrite(self, transform: Callable[[DataFrame, int], DataFrame]) -> None:
        """Replace each partition with ``transform(df, index)``, duplicating only one at a time."""
        for index, folder in enumerate(list(self._parts)):
            self.add(transform(self._parts.pop(folder), index))
            file_system, path = _get_fs_and_path(self._spark, folder)
            file_system.delete(path, True)

    def scan(self) -> DataFrame:
        """Read all partitions. Unlike a union, the plan does not grow with the partition count."""
        schema = next(iter(self._parts.values())).schema
        return self._spark.read.schema(schema).parquet(*self._parts)


def create_session_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = new_temp_path(spark, "session")
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


_current_scope: ContextVar[Scratch | None] = ContextVar("scope", default=None)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose :func:`materialize` results are deleted on exit."""
    with Scratch(spark) as scratch:
        token = _current_scope.set(scratch)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` like :meth:`Scratch.keep`, for results read after the caller returns.

    The files are kept until the enclosing :func:`temporary_results`, or else the application, exits.
    """
    if scratch := _current_scope.get():
        return scratch.keep(rows, compression)
    folder = f"{create_session_folder(rows.sparkSession)}/rows"
    return _write_and_scan(rows.sparkSession, rows, folder, compression)


def _write_and_scan(
    spark: SparkSession, rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    # Clean up shuffle files eagerly. They are not needed after the write and would otherwise
    # stay on executor disks until a later garbage collection.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG, "true")
    try:
        rows.write.parquet(folder, compression=compression)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


def _get_fs_and_path(spark: SparkSession, folder: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
