"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A result used by several steps is written once as Parquet. Unlike a cached result, it survives
executor loss, supports column pruning, and gives Spark accurate size statistics for choosing a
broadcast join. For that last reason, a small aggregate of a large table is also materialized
before it is joined: otherwise Spark would overestimate its size and shuffle the other side of
the join before the actual size is known.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fitrate.sources.filesystem import escape_wildcards, resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Query = Callable[[SparkSession, str], DataFrame]

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fitrate-"))
    return context.getCheckpointDir()


def _create_folder(spark: SparkSession, name: str) -> str:
    path = f"{shared_folder(spark)}/fitrate-{name}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return path


def create_app_scoped_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder that is deleted on application exit, regardless of the current scope."""
    path = _create_folder(spark, name)
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder that is deleted when the enclosing scope or the application exits."""
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        return create_app_scoped_folder(spark, name)
    path = _create_folder(spark, name)
    tracked_folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that were created inside the block."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in tracked_folders:
            _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    filesystem, hadoop_path = resolve_path(spark, own_folder)
    filesystem.delete(hadoop_path, True)


def _write_and_reload(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_wildcards(path))


def materialize(
    rows: DataFrame, name: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, in ``spark`` if given, to truncate lineage."""
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, create_scratch_folder(spark, name), spark)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the scratch tables it created."""
    folder = create_scratch_folder(spark, name)
    with scratch_scope(spark):
        return _write_and_reload(compute(), folder, spark)


def keeps_only_result(query: Query) -> Query:
    """Decorate a query to materialize its result and delete its intermediate scratch tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return materialize_and_clean_up(spark, lambda: query(spark, data_dir), "result")

    return wrapper


class LoopState:
    """A materialized table that a loop replaces on each iteration, keeping only the latest version."""

    def __init__(self, rows: DataFrame, name: str) -> None:
        self._spark, self._name = rows.sparkSession, name
        self._folder = create_scratch_folder(self._spark, name)
        self.rows = _write_and_reload(rows, self._folder, self._spark)

    def advance(self, rows: DataFrame | Callable[[], DataFrame]) -> None:
        """Materialize the next version, which may depend on the current one, then delete the old one.

        If ``rows`` is a callable, any scratch tables it creates are also deleted.
        """
        previous_folder, self._folder = self._folder, create_scratch_folder(
            self._spark, self._name
        )
        with scratch_scope(self._spark):
            self.rows = _write_and_reload(
                rows() if callable(rows) else rows, self._folder, self._spark
            )
        _delete_folder(self._spark, previous_folder)
