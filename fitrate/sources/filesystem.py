"""File helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import os
import re
import uuid
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def escape_wildcards(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat them literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob ``pattern``."""
    filesystem, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob ``pattern``."""
    return matching(spark, f"{escape_wildcards(folder)}/{pattern}")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read a Parquet file's column names from its footer, without running a Spark job."""
    hadoop = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = resolve_path(spark, path)
    input_file = hadoop.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(hadoop.ParquetFileReader.open(input_file)) as reader:
        return [
            column.getName()
            for column in reader.getFileMetaData().getSchema().getFields()
        ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically. If there are concurrent writers, exactly one succeeds.

    Raises:
        FileExistsError: If the path already exists.
    """
    filesystem, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(content)
    try:
        if filesystem.getUri().getScheme() == "file" and _try_hard_link(
            filesystem, temp_path, hadoop_path
        ):
            return
        if filesystem.exists(hadoop_path) or not filesystem.rename(
            temp_path, hadoop_path
        ):
            error_type = FileExistsError if filesystem.exists(hadoop_path) else OSError
            raise error_type(f"could not make {path}")
    finally:
        filesystem.delete(temp_path, False)


def _try_hard_link(
    filesystem: JavaObject, source: JavaObject, target: JavaObject
) -> bool:
    """Try to create a hard link. Unlike a local rename, it cannot overwrite another writer's file."""
    try:
        os.link(
            *(
                filesystem.makeQualified(path).toUri().getPath()
                for path in (source, target)
            )
        )
    except OSError:
        return False
    return True


def partition_path(root: str, **values: str) -> str:
    """Build ``root/name=value/...``, percent-encoding the values to prevent path traversal."""
    folders = (f"{name}={quote(value, safe='')}" for name, value in values.items())
    return "/".join([root.rstrip("/"), *folders])
