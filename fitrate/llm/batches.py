"""Run NumPy and Arrow code over a DataFrame in slices of bounded size."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitrate.llm.arrays import to_list_array, from_list_array
from fitrate.sources.filesystem import resolve_path, write_bytes
from fitrate.sources.scratch import create_app_scoped_folder

SLICE_BYTES = 4 << 20
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]
Batches = Iterator[pa.RecordBatch]

_SUM_CHUNK_SIZE = 1 << 14

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_ship_library_lock = threading.Lock()


def _prepare_session(spark: SparkSession) -> None:
    """Configure the Arrow batch size and ship this library once per SparkContext.

    Unless already configured, Arrow batches are limited to fit in one slice. Spark's default is
    twenty times larger, and every task would buffer that much in both the JVM and Python.
    """
    if spark.conf.get(ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BYTES_SETTING, SLICE_BYTES * 3 // 4)
    with _ship_library_lock:
        if spark.sparkContext not in _contexts_with_library:
            _ship_library(spark)
            _contexts_with_library.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it to the executors so they don't need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("fitrate", resources.files("fitrate"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{create_app_scoped_folder(spark, 'code')}/fitrate-tasks.zip"
    write_bytes(spark, path, buffer.getvalue())
    filesystem, hadoop_path = resolve_path(spark, path)
    spark.sparkContext.addPyFile(
        filesystem.makeQualified(hadoop_path).toUri().toString()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """Yield non-empty slices of at most ``limit`` bytes; an oversized row gets its own slice."""
    for batch in batches:
        pending = [batch]
        while pending:
            chunk = pending.pop()
            if chunk.num_rows > 1 and chunk.nbytes > limit:
                midpoint = chunk.num_rows // 2
                pending += [chunk.slice(midpoint), chunk.slice(0, midpoint)]
            elif chunk.num_rows:
                yield chunk


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns in schema order."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(_to_struct_type(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(slice_batches(batches)):
            yield _to_record_batch(columns, arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return the resulting columns as a DataFrame."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Group by ``keys`` and call ``func`` with each group's key values and stream of batches."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(_to_struct_type(schema))

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(tuple(value.as_py() for value in key), batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def sum_over_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``func`` to each slice of ``df`` and sum the resulting arrays of the given ``shape``.

    Per-partition sums are reduced in chunks on the executors, so only the total is collected.
    """
    size = math.prod(shape)
    schema = "start int, sums array<double>"
    starts = np.arange(0, size, _SUM_CHUNK_SIZE)

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(map(func, batches), np.zeros(shape))
        yield [starts, to_list_array(total.ravel(), np.diff(starts, append=size))]

    def sum_chunk(key: tuple, batches: Batches) -> Iterator[Columns]:
        parts = (
            from_list_array(batch["sums"])[0].reshape(batch.num_rows, -1)
            for batch in batches
        )
        yield [list(key), [sum(part.sum(axis=0) for part in parts)]]

    totals_df = map_groups(
        map_partitions(df, sum_partition, schema), ["start"], sum_chunk, schema
    )
    totals = totals_df.toArrow().sort_by("start")
    return (
        from_list_array(totals["sums"])[0].reshape(shape)
        if totals.num_rows
        else np.zeros(shape)
    )


def with_computed_columns(
    df: DataFrame, input_cols: Sequence[str], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Append the columns ``func`` computes from ``input_cols``, replacing any of the same name."""
    added_schema = _to_struct_type(schema)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in added_schema.names
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(names))))

    def append_columns(batch: pa.RecordBatch) -> Columns:
        return [
            *map(batch.column, passthrough_indices),
            *func(*map(batch.column, input_indices)),
        ]

    fields = [
        positional_df.schema[i] for i in passthrough_indices
    ] + added_schema.fields
    result_df = map_slices(positional_df, append_columns, StructType(fields))
    return result_df.toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )
