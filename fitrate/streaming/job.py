"""Shared streaming job support: checkpoints stored with the tables, and idempotent batches."""

from __future__ import annotations

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import ClassVar

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from fitrate.sources.catalog import TableEntry
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import materialize, create_scratch_folder, scratch_scope
from fitrate.sources.small_tables import collect_distinct_months
from fitrate.sources.versioned import VersionedTable

# Jobs keep one state row per distinct key, which is too much to hold on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _with_isolated_session(
    stream: DataFrame, conf_overrides: Mapping[str, object]
) -> DataFrame:
    """Rebind ``stream`` to a cloned session so that ``conf_overrides`` don't affect other jobs."""
    spark = stream.sparkSession
    isolated_spark = spark.newSession()
    for name, value in spark.conf.getAll.items() - isolated_spark.conf.getAll.items():
        # A session also lists static configs that were set too late to take effect.
        with suppress(AnalysisException):
            isolated_spark.conf.set(name, value)
    for name, value in conf_overrides.items():
        isolated_spark.conf.set(name, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return isolated_spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` alone would shuffle all duplicates of a row to one task, so each task
    deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def append_batch_idempotently(
    table: VersionedTable, df: DataFrame, batch_id: int
) -> None:
    """Append a batch unless it is already committed, since Spark replays interrupted batches."""
    if not table.has_batch(batch_id):
        table.compact()
        table.add(df, batch_id)


class StreamJob(ABC):
    """Maintains the tables under ``root``. There is no watermark, so late data is never dropped."""

    # Whether ``changes`` uses a stateful operator, such as an aggregation.
    stateful: ClassVar[bool]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the changes to apply in each micro-batch."""

    @abstractmethod
    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. State is always stored in RocksDB.

        Args:
            stream: The streaming input, as returned by ``Inputs.stream``.
            every: Trigger interval, such as ``"5 minutes"``. If omitted, the query processes all
                available data and then stops.
            state_partitions: Number of state store partitions, defaulting to the session's
                shuffle partitions. It is fixed on the first start, and Spark never coalesces them.
        """
        changes = self.changes(stream)
        if self.stateful:
            partition_conf = (
                {"spark.sql.shuffle.partitions": state_partitions}
                if state_partitions
                else {}
            )
            changes = _with_isolated_session(
                changes, _ROCKSDB_STATE_CONFIG | partition_conf
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if self.stateful:
                # State is committed only if the batch is fully evaluated, so do that exactly once.
                batch_df = materialize(batch_df, "batch", self.spark)
            self.store(batch_df, batch_id)


def backfill(
    job: StreamJob,
    inputs: Inputs,
    table_name: str,
    month: Column | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Replay the input table ``table_name`` through a job in batches and return the job's result.

    Rows are batched by arrival ``month`` if given, and otherwise by hash to simulate an unordered
    feed. The job stops after each batch and resumes from its checkpoint for the next. The state
    store gets one partition per input split, with a minimum of one per core.
    """
    source_df = inputs[table_name]
    landing_table = TableEntry(create_scratch_folder(job.spark, "inbox"))
    stream = Inputs(job.spark, {table_name: landing_table}).stream(table_name)
    num_partitions = max(
        source_df.rdd.getNumPartitions(), job.spark.sparkContext.defaultParallelism
    )
    bucket = pmod(xxhash64(*source_df.columns), num_batches) if month is None else month
    buckets = (
        list(range(num_batches))
        if month is None
        else collect_distinct_months(source_df, month)
    )
    step = max(1, math.ceil(len(buckets) / num_batches))
    for start in range(0, len(buckets), step):
        landing_table.write(
            source_df.filter(bucket.isin(buckets[start : start + step])), append=True
        )
        job.start(stream, state_partitions=num_partitions).awaitTermination()
    return job.read()
