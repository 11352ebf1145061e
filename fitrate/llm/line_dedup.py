"""Deduplicate lines across documents, with an index that supports incremental inserts and deletes.

Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
lowercased. A key that meets the minimum length and occurs in two or more documents is kept only in
its owner, the document with the smallest ``doc_id``.

The index stores no text, and represents keys as 128-bit hashes:

- ``references`` is a changelog of which documents contain which keys;
- ``counts`` is a changelog of each key's exact document count and owner;
- ``filters`` are cuckoo filters, sharded by key, with one entry per key and document, capped at
  two per key.

The filters let most lines skip the exact tables: a key with no entries is new, and a key with
fewer than two is not shared. The filters grow with the corpus, so keys are always shuffled to
their shards. A key that repeats within a batch bypasses its filter and is looked up directly in
the exact tables, which prevents very common lines from skewing one shard.

An update appends only its changes to the changelogs. Deleting an owner transfers its lines to the
next document, so running ``deduplicate`` on the original texts restores them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fitrate.llm.arrays import (
    Arrays,
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    serialize_arrays,
    deserialize_arrays,
)
from fitrate.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_slices,
    with_computed_columns,
)
from fitrate.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from fitrate.llm.shards import SHARD_SCHEMA, shard_of, store_shards, with_shard_lookup
from fitrate.llm.tables import (
    broadcast_if_small,
    select_id_and_text,
    text_or_empty,
    unique_column_name,
)
from fitrate.llm.words import WHITE_SPACE, token_positions
from fitrate.operators.joins import join_on
from fitrate.sources.filesystem import escape_wildcards
from fitrate.sources.scratch import materialize
from fitrate.sources.small_tables import create_literal_table

_KEY_COLUMNS = ["key_high", "key_low"]
_REFERENCES_SCHEMA = "key_high long, key_low long, doc_id long, change int"
_COUNTS_SCHEMA = "key_high long, key_low long, documents long, owner long, version long"
_STATE_SCHEMA = "shortest long, buckets long, entries long, version long"
_MIN_SHARED_COUNT = 2
_MAX_LOAD_FACTOR = 0.8


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new version and leave this one usable.

    Rows with the same ``doc_id`` form one document. Rows with a null id also form one document,
    which sorts last. A null or empty text counts as one empty line.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shortest: int
    buckets: int
    entries: int = 0
    version: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, min_length: int = 10, buckets: int = 1 << 16
    ) -> LineIndex:
        """Create an index for keys of ``min_length``+ code points, with ``buckets`` per filter."""
        payload = serialize_arrays(vars(CuckooFilter.empty(buckets)))
        table_specs = (
            (_REFERENCES_SCHEMA, []),
            (_COUNTS_SCHEMA, []),
            (f"{SHARD_SCHEMA}, bytes int", [(0, payload, len(payload))]),
        )
        tables = (
            create_literal_table(spark, rows, StructType.fromDDL(ddl))
            for ddl, rows in table_specs
        )
        return cls(*tables, min_length, buckets)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load the index that ``save`` wrote to ``path``."""
        names = ("references", "counts", "filters", "state")
        *tables, state = (
            spark.read.parquet(f"{escape_wildcards(path)}/{n}") for n in names
        )
        return cls(*tables, *state.first())

    def save(self, path: str) -> None:
        """Write the compacted index to a new directory. A partial write cannot be loaded."""
        counts = _get_latest_counts(self.counts).filter(col("documents") > 0)
        state = [(self.shortest, self.buckets, self.entries, self.version)]
        tables = {
            "references": _active_references(self.references).withColumn(
                "change", lit(1)
            ),
            "counts": counts.withColumn("version", lit(self.version).cast("long")),
            "filters": self.filters,
            "state": create_literal_table(
                self.counts.sparkSession, state, StructType.fromDDL(_STATE_SCHEMA)
            ),
        }
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")

    def insert(self, documents: DataFrame) -> LineIndex:
        """Add the lines of ``documents`` to the index. Inserts are idempotent."""
        return self._with_lines(_build_line_keys(documents, self.shortest))

    def _with_lines(self, lines: DataFrame) -> LineIndex:
        by_reference = self._probed(lines).groupBy(*_KEY_COLUMNS, "doc_id")
        incoming = by_reference.agg((F.min("copies") > 0).alias("maybe_known"))
        incoming = materialize(incoming, "line-references")
        maybe_known = incoming.filter("maybe_known")
        references, old_counts = self._of_keys(maybe_known)

        existing = _active_references(references)
        unmatched = join_on(
            maybe_known,
            existing,
            [*_KEY_COLUMNS, "doc_id"],
            "left_anti",
            null_safe=["doc_id"],
        )
        added = (
            incoming.filter(~col("maybe_known"))
            .unionByName(unmatched)
            .drop("maybe_known")
        )

        combined_counts = _count_references(added).unionByName(
            old_counts.withColumn("before", col("documents")), allowMissingColumns=True
        )
        count_updates = combined_counts.groupBy(*_KEY_COLUMNS).agg(
            F.sum("documents").alias("documents"),
            F.min("owner").alias("owner"),
            coalesce(F.sum("before"), lit(0)).alias("before"),
        )
        return self._updated(added.withColumn("change", lit(1)), count_updates)

    def delete(self, documents: DataFrame) -> LineIndex:
        """Remove documents from the index by ``doc_id``, ignoring unknown ids."""
        deleted_ids = documents.select(col("doc_id").cast("long").alias("gone"))
        matched = self.references.join(
            deleted_ids, col("doc_id").eqNullSafe(col("gone")), "left_semi"
        )
        removed = materialize(
            _active_references(matched).withColumn("change", lit(-1)), "line-references"
        )

        references, old_counts = self._of_keys(removed)
        count_updates = old_counts.select(
            *_KEY_COLUMNS, col("documents").alias("before")
        ).join(
            _count_references(_active_references(references.unionByName(removed))),
            _KEY_COLUMNS,
            "left",
        )
        return self._updated(removed, count_updates.fillna({"documents": 0}))

    def deduplicate(self, documents: DataFrame, with_counts: bool = True) -> DataFrame:
        """Return every row, with shared lines owned by other documents removed from ``text``.

        ``with_counts`` adds ``n_lines`` (the original count) and ``n_dropped``, replacing any
        columns with those names. A text that is null or has all its lines dropped becomes empty.
        """
        return self._without_shared(
            documents, _build_line_keys(documents, self.shortest), with_counts
        )

    def _without_shared(
        self, documents: DataFrame, lines: DataFrame, with_counts: bool
    ) -> DataFrame:
        candidates = self._probed(lines).filter(col("copies") >= _MIN_SHARED_COUNT)
        # A low count matters only if it can supersede a higher one, which version 1 cannot.
        relevant_counts = self.counts.filter(
            (col("documents") >= _MIN_SHARED_COUNT) | (col("version") > 1)
        )
        shared_keys = materialize(
            _get_latest_counts(relevant_counts).filter(
                col("documents") >= _MIN_SHARED_COUNT
            ),
            "shared",
        )
        duplicates = candidates.join(shared_keys, _KEY_COLUMNS).filter(
            ~col("doc_id").eqNullSafe(col("owner"))
        )

        drop_col = unique_column_name(documents, "loss")
        per_text = duplicates.groupBy("doc_id", "text_hash").agg(
            collect_set("line").alias("lines")
        )
        lines_to_drop = materialize(
            per_text.select(struct("*").alias(drop_col)), "lost-lines"
        )
        join_condition = col("doc_id").eqNullSafe(col(f"{drop_col}.doc_id")) & (
            xxhash64(text_or_empty()) == col(f"{drop_col}.text_hash")
        )
        joined = documents.join(lines_to_drop, join_condition, "left")
        joined = joined.withColumn(drop_col, col(f"{drop_col}.lines"))
        schema = "text string" + (
            ", n_lines long, n_dropped long" if with_counts else ""
        )
        drop_lines = partial(_drop_lines, with_counts=with_counts)
        return with_computed_columns(
            joined, ["text", drop_col], drop_lines, schema
        ).drop(drop_col)

    def _of_keys(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the reference changelog and the latest counts for the keys in ``df``."""
        keys = df.select(*_KEY_COLUMNS).distinct()
        if self.version:
            # Materialized keys can be broadcast if small, and otherwise let Spark split the
            # skewed references of a hot key.
            keys = broadcast_if_small(materialize(keys, "line-keys"))
        counts = self.counts.join(keys, _KEY_COLUMNS, "left_semi")
        return self.references.join(
            keys, _KEY_COLUMNS, "left_semi"
        ), _get_latest_counts(counts)

    def _probed(self, lines: DataFrame) -> DataFrame:
        """Add ``copies``, an upper bound on the number of filter entries for each line's key."""
        if not self.entries:
            return lines.withColumn("copies", lit(0))
        rare = lines.filter(~col("repeats"))
        common = lines.filter("repeats")
        probed = with_shard_lookup(
            rare, "key_high", self.filters, _count_in_filter, "copies int"
        )
        return probed.unionByName(common.withColumn("copies", lit(_MIN_SHARED_COUNT)))

    def _updated(self, references: DataFrame, count_updates: DataFrame) -> LineIndex:
        """Build the next version from new references and the affected keys' old and new counts."""
        version = self.version + 1
        delta = least("documents", lit(_MIN_SHARED_COUNT)) - least(
            "before", lit(_MIN_SHARED_COUNT)
        )
        count_updates = materialize(
            count_updates.withColumns(
                {"version": lit(version).cast("long"), "change": delta}
            ),
            "line-counts",
        )
        counts = self.counts.unionByName(count_updates.select(*self.counts.columns))
        entries = self.entries + (count_updates.agg(F.sum("change")).first()[0] or 0)

        num_shards = self.filters.count()
        filters = self.filters
        shard_capacity = _MAX_LOAD_FACTOR * SLOTS_PER_BUCKET * self.buckets
        if entries > num_shards * shard_capacity:
            # Fingerprints cannot be resharded, so rebuild the filters from the exact counts.
            num_shards = math.ceil(2 * entries / shard_capacity)
            filters = filters.limit(0)
            if self.entries:
                count_updates = _get_latest_counts(counts).withColumn(
                    "change", least("documents", lit(_MIN_SHARED_COUNT))
                )
        return replace(
            self,
            references=self.references.unionByName(references),
            counts=counts,
            filters=_update_filters(filters, count_updates, num_shards, self.buckets),
            entries=entries,
            version=version,
        )


def deduplicate_lines(
    documents: DataFrame, min_length: int = 10, with_counts: bool = True
) -> DataFrame:
    """Index ``documents`` and deduplicate them against each other; see ``LineIndex``."""
    lines = _build_line_keys(documents, min_length)
    index = LineIndex.empty(documents.sparkSession, min_length)._with_lines(lines)
    return index._without_shared(documents, lines, with_counts)


def _build_line_keys(documents: DataFrame, min_length: int) -> DataFrame:
    """Materialize the position and key of each line that meets ``min_length``.

    ``repeats`` flags keys that occur more than once in their batch. It depends on how rows are
    batched, so it is materialized before any shuffle.
    """

    def extract_line_keys(batch: pa.RecordBatch) -> Columns:
        row_indices, line_numbers, keys = _hash_lines(batch["text"], min_length)
        _, inverse, counts = np.unique(
            keys[:, 0], return_inverse=True, return_counts=True
        )
        text_ids = batch.select(["doc_id", "text_hash"]).take(row_indices)
        return [
            *text_ids.columns,
            line_numbers,
            *keys.view(np.int64).T,
            counts[inverse] > 1,
        ]

    texts = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    schema = "doc_id long, text_hash long, line int, key_high long, key_low long, repeats boolean"
    return materialize(map_slices(texts, extract_line_keys, schema), "lines")


def _active_references(references: DataFrame) -> DataFrame:
    """Return the references that were inserted and have not been deleted since."""
    totals = references.groupBy(*_KEY_COLUMNS, "doc_id").agg(
        F.sum("change").alias("change")
    )
    return totals.filter(col("change") > 0).drop("change")


def _count_references(references: DataFrame) -> DataFrame:
    by_key = references.groupBy(*_KEY_COLUMNS)
    return by_key.agg(count("*").alias("documents"), F.min("doc_id").alias("owner"))


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest document count and owner for each key."""
    latest_values = (
        max_by(name, "version").alias(name) for name in ("documents", "owner")
    )
    return counts.groupBy(*_KEY_COLUMNS).agg(*latest_values)


def _update_filters(
    filters: DataFrame, count_updates: DataFrame, num_shards: int, buckets: int
) -> DataFrame:
    """Insert or delete each key ``change`` times; a shard without a filter starts empty."""

    def update_shard(group_key: tuple, batches: Batches) -> Iterator[Columns]:
        table = pa.Table.from_batches(batches)
        payloads = table["payload"].drop_null().to_pylist()
        cuckoo_filter = (
            CuckooFilter(**deserialize_arrays(payloads[0]))
            if payloads
            else CuckooFilter.empty(buckets)
        )
        keys = table["key_high"].drop_null().to_numpy().view(np.uint64)
        deltas = table["change"].drop_null().to_numpy()
        cuckoo_filter.delete(np.repeat(keys, np.maximum(-deltas, 0)))
        cuckoo_filter.insert(np.repeat(keys, np.maximum(deltas, 0)))
        yield [list(group_key), [serialize_arrays(vars(cuckoo_filter))]]

    shard = shard_of(col("key_high"), num_shards).alias("shard")
    combined = count_updates.filter(col("change") != 0).select(
        shard, "key_high", "change"
    )
    all_shards = filters.sparkSession.range(num_shards).select(
        col("id").cast("int").alias("shard")
    )
    for df in (filters.select("shard", "payload"), all_shards):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return store_shards(
        map_groups(combined, ["shard"], update_shard, SHARD_SCHEMA), "line-filters"
    )


def _count_in_filter(shard: Arrays, keys: np.ndarray) -> np.ndarray:
    return CuckooFilter(**shard).count(keys)


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
    return lines.flatten(), lines.value_lengths().to_numpy().astype(np.int64)


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and two hash halves of each line meeting ``min_length``."""
    lines, line_counts = _split_lines(texts)
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE.decode()))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    key_bytes = keys.take(eligible).cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<u8")
    return (
        lengths_to_row_indices(line_counts)[eligible],
        token_positions(line_counts)[eligible],
        hashes.reshape(-1, 2),
    )


def _drop_lines(texts: pa.Array, dropped: pa.Array, with_counts: bool) -> Columns:
    lines, line_counts = _split_lines(texts)
    line_numbers, dropped_counts = from_list_array(dropped)
    keep_mask = np.ones(len(lines), bool)
    keep_mask[
        np.repeat(lengths_to_offsets(line_counts)[:-1], dropped_counts) + line_numbers
    ] = False
    remaining = to_list_array(lines.filter(keep_mask), line_counts - dropped_counts)
    return [
        pc.binary_join(remaining, "\n"),
        *([line_counts, dropped_counts] if with_counts else []),
    ]
