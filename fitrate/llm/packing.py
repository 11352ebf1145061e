"""Pack documents into as few training sequences as possible, splitting only overlong documents.

Only the histogram of piece lengths is collected to the driver. The resulting plan has one slot for
each piece of each length, so assigning slots only requires numbering the pieces within each length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fitrate.llm.packing_plan import Configuration, plan_sequences
from fitrate.llm.tokenizing import Vocabulary, tokenize_into_pieces
from fitrate.sources.scratch import materialize
from fitrate.sources.small_tables import collect_bounded, create_literal_table

SEQUENCE_LENGTH = 2048

_SLOTS_SCHEMA = "length long, first long, slots long, first_sequence long, sequences long, offset long"


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return the pieces from ``tokenize_into_pieces``, with ``sequence_id`` and ``offset``."""
    return pack_pieces(tokenize_into_pieces(documents, vocabulary, capacity), capacity)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, replacing any columns with those names.

    Every ``length`` must be between 1 and ``capacity``. Sequences are numbered from 0 and filled
    from offset 0 without gaps. Duplicate rows each get their own slot, other columns are preserved,
    and the result does not depend on the order or partitioning of the rows.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    nested = unassigned.select(col("length").cast("long"), struct("*").alias("piece"))
    materialized = materialize(nested, "pieces")
    histogram = dict(
        collect_bounded(
            materialized.groupBy("length").count(), capacity, "piece lengths"
        )
    )
    plan = plan_sequences(histogram, capacity)
    slots = create_literal_table(
        pieces.sparkSession, _slot_runs(plan), StructType.fromDDL(_SLOTS_SCHEMA)
    )

    numbered = _number_within_length(
        materialized, math.isqrt(max(histogram.values(), default=1))
    )
    slot_index = col("number") - col("first")
    # Safe to broadcast: the plan's size is bounded by the solver's steps and the capacity.
    assigned = numbered.join(broadcast(slots), "length").filter(
        slot_index.between(0, col("slots") - 1)
    )
    num_preceding = call_function("div", slot_index, col("sequences"))
    return assigned.select(
        "piece.*",
        (col("first_sequence") + slot_index % col("sequences")).alias("sequence_id"),
        (col("offset") + num_preceding * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _slot_runs(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield one run of consecutively numbered slots for each length in each configuration."""
    next_slot: Counter[int] = Counter()
    first_sequence = 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, count in configuration:
            yield length, next_slot[
                length
            ], count * num_sequences, first_sequence, num_sequences, offset
            next_slot[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def _number_within_length(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Add a consecutive ``number`` from 0 per length, salting into hash buckets to avoid skew."""
    piece_hash = xxhash64("piece")
    salted = pieces.withColumn("lane", pmod(piece_hash, num_buckets))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = salted.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_count - col("count")).alias("opening")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy(piece_hash)
    )
    with_offsets = salted.join(bucket_offsets, ["length", "lane"])
    return with_offsets.withColumn("number", col("opening") + rank_in_bucket - 1)
