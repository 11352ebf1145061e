"""Mix sources to target weights, with a cap on the number of epochs per source.

The budget is allocated by capped water-filling: sources whose share exceeds their limit are
capped, and the excess is redistributed to the others by weight until no source exceeds its limit.
Each source's target is then met with some full passes plus one partial pass. The partial pass
takes documents in a seeded random order and picks the best-fitting subset of those near the
cutoff. A source therefore usually meets its target word count exactly, and never misses it by
more than half a document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitrate.llm.batches import Batches, Columns, map_groups, with_computed_columns
from fitrate.llm.tables import broadcast_if_small, unique_column_name
from fitrate.llm.words import split_words
from fitrate.operators.joins import join_on
from fitrate.operators.large_groups import with_running_totals
from fitrate.sources.scratch import materialize

# Number of documents on each side of the cutoff to include in the subset-sum search.
_BOUNDARY_CANDIDATES = 12


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with each source's ``source_size``, ``target`` and full ``passes``.

    The partial pass takes documents whose sampling hash is less than ``below`` or in ``chosen``.
    """

    quotas: DataFrame
    seed: int

    def with_copies(self, documents: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and the number of ``copies`` of each row in the mix.

        Columns with those names are replaced. Only ``source`` and ``doc_id`` are read, so rows that
        match on both are sampled together. A source that is not in the plan gets zero copies.
        """
        joined, quota_col = self._with_quota(documents)
        new_columns = {name: col(quota_col)[name] for name in ("source_size", "target")}
        return joined.withColumns(
            {**new_columns, "copies": self._copies(quota_col)}
        ).drop(quota_col)

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row repeated as planned and its columns unchanged."""
        joined, quota_col = self._with_quota(documents)
        repeats = explode(array_repeat(lit(0), self._copies(quota_col).cast("int")))
        return joined.withColumn(quota_col, repeats).drop(quota_col)

    def _with_quota(self, documents: DataFrame) -> tuple[DataFrame, str]:
        quota_col = unique_column_name(documents, "quota")
        quotas = broadcast_if_small(self.quotas).select(struct("*").alias(quota_col))
        join_condition = col("source").eqNullSafe(col(quota_col)["source"])
        return documents.join(quotas, join_condition, "left"), quota_col

    def _copies(self, quota_col: str) -> Column:
        sampling_hash = _sampling_hash(self.seed)
        quota = col(quota_col)
        is_sampled = (sampling_hash < quota["below"]) | array_contains(
            quota["chosen"], sampling_hash
        )
        return coalesce(quota["passes"], lit(0)) + when(is_sampled, 1).otherwise(0)


def measure_documents(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text)."""
    texts = documents.select("doc_id", "source", "text")
    with_sizes = with_computed_columns(
        texts, ["text"], lambda text: [split_words(text).per_text], "size long"
    )
    return materialize(with_sizes.drop("text"), "sizes")


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = (
        sizes.select("source").distinct().withColumn("is_null", col("source").isNull())
    )
    ranked = with_running_totals(
        sources, [], ["is_null", "source"], {"sources": lit(1)}
    )
    weight_index = ((col("running_sources") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``epochs`` times the corpus size across sources, capping each at ``max_epochs``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``weights`` has ``source`` and ``weight``.
    Null is treated as a regular source. Multiple weights for a source are summed, and a source
    without a positive weight gets a target of zero. If the limits sum to less than the budget,
    every source is capped at its limit.
    """
    if epochs < 0 or max_epochs < 0:
        raise ValueError("epochs and max_epochs must not be negative")
    source_size = coalesce(F.sum("size"), lit(0)).alias("source_size")
    source_totals = sizes.groupBy("source").agg(source_size, count("*").alias("rows"))
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weighted = _join_on_source(source_totals, source_weights).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(weighted, "sources")
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0

    limit = col("source_size") * float(max_epochs)
    target = _water_fill_targets(sources, limit, epochs * corpus_size)
    passes = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    targets = sources.withColumns({"target": target, "passes": passes}).drop("weight")
    quotas = _join_on_source(
        targets.drop("rows"), _plan_partial_passes(sizes, targets, seed)
    )
    return MixPlan(materialize(quotas, "quotas"), seed)


def _join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    return join_on(left, right, ["source"], "left", null_safe=["source"])


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), col("doc_id").cast("long"))


def _water_fill_targets(sources: DataFrame, limit: Column, budget: float) -> Column:
    """Compute each source's target, iterating until no further source reaches its limit."""
    level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = col("weight") * level < limit
        capped_total, uncapped_weight, num_uncapped = (
            sources.filter(col("weight") > 0)
            .agg(
                F.sum(when(~is_uncapped, limit)),
                F.sum(when(is_uncapped, col("weight"))),
                count_if(is_uncapped),
            )
            .first()
        )
        if num_uncapped in (0, prev_num_uncapped):
            return least(col("weight") * level, limit)
        level = max(level, (budget - (capped_total or 0.0)) / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _plan_partial_passes(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the hash threshold ``below`` and the ``chosen`` hashes for each partial pass.

    Sizes are first aggregated by sampling-hash range. Only the range in which the target is reached
    is then sorted: a few hundred documents, or the square root of a large source's row count.
    """
    range_bits = floor(least(log2("rows") / 2, log2("rows") - 8))
    range_width = F.pow(2.0, 64 - greatest(range_bits, lit(0)))
    remainder = col("target") - col("passes") * col("source_size")
    source_params = targets.select(
        "source", range_width.alias("width"), remainder.alias("remainder")
    )
    hashed = sizes.select("source", "size", _sampling_hash(seed).alias("lot"))
    hashed = _join_on_source(hashed, broadcast_if_small(source_params)).filter(
        col("remainder") > 0
    )
    hashed = hashed.withColumn("range", floor((col("lot") + 2.0**63) / col("width")))
    total_size = coalesce(F.sum("size"), lit(0)).alias("size")

    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("size")
    ranges = hashed.groupBy("source", "remainder", "range").agg(total_size)
    ranges = ranges.withColumn("wanted", col("remainder") - preceding_size)
    cutoff_ranges = ranges.filter((col("wanted") > 0) & (col("wanted") <= col("size")))
    cutoff_ranges = broadcast_if_small(
        materialize(cutoff_ranges.select("source", "range", "wanted"), "cut-ranges")
    )

    def select_boundary_documents(
        group_key: tuple, batches: Batches
    ) -> Iterator[Columns]:
        source, target_size = group_key
        table = pa.Table.from_batches(batches).sort_by("lot")
        hashes = table["lot"].to_numpy()
        doc_sizes = table["size"].to_numpy()
        cutoff = np.cumsum(doc_sizes).searchsorted(target_size)
        boundary = slice(
            max(cutoff - _BOUNDARY_CANDIDATES, 0), cutoff + _BOUNDARY_CANDIDATES
        )
        selected = _closest_subset_sum(
            doc_sizes[boundary].tolist(),
            target_size - doc_sizes[: boundary.start].sum(),
        )
        yield [[source], [hashes[boundary.start]], [hashes[boundary][selected]]]

    candidates = join_on(
        hashed, cutoff_ranges, ["source", "range"], null_safe=["source"]
    )
    sizes_by_hash = candidates.groupBy("source", "wanted", "lot").agg(total_size)
    schema = f"{sizes.select('source').schema.toDDL()}, below long, chosen array<long>"
    return map_groups(
        sizes_by_hash, ["source", "wanted"], select_boundary_documents, schema
    )


def _closest_subset_sum(sizes: list[int], target: float) -> list[bool]:
    """Return a mask of the sizes whose sum is closest to ``target``, preferring earlier ones."""
    # Bit s of bitsets[i] is set if some subset of sizes[i:] sums to s.
    bitsets = [1]
    for size in reversed(sizes):
        bitsets.insert(0, bitsets[0] | bitsets[0] << size)
    packed_bits = np.frombuffer(
        bitsets[0].to_bytes(sum(sizes) // 8 + 1, "little"), np.uint8
    )
    reachable_sums = np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))
    remaining = int(reachable_sums[np.abs(reachable_sums - target).argmin()])
    selected = []
    for size, suffix_bitset in zip(sizes, bitsets[1:]):
        selected.append(
            size <= remaining and bool(suffix_bitset >> (remaining - size) & 1)
        )
        remaining -= size * selected[-1]
    return selected
