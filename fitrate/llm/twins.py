"""Shrink large near-duplicate groups by merging sets that differ only in their private n-grams.

A *private* n-gram occurs in exactly one set, so it adds to that set's size but to no intersection.
Two sets with the same shared n-grams and the same number of private ones are *equivalent*: they
have the same Jaccard similarity to every other set, so only one representative needs verifying.
For example, any number of documents made by filling a name, date or number into a template reduce
to only as many sets as the template has placeholders.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, when, zeroifnull

from fitrate.llm.batches import Columns, map_slices
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.sources.scratch import materialize

_EQUIVALENCE_KEY = ("shared_digest", "shared", "private")


@dataclass(frozen=True)
class EquivalentNodes:
    """Equivalence class membership, with one row per ``node`` in a class of two or more.

    Each row has the class representative (``first``), the node's document count (``copies``), the
    class's total document count (``documents``), and whether its members meet the similarity
    threshold with each other (``linked``).
    """

    members: DataFrame

    @classmethod
    def among(cls, ngram_sets: DataFrame, threshold: float) -> EquivalentNodes:
        """Find equivalent nodes among the ``ngram_sets`` (node, copies, ngrams) marked ``crowded``.

        ``ngram_sets`` must include every set that the marked ones will be compared with.
        """

        def explode_ngrams(batch: pa.RecordBatch) -> Columns:
            ngram_arrays = [
                np.frombuffer(ngrams, np.int64)
                for ngrams in batch["ngrams"].to_pylist()
            ]
            return [
                np.repeat(batch["node"], list(map(len, ngram_arrays))),
                np.concatenate(ngram_arrays),
            ]

        node_ngrams = map_slices(
            ngram_sets.select("node", "ngrams"), explode_ngrams, "node long, ngram long"
        )
        only_node = when(count("*") == 1, F.min("node")).alias("node")
        private_ngrams = (
            node_ngrams.groupBy("ngram")
            .agg(only_node)
            .dropna()
            .withColumn("private", lit(True))
        )
        # Each private n-gram appears twice in the union, so it cancels out of the XOR.
        signatures = (
            node_ngrams.unionByName(private_ngrams, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                bit_xor("ngram").alias("shared_digest"),
                (count("*") - 2 * count("private")).alias("shared"),
                count("private").alias("private"),
            )
        )
        flagged_nodes = ngram_sets.filter("crowded").select("node", "copies")
        signatures = materialize(signatures.join(flagged_nodes, "node"), "likenesses")
        groups = signatures.groupBy(*_EQUIVALENCE_KEY).agg(
            F.min("node").alias("first"),
            F.sum("copies").alias("documents"),
            count("*").alias("n"),
        )
        members = join_with_skew_handling(
            signatures, materialize(groups.filter("n > 1"), "twins"), _EQUIVALENCE_KEY
        )
        similarity = col("shared") / (col("shared") + 2 * col("private"))
        is_linked = (similarity >= threshold).alias("linked")
        members = members.select("node", "first", "copies", "documents", is_linked)
        return cls(materialize(members, "twins"))

    def merged(self, candidates: DataFrame) -> DataFrame:
        """Collapse equivalent candidates to their representative, with their total ``copies``."""
        joined = candidates.join(
            self.members.select("node", "first", "documents"), "node", "left"
        )
        representatives = joined.filter(
            col("first").isNull() | (col("first") == col("node"))
        )
        weighted = representatives.withColumn("copies", coalesce("documents", "copies"))
        return weighted.drop("first", "documents")

    def spread(self, matches: DataFrame) -> DataFrame:
        """Propagate the merged candidates' ``matches`` (node, root, links) to all class members."""
        external_links = matches.groupBy(col("node").alias("first")).agg(
            F.sum("links").alias("beyond")
        )
        members = join_with_skew_handling(
            self.members, materialize(external_links, "twin-links"), ["first"], "left"
        )
        # Members that do not match each other are still connected through any set they all match.
        connected = members.filter(col("linked") | (col("beyond") > 0))
        internal_links = when(col("linked"), col("documents") - col("copies"))
        inherited_links = when(col("node") != col("first"), col("beyond"))
        links = zeroifnull(internal_links) + zeroifnull(inherited_links)
        return matches.union(connected.select("node", "first", links))
