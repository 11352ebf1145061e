"""Connected components, computed either within a single task or across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from fitrate.llm.tables import broadcast_if_small
from fitrate.sources.scratch import materialize


def find_local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the smallest node connected to each ``node`` by ``edges``.

    Edges are pairs ``low`` < ``high``. In each round every node merges into its smallest
    neighbour, which takes a logarithmic number of rounds if node ids are independent of the graph
    structure. The edges of high-degree nodes are partially aggregated before each shuffle.
    """
    labelled_df = nodes.withColumn("component", col("node"))
    while not edges.isEmpty():
        min_neighbours_df = edges.groupBy(col("high").alias("merged")).agg(
            F.min("low").alias("into")
        )
        merges_df = broadcast_if_small(materialize(min_neighbours_df, "merges"))
        labelled_df = _apply_merges(labelled_df, "component", merges_df)
        contracted_df = _apply_merges(
            _apply_merges(edges, "low", merges_df), "high", merges_df
        )
        endpoints = least("low", "high").alias("low"), greatest("low", "high").alias(
            "high"
        )
        edges = materialize(
            contracted_df.filter("low != high").select(*endpoints).distinct(), "edges"
        )
    return labelled_df


def _apply_merges(df: DataFrame, column: str, merges_df: DataFrame) -> DataFrame:
    joined_df = df.join(merges_df.toDF(column, "into"), column, "left")
    return joined_df.withColumn(column, coalesce("into", column)).drop("into")
