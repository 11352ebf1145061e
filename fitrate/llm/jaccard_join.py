"""Self-join documents on word n-gram Jaccard similarity and group them into duplicate classes.

1. Documents with identical n-gram sets are deduplicated into one *node*, so exact duplicates add
   no cost to later stages.
2. Nodes are shuffled on their MinHash band hashes. The smallest node in a bucket is its *leader*.
3. All buckets with the same leader are verified together. Near-duplicates share most of their
   buckets, so a set is shuffled a few times instead of once per band or once per pair.
4. A *hot* leader, one with too many members for a single task, has them partitioned into chunks,
   and each pair of chunks forms a *tile*. A tile computes the exact Jaccard similarity of its
   candidates on their full sets. A pair is assigned to the first band in which it collides, so it
   is verified exactly once.
5. A tile emits each node's link count and a spanning forest rather than the pairs themselves.

Bucket sizes are not capped, but large groups of near-duplicates can still avoid an all-pairs
comparison. Among the members of a hot leader, equivalent nodes (see ``EquivalentNodes``) are
merged. The rest are first compared with the leader only, and those similar enough form its
*cluster* (the ``circle`` column). Jaccard distance is a metric, so sets within half the maximum
distance of the leader are all linked to each other, and their links are counted in aggregate. When
only class membership is needed, the full distance can be used. Tiles then verify only the pairs
that are not in the same cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from fitrate.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_row_indices,
    find_sorted_indices,
)
from fitrate.llm.batches import Batches, Columns, map_groups, with_computed_columns
from fitrate.llm.components import find_local_roots, with_components
from fitrate.llm.minhash import LshBanding, ngram_sets
from fitrate.llm.tables import (
    broadcast_if_small,
    select_id_and_text,
    text_or_empty,
    unique_column_name,
)
from fitrate.llm.twins import EquivalentNodes
from fitrate.operators.hot_keys import join_with_skew_handling
from fitrate.operators.large_groups import top_n_per_group
from fitrate.sources.scratch import materialize, materialize_and_clean_up

SimilarPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_MAX_MATRIX_CELLS = 1 << 22
# Every set counts as at least this many n-grams in a chunk, which bounds the rows per tile.
_MIN_NODE_WEIGHT = 1024
# Prevents floating-point rounding from including a set that lies just outside a cluster.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking sets of ``ngram``-word n-grams with Jaccard similarity >= ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. A chunk holds about ``ngrams_per_chunk`` n-grams.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256
    ngrams_per_chunk: int = 1 << 20
    seed: int = 0


class JaccardJoin:
    """Similarity self-join of ``documents``. Candidates are computed eagerly on construction.

    Every row is treated as a document, even if its ``doc_id`` is null or duplicated. Texts that
    differ only in case or whitespace are exact duplicates, as are all null and blank texts.
    """

    def __init__(
        self, documents: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> None:
        self._documents = documents
        self._settings = settings
        self.banding = LshBanding.for_recall(
            settings.threshold, settings.recall, settings.max_hashes, settings.seed
        )
        self._signed = materialize(
            _signed(documents, settings.ngram, self.banding), "signatures"
        )
        self._nodes = materialize(_nodes(self._signed), "nodes")
        self._candidates = materialize_and_clean_up(
            documents.sparkSession, self._find_candidates, "candidates"
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``original_id`` for each document.

        ``n_links`` is the number of other similar documents, including exact duplicates.
        ``class_id`` is the smallest id in the document's connected component. ``original_id`` is
        the smallest id among its exact duplicates, and represents them in ``pairs``.
        """
        cluster_threshold = (1 + self._settings.threshold) / 2 + _TOLERANCE
        nodes_df = self._classified_nodes(cluster_threshold).select(
            "digest",
            col("head.doc_id").alias("class_id"),
            "n_links",
            col("row.doc_id").alias("original_id"),
        )
        return (
            self._signed.select("doc_id", "digest")
            .join(nodes_df, "digest")
            .drop("digest")
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``jaccard`` for each similar pair of distinct sets.

        Each set is identified by its ``original_id``.
        """

        def to_pair_columns(tile: pa.Table, links: SimilarPairs) -> Columns:
            doc_ids = tile["doc_id"].combine_chunks()
            return [doc_ids.take(links[0]), doc_ids.take(links[1]), links[2]]

        tiles_df = _Tiling(self._candidates, self._settings).tiles(None)
        pairs_df = self._verify(
            tiles_df, to_pair_columns, "one long, other long, jaccard double"
        )
        sorted_ids = array_sort(array("one", "other"))
        return pairs_df.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the smallest id in each class, with all its columns."""
        documents = self._documents
        nodes_df = self._classified_nodes(self._settings.threshold)
        representatives_df = nodes_df.filter(col("row") == col("head")).select("row")
        row_counts_df = self._signed.groupBy("row").count()
        flagged_df = row_counts_df.join(
            representatives_df.withColumn("stays", lit(True)), "row", "left"
        )
        decision_col = unique_column_name(documents, "verdict")
        duplicates_df = flagged_df.filter(col("stays").isNull() | (col("count") > 1))
        decisions_df = materialize(
            duplicates_df.select(struct("row", "stays").alias(decision_col)), "verdicts"
        )

        join_condition = _row_key() == col(decision_col)["row"]
        unique_df = documents.join(
            broadcast_if_small(decisions_df), join_condition, "left_anti"
        )
        tied_keys_df = decisions_df.filter(col(decision_col)["stays"])
        if tied_keys_df.isEmpty():
            return unique_df
        tied_rows_df = documents.join(
            broadcast_if_small(tied_keys_df), join_condition, "left_semi"
        )
        keyed_df = tied_rows_df.select(
            _row_key().alias("row"), struct("*").alias("whole")
        )
        first_per_key_df = top_n_per_group(
            keyed_df, ["row"], [xxhash64(to_json("whole"))], 1
        )
        return unique_df.union(first_per_key_df.select("whole.*"))

    def _find_candidates(self) -> DataFrame:
        """Return the nodes that share an LSH bucket with another node, with their ``ngrams``.

        The ``meetings`` column lists the band and leader of each shared bucket.
        """
        band_keys_df = self._nodes.select(
            "node", posexplode("buckets").alias("band", "bucket")
        )
        leader = F.min("node").alias("leader")
        size = count("*").alias("size")
        buckets_df = band_keys_df.groupBy("bucket").agg(leader, size)
        shared_buckets_df = materialize(
            buckets_df.filter(col("size") > 1).drop("size"), "buckets"
        )
        grouped_by_node = band_keys_df.join(
            broadcast_if_small(shared_buckets_df), "bucket"
        ).groupBy("node")
        collisions_df = materialize(
            grouped_by_node.agg(
                collect_list(struct("band", "leader")).alias("meetings")
            ),
            "meetings",
        )
        candidates_df = self._nodes.join(
            broadcast_if_small(collisions_df.select("node")), "node", "left_semi"
        )
        candidates_df = materialize(
            candidates_df.select("node", "row", "copies"), "wanted"
        )

        ngram_size = self._settings.ngram

        def compute_ngram_sets(texts: pa.Array) -> Columns:
            sets = ngram_sets(texts, ngram_size)
            return [
                [ngrams.tobytes() for ngrams in sets],
                [len(ngrams) for ngrams in sets],
            ]

        texts_df = select_id_and_text(self._documents).withColumn("row", _row_key())
        texts_df = texts_df.join(broadcast_if_small(candidates_df), "row").drop("row")
        deduped_df = (
            top_n_per_group(texts_df, ["node"], ["doc_id"], 1)
            .drop("place")
            .join(collisions_df, "node")
        )
        return with_computed_columns(
            deduped_df, ["text"], compute_ngram_sets, "ngrams binary, size long"
        ).drop("text")

    def _verify(
        self,
        tiles_df: DataFrame,
        to_columns: Callable[[pa.Table, SimilarPairs], Columns],
        schema: str,
    ) -> DataFrame:
        threshold = self._settings.threshold
        band_count = self.banding.bands

        def verify_tile(key: tuple, batches: Batches) -> Iterator[Columns]:
            tile = pa.Table.from_batches(batches)
            yield to_columns(
                tile, _find_similar_pairs(tile, key, band_count, threshold)
            )

        return map_groups(
            tiles_df, ["leader", "first_chunk", "second_chunk"], verify_tile, schema
        )

    def _classified_nodes(self, cluster_threshold: float) -> DataFrame:
        """Return each node with its ``n_links`` and the smallest row key in its class (``head``).

        Members of a cluster built at ``cluster_threshold`` are counted as all linked to each other.
        """
        tiling = _Tiling(self._candidates, self._settings)
        equivalent_nodes = None
        if not tiling.crowded.isEmpty():
            equivalent_nodes = EquivalentNodes.among(
                tiling.around_crowds(), self._settings.threshold
            )
            tiling = _Tiling(
                materialize(equivalent_nodes.merged(self._candidates), "merged"),
                self._settings,
            )
        clusters_df = tiling.circles(cluster_threshold, self._candidates)
        links_df = self._verify(
            tiling.tiles(clusters_df),
            _summarise_links,
            "node long, root long, links long",
        )
        if clusters_df is not None:
            links_df = links_df.union(_summarise_cluster_links(clusters_df))
        links_df = materialize(links_df, "links")
        if equivalent_nodes is not None:
            links_df = materialize(equivalent_nodes.spread(links_df), "links")
        edges_df = links_df.filter("node != root").select(
            least("node", "root").alias("low"), greatest("node", "root").alias("high")
        )
        link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        components_df = with_components(
            link_counts_df.join(self._nodes.select("node", "row"), "node"), edges_df
        )
        components_df = materialize(components_df, "components")
        representatives_df = materialize(
            components_df.groupBy("component").agg(F.min("row").alias("head")), "heads"
        )
        labelled_df = components_df.join(
            broadcast_if_small(representatives_df), "component"
        ).select("node", "links", "head")
        return self._nodes.join(labelled_df, "node", "left").select(
            "digest",
            "row",
            coalesce("head", "row").alias("head"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )


@dataclass(frozen=True)
class _Tiling:
    """Partitions the comparisons among ``candidates`` into tasks of bounded size."""

    candidates: DataFrame
    settings: JoinSettings

    @cached_property
    def crowded(self) -> DataFrame:
        """The hot leaders: each ``leader`` that needs multiple ``chunks`` for its members."""
        chunk_counts_df = (
            _explode_by_leader(self.candidates)
            .groupBy("leader")
            .agg(self._chunks().alias("chunks"))
        )
        return broadcast_if_small(
            materialize(chunk_counts_df.filter("chunks > 1"), "crowded")
        )

    def around_crowds(self) -> DataFrame:
        """Return hot leaders' members, flagged ``crowded``, and nodes sharing a leader with them."""
        memberships_df = _explode_by_leader(self.candidates).select("node", "leader")
        hot_nodes_df = materialize(
            memberships_df.join(self.crowded, "leader").select("node").distinct(),
            "crowd",
        )
        leaders_df = (
            memberships_df.join(hot_nodes_df, "node").select("leader").distinct()
        )
        neighbours_df = join_with_skew_handling(
            memberships_df, materialize(leaders_df, "met-leaders"), ["leader"]
        ).select("node")
        flagged_df = neighbours_df.distinct().join(
            hot_nodes_df.withColumn("crowded", lit(True)), "node", "left"
        )
        return self.candidates.join(
            broadcast_if_small(materialize(flagged_df, "near-crowds")), "node"
        )

    def _chunks(self, condition: Column | None = None) -> Column:
        """Return the chunk count for a group's nodes, optionally filtered by ``condition``."""
        weight = greatest("size", lit(_MIN_NODE_WEIGHT))
        weight = weight if condition is None else when(condition, weight)
        return least(
            ceil(F.sum(weight) / self.settings.ngrams_per_chunk), count(weight)
        )

    def circles(
        self, cluster_threshold: float, leaders_df: DataFrame
    ) -> DataFrame | None:
        """Assign each ``node`` to the cluster of its smallest leader, if that leader is hot.

        Only nodes at least ``cluster_threshold`` similar to the leader are included. The leader's
        set is read from ``leaders_df``, and its node id is the cluster id (``circle``). Returns
        ``None`` if there are no hot leaders.
        """
        if self.crowded.isEmpty():
            return None

        def assign_chunks(leader: Column, chunk: Column, is_centre: bool) -> DataFrame:
            source_df = leaders_df if is_centre else self.candidates
            hot_nodes_df = source_df.withColumn("leader", leader).join(
                self.crowded, "leader"
            )
            chunked_df = hot_nodes_df.withColumn(
                "is_centre", lit(is_centre)
            ).withColumn("chunk", chunk)
            return chunked_df.select(
                "leader", "chunk", "is_centre", "node", "copies", "ngrams"
            )

        def filter_chunk(key: tuple, batches: Batches) -> Iterator[Columns]:
            similar_members = _filter_similar_to_leader(
                pa.Table.from_batches(batches), cluster_threshold
            )
            yield [
                similar_members[name].to_numpy()
                for name in ("node", "copies", "leader")
            ]

        all_chunks = explode(sequence(lit(0), col("chunks") - 1))
        centres_df = assign_chunks(col("node"), all_chunks, is_centre=True)
        hashed_chunk = pmod(xxhash64("node"), col("chunks"))
        members_df = assign_chunks(
            array_min("meetings.leader"), hashed_chunk, is_centre=False
        )
        schema = "node long, copies long, circle long"
        clusters_df = map_groups(
            members_df.union(centres_df), ["leader", "chunk"], filter_chunk, schema
        )
        return materialize(clusters_df, "circles")

    def tiles(self, clusters_df: DataFrame | None) -> DataFrame:
        """Replicate each candidate once for every tile it belongs to.

        A hot leader's largest cluster is placed in dedicated *inner* chunks, numbered last. Two
        inner chunks are never paired into a tile.
        """
        if clusters_df is None:
            members_df = _explode_by_leader(self.candidates).withColumn(
                "circle", lit(None).cast("long")
            )
            layouts_df = self.crowded.selectExpr(
                "leader",
                "chunks AS outer_chunks",
                "0 AS inner_chunks",
                "NULL AS largest",
            )
        else:
            cluster_ids_df = broadcast_if_small(clusters_df.drop("copies"))
            members_df = _explode_by_leader(
                self.candidates.join(cluster_ids_df, "node", "left")
            )
            layouts_df = self._layouts(members_df)

        outer_chunks = coalesce("outer_chunks", lit(1))
        inner_chunks = coalesce("inner_chunks", lit(0))
        node_hash = xxhash64("node")
        chunk_columns = {
            "chunk": when(
                _is_in_largest_cluster(), outer_chunks + pmod(node_hash, inner_chunks)
            ).otherwise(pmod(node_hash, outer_chunks)),
            "partners": when(_is_in_largest_cluster(), outer_chunks).otherwise(
                outer_chunks + inner_chunks
            ),
        }
        chunked_df = (
            members_df.join(layouts_df, "leader", "left")
            .filter(outer_chunks > 0)
            .withColumns(chunk_columns)
        )
        replicated_df = chunked_df.withColumn(
            "partner", explode(sequence(lit(0), col("partners") - 1))
        )
        return replicated_df.select(
            "leader",
            least("chunk", "partner").alias("first_chunk"),
            greatest("chunk", "partner").alias("second_chunk"),
            *("chunk", "node", "doc_id", "copies", "ngrams"),
            # Give each unclustered node a unique negative cluster id.
            coalesce("circle", -1 - col("node")).alias("circle"),
            col("meetings.band").alias("bands"),
            col("meetings.leader").alias("leaders"),
        )

    def _layouts(self, members_df: DataFrame) -> DataFrame:
        """Return each hot leader's ``largest`` cluster, ``inner_chunks`` and ``outer_chunks``."""
        hot_members_df = members_df.join(self.crowded, "leader", "left_semi")
        cluster_sizes_df = (
            hot_members_df.dropna(subset="circle").groupBy("leader", "circle").count()
        )
        largest_cluster = F.max(struct("count", "circle"))["circle"].alias("largest")
        largest_clusters_df = materialize(
            cluster_sizes_df.groupBy("leader").agg(largest_cluster), "largest-circles"
        )
        joined_df = hot_members_df.join(
            broadcast_if_small(largest_clusters_df), "leader", "left"
        )
        layouts_df = joined_df.groupBy("leader", "largest").agg(
            self._chunks(~_is_in_largest_cluster()).alias("outer_chunks"),
            self._chunks(_is_in_largest_cluster()).alias("inner_chunks"),
        )
        return broadcast_if_small(materialize(layouts_df, "layouts"))


def _row_key() -> Column:
    """Return a composite key of id and text hash that sorts by id, with nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _signed(documents: DataFrame, ngram_size: int, banding: LshBanding) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> Columns:
        sets = ngram_sets(texts, ngram_size)
        buckets = banding.band_hashes(sets).ravel().view(np.int64)
        digests = [xxhash.xxh3_128_digest(ngrams) for ngrams in sets]
        return [digests, to_list_array(buckets, np.full(len(sets), banding.bands))]

    texts_df = select_id_and_text(documents).withColumn("row", _row_key())
    return with_computed_columns(
        texts_df, ["text"], compute_signatures, "digest binary, buckets array<long>"
    ).drop("text")


def _nodes(signatures_df: DataFrame) -> DataFrame:
    distinct_sets_df = signatures_df.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("row").alias("row"),
        first("buckets").alias("buckets"),
    )
    return distinct_sets_df.withColumn("node", monotonically_increasing_id())


def _explode_by_leader(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.withColumn(
        "leader", explode(array_distinct("meetings.leader"))
    )


def _is_in_largest_cluster() -> Column:
    return coalesce(col("circle") == col("largest"), lit(False))


def _extract_ngram_sets(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    sets = [np.frombuffer(buffer, np.uint64) for buffer in table["ngrams"].to_pylist()]
    return sets, np.array([len(ngrams) for ngrams in sets])


def _filter_similar_to_leader(chunk: pa.Table, threshold: float) -> pa.Table:
    """Return the chunk's members whose exact similarity to the leader is at least ``threshold``."""
    (sets, sizes), is_centre = _extract_ngram_sets(chunk), chunk["is_centre"].to_numpy()
    leader_set = sets[is_centre.argmax()]
    intersections = np.array(
        [
            np.count_nonzero(find_sorted_indices(leader_set, ngrams) >= 0)
            for ngrams in sets
        ]
    )
    return chunk.filter(
        ~is_centre
        & (intersections / (sizes + len(leader_set) - intersections) >= threshold)
    )


def _summarise_cluster_links(clusters_df: DataFrame) -> DataFrame:
    """Return each clustered node, its leader and the document count of the rest of its cluster."""
    cluster_sizes_df = clusters_df.groupBy("circle").agg(
        F.sum("copies").alias("documents")
    )
    joined_df = clusters_df.join(
        broadcast_if_small(materialize(cluster_sizes_df, "circle-sizes")), "circle"
    )
    return joined_df.select("node", "circle", col("documents") - col("copies"))


def _find_similar_pairs(
    tile: pa.Table, key: tuple, band_count: int, threshold: float
) -> SimilarPairs:
    """Return the left index, right index and similarity of each similar pair this tile owns."""
    leader, first_chunk, second_chunk = key
    chunks = tile["chunk"].to_numpy()
    nodes = tile["node"].to_numpy()
    left = np.flatnonzero(chunks == first_chunk)
    right = np.flatnonzero(chunks == second_chunk)

    # A node in a singleton bucket is its own leader, so equal leaders imply the same bucket.
    leaders = np.tile(nodes, (band_count, 1))
    bands, bands_per_node = from_list_array(tile["bands"])
    leaders[bands, lengths_to_row_indices(bands_per_node)] = from_list_array(
        tile["leaders"]
    )[0]
    pair_mask = _is_first_shared_bucket(leader, leaders[:, left], leaders[:, right])
    cluster_ids = tile["circle"].to_numpy()
    pair_mask &= cluster_ids[left, None] != cluster_ids[right]
    rows, columns = np.nonzero(
        np.triu(pair_mask, 1) if first_chunk == second_chunk else pair_mask
    )
    if not len(rows):
        return rows, columns, np.empty(0)

    sets, sizes = _extract_ngram_sets(tile)
    intersections = _intersection_sizes(sets, left, right)[rows, columns]
    rows, columns = left[rows], right[columns]
    jaccard = intersections / (sizes[rows] + sizes[columns] - intersections)
    is_similar = jaccard >= threshold
    return rows[is_similar], columns[is_similar], jaccard[is_similar]


def _is_first_shared_bucket(
    leader: int, left_leaders: np.ndarray, right_leaders: np.ndarray
) -> np.ndarray:
    """Return a mask of the node pairs whose first shared bucket belongs to ``leader``."""
    pair_mask = np.zeros((left_leaders.shape[1], right_leaders.shape[1]), bool)
    for left_band, right_band in zip(left_leaders[::-1], right_leaders[::-1]):
        np.copyto(
            pair_mask,
            (left_band == leader)[:, None],
            where=left_band[:, None] == right_band,
        )
    return pair_mask


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair of distinct left and right sets, by matrix products."""
    set_indices = lengths_to_row_indices(np.array([len(ngrams) for ngrams in sets]))
    all_ngrams = np.concatenate(sets)
    sort_order = np.argsort(all_ngrams)
    is_repeat = np.diff(all_ngrams[sort_order]) == 0
    equals_previous = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_previous | equals_next
    set_indices = set_indices[sort_order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)), np.int64)
    column_count = columns.max(initial=-1) + 1
    block_size = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, column_count, block_size):
        block = slice(*columns.searchsorted([start, start + block_size]))
        incidence = np.zeros(
            (len(sets), min(block_size, column_count - start)), np.float32
        )
        incidence[set_indices[block], columns[block] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections


def _summarise_links(tile: pa.Table, links: SimilarPairs) -> Columns:
    """Return each linked node, its component root within the tile and its linked document count."""
    left, right, _ = links
    nodes = tile["node"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(left, doc_counts[right], len(nodes))
    link_counts += np.bincount(right, doc_counts[left], len(nodes))
    is_linked = link_counts > 0
    roots = nodes[find_local_roots(left, right, len(nodes))]
    return [nodes[is_linked], roots[is_linked], link_counts[is_linked].astype(np.int64)]
