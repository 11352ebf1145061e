"""A block-max inverted index (Ding and Suel, 2011) over sparse vectors with positive weights.

Rows are reordered so that similar rows share a block. The short posting lists of a query's rare
terms are read in full. The long posting lists of common terms are stored by block, along with each
block's maximum weight. A query uses these to compute an upper bound on each block's scores, and
reads only the blocks that can still reach the top k. The result is identical to scoring every row.

Queries are processed in batches, so that scoring a block takes a single matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from fitrate.llm import likeness
from fitrate.llm.arrays import lengths_to_offsets, ranges

# Scores equal to this many decimals are tied, so that floating-point error cannot affect ranking.
DECIMALS = 12

_QUERY_BATCH_SIZE = 256
_LANDMARKS = _SEATING_TERMS = 128


class SparseRows(NamedTuple):
    """``count`` sparse vectors in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    count: int


class TopKResult(NamedTuple):
    """Each query's top rows and scores in rank order, and the total number of blocks read."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    blocks_read: int


@dataclass(frozen=True)
class InvertedIndex:
    """A lazily built index of ``vectors`` over ``vocabulary`` distinct terms.

    Postings for the ``long_lists`` most frequent terms are stored by block.
    """

    vectors: SparseRows
    vocabulary: int
    block_rows: int = 128
    long_lists: int = 1024

    def top_rows(self, queries: SparseRows, k: int) -> TopKResult:
        """Return each query's top ``k`` rows by positive inner product, breaking ties by row order."""
        results = [
            TopKResult(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), 0)
        ]
        for start in range(
            0, queries.count if self.vectors.count else 0, _QUERY_BATCH_SIZE
        ):
            batch_size = min(_QUERY_BATCH_SIZE, queries.count - start)
            batch = slice(*queries.rows.searchsorted([start, start + batch_size]))
            entries = (
                queries.rows[batch] - start,
                queries.terms[batch],
                queries.weights[batch],
            )
            result = self._search(SparseRows(*entries, batch_size), k)
            results.append(result._replace(queries=result.queries + start))
        *columns, blocks_read = zip(*results)
        return TopKResult(*map(np.concatenate, columns), sum(blocks_read))

    def _search(self, queries: SparseRows, k: int) -> TopKResult:
        scores = self._scores_of_short_lists(queries)
        query_weights = self._in_long_lists(queries, self.long_lists)
        bounds = scores.max(axis=2) + query_weights @ self._block_maxima
        top_scores = np.zeros((queries.count, k))
        is_read = np.zeros(bounds.shape, bool)
        tolerance = 10.0 ** (1 - DECIMALS)

        # Score each query's highest-bound block first to set the pruning threshold for the rest.
        for is_selected in (bounds == bounds.max(axis=1, keepdims=True), bounds > 0):
            for block, (term_ranks, weights) in enumerate(self._blocks):
                is_candidate = (bounds[:, block] > 0) & (
                    bounds[:, block] >= top_scores[:, 0] - tolerance
                )
                active = np.flatnonzero(
                    is_selected[:, block] & is_candidate & ~is_read[:, block]
                )
                scores[active, block] += (
                    query_weights[active].take(term_ranks, axis=1) @ weights
                )
                is_read[active, block] = True
                merged_scores = np.hstack([top_scores[active], scores[active, block]])
                top_scores[active] = np.partition(merged_scores, -k, axis=1)[:, -k:]

        min_scores = np.maximum(top_scores[:, 0] - tolerance, np.finfo(float).tiny)
        flat_indices = np.flatnonzero(
            (scores >= min_scores[:, None, None]) & is_read[:, :, None]
        )
        query_indices, positions = np.divmod(flat_indices, scores[0].size)
        rows = self._row_of_seat[positions]
        hit_scores = scores.ravel()[flat_indices]
        order = np.lexsort((rows, -hit_scores.round(DECIMALS), query_indices))
        top_k = order[
            np.arange(len(order)) - query_indices.searchsorted(query_indices) < k
        ]
        return TopKResult(
            query_indices[top_k], rows[top_k], hit_scores[top_k], int(is_read.sum())
        )

    def _scores_of_short_lists(self, queries: SparseRows) -> np.ndarray:
        """Compute partial scores from rare terms, indexed by query, block and offset in the block."""
        starts, positions, weights = self._short_lists
        lengths = starts[queries.terms + 1] - starts[queries.terms]
        postings = ranges(starts[queries.terms], lengths)
        shape = queries.count, len(self._blocks), self.block_rows
        flat_indices = (
            np.repeat(queries.rows * shape[1] * shape[2], lengths) + positions[postings]
        )
        products = np.repeat(queries.weights, lengths) * weights[postings]
        return (
            np.bincount(flat_indices, products, np.prod(shape))
            .astype(float, copy=False)
            .reshape(shape)
        )

    def _in_long_lists(self, vectors: SparseRows, num_terms: int) -> np.ndarray:
        """Return a dense matrix of the vectors' weights for the ``num_terms`` most frequent terms."""
        matrix = np.zeros((vectors.count, num_terms))
        ranks = self._rank_of_term[vectors.terms]
        is_common = ranks < num_terms
        matrix[vectors.rows[is_common], ranks[is_common]] = vectors.weights[is_common]
        return matrix

    @cached_property
    def _rank_of_term(self) -> np.ndarray:
        doc_frequencies = np.bincount(self.vectors.terms, minlength=self.vocabulary)
        return np.argsort(np.argsort(-doc_frequencies, kind="stable"))

    @cached_property
    def _row_of_seat(self) -> np.ndarray:
        features = self._in_long_lists(self.vectors, _SEATING_TERMS)
        features /= np.linalg.norm(features, axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )
        landmarks = likeness.order_landmarks(
            features[:: len(features) // _LANDMARKS + 1]
        )
        return np.argsort(
            likeness.nearest_landmark_indices(features, landmarks), kind="stable"
        )

    @property
    def _seats(self) -> np.ndarray:
        return np.argsort(self._row_of_seat)[self.vectors.rows]

    @cached_property
    def _short_lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Posting list offsets, reordered row positions and weights. Common terms have empty lists."""
        terms = self.vectors.terms
        rare_entries = np.flatnonzero(self._rank_of_term[terms] >= self.long_lists)
        postings = rare_entries[np.argsort(terms[rare_entries], kind="stable")]
        starts = lengths_to_offsets(
            np.bincount(terms[rare_entries], minlength=self.vocabulary)
        )
        return starts, self._seats[postings], self.vectors.weights[postings]

    @cached_property
    def _blocks(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each block, the ranks of the common terms it contains and a term-by-row weight matrix."""
        ranks = self._rank_of_term[self.vectors.terms]
        is_common = ranks < self.long_lists
        ranks = ranks[is_common]
        weights = self.vectors.weights[is_common]
        block_ids, offsets = np.divmod(self._seats[is_common], self.block_rows)
        blocks = []
        for block_id in range(-(-self.vectors.count // self.block_rows)):
            in_block = block_ids == block_id
            term_ranks, term_indices = np.unique(ranks[in_block], return_inverse=True)
            matrix = np.zeros((len(term_ranks), self.block_rows))
            matrix[term_indices, offsets[in_block]] = weights[in_block]
            blocks.append((term_ranks, matrix))
        return blocks

    @cached_property
    def _block_maxima(self) -> np.ndarray:
        maxima = np.zeros((self.long_lists, len(self._blocks)))
        for block, (term_ranks, weights) in enumerate(self._blocks):
            maxima[term_ranks, block] = weights.max(axis=1)
        return maxima
