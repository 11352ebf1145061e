"""Score toxicity with a k-nearest-neighbour classifier that returns the neighbours as evidence.

Texts are represented as TF-IDF vectors over all their words, and each neighbour's vote is weighted
by its exact cosine similarity squared. Votes are calibrated by isotonic regression on a held-out
set that is used for nothing else.

A few abusive words would barely affect the cosine similarity of two long texts, so each term is
also weighted by ``(1 + lift ** 2) / 2``. A term's *lift* is the ratio of the observed to the
expected number of toxic examples containing it, with add-one smoothing. The weight is about 1 for
a neutral or rare term and never below 0.5, so no term is dropped. Document frequencies are
computed over the whole corpus.

The kNN examples are a bounded sample, so their index is broadcast and texts are scored map-side,
without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, pmod, xxhash64

from fitrate.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_row_indices,
    find_sorted_indices,
)
from fitrate.llm.batches import Columns, sum_over_slices, with_computed_columns
from fitrate.llm.calibration import Calibration, fit_isotonic
from fitrate.llm.inverted_index import InvertedIndex, SparseRows
from fitrate.llm.tables import (
    bounded_sample,
    broadcast_if_small,
    select_id_and_text,
    mean_label_per_document,
)
from fitrate.llm.words import split_terms
from fitrate.operators.large_groups import top_n_per_group
from fitrate.sources.scratch import materialize, scratch_scope
from fitrate.sources.small_tables import create_literal_table

# Weight of a constant non-toxic pseudo-vote, which limits the impact of a few distant neighbours.
UNCERTAINTY_MARGIN = 0.1
# Weight of the raw vote in the score, which preserves the ranking where the calibration is flat.
VOTE_WEIGHT = 0.01

_CALIBRATION_FOLDS = 5
# Pseudo-examples whose label equals their vote. They act as a prior where real data is sparse.
_PRIOR_VOTES = (0.0, 0.25, 0.5, 0.75, 1.0)
_PREDICTION_SCHEMA = (
    "evidence array<struct<example_id: long, cosine: double, label: double>>, "
    "vote double, score double"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. One
    fifth are held out for calibration, and the rest are used to compute term weights. The kNN
    examples are drawn from the latter, alternating between toxic and non-toxic, until their count
    reaches ``max_voters`` or their total text size reaches ``max_voter_bytes``.
    """

    neighbours: int = 15
    max_examples: int = 50_000
    max_voters: int = 8192
    max_voter_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class TermWeights:
    """The sorted hashes of the kNN examples' ``terms``, with their weights in ``factors``.

    ``factors`` has one extra, final entry for out-of-vocabulary words: the weight of a neutral
    term with a document frequency of 1.
    """

    terms: np.ndarray
    factors: np.ndarray

    def unit_vectors(self, term_counts: SparseRows) -> SparseRows:
        """Convert term counts to L2-normalized weights. Unknown terms only affect the norm."""
        term_indices = find_sorted_indices(self.terms, term_counts.terms)
        weights = (1 + np.log(term_counts.weights)) * self.factors[term_indices]
        weights /= np.sqrt(np.bincount(term_counts.rows, weights**2))[term_counts.rows]
        in_vocab = term_indices >= 0
        return SparseRows(
            term_counts.rows[in_vocab],
            term_indices[in_vocab],
            weights[in_vocab],
            term_counts.count,
        )


@dataclass(frozen=True)
class KnnExamples:
    """The labelled examples indexed for nearest-neighbour search, sorted by ``ids``."""

    ids: np.ndarray
    labels: np.ndarray
    space: TermWeights
    index: InvertedIndex


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose only input is the document text."""

    voters: Broadcast[KnnExamples]
    neighbours: int
    calibration: Calibration = Calibration((0.0, 1.0), (0.0, 1.0))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``evidence``, ``vote`` and a ``score`` in [0, 1] for each input row.

        ``evidence`` lists the nearest neighbours (``example_id``, ``cosine``, ``label``), with ties
        broken by the smaller id. It is empty only if the text shares no word with any kNN example
        (e.g. null or empty text), in which case the row gets the lowest score. Null and duplicate
        ids are passed through unchanged. Each text, whatever its length, is scored in a single
        task and needs about 15 times its size in memory.
        """
        return self._judged(select_id_and_text(documents))

    def _judged(self, df: DataFrame) -> DataFrame:
        def predict_batch(texts: pa.Array) -> Columns:
            examples = self.voters.value
            vectors = examples.space.unit_vectors(_word_counts(texts))
            query_indices, neighbour_indices, cosines, _ = examples.index.top_rows(
                vectors, self.neighbours
            )
            labels = examples.labels[neighbour_indices]
            num_texts = len(texts)
            total_weights = (
                np.bincount(query_indices, cosines**2, num_texts) + UNCERTAINTY_MARGIN
            )
            votes = (
                np.bincount(query_indices, cosines**2 * labels, num_texts)
                / total_weights
            )
            fields = {
                "example_id": examples.ids[neighbour_indices],
                "cosine": cosines,
                "label": labels,
            }
            evidence = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            scores = (1 - VOTE_WEIGHT) * self.calibration(votes) + VOTE_WEIGHT * votes
            return [
                to_list_array(
                    evidence, np.bincount(query_indices, minlength=num_texts)
                ),
                votes,
                scores,
            ]

        return with_computed_columns(
            df, ["text"], predict_batch, _PREDICTION_SCHEMA
        ).drop("text")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a 0/1 ``label_col`` in ``labels``.

    Null labels and ids are ignored. Identical texts are deduplicated into one example with their
    mean label and smallest id. If there are no toxic examples, every score is 0.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        examples = _build_examples(
            documents, mean_label_per_document(labels, label_col), settings
        )
        train_df = examples.filter(~is_calibration_example(settings))
        knn_ids, knn_labels, term_counts = _collect_knn_examples(
            _select_knn_examples(train_df, settings)
        )
        term_weights = _compute_term_weights(
            np.unique(term_counts.terms), train_df, documents
        )
        index = InvertedIndex(
            term_weights.unit_vectors(term_counts), len(term_weights.terms)
        )
        broadcast_examples = spark.sparkContext.broadcast(
            KnnExamples(knn_ids, knn_labels, term_weights, index)
        )
        model = ToxicityModel(broadcast_examples, settings.neighbours)

        calibration_df = examples.filter(is_calibration_example(settings)).select(
            "label", "text"
        )
        votes = model._judged(calibration_df).select(col("vote").alias("raw"), "label")
        prior = create_literal_table(
            spark, zip(_PRIOR_VOTES, _PRIOR_VOTES), votes.schema
        )
        return replace(model, calibration=fit_isotonic(votes.union(prior), default=0.0))


def is_calibration_example(settings: ToxicitySettings) -> Column:
    """Return whether a row's ``doc_id`` is held out from training for calibration."""
    return pmod(xxhash64(lit(settings.seed + 1), "doc_id"), _CALIBRATION_FOLDS) == 0


def _word_counts(texts: pa.Array) -> SparseRows:
    """Return the term frequencies of each text, keyed by word hash."""
    words = split_terms(texts)
    hashes, term_indices = np.unique(words.hashes(), return_inverse=True)
    packed_keys, counts = np.unique(
        lengths_to_row_indices(words.per_text) << 32 | term_indices, return_counts=True
    )
    return SparseRows(
        packed_keys >> 32, hashes[packed_keys & 0xFFFFFFFF], counts, len(texts)
    )


def _build_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    sample = bounded_sample(labels, settings.max_examples, col("doc_id"), settings.seed)
    texts = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    labelled = texts.join(broadcast_if_small(materialize(sample, "labels")), "doc_id")
    deduplicated = labelled.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"),
        avg("label").alias("label"),
        F.max(octet_length("text")).alias("bytes"),
    )
    example_metadata = broadcast_if_small(materialize(deduplicated, "examples"))
    with_texts = texts.join(example_metadata, ["doc_id", "text_hash"])
    return materialize(
        top_n_per_group(with_texts, ["text_hash"], ["doc_id"], 1), "examples"
    )


def _select_knn_examples(train_df: DataFrame, settings: ToxicitySettings) -> DataFrame:
    sort_key = xxhash64(lit(settings.seed + 2), "text_hash")
    candidates = sorted(
        train_df.select(sort_key, "text_hash", "label", "bytes").collect()
    )
    by_class = (
        [row for row in candidates if (row.label >= 0.5) == is_toxic]
        for is_toxic in (True, False)
    )
    selected = []
    remaining_bytes = settings.max_voter_bytes
    for row in filter(None, chain.from_iterable(zip_longest(*by_class))):
        if row.bytes <= remaining_bytes and len(selected) < settings.max_voters:
            selected.append([row.text_hash])
            remaining_bytes -= row.bytes
    selected_hashes = create_literal_table(
        train_df.sparkSession, selected, train_df.select("text_hash").schema
    )
    return train_df.join(broadcast(selected_hashes), "text_hash")


def _collect_knn_examples(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the ids, labels and term counts of the kNN examples to the driver."""

    def count_words(texts: pa.Array) -> Columns:
        text_indices, terms, counts, num_texts = _word_counts(texts)
        terms_per_text = np.bincount(text_indices, minlength=num_texts)
        return [
            to_list_array(terms.view(np.int64), terms_per_text),
            to_list_array(counts, terms_per_text),
        ]

    with_counts = with_computed_columns(
        examples, ["text"], count_words, "terms array<long>, counts array<int>"
    )
    table = with_counts.drop("text").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    (terms, terms_per_text), (counts, _) = from_list_array(
        table["terms"]
    ), from_list_array(table["counts"])
    vectors = SparseRows(
        lengths_to_row_indices(terms_per_text),
        terms.view(np.uint64),
        counts,
        table.num_rows,
    )
    return table["doc_id"].to_numpy(), table["label"].to_numpy(), vectors


def _compute_term_weights(
    terms: np.ndarray, train_df: DataFrame, documents: DataFrame
) -> TermWeights:
    """Weight each term by its IDF over all documents and its lift in the training set."""
    broadcast_terms = documents.sparkSession.sparkContext.broadcast(terms)

    def sum_by_term(df: DataFrame, *value_cols: Column) -> np.ndarray:
        """Sum each column over the rows containing each term; the last entry sums all rows."""

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            text_indices, hashes, *_ = _word_counts(batch["text"])
            term_indices = find_sorted_indices(broadcast_terms.value, hashes)
            text_indices, term_indices, num_terms = (
                text_indices[term_indices >= 0],
                term_indices[term_indices >= 0],
                len(broadcast_terms.value),
            )
            columns = (column.to_numpy() for column in batch.columns[1:])
            return np.array(
                [
                    np.r_[
                        np.bincount(term_indices, c[text_indices], num_terms), c.sum()
                    ]
                    for c in columns
                ]
            )

        shape = len(value_cols), len(terms) + 1
        return sum_over_slices(df.select("text", *value_cols), sum_batch, shape)

    one = lit(1.0).alias("one")
    (doc_freqs,) = sum_by_term(select_id_and_text(documents), one)
    train_freqs, toxic_freqs = sum_by_term(train_df, one, col("label"))
    broadcast_terms.unpersist()
    idf = 1 + np.log((1 + max(doc_freqs[-1], 1)) / (1 + np.append(doc_freqs[:-1], 1)))
    lift = (toxic_freqs + 1) / (
        train_freqs * toxic_freqs[-1] / max(train_freqs[-1], 1) + 1
    )
    return TermWeights(terms, idf * (1 + lift**2) / 2)
