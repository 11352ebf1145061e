"""Validate models against brute-force results and holdout data, and check for target leakage."""

import numpy as np
import pandas as pd
import pytest

from fitrate.learning import queries
from fitrate.learning.rates import predict_new_product_rates
from fitrate.sources.sql import DEALER_RULES
from fitrate.terms import ACCESSORY, DEALER, RATE
from tests.builders import MONTH, NAN, multiset, report, row, collect_multiset, table
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def profiles(data_dir):
    rules = run_sql(DEALER_RULES, data_dir).to_pandas()
    return rules.pivot_table(index=DEALER, columns=ACCESSORY, values=RATE)


def assert_neighbor_recall(peers, dealers, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosine_sim = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosine_sim, -np.inf)
    assert collect_multiset(peers, "dealer place") == multiset(
        *((d, r) for d in dealers for r in range(1, 6))
    )
    assert len(collect_multiset(peers, "dealer peer_dealer")) == len(peers)

    dealer, rank, peer, similarity = map(np.array, zip(*sorted(peers)))
    dealer_idx = np.searchsorted(dealers, dealer)
    peer_idx = np.searchsorted(dealers, peer)
    assert similarity == pytest.approx(cosine_sim[dealer_idx, peer_idx])
    assert (np.diff(similarity.reshape(-1, 5)) <= 0).all()
    assert np.mean(similarity >= np.sort(cosine_sim)[dealer_idx, -rank] - 0.02) >= 0.9


def squared_errors(predictions, weight=1):
    return [
        (weight * (predictions[column] - predictions.actual_rate) ** 2).sum()
        for column in ("predicted_rate", "baseline_rate")
    ]


def test_new_product_predictions_outperform_baseline(spark, data_dir):
    result = queries.predict_missing_rates(spark, data_dir).toPandas()
    model_sse, baseline_sse = squared_errors(result)
    assert result.predicted_rate.between(0, 1).all()
    assert model_sse**0.5 <= 0.9 * baseline_sse**0.5


def test_new_product_predictions_have_no_target_leakage(spark):
    history = [row(rate=0.2), row(rate=0.4), row(rate=NAN), row(code="BB", rate=0.5)]
    latest = [row(), row(dealer=2, rate=0.0), row(dealer=3, rate=3.0), row(code="CC")]
    rules = table(
        spark, "dealer_rules", history + [r | row(month=MONTH + 1) for r in latest]
    )
    result = predict_new_product_rates(rules.replace(NAN, None))
    assert collect_multiset(
        result, "dealer code actual_rate baseline_rate predicted_rate"
    ) == multiset(
        (2, "AA", 0.0, 0.3, 0.3), (3, "AA", 3.0, 0.3, 0.3), (1, "CC", 0.1, 0.4, 0.4)
    )
