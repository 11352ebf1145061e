"""Isotonic calibration: turn a classifier's raw scores into probabilities."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, greatest, least, lit

_BINS_PER_UNIT = 1024
_LOWEST, _HIGHEST = -1.0, 2.0


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear function that is constant beyond its outer knots."""

    knots: tuple[float, ...]
    probabilities: tuple[float, ...]

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.interp(raw_scores, self.knots, self.probabilities)


def pool_adjacent_violators(bins: Iterable[tuple[float, float, float]]) -> Calibration:
    """Fit a calibration to (row count, score sum, label sum) bins in ascending score order.

    Each pool becomes a knot at its mean score, so that interpolation preserves the order of
    scores between two pools.
    """
    pools: list[np.ndarray] = []
    for totals in bins:
        pool = np.array(totals, float)
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return Calibration(
        tuple(score_sums / counts), tuple((label_sums / counts).clip(0, 1))
    )


def fit_isotonic(scored_df: DataFrame, default: float) -> Calibration:
    """Fit an isotonic regression of ``label`` on the ``raw`` score (roughly 0 to 1).

    Empty input gives a calibration that always returns ``default``. Rows are aggregated into a
    fixed number of narrow bins, and only the bins are collected to the driver.
    """
    clamped_score = least(greatest("raw", lit(_LOWEST)), lit(_HIGHEST))
    by_bin = scored_df.groupBy(floor(clamped_score * _BINS_PER_UNIT))
    bins = sorted(
        by_bin.agg(count("*"), F.sum(clamped_score), F.sum("label")).collect()
    )
    if not bins:
        return Calibration((0.0,), (default,))
    return pool_adjacent_violators(row[1:] for row in bins)
