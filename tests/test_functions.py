"""Test edge cases of the column expressions."""

import pytest
from pyspark.sql.functions import lit

from fitrate.functions import classes, rates
from tests.builders import NAN


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="double"):
        columns = [column_fn(lit(value).cast(data_type)) for value in values]
        return list(spark.range(1).select(*columns).first())

    return evaluate


def test_boost_rate_caps_at_one_and_has_no_floor(apply):
    boosted = apply(lambda rate: rates.boost_rate(rate, 1.2), [0.1, 0.5, -1.0, None])
    assert boosted == pytest.approx([0.22, 1.0, -2.2, 1.0])


def test_reduce_rate_floors_at_zero_and_has_no_cap(apply):
    assert apply(lambda rate: rates.reduce_rate(rate, 0.5), [4.0, None]) == [2.0, 0.0]
    assert apply(lambda rate: rates.reduce_rate(rate, 1.2), [0.5]) == [0.0]


def test_safe_rate_returns_zero_for_zero_denominator(apply):
    assert apply(lambda sold: rates.safe_rate(sold, lit(0)), [0, 3, None], "long") == [
        0,
        0,
        0,
    ]
    assert apply(lambda sold: rates.safe_rate(sold, lit(2)), [3], "long") == [1.5]


def test_converts_nan_to_null(apply):
    assert apply(rates.nan_to_null, [NAN, None, 0.0]) == [None, None, 0.0]


def test_rate_percent_rounds_half_up_despite_floating_point_error(apply):
    assert apply(rates.rate_percent, [0.145, 0.285, 0.0049, 1.5]) == [15, 29, 0, 150]


def test_collapse_correlation_requires_exact_match_for_positive_group(apply):
    categories = ["None", "Positive", "Negative", "NONE", None]
    collapsed = apply(classes.collapse_correlation, categories, "string")
    assert collapsed == ["None/Positive"] * 2 + ["Negative"] * 3
