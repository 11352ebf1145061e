"""Tests for parsing and construction-time validation of run settings."""

import pytest

from fitrate import RunSettings
from tests.builders import NAN, settings


def test_from_parameters_preserves_values_including_factors_above_one():
    parameters = {
        "mode": "lite",
        "brand": "Acme",
        "q4_booster": "1.2",
        "q1_reducer": 0.8,
        "cluster_col": "segment",
        "rule_aggregation": {"series": "district-grain", "aggregation_threshold": 0.5},
    }
    expected = RunSettings(
        "lite", "Acme", 0.5, {"series": "district-grain"}, 1.2, 0.8, "segment"
    )
    assert RunSettings.from_parameters(parameters) == expected


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"mode": "midi"}, "unknown mode"),
        ({"levels": {"trim": "district-grain"}}, "unknown grain"),
        ({"levels": {"series": "nation"}}, "unknown roll-up level"),
        ({"levels": {}}, "at least one grain"),
        ({"threshold": NAN}, "finite"),
    ],
)
def test_invalid_settings_are_rejected(change, message):
    with pytest.raises(ValueError, match=message):
        settings(**change)
