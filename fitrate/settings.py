"""Run parameters, validated before any table is read."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from fitrate.terms import GRAINS, LEVELS, MODES, SEGMENT


def require_one_of(value: Any, allowed: tuple[str, ...], setting_name: str) -> None:
    """Raise ``ValueError`` if ``value`` is not in ``allowed``."""
    if value not in allowed:
        raise ValueError(
            f"unknown {setting_name} {value!r}; expected one of {', '.join(allowed)}"
        )


@dataclass(frozen=True)
class RunSettings:
    """Settings that control how rates are selected, adjusted and rolled up.

    Attributes:
        mode: ``lite`` moves dealers one quartile towards the best; ``maxi`` moves them to the best.
        brand: Brand written to every row of the audit log.
        threshold: Rates below this value are pooled at a coarser level.
        levels: The roll-up level for each grain.
        booster: Fractional increase applied to a dealer's own rates on a ``boost`` route.
        reducer: Fractional decrease applied to a dealer's own rates on a ``reduce`` route.
        segment_column: Name of the dealer segment column in the inputs and outputs.
    """

    mode: str
    brand: str
    threshold: float
    levels: Mapping[str, str]
    booster: float = 0.0
    reducer: float = 0.0
    segment_column: str = SEGMENT

    def __post_init__(self) -> None:
        require_one_of(self.mode, MODES, "mode")
        if not self.levels:
            raise ValueError("at least one grain needs a roll-up level")
        for grain, level in self.levels.items():
            require_one_of(grain, GRAINS, "grain")
            require_one_of(level, LEVELS, "roll-up level")
        for name in ("threshold", "booster", "reducer"):
            if not math.isfinite(getattr(self, name)):
                raise ValueError(f"{name} must be a finite number")

    @classmethod
    def from_parameters(cls, parameters: Mapping[str, Any]) -> RunSettings:
        """Build settings from the ``parameters`` section of a job file."""
        levels = dict(parameters["rule_aggregation"])
        threshold = levels.pop("aggregation_threshold")
        return cls(
            mode=parameters["mode"],
            brand=parameters["brand"],
            threshold=float(threshold),
            levels=levels,
            booster=float(parameters["q4_booster"]),
            reducer=float(parameters["q1_reducer"]),
            segment_column=parameters.get("cluster_col", SEGMENT),
        )
