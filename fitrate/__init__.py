"""Recommend accessory installation rates for vehicle dealers."""

from fitrate.errors import MissingColumnError, RowCountError
from fitrate.plans.recommend import RunPlan
from fitrate.settings import RunSettings
from fitrate.sources.catalog import TableEntry
from fitrate.sources.inputs import Inputs

__all__ = [
    "Inputs",
    "MissingColumnError",
    "RowCountError",
    "RunPlan",
    "RunSettings",
    "TableEntry",
]
