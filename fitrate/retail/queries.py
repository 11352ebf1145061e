"""Retail feed queries, using the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fitrate.retail.bundles import find_frequent_bundles
from fitrate.sources import schemas
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import materialize, create_scratch_folder
from fitrate.sources.small_tables import collect_distinct_months
from fitrate.sources.versioned import VersionedTable
from fitrate.terms import DEALER, MODEL, QUARTILE, SEGMENT, SERIES, UNIT_KEY
