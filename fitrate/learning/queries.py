"""Train and apply each model on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitrate.learning.peers import find_nearest_peers
from fitrate.learning.rates import forecast_install_rates, predict_new_product_rates
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import materialize, create_scratch_folder
from fitrate.sources.versioned import VersionedTable
from fitrate.terms import DEALER, RATE, SEGMENT


def predict_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dealer-specific rates for products where a dealer has no prior rule."""
    return predict_new_product_rates(
        Inputs.from_folder(spark, data_dir)["dealer_rules"]
    )
