"""Queries that publish the results of a standard run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitrate.operators.best_rates import RATE_COLUMNS
from fitrate.presets import build_standard_plan
from fitrate.publishing.fitments import plan_fitments
from fitrate.publishing.history import RateHistory
from fitrate.publishing.orders import ORDER_INPUT_COLUMNS, compute_order_quantities
from fitrate.publishing.rate_sheets import SHEET_INPUT_COLUMNS, publish_rate_sheets
from fitrate.session import run_concurrently
from fitrate.sources.scratch import materialize, create_scratch_folder
from fitrate.sources.small_tables import collect_distinct_months
from fitrate.terms import BUSINESS_MONTH, TARGET_MONTH


def dealer_rate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON rate sheet per dealer, product and month, and read the sheets back."""
    plan = build_standard_plan(spark, data_dir)
    geography = plan.inputs["dealer_geography"]
    path = create_scratch_folder(spark, "rate-sheets")
    return publish_rate_sheets(
        plan.gathered_recommendations(SHEET_INPUT_COLUMNS), geography, path
    )


def recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the run's months into the history in order and return each rate's validity periods."""
    rates = build_standard_plan(spark, data_dir).recommendations(RATE_COLUMNS)
    recommendations = materialize(rates, "rates")
    history = RateHistory(spark, create_scratch_folder(spark, "rate-history"))
    for month in collect_distinct_months(recommendations, col(TARGET_MONTH)):
        history.merge(recommendations, month)
    return history.read()


def accessory_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integer order quantities per dealer that sum to each district's demand, rounded up."""
    return compute_order_quantities(
        build_standard_plan(spark, data_dir).gathered_recommendations(
            ORDER_INPUT_COLUMNS
        )
    )
