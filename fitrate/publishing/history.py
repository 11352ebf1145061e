"""History of each dealer's recommended rates, stored as validity periods (SCD Type 2)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitrate.functions.months import shift_month
from fitrate.operators.best_rates import get_max_rate_percents
from fitrate.operators.tasks import get_partition_count
from fitrate.sources import schemas
from fitrate.sources.versioned import VERSION, Version, VersionedTable
from fitrate.terms import ACCESSORY, DEALER, MODEL, SERIES, TARGET_MONTH

logger = logging.getLogger(__name__)

PERIODS_SCHEMA = schemas.schema(
    series_name=schemas.TEXT,
    model_number=schemas.LONG,
    dealer_number_latest=schemas.LONG,
    accessory_code=schemas.TEXT,
    valid_from=schemas.INT,
    valid_to=schemas.INT,
    rate_percent=schemas.LONG,
    is_current=schemas.BOOLEAN,
)


def merge_periods(
    current_periods: DataFrame, recommendations: DataFrame, month: int
) -> DataFrame:
    """Extend or close ``current_periods`` and open new periods for ``month``.

    Both inputs are counted first, so they should be materialized. Each is then shuffled once.
    """
    rates = recommendations.filter(col(TARGET_MONTH) == month)
    num_partitions = get_partition_count(
        rates, max(rates.count(), current_periods.count())
    )
    current_periods, rates = (
        df.repartition(num_partitions, DEALER, SERIES, MODEL)
        for df in (current_periods, rates)
    )
    rate_percents = get_max_rate_percents(rates)
    new_periods = rate_percents.withColumns(
        {"valid_from": lit(month), "valid_to": lit(month)}
    )
    is_contiguous = col("valid_to") >= shift_month(lit(month), -1)
    return (
        current_periods.unionByName(new_periods, allowMissingColumns=True)
        .groupBy(
            DEALER,
            SERIES,
            MODEL,
            ACCESSORY,
            "rate_percent",
            is_contiguous.alias("adjoins"),
        )
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .withColumn("is_current", col("valid_to") == month)
        .select(*PERIODS_SCHEMA.names)
    )


class RateHistory:
    """A versioned table of rate validity periods.

    Each merge writes the periods it closed and those that are now current. Later merges never read
    or rewrite closed periods, so the cost of a merge does not grow with the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, PERIODS_SCHEMA, partition_by=["is_current"], rebalance=False
        )

    def merge(self, recommendations: DataFrame, month: int) -> None:
        """Merge the recommendations for one target month. Months must be merged in order.

        Merging the latest month again overwrites it. Earlier months are immutable.
        """
        versions_by_month = self._merges()
        if month < max(versions_by_month, default=month):
            if month not in versions_by_month:
                raise ValueError(f"cannot merge {month} after {max(versions_by_month)}")
            logger.warning("%s is final in the history and stays as it is", month)
            return
        prior_versions = [
            version
            for merged_month, version in versions_by_month.items()
            if merged_month < month
        ]
        current_periods = self._table.read_versions(prior_versions[-1:]).filter(
            "is_current"
        )
        self._table.add(
            merge_periods(current_periods, recommendations, month), batch=month
        )

    def read(self) -> DataFrame:
        """Read all periods, both closed and current."""
        versions = list(self._merges().values())
        is_latest_version = col(VERSION) == (versions[-1].number if versions else 0)
        periods = self._table.read_versions(versions)
        return periods.filter(is_latest_version | ~col("is_current")).drop(VERSION)

    def _merges(self) -> dict[int, Version]:
        return {version.batch: version for version in self._table.versions()}
