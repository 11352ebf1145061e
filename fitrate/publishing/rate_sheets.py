"""Build one nested record per dealer, product and month for dealer ordering systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, transform, when
from pyspark.sql.types import ArrayType

from fitrate.operators.best_rates import RATE_COLUMNS, get_max_rate_percents
from fitrate.operators.lookups import join_dealer_aggregate
from fitrate.sources import schemas
from fitrate.sources.versioned import VersionedTable
from fitrate.terms import (
    ACCESSORY,
    DEALER,
    DEALER_PRODUCT_KEY,
    DISTRICT_KEY,
    TARGET_MONTH,
    USES_FALLBACK,
)

SHEET_INPUT_COLUMNS = (*RATE_COLUMNS, USES_FALLBACK)

RATE_SHEETS_SCHEMA = schemas.schema(
    *schemas.RUN_MANIFEST,
    *schemas.schema(model_number=schemas.LONG),
    *schemas.DEALER_GEOGRAPHY,
    accessories=ArrayType(
        schemas.schema(accessory_code=schemas.TEXT, rate_percent=schemas.LONG)
    ),
    uses_fallback=schemas.BOOLEAN,
)


def rate_sheets(recommendations: DataFrame, geography: DataFrame) -> DataFrame:
    """List accessories with a rate of at least 1% per dealer and product, highest rate first."""
    percent = col("rate_percent")
    sort_key = when(percent >= 1, struct((-percent).alias("descending"), ACCESSORY))
    accessories = transform(
        sort_array(collect_list(sort_key)),
        lambda item: struct(
            item[ACCESSORY].alias(ACCESSORY),
            (-item["descending"]).alias("rate_percent"),
        ),
    )
    flagged = recommendations.withColumn("uses_fallback", col(USES_FALLBACK) == "Yes")
    sheets = (
        get_max_rate_percents(flagged, "uses_fallback")
        .groupBy(*DEALER_PRODUCT_KEY)
        .agg(
            accessories.alias("accessories"),
            F.max("uses_fallback").alias("uses_fallback"),
        )
    )
    min_address = F.min(struct(*DISTRICT_KEY, "dealer_name")).alias("address")
    addresses = geography.groupBy(DEALER).agg(min_address).select(DEALER, "address.*")
    return join_dealer_aggregate(sheets, addresses).select(*RATE_SHEETS_SCHEMA.names)


def get_rate_sheets_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the rate sheets table at ``path``: JSON Lines partitioned by target month and region.

    Ordering systems look up the current data directory in the latest file under ``_manifests``.
    """
    partition_columns = (TARGET_MONTH, "region_code")
    return VersionedTable(
        spark, path, RATE_SHEETS_SCHEMA, partition_by=partition_columns, format="json"
    )


def publish_rate_sheets(
    recommendations: DataFrame, geography: DataFrame, path: str
) -> DataFrame:
    """Overwrite the rate sheets table at ``path`` and read back the published rows."""
    table = get_rate_sheets_table(recommendations.sparkSession, path)
    table.replace(rate_sheets(recommendations, geography))
    return table.read()
