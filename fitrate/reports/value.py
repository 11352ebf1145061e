"""Estimate the value of a run before release, using historical list prices and install rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    try_element_at,
    when,
)

from fitrate.functions.totals import total
from fitrate.operators.best_rates import (
    RATE_COLUMNS,
    get_max_rates,
    join_on_dealer_product,
)
from fitrate.operators.joins import join_on
from fitrate.retail.renumbering import with_latest_number
from fitrate.retail.vehicles import fitting_profiles, standing_reports
from fitrate.sources.scratch import materialize
from fitrate.sources.small_tables import broadcast_settings
from fitrate.terms import (
    ACCESSORY,
    BUSINESS_MONTH,
    DEALER_PRODUCT_KEY,
    DISTRICT_KEY,
    RATE,
    TARGET_MONTH,
    UNIT_KEY,
    WEIGHT,
)

VALUE_INPUT_COLUMNS = (*RATE_COLUMNS, WEIGHT, *DISTRICT_KEY)


def compute_value_by_district(
    recommendations: DataFrame,
    reports: DataFrame,
    dealer_mapping: DataFrame,
    target_months: Sequence[int],
) -> DataFrame:
    """Compute the list-price value of recommended and historical rates per unit and district.

    A rate is priced if, before the target month, its accessory was sold with the series and its
    dealer sold the product. Only priced rates contribute to the two totals.

    Args:
        recommendations: The run's final recommendations.
        reports: The retail feed.
        dealer_mapping: Mapping from each former dealer number to the latest one.
        target_months: The run's target months.
    """
    sold_vehicles = standing_reports(reports.withColumn("listed", col("accessories")))
    sold_vehicles = sold_vehicles.dropna(subset="listed").drop(
        "report_id", "vehicle_id", "sold_at", "reported_at"
    )
    later_months = F.filter(
        lit(list(target_months)).cast("array<int>"), lambda m: m > col(BUSINESS_MONTH)
    )
    history = materialize(sold_vehicles, "vehicles").withColumn(
        TARGET_MONTH, explode(later_months)
    )

    line_items = history.select(*UNIT_KEY, inline("listed"))
    prices = line_items.groupBy(*UNIT_KEY, ACCESSORY).agg(
        avg("msrp_cents").alias("price")
    )
    sales = fitting_profiles(
        with_latest_number(history, dealer_mapping), DEALER_PRODUCT_KEY
    )
    rates = join_on_dealer_product(
        get_max_rates(recommendations, WEIGHT, *DISTRICT_KEY), sales, "left"
    )
    prices = broadcast_settings(materialize(prices, "prices"))
    rates = join_on(rates, prices, [*UNIT_KEY, ACCESSORY], "left")

    installs = coalesce(try_element_at("fitted", col(ACCESSORY)), lit(0))
    is_priced = col("price").isNotNull() & col("vehicles").isNotNull()
    rate_exprs = {
        "recommended_cents": col(RATE),
        "past_cents": installs / col("vehicles"),
    }
    return rates.groupBy(*UNIT_KEY, *DISTRICT_KEY).agg(
        count_if(is_priced).alias("priced_rates"),
        count_if(~is_priced).alias("unpriced_rates"),
        *(
            total(when(is_priced, rate * col(WEIGHT) * col("price"))).alias(name)
            for name, rate in rate_exprs.items()
        ),
    )
