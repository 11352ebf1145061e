"""What this package's queries return, in DuckDB's SQL. The tests compare the two."""

from fitrate.operators.sql import LITE_CELLS, NEW_MODELS, COARSEST_POOL_KEY, cells
from fitrate.plans.sql import LITE_DEALER_RATES
from fitrate.sources.sql import (
    ACCESSORIES_SOLD,
    ALLOCATIONS,
    CELL_KEY,
    DEALER,
    DEALER_PRODUCT_KEY,
    DEALER_RULES,
    DISTRICT_KEY,
    PEER_RULES,
    PRODUCT_KEY,
    RATE,
    RULE_SET_KEY,
    RUN_ALLOCATIONS,
    RUN_UNITS,
    TAGGED_RULES,
    UNIT_KEY,
    VEHICLES_SOLD,
    null_safe_equals,
)


def _unit_row_count_sql(table: str) -> str:
    return (
        f"(SELECT count(*) FROM {table} t WHERE {null_safe_equals('t', 'u', UNIT_KEY)})"
    )


UNIT_READINESS = f"""
SELECT {UNIT_KEY}, {_unit_row_count_sql("run_manifest")} AS times_listed, grain,
    {_unit_row_count_sql("allocations")} AS allocation_rows,
    {_unit_row_count_sql("peer_rules")} AS peer_rule_rows,
    {_unit_row_count_sql("dealer_rules")} AS dealer_rule_rows,
    {_unit_row_count_sql("sales_history")} AS sales_rows,
    (SELECT count(*)::INT FROM (
        SELECT rule_kind, source_quartile FROM rule_routes
        EXCEPT
        SELECT rule_kind, source_quartile FROM ({TAGGED_RULES}) r WHERE {null_safe_equals("r", "u", UNIT_KEY)})
    ) AS empty_rule_sets,
    CASE WHEN {_unit_row_count_sql("run_manifest")} = 0 THEN 'not listed'
        WHEN grain IS NULL THEN 'no grain'
        WHEN grain NOT IN ('series', 'model', 'grade') THEN 'unknown grain'
        WHEN {_unit_row_count_sql("allocations")} = 0 THEN 'nothing allocated'
        ELSE 'ready' END AS status
FROM (SELECT {UNIT_KEY} FROM run_manifest UNION SELECT {UNIT_KEY} FROM allocations) u
LEFT JOIN series_settings USING (series_name)"""

SKIPPED_ALLOCATIONS = f"""
SELECT a.*, CASE
    WHEN grain IS NULL THEN 'unit not run'
    WHEN label IS NULL THEN 'no segment'
    WHEN model_number IS NULL AND grain <> 'series' THEN 'no model'
    WHEN correlation_category IN ('Positive', 'Negative', 'None') IS NOT TRUE
        THEN 'unknown correlation'
    WHEN quartile IN ('lowest', 'low', 'medium', 'high', 'Grain not enough dealers') IS NOT TRUE
        THEN 'unknown quartile' END AS reason
FROM ({ALLOCATIONS}) a LEFT JOIN ({RUN_UNITS}) USING ({UNIT_KEY}) WHERE reason IS NOT NULL"""

INVALID_GEOGRAPHY = f"""
SELECT {UNIT_KEY}, {DEALER},
    CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated' WHEN d = 0 THEN 'incomplete' END
        AS problem,
    coalesce(n, 0) AS geography_rows, coalesce(d, 0) AS districts, count(*) AS allocation_rows
FROM ({RUN_ALLOCATIONS})
LEFT JOIN (
    SELECT {DEALER}, count(*) AS n, count(DISTINCT region_code || '/' || district_code) AS d
    FROM dealer_geography GROUP BY ALL) USING ({DEALER})
WHERE problem IS NOT NULL GROUP BY ALL"""

JOIN_ROW_COUNTS = f"""
WITH rates AS ({LITE_DEALER_RATES}),
with_sales AS (
    SELECT r.* FROM rates r LEFT JOIN sales_history s ON {null_safe_equals("r", "s", DEALER_PRODUCT_KEY)}),
steps AS (
    SELECT {UNIT_KEY}, 0 AS step, false AS unplaced FROM ({RUN_UNITS})
    UNION ALL SELECT {UNIT_KEY}, 1, false FROM rates
    UNION ALL SELECT {UNIT_KEY}, 2, false FROM with_sales
    UNION ALL SELECT {UNIT_KEY}, 3, region_code IS NULL OR district_code IS NULL
    FROM with_sales LEFT JOIN dealer_geography USING ({DEALER}))
SELECT {UNIT_KEY}, count(*) FILTER (step = 1) AS rows_in, count(*) FILTER (step = 2) AS rows_with_sales,
    count(*) FILTER (step = 3) AS rows_with_geography,
    count(*) FILTER (unplaced) AS rows_without_district,
    rows_with_geography = rows_in AND rows_without_district = 0 AS conserved
FROM steps GROUP BY {UNIT_KEY}"""

MODEL_GAPS = f"""
SELECT {PRODUCT_KEY}, min(kind) AS gap, count(DISTINCT {DEALER}) AS dealers,
    coalesce(model_number IN ({NEW_MODELS}), false) AS logged_as_new
FROM (
    SELECT {DEALER_PRODUCT_KEY}, 'new model' AS kind FROM allocations
    UNION ALL
    SELECT {DEALER_PRODUCT_KEY}, 'not allocated' FROM sales_history WHERE quantity_retail_grain > 0)
JOIN ({RUN_UNITS}) USING ({UNIT_KEY})
WHERE grain <> 'series' AND model_number IS NOT NULL
GROUP BY {PRODUCT_KEY} HAVING count(DISTINCT kind) = 1"""

CELL_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{mode}' AS rule_mode, {CELL_KEY}, rule_kind, source_quartile, adjustment, tier,
        allocation_rows, dealers, first_month
    FROM ({cells(mode)})"""
    for mode in ("lite", "maxi")
)

UNSERVED_DEALERS = f"""
SELECT {CELL_KEY}, {DEALER}, if(tier = 3, 'empty rule set', 'no own rule') AS reason,
    count(*) AS allocation_rows, min(business_month) AS first_month,
    coalesce(bool_or(no_quartile_new_grain = 'Yes'), false) AS new_grain
FROM (
    SELECT a.*, rule_kind, source_quartile, tier
    FROM allocations a JOIN ({LITE_CELLS}) c ON {null_safe_equals("a", "c", CELL_KEY)}) m
ANTI JOIN ({TAGGED_RULES}) r ON {null_safe_equals("m", "r", f"{RULE_SET_KEY}, label, model_number, {DEALER}")}
WHERE tier = 3 OR tier = 0 AND rule_kind = 'dealer' GROUP BY ALL"""

RULE_SET_PROFILE = f"""
WITH rules AS ({TAGGED_RULES})
SELECT {RULE_SET_KEY}, count(*) AS rule_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rules) r
        WHERE {null_safe_equals("r", "s", RULE_SET_KEY)}) AS repeated_rows,
    (SELECT count(*) FROM (
        SELECT 1 FROM rules r WHERE {null_safe_equals("r", "s", RULE_SET_KEY)}
        GROUP BY label, model_number, accessory_code, {DEALER}
        HAVING count(DISTINCT [{RATE}]) > 1)) AS conflicting_keys,
    count(*) FILTER ({RATE} IS NULL) AS missing_rates,
    count(*) FILTER ({RATE} < 0 OR {RATE} > 1) AS rates_out_of_range,
    count(*) FILTER ({VEHICLES_SOLD} IS NULL OR {ACCESSORIES_SOLD} IS NULL) AS missing_quantities,
    count(DISTINCT label) - count(DISTINCT label) FILTER ({VEHICLES_SOLD} > 0) AS unusable_pools
FROM rules s GROUP BY {RULE_SET_KEY}"""

STALE_DEALER_RULES = f"""
SELECT a.*, r.label AS rule_label, r.quartile AS rule_quartile,
    r.correlation_category AS rule_correlation_category,
    concat_ws(',', if({null_safe_equals("a", "r", "label")}, NULL, 'label'),
        if({null_safe_equals("a", "r", "quartile")}, NULL, 'quartile'),
        if({null_safe_equals("a", "r", "correlation_category")}, NULL, 'correlation')) AS differences,
    count(*) AS rule_rows
FROM (SELECT DISTINCT {DEALER_PRODUCT_KEY}, label, quartile, correlation_category FROM allocations) a
JOIN dealer_rules r ON {null_safe_equals("a", "r", DEALER_PRODUCT_KEY)}
WHERE differences <> '' GROUP BY ALL"""

RATE_OUTLIERS = f"""
WITH rates AS (
    SELECT {DEALER_PRODUCT_KEY}, accessory_code, {DISTRICT_KEY}, max({RATE}) AS {RATE}
    FROM ({DEALER_RULES})
    JOIN (FROM dealer_geography QUALIFY count(*) OVER (PARTITION BY {DEALER}) = 1) USING ({DEALER})
    WHERE {RATE} IS NOT NULL AND region_code IS NOT NULL AND district_code IS NOT NULL
    GROUP BY ALL),
centred AS (SELECT *, median({RATE}) OVER (PARTITION BY {COARSEST_POOL_KEY}) AS median_rate FROM rates)
SELECT *, median(abs({RATE} - median_rate)) OVER district AS spread,
    count(*) OVER district AS dealers
FROM centred WINDOW district AS (PARTITION BY {COARSEST_POOL_KEY})
QUALIFY dealers >= 3 AND abs({RATE} - median_rate) > greatest(0.101717, 3 * spread + 0.000001)"""

QUARTILE_RATE_COMPARISON = f"""
SELECT {UNIT_KEY}, label, model_number, accessory_code,
    max({RATE}) FILTER (quartile = 'lowest') AS rate_lowest,
    max({RATE}) FILTER (quartile = 'low') AS rate_low,
    max({RATE}) FILTER (quartile = 'medium') AS rate_medium,
    max({RATE}) FILTER (quartile = 'high') AS rate_high,
    list_count([rate_lowest, rate_low, rate_medium, rate_high])::INT AS known_quartiles,
    coalesce(rate_low < rate_lowest OR rate_medium < rate_lowest OR rate_high < rate_lowest
        OR rate_medium < rate_low OR rate_high < rate_low OR rate_high < rate_medium, false)
        AS inverted
FROM ({PEER_RULES}) GROUP BY {UNIT_KEY}, label, model_number, accessory_code"""
