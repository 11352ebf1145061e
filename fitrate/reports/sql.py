"""What this package's exact queries return, in DuckDB's SQL. The tests compare the two."""

from fitrate.plans.sql import MAX_LITE_RATES, LITE_RUN_WITH_PROVENANCE, UPDATED_LOG
from fitrate.retail.sql import EQUIPPED_VEHICLES, LATEST_DEALER_NUMBERS
from fitrate.sources.sql import (
    DEALER,
    DEALER_PRODUCT_KEY,
    DISTRICT_KEY,
    RATE,
    UNIT_KEY,
    month_index,
    null_safe_equals,
)
from fitrate.terms import FALLBACK_CATEGORY

_DEALER_MODEL_KEY = f"series_name, model_number, {DEALER}"
_NEXT_MONTH_EXPR = "target_month_min + if(target_month_min % 100 = 12, 89, 1)"

ROWS_BY_TIER = f"""
SELECT {UNIT_KEY}, rule_agg_level, count(*) AS rule_rows, count(DISTINCT {DEALER}) AS dealers,
    count(DISTINCT rate_id) AS rate_groups,
    count(*) FILTER (quantity_retail_group = 0) AS zero_weight_rows,
    count(*) / any_value(rows_in) AS row_share
FROM ({LITE_RUN_WITH_PROVENANCE}) GROUP BY ALL"""

EXPLAINED_RECOMMENDATIONS = f"""
SELECT {DEALER_PRODUCT_KEY}, business_month, accessory_code, rule_kind, source_quartile, tier,
    adjustment, dealer_rate, {RATE}, rule_agg_level
FROM ({LITE_RUN_WITH_PROVENANCE})"""

DEMAND_BY_AREA = f"""
SELECT target_month_min, accessory_code,
    CASE grouping({DISTRICT_KEY}) WHEN 0 THEN 'district' WHEN 1 THEN 'region' ELSE 'national' END
        AS scope,
    {DISTRICT_KEY}, count(DISTINCT {DEALER}) AS dealers, sum(quantity_retail_grain)::BIGINT AS vehicles,
    sum(installs) AS expected_installs, expected_installs / nullif(vehicles, 0) AS mean_rate
FROM ({MAX_LITE_RATES}) GROUP BY target_month_min, accessory_code, ROLLUP ({DISTRICT_KEY})"""

TOP_ACCESSORIES = f"""
SELECT target_month_min, {DEALER},
    row_number() OVER (PARTITION BY target_month_min, {DEALER}
        ORDER BY expected_installs DESC, accessory_code)::INT AS place,
    accessory_code, expected_installs, products
FROM (
    SELECT target_month_min, {DEALER}, accessory_code,
        round(sum(installs) + 1e-9, 3) AS expected_installs,
        count(DISTINCT (series_name, model_number)) AS products
    FROM ({MAX_LITE_RATES}) GROUP BY ALL)
WHERE expected_installs > 0 QUALIFY place <= 5"""

RATE_CHANGES = f"""
WITH later AS ({MAX_LITE_RATES}),
earlier AS (SELECT * REPLACE ({_NEXT_MONTH_EXPR} AS target_month_min) FROM later),
subjects AS (
    SELECT {DEALER_PRODUCT_KEY}, accessory_code FROM later SEMI JOIN earlier USING ({UNIT_KEY})
    UNION
    SELECT {DEALER_PRODUCT_KEY}, accessory_code FROM earlier SEMI JOIN later USING ({UNIT_KEY}))
SELECT s.*, CASE
    WHEN e.rate_percent IS NULL THEN 'added'
    WHEN l.rate_percent IS NULL THEN 'dropped'
    WHEN l.rate_percent >= e.rate_percent + 5 THEN 'raised'
    WHEN l.rate_percent <= e.rate_percent - 5 THEN 'lowered' END AS change_type,
    e.rate_percent AS old_percent, l.rate_percent AS new_percent
FROM subjects s
LEFT JOIN earlier e ON {null_safe_equals("s", "e", f"{DEALER_PRODUCT_KEY}, accessory_code")}
LEFT JOIN later l ON {null_safe_equals("s", "l", f"{DEALER_PRODUCT_KEY}, accessory_code")}
WHERE change_type IS NOT NULL"""

QUARTILE_TRANSITIONS = f"""
WITH states AS (
    SELECT {DEALER_PRODUCT_KEY}, {_NEXT_MONTH_EXPR} AS next_month,
        if(count(DISTINCT quartile) > 1, 'mixed', min(quartile)) AS state
    FROM allocations
    WHERE quartile IN ('lowest', 'low', 'medium', 'high', 'Grain not enough dealers') GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY {UNIT_KEY}, from_state) AS move_share
FROM (
    SELECT a.series_name, a.target_month_min, a.state AS from_state,
        coalesce(b.state, 'absent') AS to_state, count(*) AS moves
    FROM states a
    LEFT JOIN states b ON {null_safe_equals("a", "b", _DEALER_MODEL_KEY)} AND b.target_month_min = a.next_month
    SEMI JOIN states n ON n.series_name = a.series_name AND n.target_month_min = a.next_month
    GROUP BY ALL)"""

_FALLBACK_ENTRIES = f"""
FROM ({UPDATED_LOG})
WHERE category = '{FALLBACK_CATEGORY}' AND business_month IS NOT NULL AND {DEALER} IS NOT NULL"""

FALLBACK_SUMMARY = f"""
SELECT CASE grouping(series_name, business_month) WHEN 0 THEN 'month' WHEN 1 THEN 'series'
        ELSE 'all' END AS scope,
    series_name, business_month, count(*) AS entries, count(DISTINCT {DEALER}) AS dealers,
    count(DISTINCT {DEALER}) FILTER (rules_created = 'No') AS dealers_without_rules
{_FALLBACK_ENTRIES} GROUP BY ROLLUP (series_name, business_month)"""

FALLBACK_STREAKS = f"""
WITH months AS (
    SELECT {_DEALER_MODEL_KEY}, business_month, bool_or(rules_created = 'No') AS unserved
    {_FALLBACK_ENTRIES} GROUP BY ALL)
SELECT {_DEALER_MODEL_KEY}, min(business_month) AS first_month, max(business_month) AS last_month,
    count(*)::INT AS streak_months, count(*) FILTER (unserved)::INT AS months_without_rules
FROM (
    SELECT *, {month_index("business_month")}
        - row_number() OVER (PARTITION BY {_DEALER_MODEL_KEY} ORDER BY business_month) AS streak
    FROM months)
GROUP BY {_DEALER_MODEL_KEY}, streak HAVING count(*) >= 3"""

_RATES_WITH_SALES = f"""
SELECT r.*, count(*) AS vehicles, count(*) FILTER (accessory_code IN codes) AS actual,
    sum((rate - (accessory_code IN codes)::INT) ** 2) AS squared_error
FROM ({MAX_LITE_RATES}) r
JOIN ({EQUIPPED_VEHICLES}) v ON {null_safe_equals("r", "v", "series_name, model_number")}
    AND dealer_number = {DEALER} AND business_month = target_month_min
GROUP BY ALL"""

ACCURACY_BY_ACCESSORY = f"""
SELECT {UNIT_KEY}, accessory_code, count(*) AS comparisons, sum(vehicles)::BIGINT AS vehicles,
    sum(rate * vehicles) AS expected_installs, sum(actual)::BIGINT AS actual_installs,
    sum(squared_error) AS squared_error, count(*) FILTER (actual >= rate * vehicles - 1e-6) AS met
FROM ({_RATES_WITH_SALES}) GROUP BY ALL"""

TOP_SHORTFALLS = f"""
SELECT target_month_min, {DISTRICT_KEY},
    row_number() OVER (PARTITION BY target_month_min, {DISTRICT_KEY}
        ORDER BY shortfall DESC, {DEALER})::INT AS place,
    {DEALER}, shortfall, actual_installs
FROM (
    SELECT target_month_min, {DISTRICT_KEY}, {DEALER}, sum(actual)::BIGINT AS actual_installs,
        round(sum(greatest(0, rate * vehicles - actual)) + 1e-9, 3) AS shortfall
    FROM ({_RATES_WITH_SALES}) GROUP BY ALL)
WHERE shortfall > 0 QUALIFY place <= 3"""

VALUE_BY_DISTRICT = f"""
WITH rates AS MATERIALIZED ({MAX_LITE_RATES}),
pieces AS (
    SELECT series_name, business_month, unnest(accessories, recursive := true)
    FROM (
        FROM retail_reports
        QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY report_id DESC) = 1)),
prices AS (
    SELECT {UNIT_KEY}, accessory_code, avg(msrp_cents) AS price
    FROM (SELECT DISTINCT {UNIT_KEY} FROM rates) JOIN pieces USING (series_name)
    WHERE business_month < target_month_min GROUP BY ALL),
sold AS (
    SELECT * REPLACE (coalesce({DEALER}, dealer_number) AS {DEALER})
    FROM ({EQUIPPED_VEHICLES})
    LEFT JOIN ({LATEST_DEALER_NUMBERS}) ON dealer_number = old_dealer_number
    WHERE status IS NULL OR status = 'resolved'),
beside_past AS (
    SELECT r.*, avg((accessory_code IN codes)::INT) AS past_rate
    FROM rates r
    LEFT JOIN sold v ON {null_safe_equals("r", "v", _DEALER_MODEL_KEY)} AND business_month < target_month_min
    GROUP BY ALL)
SELECT {UNIT_KEY}, {DISTRICT_KEY}, count(past_rate * price) AS priced_rates,
    count(*) - priced_rates AS unpriced_rates,
    coalesce(sum(installs * price) FILTER (past_rate IS NOT NULL), 0) AS recommended_cents,
    coalesce(sum(past_rate * quantity_retail_grain * price), 0) AS past_cents
FROM beside_past LEFT JOIN prices USING ({UNIT_KEY}, accessory_code)
GROUP BY {UNIT_KEY}, {DISTRICT_KEY}"""
