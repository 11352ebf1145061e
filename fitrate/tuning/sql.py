"""What this package's queries return, in DuckDB's SQL. The tests compare the two."""

from fitrate.plans.sql import (
    DEALER_LEVEL,
    DISTRICT_LEVEL,
    LITE_DEALER_RATES,
    MAXI_DEALER_RATES,
    rolled_up,
)
from fitrate.sources.sql import (
    ACCESSORIES_SOLD,
    DEALER_PRODUCT_KEY,
    DEALER_RULES,
    PEER_RULES,
    RATE,
    UNIT_KEY,
    VEHICLES_SOLD,
    null_safe_equals,
)

LEVELS_BY_THRESHOLD = " UNION ALL ".join(
    f"""SELECT {scenario} AS scenario, {threshold}::DOUBLE AS threshold, series_name,
        rule_agg_level, count(*) AS rule_rows, sum(quantity_retail_grain)::BIGINT AS quantity,
        avg({RATE}) AS mean_rate
    FROM ({rolled_up(DEALER_RULES, "district-grain", threshold)}) GROUP BY ALL"""
    for scenario, threshold in enumerate(
        (0.051717, 0.111717, 0.171717, 0.311717, 0.511717), 1
    )
)

_SETTINGS = {
    "dealer": DEALER_LEVEL,
    "district": DISTRICT_LEVEL,
    "district_segment_corr": "district-grain-segment-corr",
    "district_segment": "district-grain-segment",
    "district_grain": "district-grain",
}

LEVEL_COMPARISON = f"WITH rates AS ({LITE_DEALER_RATES}) " + " UNION ALL ".join(
    f"""SELECT {UNIT_KEY}, '{setting}' AS setting, count(rate_id) AS rule_rows,
        any_value(n) - count(rate_id) AS quarantined_rows,
        count(DISTINCT rule_agg_level || rate_id) AS rate_groups,
        count(*) FILTER (abs({RATE} - dealer_rate) > 0.051717) AS moved_rows
    FROM (SELECT {UNIT_KEY}, count(*) AS n FROM rates GROUP BY ALL)
    LEFT JOIN ({rolled_up("FROM rates", level)}) USING ({UNIT_KEY}) GROUP BY ALL"""
    for setting, level in _SETTINGS.items()
)

_POOL_KEY = f"{UNIT_KEY}, quartile, label"

FALLBACK_ERRORS = f"""
WITH others AS (
    SELECT m.*, o.model_number AS other, accessory_code, {VEHICLES_SOLD}, {ACCESSORIES_SOLD}
    FROM (SELECT DISTINCT {_POOL_KEY}, model_number FROM peer_rules WHERE model_number IS NOT NULL) m
    JOIN peer_rules o USING ({_POOL_KEY}) WHERE o.model_number IS DISTINCT FROM m.model_number),
compared AS (
    SELECT *, coalesce(fitted / nullif(sold, 0), 0) AS estimate
    FROM ({PEER_RULES})
    JOIN (
        SELECT {_POOL_KEY}, model_number, sum({VEHICLES_SOLD}) AS sold
        FROM (SELECT DISTINCT {_POOL_KEY}, model_number, other, {VEHICLES_SOLD} FROM others)
        GROUP BY ALL) USING ({_POOL_KEY}, model_number)
    LEFT JOIN (
        SELECT {_POOL_KEY}, model_number, accessory_code, coalesce(sum({ACCESSORIES_SOLD}), 0) AS fitted
        FROM others GROUP BY ALL) USING ({_POOL_KEY}, model_number, accessory_code)
    WHERE {RATE} IS NOT NULL)
SELECT {_POOL_KEY}, model_number, count(*) AS rules_compared,
    count(*) FILTER (fitted IS NULL) AS unseen_rules, avg({RATE}) AS mean_rate,
    avg(estimate) AS mean_estimate, avg(abs({RATE} - estimate)) AS mean_abs_error
FROM compared GROUP BY ALL"""

RATES_BY_FACTOR = f"""
SELECT {UNIT_KEY}, if(boosted, 'boost', 'reduce') AS adjustment, factor_percent, count(*) AS rule_rows,
    count(*) FILTER ({RATE} IS NULL) AS missing_rates,
    count(*) FILTER (abs(adjusted - boosted::INT) <= 1e-9) AS at_limit, avg(adjusted) AS mean_rate
FROM (
    SELECT *, quartile = 'high' AS boosted,
        if(boosted, least(1, (1 + factor_percent / 100) * {RATE}),
            greatest(0, (1 - factor_percent / 100) * {RATE})) AS adjusted
    FROM (SELECT *, unnest([0, 5, 10, 25, 50, 120]) AS factor_percent FROM ({DEALER_RULES}))
    WHERE correlation_category || quartile IN ('Positivehigh', 'Negativelowest'))
GROUP BY ALL"""

BOOSTERS_BY_BISECTION = f"""
WITH RECURSIVE weighted AS (
    SELECT r.*, weight FROM ({DEALER_RULES}) r
    JOIN (
        SELECT {DEALER_PRODUCT_KEY}, max(quantity_retail_grain) AS weight
        FROM sales_history GROUP BY ALL) s ON {null_safe_equals("r", "s", DEALER_PRODUCT_KEY)}
    WHERE correlation_category = 'Positive' AND quartile = 'high' AND {RATE} > 0 AND weight > 0),
totals AS (
    SELECT {UNIT_KEY}, label, count(*) AS rule_rows, sum(weight * least(1, {RATE})) AS base_installs,
        sum(weight * least(1, 6 * {RATE})) >= 1.1 * base_installs AS reachable
    FROM weighted GROUP BY {UNIT_KEY}, label),
bisection AS (
    SELECT {UNIT_KEY}, label, 1.1 * base_installs AS goal, 5::DOUBLE AS enough, 2.5::DOUBLE AS step
    FROM totals WHERE reachable
    UNION ALL
    SELECT {UNIT_KEY}, label, goal,
        enough - if(sum(weight * least(1, (1 + enough - step) * {RATE})) >= goal, step, 0), step / 2
    FROM bisection JOIN weighted USING ({UNIT_KEY}, label) WHERE step > 1e-14
    GROUP BY {UNIT_KEY}, label, goal, enough, step)
SELECT {UNIT_KEY}, label, rule_rows, base_installs, min(enough) AS q4_booster, reachable
FROM totals LEFT JOIN bisection USING ({UNIT_KEY}, label) GROUP BY ALL"""

MODE_DIFFERENCES = f"""
SELECT {UNIT_KEY}, accessory_code, count(*) FILTER (maxi IS NULL) AS only_lite,
    count(*) FILTER (lite IS NULL) AS only_maxi,
    count(*) FILTER (maxi - lite > 1e-9) AS maxi_higher,
    count(*) FILTER (lite - maxi > 1e-9) AS maxi_lower,
    count(maxi - lite) - maxi_higher - maxi_lower AS unchanged,
    avg(lite) AS mean_lite, avg(maxi) AS mean_maxi
FROM (
    SELECT {DEALER_PRODUCT_KEY}, accessory_code, max({RATE}) FILTER (is_lite) AS lite,
        max({RATE}) FILTER (NOT is_lite) AS maxi
    FROM (
        SELECT *, true AS is_lite FROM ({LITE_DEALER_RATES})
        UNION ALL
        SELECT *, false FROM ({MAXI_DEALER_RATES}))
    WHERE {RATE} IS NOT NULL GROUP BY ALL)
GROUP BY {UNIT_KEY}, accessory_code"""
