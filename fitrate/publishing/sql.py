"""What this package's queries return, in DuckDB's SQL. The tests compare the two."""

from fitrate.plans.sql import MAX_LITE_RATES
from fitrate.retail.sql import LATEST_DEALER_NUMBERS, CURRENT_REPORTS
from fitrate.sources.sql import (
    DEALER,
    DEALER_PRODUCT_KEY,
    DISTRICT_KEY,
    month_index,
    null_safe_equals,
)

RATE_SHEETS = f"""
SELECT {DEALER_PRODUCT_KEY}, {DISTRICT_KEY}, dealer_name,
    coalesce(
        list(struct_pack(accessory_code, rate_percent) ORDER BY rate_percent DESC, accessory_code)
            FILTER (rate_percent >= 1), []) AS accessories,
    bool_or(uses_fallback) AS uses_fallback
FROM ({MAX_LITE_RATES}) JOIN dealer_geography USING ({DEALER}, {DISTRICT_KEY})
GROUP BY ALL"""

_HISTORY_KEY = f"series_name, model_number, {DEALER}, accessory_code"

RATE_PERIODS = f"""
SELECT {_HISTORY_KEY}, min(target_month_min) AS valid_from, max(target_month_min) AS valid_to,
    rate_percent, valid_to = latest AS is_current
FROM (
    SELECT *, max(target_month_min) OVER () AS latest, {month_index("target_month_min")}
        - row_number() OVER (PARTITION BY {_HISTORY_KEY}, rate_percent ORDER BY target_month_min)
        AS period
    FROM ({MAX_LITE_RATES}))
GROUP BY {_HISTORY_KEY}, rate_percent, period, latest"""

ORDER_QUANTITIES = f"""
WITH needs AS (
    SELECT target_month_min, {DEALER}, accessory_code, {DISTRICT_KEY},
        sum(rate_percent * quantity_retail_grain)::BIGINT AS need_hundredths
    FROM ({MAX_LITE_RATES}) GROUP BY ALL HAVING need_hundredths > 0)
SELECT *, need_hundredths // 100 + (
    row_number() OVER (district ORDER BY need_hundredths % 100 DESC, {DEALER})
    <= ceil(sum(need_hundredths) OVER district / 100) - sum(need_hundredths // 100) OVER district
)::BIGINT AS pieces
FROM needs WINDOW district AS (PARTITION BY target_month_min, accessory_code, {DISTRICT_KEY})"""

VEHICLE_FITMENTS = f"""
WITH vehicles AS (
    SELECT *, count(*) OVER lot AS lot_size, row_number() OVER (lot ORDER BY vehicle_id) AS place
    FROM (
        SELECT vehicle_id, series_name, business_month AS target_month_min, model_number,
            coalesce({DEALER}, dealer_number) AS {DEALER}
        FROM ({CURRENT_REPORTS})
        LEFT JOIN ({LATEST_DEALER_NUMBERS}) ON dealer_number = old_dealer_number
        WHERE status IS NULL OR status = 'resolved')
    WINDOW lot AS (PARTITION BY {DEALER_PRODUCT_KEY})),
quotas AS (
    SELECT r.*, lot_size, (lot_size * least(greatest(rate_percent, 0), 100) + 50) // 100 AS quota
    FROM ({MAX_LITE_RATES}) r JOIN vehicles v ON {null_safe_equals("r", "v", DEALER_PRODUCT_KEY)} AND place = 1),
pieces AS (
    SELECT *, 1 + (row_number() OVER (PARTITION BY {DEALER_PRODUCT_KEY} ORDER BY accessory_code) - 1)
        % lot_size AS place
    FROM (SELECT *, unnest(range(quota)) FROM quotas))
SELECT v.* EXCLUDE (place), coalesce(
    list(accessory_code ORDER BY accessory_code) FILTER (quota IS NOT NULL), []) AS accessories
FROM vehicles v
SEMI JOIN quotas q ON {null_safe_equals("v", "q", DEALER_PRODUCT_KEY)}
LEFT JOIN pieces p ON {null_safe_equals("v", "p", f"{DEALER_PRODUCT_KEY}, place")}
GROUP BY ALL"""
