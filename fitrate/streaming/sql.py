"""What the streaming jobs hold in the end, in DuckDB's SQL. The tests compare the two."""

from fitrate.operators.sql import DISTRICT_GROUP_RATES, NEW_AUDIT_ENTRIES
from fitrate.plans.sql import LITE_DEALER_RATES
from fitrate.retail.sql import EQUIPPED_VEHICLES
from fitrate.sources.sql import DEALER

# However their input is cut into batches, these two end up equal to the batch jobs.
DEALER_RATES = LITE_DEALER_RATES
DISTRICT_RATES = DISTRICT_GROUP_RATES

AUDIT_REGISTER = f"""
SELECT series_name, model_number, category, min(rules_created) AS rules_created, business_month,
    {DEALER}, 'Orvessa' AS brand
FROM ({NEW_AUDIT_ENTRIES}) GROUP BY ALL"""

INSTALL_RATES = f"""
SELECT series_name, model_number, business_month, accessory_code, vehicles, count(*) AS fitted,
    count(*) / any_value(vehicles) AS install_rate
FROM (
    SELECT *, unnest(codes) AS accessory_code
    FROM (
        SELECT *, count(*) OVER (PARTITION BY series_name, model_number, business_month) AS vehicles
        FROM ({EQUIPPED_VEHICLES})))
GROUP BY ALL"""

REPORT_DELAYS = """
SELECT series_name, make_timestamp(epoch_us(sold_at))::DATE AS sale_date, count(*) AS reports,
    count(*) FILTER (delay > 48 * 3600) AS late_reports,
    count(*) FILTER (delay < 0) AS early_reports, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (
    SELECT DISTINCT report_id, series_name, sold_at,
        (epoch_us(reported_at) - epoch_us(sold_at)) / 1e6 AS delay
    FROM retail_reports)
GROUP BY ALL"""
