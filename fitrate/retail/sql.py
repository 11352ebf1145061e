"""What this package's queries return, in DuckDB's SQL. The tests compare the two."""

from fitrate.sources.sql import (
    ACCESSORIES_SOLD,
    DEALER,
    RATE,
    VEHICLES_SOLD,
    month_index,
    null_safe_equals,
)

_PEER_GROUP_KEY = "series_name, model_number, label"

CURRENT_REPORTS = """
SELECT * EXCLUDE (accessories), len(accessories)::INT AS pieces,
    list_sum([piece.msrp_cents FOR piece IN accessories] || [0])::BIGINT AS msrp_cents,
    list_distinct([piece.accessory_code FOR piece IN accessories]) AS codes
FROM retail_reports
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY report_id DESC) = 1"""

SOLD_VEHICLES = (
    f"SELECT vehicle_id, * EXCLUDE (vehicle_id, codes) FROM ({CURRENT_REPORTS})"
)

EQUIPPED_VEHICLES = f"FROM ({CURRENT_REPORTS}) WHERE pieces IS NOT NULL"

LATEST_DEALER_NUMBERS = f"""
WITH RECURSIVE successors AS (
    SELECT old_dealer_number, new_dealer_number AS successor FROM dealer_renumbering
    QUALIFY row_number() OVER (PARTITION BY old_dealer_number
        ORDER BY changed_at DESC NULLS LAST, new_dealer_number DESC NULLS LAST) = 1),
ends(old_dealer_number, latest, hops) AS (
    SELECT old_dealer_number, successor, (successor <> old_dealer_number)::INT FROM successors
    WHERE successor IS NULL OR successor = old_dealer_number
        OR successor NOT IN (SELECT old_dealer_number FROM successors)
    UNION ALL
    SELECT s.old_dealer_number, latest, hops + 1
    FROM successors s JOIN ends e ON successor = e.old_dealer_number
    WHERE successor <> s.old_dealer_number)
SELECT s.old_dealer_number,
    CASE WHEN e.old_dealer_number IS NULL THEN 'cycle' WHEN latest IS NULL THEN 'closed'
        ELSE 'resolved' END AS status,
    latest AS {DEALER}, hops
FROM successors s LEFT JOIN ends e ON s.old_dealer_number = e.old_dealer_number"""

SALES_BEFORE_EACH_MONTH = f"""
SELECT series_name, target_month_min, model_number, coalesce({DEALER}, dealer_number) AS {DEALER},
    count(*) AS quantity_retail_grain
FROM ({CURRENT_REPORTS})
LEFT JOIN ({LATEST_DEALER_NUMBERS}) ON dealer_number = old_dealer_number
JOIN (
    SELECT DISTINCT business_month + if(business_month % 100 = 12, 89, 1) AS target_month_min
    FROM retail_reports)
    ON {month_index("target_month_min")} - {month_index("business_month")} BETWEEN 1 AND 3
WHERE status IS NULL OR status = 'resolved' GROUP BY ALL"""

DEALER_QUARTILES = f"""
WITH labels AS (
    SELECT {DEALER}, label FROM allocations WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {DEALER} ORDER BY target_month_min DESC, label) = 1),
sales AS (
    SELECT series_name, model_number, {DEALER}, label, count(*) AS vehicles,
        sum(msrp_cents)::BIGINT AS msrp_cents
    FROM ({EQUIPPED_VEHICLES}) JOIN labels ON dealer_number = {DEALER} GROUP BY ALL)
SELECT * EXCLUDE (i, n),
    if(n < 4, 'Grain not enough dealers', ['lowest', 'low', 'medium', 'high'][4 * (i - 1) // n + 1])
        AS quartile
FROM (
    SELECT *, count(*) OVER (PARTITION BY {_PEER_GROUP_KEY}) AS n,
        row_number() OVER (PARTITION BY {_PEER_GROUP_KEY} ORDER BY msrp_cents / vehicles, {DEALER}) AS i
    FROM sales)"""

VALUE_SALES_CORRELATIONS = f"""
SELECT {_PEER_GROUP_KEY}, count(*) AS dealers,
    CASE WHEN count(*) >= 4 AND count(DISTINCT vehicles) > 1
            AND count(DISTINCT msrp_cents / vehicles) > 1
        THEN round(corr(msrp_cents / vehicles, vehicles) + 1e-10, 6) END AS correl,
    CASE WHEN correl > 0.15 THEN 'Positive' WHEN correl < -0.15 THEN 'Negative' ELSE 'None' END
        AS correlation_category
FROM ({DEALER_QUARTILES}) GROUP BY {_PEER_GROUP_KEY}"""

_INSTALLED_ACCESSORIES = f"""
SELECT q.*, unnest(codes) AS accessory_code
FROM (
    SELECT *, sum(vehicles) OVER (PARTITION BY {_PEER_GROUP_KEY}, quartile)::BIGINT AS {VEHICLES_SOLD}
    FROM ({DEALER_QUARTILES})) q
JOIN ({EQUIPPED_VEHICLES}) v
    ON dealer_number = {DEALER} AND {null_safe_equals("q", "v", "series_name, model_number")}"""

NEXT_PEER_RULES = f"""
SELECT {_PEER_GROUP_KEY}, quartile, accessory_code, count(*) / any_value({VEHICLES_SOLD}) AS {RATE},
    {VEHICLES_SOLD}, count(*) AS {ACCESSORIES_SOLD}
FROM ({_INSTALLED_ACCESSORIES}) WHERE quartile <> 'Grain not enough dealers' GROUP BY ALL"""

NEXT_DEALER_RULES = f"""
SELECT f.series_name, f.model_number, {DEALER}, f.label, quartile, correlation_category, correl,
    accessory_code, count(*) / any_value(vehicles) AS {RATE}, {VEHICLES_SOLD},
    count(*) AS {ACCESSORIES_SOLD}
FROM ({_INSTALLED_ACCESSORIES}) f JOIN ({VALUE_SALES_CORRELATIONS}) c ON {null_safe_equals("f", "c", _PEER_GROUP_KEY)}
WHERE quartile NOT IN ('low', 'medium') GROUP BY ALL"""

FREQUENT_BUNDLES = f"""
WITH RECURSIVE fitted AS (
    SELECT series_name, vehicle_id, total, unnest(codes) AS code
    FROM (SELECT *, count(*) OVER (PARTITION BY series_name) AS total FROM ({EQUIPPED_VEHICLES}))),
found AS (
    SELECT series_name, vehicle_id, total, [code] AS codes FROM fitted
    UNION ALL
    SELECT b.series_name, b.vehicle_id, b.total, list_append(codes, code)
    FROM found b JOIN fitted f ON b.vehicle_id = f.vehicle_id AND code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY b.series_name, codes, code) >= greatest(10, b.total / 20))
SELECT series_name, array_to_string(codes, '+') AS bundle, len(codes)::INT AS bundle_size,
    count(*) AS vehicles, count(*) / any_value(total) AS support
FROM found WHERE len(codes) > 1 GROUP BY series_name, codes"""
