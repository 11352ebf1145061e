"""What this package's queries return, in DuckDB's SQL. The tests compare the two.

The statements expect the input tables as views under their names. The fragments at the top are
shared with the other packages' statements.
"""

UNIT_KEY = "series_name, target_month_min"
PRODUCT_KEY = f"{UNIT_KEY}, model_number"
DEALER = "dealer_number_latest"
DEALER_PRODUCT_KEY = f"{PRODUCT_KEY}, {DEALER}"
CELL_KEY = f"{PRODUCT_KEY}, label, correlation_category, quartile"
RULE_SET_KEY = f"rule_kind, {UNIT_KEY}, source_quartile"
DISTRICT_KEY = "region_code, district_code"
RATE = "rec_retail_installation_rate"
VEHICLES_SOLD = "quartile_quantity_retail_grain"
ACCESSORIES_SOLD = "quartile_quantity_retail_ppo"
ALLOCATION_COLUMNS = f"""{DEALER_PRODUCT_KEY}, label, correlation_category, correl, business_month,
    quartile, no_quartile_new_grain"""


def null_safe_equals(left: str, right: str, columns: str) -> str:
    """The condition that two rows agree in ``columns``, nulls matching nulls."""
    names = [name.strip() for name in columns.split(",")]
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def month_index(month: str) -> str:
    """A ``yyyymm`` month as a count of months."""
    return f"({month} // 100 * 12 + {month} % 100)"


_RATE_NAN_TO_NULL = f"if(isnan({RATE}), NULL, {RATE}) AS {RATE}"
_CORREL_NAN_TO_NULL = "if(isnan(correl), NULL, correl) AS correl"

ALLOCATIONS = f"SELECT * REPLACE ({_CORREL_NAN_TO_NULL}) FROM allocations"

PEER_RULES = f"SELECT * REPLACE ({_RATE_NAN_TO_NULL}) FROM peer_rules"

DEALER_RULES = (
    f"SELECT * REPLACE ({_RATE_NAN_TO_NULL}, {_CORREL_NAN_TO_NULL}) FROM dealer_rules"
)

TAGGED_RULES = f"""
SELECT rule_kind, quartile AS source_quartile, {UNIT_KEY}, label, model_number, {DEALER},
    correlation_category, correl, accessory_code, {RATE}, {VEHICLES_SOLD}, {ACCESSORIES_SOLD}
FROM (
    SELECT 'peer' AS rule_kind, * FROM ({PEER_RULES})
    UNION ALL BY NAME
    SELECT 'dealer' AS rule_kind, * FROM ({DEALER_RULES}))"""

RUN_UNITS = f"""
SELECT DISTINCT {UNIT_KEY}, grain FROM run_manifest JOIN series_settings USING (series_name)
WHERE grain IN ('series', 'model', 'grade')"""

RUN_ALLOCATIONS = (
    f"SELECT * FROM ({ALLOCATIONS}) SEMI JOIN ({RUN_UNITS}) USING ({UNIT_KEY})"
)

RUN_DEALER_RULES = f"""
SELECT * FROM ({TAGGED_RULES}) SEMI JOIN ({RUN_UNITS}) USING ({UNIT_KEY}) WHERE rule_kind = 'dealer'"""

RUN_SALES_HISTORY = (
    f"SELECT * FROM sales_history SEMI JOIN ({RUN_UNITS}) USING ({UNIT_KEY})"
)

DEALER_DISTRICTS = f"SELECT {DEALER}, {DISTRICT_KEY} FROM dealer_geography"

AUDIT_LOG_BEFORE_RUN = "SELECT * FROM audit_log"

RULES_FROM_FILES = f"""
SELECT r.* REPLACE (CASE WHEN grain <> 'series' THEN model_number END AS model_number)
FROM ({TAGGED_RULES}) r JOIN ({RUN_UNITS}) USING ({UNIT_KEY})"""

ALLOCATIONS_FROM_FILES = f"""
SELECT a.* REPLACE (CASE WHEN grain <> 'series' THEN model_number END AS model_number)
FROM ({ALLOCATIONS}) a JOIN ({RUN_UNITS}) USING ({UNIT_KEY})"""
