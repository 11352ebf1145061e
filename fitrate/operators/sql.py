"""What this package's queries return, in DuckDB's SQL. The tests compare the two."""

from fitrate.sources.sql import (
    ACCESSORIES_SOLD,
    ALLOCATION_COLUMNS,
    ALLOCATIONS,
    CELL_KEY,
    DEALER,
    DEALER_PRODUCT_KEY,
    DEALER_RULES,
    DISTRICT_KEY,
    PRODUCT_KEY,
    RATE,
    RULE_SET_KEY,
    RUN_UNITS,
    TAGGED_RULES,
    UNIT_KEY,
    VEHICLES_SOLD,
    null_safe_equals,
)
from fitrate.terms import FALLBACK_CATEGORY, NEW_MODEL_CATEGORY

THRESHOLD = 0.171717
COARSEST_POOL_KEY = f"{PRODUCT_KEY}, {DISTRICT_KEY}, accessory_code"
DISTRICT_GROUP_KEY = f"{COARSEST_POOL_KEY}, label, correlation_category_agg, quartile"
POOL_KEYS = {
    "district-grain-segment-corr": f"{COARSEST_POOL_KEY}, label, correlation_category_agg",
    "district-grain-segment": f"{COARSEST_POOL_KEY}, label",
    "district-grain": COARSEST_POOL_KEY,
}

_RULE_COLUMNS = f"{CELL_KEY}, {DEALER}, accessory_code, {RATE}"
_PROVENANCE_COLUMNS = "rule_kind, source_quartile, adjustment, tier"
_CORRELATION_SIDE_EXPR = (
    "if(correlation_category IN ('None', 'Positive'), 'None/Positive', 'Negative')"
)


def _boosted_rate_expr(booster: float = 0.05) -> str:
    return f"coalesce(least(1, {1 + booster} * {RATE}), 1)"


def _reduced_rate_expr(reducer: float = 0.05) -> str:
    return f"coalesce(greatest(0, {1 - reducer} * {RATE}), 0)"


def _routed(mode: str, routes: str = "rule_routes") -> str:
    return f"""
    SELECT a.*, rule_kind, source_quartile, adjustment
    FROM ({ALLOCATIONS}) a JOIN ({RUN_UNITS}) USING ({UNIT_KEY})
    JOIN {routes} USING (correlation_category, quartile)
    WHERE rule_mode = '{mode}' AND label IS NOT NULL
        AND (grain = 'series' OR model_number IS NOT NULL)"""


def cells(mode: str, routes: str = "rule_routes") -> str:
    """Every cell with its route, size, first month and tier."""
    offered = (
        f"SELECT DISTINCT {RULE_SET_KEY}, label, model_number FROM ({TAGGED_RULES})"
    )
    return f"""
    WITH offered AS ({offered})
    SELECT *, CASE
        WHEN EXISTS (FROM offered r WHERE {null_safe_equals("r", "c", f"{RULE_SET_KEY}, label, model_number")})
            THEN 0
        WHEN EXISTS (FROM offered r WHERE {null_safe_equals("r", "c", f"{RULE_SET_KEY}, label")}) THEN 1
        WHEN EXISTS (FROM offered r WHERE {null_safe_equals("r", "c", RULE_SET_KEY)}) THEN 2
        ELSE 3 END AS tier
    FROM (
        SELECT {CELL_KEY}, rule_kind, source_quartile, adjustment, count(*) AS allocation_rows,
            count(DISTINCT {DEALER}) AS dealers, min(business_month) AS first_month
        FROM ({_routed(mode, routes)}) GROUP BY ALL) c"""


def _vehicles_sold_sql(pool: str) -> str:
    return f"""
    SELECT {pool}, coalesce(sum({VEHICLES_SOLD}), 0)::BIGINT AS {VEHICLES_SOLD}
    FROM (SELECT DISTINCT {RULE_SET_KEY}, label, model_number, {VEHICLES_SOLD} FROM ({TAGGED_RULES}))
    GROUP BY ALL"""


def _accessories_sold_sql(pool: str) -> str:
    return f"""
    SELECT {pool}, accessory_code,
        coalesce(sum({ACCESSORIES_SOLD}), 0)::BIGINT AS {ACCESSORIES_SOLD}
    FROM ({TAGGED_RULES}) GROUP BY ALL"""


def _fallback_rates_sql(pool: str) -> str:
    return f"""
    SELECT *, if({VEHICLES_SOLD} = 0, 0, {ACCESSORIES_SOLD} / {VEHICLES_SOLD}) AS {RATE}
    FROM ({_accessories_sold_sql(pool)}) JOIN ({_vehicles_sold_sql(pool)}) USING ({pool})"""


SEGMENT_VEHICLES_SOLD = _vehicles_sold_sql(f"{RULE_SET_KEY}, label")

SEGMENT_ACCESSORIES_SOLD = _accessories_sold_sql(f"{RULE_SET_KEY}, label")

SAME_SEGMENT_RATES = _fallback_rates_sql(f"{RULE_SET_KEY}, label")

CROSS_SEGMENT_RATES = f"""
SELECT {RULE_SET_KEY}, label, accessory_code, {ACCESSORIES_SOLD}, {VEHICLES_SOLD}, {RATE}
FROM ({_fallback_rates_sql(RULE_SET_KEY)})
JOIN (SELECT DISTINCT {UNIT_KEY}, label FROM allocations WHERE label IS NOT NULL) USING ({UNIT_KEY})
ANTI JOIN ({TAGGED_RULES}) USING ({RULE_SET_KEY}, label)"""


def assignment_ctes(
    mode: str, routes: str = "rule_routes", booster: float = 0.05, reducer: float = 0.05
) -> str:
    """A ``WITH`` clause for the steps from allocations to ``recommendations``."""
    return f"""
    WITH members AS (SELECT DISTINCT {ALLOCATION_COLUMNS} FROM ({_routed(mode, routes)})),
    cells AS ({cells(mode, routes)}),
    exact AS (
        SELECT DISTINCT c.*, {DEALER}, accessory_code,
            CASE adjustment WHEN 'boost' THEN {_boosted_rate_expr(booster)}
                WHEN 'reduce' THEN {_reduced_rate_expr(reducer)} ELSE {RATE} END AS {RATE},
            r.correlation_category AS rule_correlation, correl
        FROM cells c
        JOIN ({TAGGED_RULES}) r ON {null_safe_equals("c", "r", f"{RULE_SET_KEY}, label, model_number")}),
    pooled AS (
        SELECT c.*, accessory_code, {RATE}
        FROM cells c JOIN ({SAME_SEGMENT_RATES}) USING ({RULE_SET_KEY}, label) WHERE tier = 1
        UNION ALL
        SELECT c.*, accessory_code, {RATE}
        FROM cells c JOIN ({_fallback_rates_sql(RULE_SET_KEY)}) USING ({RULE_SET_KEY}) WHERE tier = 2),
    recommendations AS (
        SELECT m.*, accessory_code, {RATE}, {_PROVENANCE_COLUMNS}
        FROM members m JOIN exact e ON {null_safe_equals("m", "e", CELL_KEY)} WHERE rule_kind = 'peer'
        UNION ALL
        SELECT m.*, accessory_code, {RATE}, rule_kind, source_quartile, 'keep', tier
        FROM members m JOIN pooled p ON {null_safe_equals("m", "p", CELL_KEY)}
        UNION ALL
        SELECT {DEALER_PRODUCT_KEY}, label, rule_correlation, correl, first_month, quartile, NULL,
            accessory_code, {RATE}, {_PROVENANCE_COLUMNS}
        FROM exact e SEMI JOIN members m ON {null_safe_equals("m", "e", f"{CELL_KEY}, {DEALER}")})"""


LITE_ROUTED_ALLOCATIONS = _routed("lite")

MAXI_ROUTED_ALLOCATIONS = _routed("maxi")

ALLOCATIONS_IN_CELLS = f"SELECT {ALLOCATION_COLUMNS} FROM ({LITE_ROUTED_ALLOCATIONS})"

LITE_CELLS = cells("lite")

CELL_FIRST_MONTHS = f"SELECT {CELL_KEY}, first_month FROM ({LITE_CELLS})"

UNCOVERED_CELLS = (
    f"SELECT {CELL_KEY}, {_PROVENANCE_COLUMNS} FROM ({LITE_CELLS}) WHERE tier > 0"
)

EXACT_CELL_RULES = f"{assignment_ctes('lite')} SELECT {_RULE_COLUMNS}, rule_correlation, correl FROM exact"

POOLED_CELL_RATES = f"""{assignment_ctes("lite")}
SELECT {CELL_KEY}, tier, accessory_code, {RATE} FROM pooled"""

PEER_RECOMMENDATIONS = f"""{assignment_ctes("lite")}
SELECT {ALLOCATION_COLUMNS}, accessory_code, {RATE}
FROM recommendations WHERE rule_kind = 'peer' AND tier = 0"""

DEALER_RULE_RECOMMENDATIONS = f"""{assignment_ctes("lite")}
SELECT {_RULE_COLUMNS}, correl, business_month
FROM recommendations WHERE rule_kind = 'dealer' AND tier = 0"""

RECOMMENDATIONS_WITH_PROVENANCE = f"""{assignment_ctes("lite")}
SELECT {_RULE_COLUMNS}, business_month, {_PROVENANCE_COLUMNS} FROM recommendations"""

BOOSTED_RULES = f"""
SELECT {_RULE_COLUMNS}, {_boosted_rate_expr()} AS adjusted_rate
FROM ({DEALER_RULES}) WHERE correlation_category = 'Positive' AND quartile = 'high'"""

REDUCED_RULES = f"""
SELECT {_RULE_COLUMNS}, {_reduced_rate_expr()} AS adjusted_rate
FROM ({DEALER_RULES}) WHERE correlation_category = 'Negative' AND quartile = 'lowest'"""


def enriched_rules_sql(rules: str, threshold: float = THRESHOLD) -> str:
    """``rules`` with sales and geography, flagged if ``sound`` and if ``kept`` at dealer level."""
    return f"""
    SELECT r.*, coalesce(sold, 0) AS quantity_retail_grain, coalesce(s.n, 0) AS sales_rows,
        {DISTRICT_KEY}, coalesce(g.n, 0) AS geography_rows, {_CORRELATION_SIDE_EXPR} AS correlation_category_agg,
        sales_rows <= 1 AND region_code IS NOT NULL AND district_code IS NOT NULL AS sound,
        coalesce({RATE} >= {threshold} AND (correlation_category_agg, quartile)
            IN (('Negative', 'lowest'), ('None/Positive', 'high')), false) AS kept
    FROM ({rules}) r
    LEFT JOIN (
        SELECT {DEALER_PRODUCT_KEY}, max(quantity_retail_grain) AS sold, count(*) AS n
        FROM sales_history GROUP BY ALL) s ON {null_safe_equals("r", "s", DEALER_PRODUCT_KEY)}
    LEFT JOIN (
        SELECT {DEALER}, count(*) AS n FROM dealer_geography GROUP BY ALL) g
        ON r.{DEALER} = g.{DEALER}
    LEFT JOIN (
        FROM dealer_geography QUALIFY count(*) OVER (PARTITION BY {DEALER}) = 1) d
        ON r.{DEALER} = d.{DEALER}"""


def weighted_group_rates_sql(rows: str, keys: str, weight: str) -> str:
    """One row per ``keys`` of ``rows``, with its size, its total weight and its pooled rate."""
    return f"""
    SELECT {keys}, count(*) AS rule_rows, sum({weight})::BIGINT AS quantity_retail_group,
        if(sum({weight}) = 0, median({RATE}),
            sum(coalesce({RATE}, 0) * {weight}) / sum({weight})) AS {RATE}
    FROM ({rows}) GROUP BY {keys}"""


ENRICHED_RULES = enriched_rules_sql(DEALER_RULES)

RULES_WITH_CORRELATION_SIDE = (
    f"SELECT {_RULE_COLUMNS}, correlation_category_agg FROM ({ENRICHED_RULES})"
)

RULES_WITH_SALES = (
    f"SELECT {_RULE_COLUMNS}, quantity_retail_grain, sales_rows FROM ({ENRICHED_RULES})"
)

RULES_WITH_GEOGRAPHY = (
    f"SELECT {_RULE_COLUMNS}, {DISTRICT_KEY}, geography_rows FROM ({ENRICHED_RULES})"
)

DEALER_LEVEL_RULES = f"""
SELECT {_RULE_COLUMNS}, quantity_retail_grain AS quantity_retail_group,
    'dealer-grain-segment-corr-quartile' AS rule_agg_level
FROM ({ENRICHED_RULES}) WHERE sound AND kept"""

_RULES_TO_POOL_CLAUSE = f"FROM ({ENRICHED_RULES}) WHERE sound AND NOT kept"

RULES_TO_POOL = f"SELECT {_RULE_COLUMNS}, {DISTRICT_KEY}, quantity_retail_grain {_RULES_TO_POOL_CLAUSE}"

DISTRICT_GROUP_RATES = f"""
SELECT *, {RATE} < {THRESHOLD} AS below_threshold
FROM ({weighted_group_rates_sql(_RULES_TO_POOL_CLAUSE, DISTRICT_GROUP_KEY, "quantity_retail_grain")})"""


def _district_pool_rates_sql(level: str) -> str:
    weak = f"FROM ({DISTRICT_GROUP_RATES}) WHERE below_threshold"
    pools = weighted_group_rates_sql(weak, POOL_KEYS[level], "quantity_retail_group")
    return f"SELECT * EXCLUDE (rule_rows) FROM ({pools})"


RATES_ACROSS_QUARTILES = _district_pool_rates_sql("district-grain-segment-corr")

RATES_ACROSS_CORRELATIONS = _district_pool_rates_sql("district-grain-segment")

RATES_ACROSS_SEGMENTS = _district_pool_rates_sql("district-grain")

NEW_MODELS = (
    f"SELECT model_number FROM audit_log WHERE category = '{NEW_MODEL_CATEGORY}'"
)

UNCOVERED_KNOWN_PRODUCTS = f"""
SELECT DISTINCT {PRODUCT_KEY} FROM ({UNCOVERED_CELLS}) ANTI JOIN ({NEW_MODELS}) USING (model_number)"""


def uncovered_allocations_sql(mode: str) -> str:
    """The allocation rows of the cells that need a fallback in ``mode``, with their tier."""
    return f"""
    SELECT a.*, tier FROM allocations a JOIN ({cells(mode)}) c ON {null_safe_equals("a", "c", CELL_KEY)}
    WHERE tier > 0"""


def _new_audit_entries_sql(mode: str) -> str:
    return f"""
    SELECT DISTINCT {CELL_KEY}, business_month, {DEALER}, '{FALLBACK_CATEGORY}' AS category,
        if(tier = 3, 'No', 'Yes') AS rules_created
    FROM ({uncovered_allocations_sql(mode)}) ANTI JOIN ({NEW_MODELS}) USING (model_number)"""


NEW_AUDIT_ENTRIES = _new_audit_entries_sql("lite")


def appended_log_sql(
    units: str, mode: str = "lite", log: str = "FROM audit_log"
) -> str:
    """The log followed by the new entries of ``units``."""
    return f"""
    FROM ({log})
    UNION ALL
    SELECT series_name, model_number, category, rules_created, business_month, {DEALER}, NULL
    FROM ({_new_audit_entries_sql(mode)}) SEMI JOIN ({units}) USING ({UNIT_KEY})"""


APPENDED_LOG = appended_log_sql(RUN_UNITS)
