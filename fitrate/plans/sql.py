"""What this package's queries return, in DuckDB's SQL. The tests compare the two."""

from fitrate.operators.sql import (
    DISTRICT_GROUP_KEY,
    ENRICHED_RULES,
    NEW_AUDIT_ENTRIES,
    POOL_KEYS,
    THRESHOLD,
    appended_log_sql,
    assignment_ctes,
    enriched_rules_sql,
    uncovered_allocations_sql,
    weighted_group_rates_sql,
)
from fitrate.sources.sql import (
    ALLOCATION_COLUMNS,
    DEALER,
    DEALER_PRODUCT_KEY,
    DEALER_RULES,
    DISTRICT_KEY,
    RATE,
    RUN_UNITS,
    UNIT_KEY,
    null_safe_equals,
)

DEALER_LEVEL = "dealer-grain-segment-corr-quartile"
DISTRICT_LEVEL = "district-grain-segment-corr-quartile"

_LEVELS_BY_MODE = {
    "lite": ("district-grain", "district-grain-segment", "district-grain-segment-corr"),
    "maxi": (DISTRICT_LEVEL, "district-grain", DEALER_LEVEL),
}
_RULE_COLUMNS = f"{DEALER_PRODUCT_KEY}, label, correlation_category, correl, quartile, accessory_code, {RATE}"
_RECOMMENDATION_COLUMNS = f"""{ALLOCATION_COLUMNS}, accessory_code, {RATE},
    if(tier = 0, 'No', 'Yes') AS no_model_history_quartile_segment"""
_LOOKUP_COLUMNS = f"quantity_retail_grain, correlation_category_agg, {DISTRICT_KEY}"
_ROLLUP_COLUMNS = f"{_LOOKUP_COLUMNS}, quantity_retail_group, rule_agg_level"


def rolled_up(rules: str, level: str, threshold: float = THRESHOLD) -> str:
    """The unquarantined ``rules`` after a roll-up; those sharing a rate share a ``rate_id``."""
    start = f"WITH placed AS (SELECT *, {RATE} AS dealer_rate FROM ({enriched_rules_sql(rules, threshold)}))"
    own = f"""quantity_retail_grain AS quantity_retail_group, '{DEALER_LEVEL}' AS rule_agg_level,
        row_number() OVER () AS rate_id"""
    if level == DEALER_LEVEL:
        return f"""{start}
        SELECT * REPLACE (NULL::TEXT AS correlation_category_agg, NULL::BIGINT AS region_code,
            NULL::BIGINT AS district_code), {own}
        FROM placed WHERE sales_rows <= 1"""

    def taking(rows: str, groups: str, keys: str, name: str) -> str:
        return f"""
        UNION ALL
        SELECT r.* REPLACE (g.{RATE} AS {RATE}), quantity_retail_group, '{name}', rate_id
        FROM {rows} r JOIN (SELECT *, row_number() OVER () AS rate_id FROM ({groups})) g
            ON {null_safe_equals("r", "g", keys)}"""

    if level == DISTRICT_LEVEL:
        pooled = taking("to_pool", "FROM districts", DISTRICT_GROUP_KEY, level)
    else:
        strong = f"FROM districts WHERE {RATE} >= {threshold}"
        weak_rules = f"(FROM to_pool r SEMI JOIN weak g ON {null_safe_equals('r', 'g', DISTRICT_GROUP_KEY)})"
        pools = weighted_group_rates_sql(
            "FROM weak", POOL_KEYS[level], "quantity_retail_group"
        )
        pooled = taking("to_pool", strong, DISTRICT_GROUP_KEY, DISTRICT_LEVEL)
        pooled += taking(weak_rules, pools, POOL_KEYS[level], level)
    return f"""{start},
    to_pool AS (FROM placed WHERE sound AND NOT kept),
    districts AS ({weighted_group_rates_sql("FROM to_pool", DISTRICT_GROUP_KEY, "quantity_retail_grain")}),
    weak AS (FROM districts WHERE {RATE} < {threshold})
    SELECT *, {own} FROM placed WHERE sound AND kept {pooled}"""


def run_with_provenance_sql(
    mode: str, routes: str = "rule_routes", **factors: float
) -> str:
    """The final rows of the units that lose none in the roll-up, with their provenance."""
    by_grain = " UNION ALL ".join(
        "(" + rolled_up(f"FROM graded WHERE grain = '{grain}'", level) + ")"
        for grain, level in zip(("series", "model", "grade"), _LEVELS_BY_MODE[mode])
    )
    return f"""{assignment_ctes(mode, routes, **factors)},
    graded AS (
        SELECT *, count(*) OVER (PARTITION BY {UNIT_KEY}) AS rows_in
        FROM recommendations JOIN ({RUN_UNITS}) USING ({UNIT_KEY}))
    SELECT * FROM ({by_grain}) QUALIFY count(*) OVER (PARTITION BY {UNIT_KEY}) = rows_in"""


LITE_DEALER_RATES = (
    f"{assignment_ctes('lite')} SELECT {_RECOMMENDATION_COLUMNS} FROM recommendations"
)

MAXI_DEALER_RATES = (
    f"{assignment_ctes('maxi')} SELECT {_RECOMMENDATION_COLUMNS} FROM recommendations"
)

LITE_RUN_WITH_PROVENANCE = run_with_provenance_sql("lite")

LITE_RUN = f"SELECT {_RECOMMENDATION_COLUMNS}, {_ROLLUP_COLUMNS} FROM ({LITE_RUN_WITH_PROVENANCE})"

MAXI_RUN = f"SELECT {_RECOMMENDATION_COLUMNS}, {_ROLLUP_COLUMNS} FROM ({run_with_provenance_sql('maxi')})"

SINGLE_UNIT_RUN = (
    f"FROM ({LITE_RUN}) WHERE series_name = 'Averlune' AND target_month_min = 202601"
)

REVISED_RUN = f"""
WITH revised AS (
    SELECT max(target_month_min) FROM allocations SEMI JOIN ({RUN_UNITS}) USING ({UNIT_KEY}))
FROM ({LITE_RUN}) WHERE target_month_min <> (FROM revised)
UNION ALL
SELECT {_RECOMMENDATION_COLUMNS}, {_ROLLUP_COLUMNS} FROM ({run_with_provenance_sql("lite", booster=0.1, reducer=0.1)})
WHERE target_month_min = (FROM revised)"""


def stored_run_summary_sql(**factors: float) -> str:
    """Each run unit's status and what a lite run stores for it."""
    return f"""
    SELECT {UNIT_KEY},
        CASE WHEN rows_in IS NULL THEN 'empty' WHEN n IS NULL THEN 'failed' ELSE 'written' END
            AS status,
        coalesce(n, 0) AS rule_rows, coalesce(d, 0) AS dealers, coalesce(r, 0) AS rate_sum,
        if(status = 'failed', 0, coalesce(entries, 0)) AS audit_rows
    FROM ({RUN_UNITS})
    LEFT JOIN (SELECT {UNIT_KEY}, count(*) AS rows_in FROM ({LITE_DEALER_RATES}) GROUP BY ALL)
        USING ({UNIT_KEY})
    LEFT JOIN (
        SELECT {UNIT_KEY}, count(*) AS n, count(DISTINCT {DEALER}) AS d, sum({RATE}) AS r
        FROM ({run_with_provenance_sql("lite", **factors)}) GROUP BY ALL) USING ({UNIT_KEY})
    LEFT JOIN (SELECT {UNIT_KEY}, count(*) AS entries FROM ({NEW_AUDIT_ENTRIES}) GROUP BY ALL)
        USING ({UNIT_KEY})"""


STORED_RUN_SUMMARY = stored_run_summary_sql()


def _quarantine_reasons_sql(rules: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN geography_rows = 0 THEN 'missing geography'
        WHEN geography_rows > 1 THEN 'repeated geography'
        WHEN region_code IS NULL OR district_code IS NULL THEN 'incomplete geography'
        WHEN sales_rows > 1 THEN 'repeated sales history'
        WHEN count({RATE}) OVER peers = 0 AND sum(quantity_retail_grain) OVER peers = 0
            THEN 'no group rate' END AS quarantine_reason
    FROM ({enriched_rules_sql(rules)}) WINDOW peers AS (PARTITION BY {DISTRICT_GROUP_KEY}, sound, kept)"""


QUARANTINED_RULES = f"""
SELECT {_RULE_COLUMNS}, quarantine_reason FROM ({_quarantine_reasons_sql(DEALER_RULES)})
WHERE quarantine_reason IS NOT NULL"""

UNIT_OUTCOMES = f"""
SELECT {UNIT_KEY},
    CASE WHEN grain IN ('series', 'model', 'grade') IS NOT TRUE THEN 'skipped'
        WHEN n IS NULL THEN 'empty' WHEN q > 0 THEN 'failed' ELSE 'written' END AS status,
    CASE WHEN grain IS NULL THEN 'no grain' WHEN status = 'skipped' THEN 'unknown grain'
        ELSE coalesce(found, '') END AS reasons,
    coalesce(n, 0) AS rows_in, coalesce(q, 0) AS quarantined_rows
FROM (SELECT DISTINCT {UNIT_KEY} FROM run_manifest) LEFT JOIN series_settings USING (series_name)
LEFT JOIN (
    SELECT {UNIT_KEY}, count(*) AS n, count(quarantine_reason) AS q,
        string_agg(DISTINCT quarantine_reason, ', ' ORDER BY quarantine_reason) AS found
    FROM ({_quarantine_reasons_sql(LITE_DEALER_RATES)}) GROUP BY ALL) USING ({UNIT_KEY})"""


def _marked_log_sql(log: str, units: str = RUN_UNITS, mode: str = "lite") -> str:
    entry = f"series_name, model_number, business_month, {DEALER}"
    return f"""
    SELECT l.* REPLACE (if(u.{DEALER} IS NULL, rules_created, 'No') AS rules_created)
    FROM ({log}) l
    LEFT JOIN (
        SELECT DISTINCT {entry} FROM ({uncovered_allocations_sql(mode)})
        SEMI JOIN ({units}) USING ({UNIT_KEY}) WHERE tier = 3) u ON {null_safe_equals("l", "u", entry)}"""


def _updated_log_sql(
    units: str, mode: str = "lite", log: str = "FROM audit_log"
) -> str:
    marked = _marked_log_sql(appended_log_sql(units, mode, log), units, mode)
    return f"SELECT * REPLACE ('Orvessa' AS brand) FROM ({marked})"


MARKED_LOG = _marked_log_sql("FROM audit_log")

UPDATED_LOG = _updated_log_sql(RUN_UNITS)

LOG_OF_PASSING_UNITS = _updated_log_sql(
    f"FROM ({UNIT_OUTCOMES}) WHERE status <> 'failed'"
)

STORED_BY_MONTH = f"""
SELECT series_name, business_month, count(rule) AS rule_rows, coalesce(sum({RATE}), 0) AS rate_sum,
    count(entry) AS log_rows, count(*) FILTER (rules_created = 'No') AS no_rule_rows
FROM (
    SELECT *, 1 AS rule FROM ({LITE_RUN})
    UNION ALL BY NAME
    SELECT *, 1 AS entry FROM ({LOG_OF_PASSING_UNITS}))
GROUP BY ALL"""

_PASSING_MAXI_UNITS = f"""
SELECT {UNIT_KEY} FROM ({RUN_UNITS}) ANTI JOIN ({MAXI_DEALER_RATES}) USING ({UNIT_KEY})
UNION SELECT {UNIT_KEY} FROM ({MAXI_RUN})"""

LOG_OF_BOTH_MODES = _updated_log_sql(_PASSING_MAXI_UNITS, "maxi", LOG_OF_PASSING_UNITS)

PREPARED_RULES = f"""
SELECT {_RULE_COLUMNS}, {_LOOKUP_COLUMNS}, if(kept, quantity_retail_grain, NULL) AS quantity_retail_group,
    if(kept, '{DEALER_LEVEL}', NULL) AS rule_agg_level, kept
FROM ({ENRICHED_RULES}) WHERE sound"""


def _rules_at_level_sql(level: str) -> str:
    return f"SELECT {_RULE_COLUMNS}, {_ROLLUP_COLUMNS} FROM ({rolled_up(DEALER_RULES, level)})"


RULES_AT_DEALER_LEVEL = _rules_at_level_sql(DEALER_LEVEL)

RULES_AT_DISTRICT_LEVEL = _rules_at_level_sql(DISTRICT_LEVEL)

RULES_POOLED_ACROSS_QUARTILES = _rules_at_level_sql("district-grain-segment-corr")

RULES_POOLED_ACROSS_CORRELATIONS = _rules_at_level_sql("district-grain-segment")

RULES_POOLED_ACROSS_SEGMENTS = _rules_at_level_sql("district-grain")

MAX_LITE_RATES = f"""
SELECT {DEALER_PRODUCT_KEY}, accessory_code, {DISTRICT_KEY}, quantity_retail_grain,
    max({RATE}) AS rate, rate * quantity_retail_grain AS installs,
    floor(100 * rate + 0.500001)::BIGINT AS rate_percent, bool_or(tier > 0) AS uses_fallback
FROM ({LITE_RUN_WITH_PROVENANCE})
GROUP BY {DEALER_PRODUCT_KEY}, accessory_code, {DISTRICT_KEY}, quantity_retail_grain"""
