"""Column names, keys and constants shared by all jobs."""

SERIES = "series_name"
TARGET_MONTH = "target_month_min"
BUSINESS_MONTH = "business_month"
MODEL = "model_number"
DEALER = "dealer_number_latest"
SEGMENT = "label"
CORRELATION = "correlation_category"
CORRELATION_SIDE = "correlation_category_agg"
QUARTILE = "quartile"
ACCESSORY = "accessory_code"
RATE = "rec_retail_installation_rate"
VEHICLES_SOLD = "quartile_quantity_retail_grain"
ACCESSORIES_SOLD = "quartile_quantity_retail_ppo"
WEIGHT = "quantity_retail_grain"
GROUP_WEIGHT = "quantity_retail_group"
LEVEL = "rule_agg_level"
NEW_PRODUCT = "no_quartile_new_grain"
USES_FALLBACK = "no_model_history_quartile_segment"
QUARANTINE_REASON = "quarantine_reason"
RULES_SHARING_RATE = "rules_sharing_rate"

# A unit (series and target month) is processed independently of all others. A cell groups a unit's
# allocation rows that use the same rules. A rule set is one of the unit's seven rule tables.
UNIT_KEY = (SERIES, TARGET_MONTH)
PRODUCT_KEY = (*UNIT_KEY, MODEL)
CELL_KEY = (*PRODUCT_KEY, SEGMENT, CORRELATION, QUARTILE)
RULE_SET_KEY = ("rule_kind", *UNIT_KEY, "source_quartile")
DISTRICT_KEY = ("region_code", "district_code")
# Dealer comes first because it has the highest cardinality and sorts compare the first key fastest.
DEALER_PRODUCT_KEY = (DEALER, *PRODUCT_KEY)
# Columns that record the source of a recommendation's rate.
PROVENANCE_COLUMNS = ("rule_kind", "source_quartile", "adjustment", "tier")

MODES = ("lite", "maxi")
SERIES_GRAIN = "series"
GRAINS = (SERIES_GRAIN, "model", "grade")

# Dealer categories as they appear in the input tables. "None" is a literal string, not a null.
CORRELATIONS = ("Positive", "Negative", "None")
RANKED_QUARTILES = ("lowest", "low", "medium", "high")
UNRANKED = "Grain not enough dealers"
QUARTILES = (*RANKED_QUARTILES, UNRANKED)

# Quartiles that have a rule table, keyed by rule kind.
RULE_TABLES = {"peer": RANKED_QUARTILES, "dealer": ("lowest", "high", UNRANKED)}
ADJUSTMENTS = ("keep", "boost", "reduce")

# Fallback tiers for a cell's rates, in order of preference.
EXACT_TIER, SEGMENT_TIER, CROSS_SEGMENT_TIER, NO_RULES_TIER = range(4)

# Roll-up levels as they appear in the output, from finest to coarsest.
DEALER_LEVEL = "dealer-grain-segment-corr-quartile"
DISTRICT_LEVEL = "district-grain-segment-corr-quartile"
SEGMENT_CORRELATION_LEVEL = "district-grain-segment-corr"
SEGMENT_LEVEL = "district-grain-segment"
WHOLE_DISTRICT_LEVEL = "district-grain"
COARSE_LEVELS = (SEGMENT_CORRELATION_LEVEL, SEGMENT_LEVEL, WHOLE_DISTRICT_LEVEL)
LEVELS = (DEALER_LEVEL, DISTRICT_LEVEL, *COARSE_LEVELS)

# Unit statuses. Skipped units are not listed or have no valid grain, unreadable units have a
# corrupt input file, and failed units did not pass roll-up validation.
WRITTEN = "written"
EMPTY = "empty"
FAILED = "failed"
UNREADABLE = "unreadable"
SKIPPED = "skipped"
PASSING_STATUSES = (WRITTEN, EMPTY)

# Audit log categories. Downstream systems match on these exact strings.
NEW_MODEL_CATEGORY = "new model in ProCon not in history"
FALLBACK_CATEGORY = "Segment-Quartile above has no sales"
