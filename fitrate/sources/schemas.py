"""Declared schemas for the input tables and the run's persisted outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def drop_fields(struct: StructType, *names: str) -> StructType:
    """Return ``struct`` without the named fields."""
    return StructType([field for field in struct if field.name not in names])


def rename_field(struct: StructType, old_name: str, new_name: str) -> StructType:
    """Return ``struct`` with the field ``old_name``, if present, renamed to ``new_name``."""
    return schema(
        **{new_name if f.name == old_name else f.name: f.dataType for f in struct}
    )


RUN_MANIFEST = schema(series_name=TEXT, target_month_min=INT)

SERIES_SETTINGS = schema(series_name=TEXT, grain=TEXT)

RULE_ROUTES = schema(
    rule_mode=TEXT,
    correlation_category=TEXT,
    quartile=TEXT,
    rule_kind=TEXT,
    source_quartile=TEXT,
    adjustment=TEXT,
)

ALLOCATIONS = schema(
    *RUN_MANIFEST,
    model_number=LONG,
    dealer_number_latest=LONG,
    label=LONG,
    correlation_category=TEXT,
    correl=DOUBLE,
    business_month=INT,
    quartile=TEXT,
    no_quartile_new_grain=TEXT,
)

PEER_RULES = schema(
    *RUN_MANIFEST,
    quartile=TEXT,
    label=LONG,
    model_number=LONG,
    accessory_code=TEXT,
    rec_retail_installation_rate=DOUBLE,
    quartile_quantity_retail_grain=LONG,
    quartile_quantity_retail_ppo=LONG,
)

DEALER_RULES = schema(
    *PEER_RULES, dealer_number_latest=LONG, correlation_category=TEXT, correl=DOUBLE
)

SALES_HISTORY = schema(
    *RUN_MANIFEST,
    model_number=LONG,
    dealer_number_latest=LONG,
    quantity_retail_grain=LONG,
)

DEALER_GEOGRAPHY = schema(
    dealer_number_latest=LONG, region_code=LONG, district_code=LONG, dealer_name=TEXT
)

AUDIT_LOG = schema(
    series_name=TEXT,
    model_number=LONG,
    category=TEXT,
    rules_created=TEXT,
    business_month=INT,
    dealer_number_latest=LONG,
    brand=TEXT,
)

RETAIL_REPORTS = schema(
    report_id=LONG,
    vehicle_id=LONG,
    dealer_number=LONG,
    series_name=TEXT,
    model_number=LONG,
    business_month=INT,
    sold_at=TIMESTAMP,
    reported_at=TIMESTAMP,
    accessories=ArrayType(schema(accessory_code=TEXT, msrp_cents=LONG)),
)

DEALER_RENUMBERING = schema(
    old_dealer_number=LONG, new_dealer_number=LONG, changed_at=TIMESTAMP
)

NEW_DEALER_RATES = schema(
    *RUN_MANIFEST,
    model_number=LONG,
    dealer_number_latest=LONG,
    accessory_code=TEXT,
    rec_retail_installation_rate=DOUBLE,
)

INPUT_TABLES = {
    "run_manifest": RUN_MANIFEST,
    "series_settings": SERIES_SETTINGS,
    "rule_routes": RULE_ROUTES,
    "allocations": ALLOCATIONS,
    "peer_rules": PEER_RULES,
    "dealer_rules": DEALER_RULES,
    "sales_history": SALES_HISTORY,
    "dealer_geography": DEALER_GEOGRAPHY,
    "audit_log": AUDIT_LOG,
    "retail_reports": RETAIL_REPORTS,
    "dealer_renumbering": DEALER_RENUMBERING,
    "new_dealer_rates": NEW_DEALER_RATES,
}

# Optional input columns, which are filled with null when missing. The model column is also
# optional, but only for series that are planned at series grain.
_RULE_QUANTITIES = ("quartile_quantity_retail_grain", "quartile_quantity_retail_ppo")
OPTIONAL_COLUMNS = {
    "allocations": ("no_quartile_new_grain",),
    "peer_rules": _RULE_QUANTITIES,
    "dealer_rules": _RULE_QUANTITIES,
    "dealer_geography": ("dealer_name",),
    "audit_log": tuple(AUDIT_LOG.names),
}

DEALER_RECOMMENDATIONS = schema(
    *ALLOCATIONS,
    accessory_code=TEXT,
    rec_retail_installation_rate=DOUBLE,
    no_model_history_quartile_segment=TEXT,
)

ROLL_UP_COLUMNS = schema(
    quantity_retail_grain=LONG,
    correlation_category_agg=TEXT,
    region_code=LONG,
    district_code=LONG,
    quantity_retail_group=LONG,
    rule_agg_level=TEXT,
)

RECOMMENDATIONS = schema(*DEALER_RECOMMENDATIONS, *ROLL_UP_COLUMNS)

AUDIT_EVENTS = schema(
    *RUN_MANIFEST,
    model_number=LONG,
    label=LONG,
    correlation_category=TEXT,
    quartile=TEXT,
    business_month=INT,
    dealer_number_latest=LONG,
    rules_created=TEXT,
    new_model=BOOLEAN,
)

UNIT_OUTCOMES = schema(
    *RUN_MANIFEST,
    status=TEXT,
    reasons=ArrayType(TEXT),
    rows_in=LONG,
    quarantined_rows=LONG,
)
