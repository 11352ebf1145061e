"""Builders for small test input tables. Columns omitted from a row take default values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fitrate import Inputs, RunSettings
from fitrate.operators.routing import build_default_routes
from fitrate.sources import schemas
from fitrate.sources.small_tables import create_literal_table
from fitrate.terms import GRAINS, WHOLE_DISTRICT_LEVEL

MONTH = 202201
NAN = float("nan")
NOON = datetime(2022, 1, 10, 12, tzinfo=UTC)

SETTINGS = RunSettings("lite", "Acme", 0.5, dict.fromkeys(GRAINS, WHOLE_DISTRICT_LEVEL))

COLUMN_ALIASES = {
    "series": "series_name",
    "month": "target_month_min",
    "model": "model_number",
    "dealer": "dealer_number_latest",
    "correlation": "correlation_category",
    "code": "accessory_code",
    "rate": "rec_retail_installation_rate",
    "vehicles_sold": "quartile_quantity_retail_grain",
    "accessories_sold": "quartile_quantity_retail_ppo",
    "sales": "quantity_retail_grain",
    "group_sales": "quantity_retail_group",
    "level": "rule_agg_level",
    "region": "region_code",
    "district": "district_code",
    "new": "no_quartile_new_grain",
    "fallback": "no_model_history_quartile_segment",
}

DEFAULTS = {
    "series_name": "A",
    "target_month_min": MONTH,
    "business_month": MONTH,
    "grain": "series",
    "label": 0,
    "dealer_number_latest": 1,
    "dealer_number": 1,
    "correlation_category": "None",
    "correl": 0.1,
    "quartile": "low",
    "no_quartile_new_grain": "No",
    "accessory_code": "AA",
    "rec_retail_installation_rate": 0.1,
    "region_code": 100,
    "district_code": 1,
    "sold_at": NOON,
    "reported_at": NOON,
}

_SCHEMAS = {**schemas.INPUT_TABLES, "recommendations": schemas.RECOMMENDATIONS}


def row(**values: object) -> dict[str, object]:
    """Build a row for any table from column aliases or full column names."""
    return {COLUMN_ALIASES.get(name, name): value for name, value in values.items()}


def report(
    report_id: int, vehicle_id: int, codes: Iterable | None, **values: object
) -> dict:
    """Build a retail report row whose accessories cost 100 cents each."""
    accessories = (
        None
        if codes is None
        else [{"accessory_code": c, "msrp_cents": 100} for c in codes]
    )
    return row(
        report_id=report_id, vehicle_id=vehicle_id, accessories=accessories, **values
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of table ``name``."""
    schema = _SCHEMAS[name]
    records = ({**DEFAULTS, **values} for values in rows)
    return create_literal_table(
        spark, [[record.get(c) for c in schema.names] for record in records], schema
    )


def _with_default_tables(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    allocations = [{**DEFAULTS, **values} for values in tables.get("allocations", [])]
    model_grain_series = {
        a["series_name"] for a in allocations if a.get("model_number") is not None
    }
    derived_tables = {
        "run_manifest": allocations,
        "series_settings": [
            row(series=name, grain="model" if name in model_grain_series else "series")
            for name in {a["series_name"] for a in allocations}
        ],
        "dealer_geography": [
            row(dealer=d) for d in {a["dealer_number_latest"] for a in allocations}
        ],
    }
    return {**dict.fromkeys(schemas.INPUT_TABLES, []), **derived_tables, **tables}


def inputs(spark: SparkSession, **tables: list[dict]) -> Inputs:
    """Build inputs. By default, allocated units are in the manifest and dealers have a district."""
    dfs = {
        name: table(spark, name, values)
        for name, values in _with_default_tables(tables).items()
    }
    if "rule_routes" not in tables:
        dfs["rule_routes"] = build_default_routes(spark)
    return Inputs(spark, given=dfs)


def write_input_folder(spark: SparkSession, path: Path, **tables: list[dict]) -> str:
    """Write the same tables as :func:`inputs` to ``path`` as Parquet, and return the path."""
    routes = {
        "rule_routes": [
            route.asDict() for route in build_default_routes(spark).collect()
        ]
    }
    for name, rows in _with_default_tables(routes | tables).items():
        schema = to_arrow_schema(schemas.INPUT_TABLES[name])
        arrow_table = pa.Table.from_pylist(
            [DEFAULTS | values for values in rows], schema
        )
        pq.write_table(arrow_table, path / f"{name}.parquet")
    return str(path)


def settings(**overrides: object) -> RunSettings:
    """Return the default test settings with ``overrides`` applied."""
    return replace(SETTINGS, **overrides)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def multiset(*rows: tuple) -> Counter:
    """Count rows for order-independent comparison, rounding floats to 9 decimal places."""
    return Counter(_normalize_value(values) for values in rows)


def collect_multiset(result: DataFrame | Iterable, columns: str = "") -> Counter:
    """Collect ``result`` into a :func:`multiset`, optionally selecting only ``columns``."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    names = [COLUMN_ALIASES.get(name, name) for name in columns.split()]
    return multiset(*(tuple(r[name] for name in names) if names else r for r in rows))
