"""Generate small, synthetic versions of all input tables with deliberate data quality issues."""

from __future__ import annotations

import itertools
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from fitrate.operators.routing import build_default_routes
from fitrate.terms import (
    CORRELATIONS,
    FALLBACK_CATEGORY,
    NEW_MODEL_CATEGORY,
    QUARTILES,
    RULE_TABLES,
)
from tests.builders import NAN, row, table

GRAINS = {
    "Averlune": "model",
    "Van 4x4/LWB ": "grade",
    "007": "series",
    "it's 100% [ü]*": "series",
    "": "series",
    "Misconfigured": "trim",
}
MONTHS = (202511, 202512, 202601)
CODES = ("007", "NA", "R9S", "r9s", ' "é" ')
DEALERS = range(1, 25)
# Dealers with invalid geography data. Allocated in only one unit so that the other units pass.
INVALID_DEALERS = (91, 92, 93)


class _MessyTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(
        self, default: object, *alternatives: object, share: float = 0.05
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < share
            else default
        )

    def thinned_and_repeated(self, rows: list[dict]) -> list[dict]:
        return [
            record for record in rows for _ in range(self.mostly(1, 0, 2, share=0.15))
        ]

    def rule(self, base_row: dict, code: str, allow_missing_rate: bool) -> dict:
        edge_case_rates = (
            (None, NAN, 1.5, 0.0) if allow_missing_rate else (1.5, 0.0, 0.99, -0.25)
        )
        return base_row | row(
            code=code,
            rate=self.mostly(
                self.random.randrange(1, 40) / 97, *edge_case_rates, share=0.1
            ),
            vehicles_sold=self.mostly(20, None, 0, 35, share=0.1),
            accessories_sold=self.mostly(self.random.randrange(9), None),
        )

    def memberships(self) -> list[dict]:
        members = []
        for (series, grain), month in itertools.product(GRAINS.items(), MONTHS):
            invalid_dealers = (
                INVALID_DEALERS if (series, month) == ("007", 202512) else ()
            )
            models = [None] if grain == "series" else [10, 11, 12]
            for model, dealer in itertools.product(
                models, [*DEALERS, *invalid_dealers]
            ):
                members.append(
                    row(
                        series=series,
                        month=month,
                        model=self.mostly(model, None, 13, share=0.02),
                        dealer=dealer,
                        label=dealer % 3,
                        correlation=CORRELATIONS[(dealer + (model or 0)) % 3],
                        quartile=self.random.choice(QUARTILES),
                    )
                )
        return members

    def allocation(self, member: dict) -> dict:
        return member | row(
            label=self.mostly(member["label"], None, 7),
            correlation=self.mostly(
                member["correlation_category"], None, "NONE", "", "Positive"
            ),
            quartile=self.mostly(member["quartile"], None, "low ", "High", "high"),
            correl=self.mostly(0.3, None, NAN, -0.0),
            business_month=self.mostly(
                member["target_month_min"], 202510, 202602, share=0.2
            ),
            new=self.mostly("No", "Yes", None, share=0.3),
        )

    def peer_rules(self) -> list[dict]:
        rules = []
        rule_sets = itertools.product(GRAINS.items(), MONTHS, RULE_TABLES["peer"])
        for (series, grain), month, quartile in rule_sets:
            for label in self.random.sample(
                range(3), self.mostly(3, 0, 1, 2, share=0.5)
            ):
                for model in (
                    [None] if grain == "series" else self.random.sample([10, 11, 12], 2)
                ):
                    key = row(
                        series=series, month=month, quartile=quartile, label=label
                    )
                    key["model_number"] = model
                    rules += [self.rule(key, code, series == "007") for code in CODES]
        return rules

    def reports(self) -> list[dict]:
        reports = []
        for report_id in range(1500):
            series = self.random.choice(list(GRAINS))
            month = self.random.choice(MONTHS)
            sold_at = datetime(
                month // 100, month % 100, 28, 23, 59, 59, 999_999, tzinfo=UTC
            )
            hours = self.random.choice([-2, 0, 48, 900])
            delay = timedelta(hours=hours, microseconds=report_id % 2)
            codes = self.random.choices([*CODES, None], k=self.random.randrange(6))
            accessories = [
                {"accessory_code": c, "msrp_cents": self.mostly(500, None, 7)}
                for c in codes
            ]
            reports.append(
                row(
                    report_id=report_id,
                    vehicle_id=self.random.randrange(2000),
                    dealer_number=self.mostly(
                        self.random.choice(DEALERS), 1, 50, 60, share=0.4
                    ),
                    series=series,
                    model=(
                        None
                        if GRAINS[series] == "series"
                        else self.mostly(10, 11, None)
                    ),
                    business_month=month,
                    sold_at=self.mostly(sold_at, None),
                    reported_at=sold_at + delay,
                    accessories=self.mostly(accessories, None),
                )
            )
        return reports

    def tables(self) -> dict[str, list[dict]]:
        members = self.memberships()
        dealer_rule_members = [
            m for m in members if m["quartile"] in RULE_TABLES["dealer"]
        ]
        dealer_rule_members = [
            m | row(correlation=self.mostly(m["correlation_category"], None))
            for m in dealer_rule_members
        ]
        dedup_keys = (
            "series_name",
            "target_month_min",
            "model_number",
            "dealer_number_latest",
        )
        unique_members = list(
            {tuple(m[key] for key in dedup_keys): m for m in members}.values()
        )
        quantities = [None, 0, 0, -2, 2, 2, 9, 30]
        members_with_history = unique_members[::2] + unique_members[1::4]
        sales = [
            m | row(sales=self.random.choice(quantities)) for m in members_with_history
        ]
        geography = [
            row(dealer=d, region=100 + d % 2, district=d // 20, dealer_name=name)
            for d, name in zip(
                DEALERS, itertools.cycle([' "Zoë" & Sons\n', None, "", "007"])
            )
        ]
        audit_entries = [
            m
            | row(
                business_month=m["target_month_min"],
                rules_created=self.mostly("Yes", None),
            )
            for m in members[::3]
        ]
        categories = (FALLBACK_CATEGORY, "held\nby hand", None)
        renumberings = [
            (50, 51),
            (51, 52),
            (52, 2),
            (60, 61),
            (61, 60),
            (3, 3),
            (4, None),
            (50, None),
        ]
        return {
            "run_manifest": [
                row(series=series, month=month)
                for series in [*GRAINS, "Averlune", "Unconfigured"]
                for month in (*MONTHS, 202602)
                if (series, month) != ("", 202511)
            ],
            "series_settings": [
                row(series=series, grain=g) for series, g in GRAINS.items()
            ],
            "allocations": [
                self.allocation(m) for m in self.thinned_and_repeated(members)
            ],
            "peer_rules": self.thinned_and_repeated(self.peer_rules()),
            "dealer_rules": self.thinned_and_repeated(
                [
                    self.rule(m, code, m["target_month_min"] == 202511)
                    for m in self.thinned_and_repeated(dealer_rule_members)
                    for code in CODES
                ]
            ),
            "sales_history": [*sales, sales[0]],
            "dealer_geography": [
                *geography,
                *[row(dealer=91)] * 2,
                row(dealer=92, district=None),
            ],
            "audit_log": [
                *(
                    entry | row(category=self.random.choice(categories))
                    for entry in audit_entries
                ),
                row(
                    category=NEW_MODEL_CATEGORY,
                    model=12,
                    dealer=None,
                    business_month=None,
                ),
                row(
                    category=NEW_MODEL_CATEGORY,
                    model=None,
                    dealer=None,
                    business_month=None,
                ),
                row(category=NEW_MODEL_CATEGORY.lower(), model=11, dealer=None),
            ],
            "retail_reports": self.thinned_and_repeated(self.reports()),
            "dealer_renumbering": [
                row(old_dealer_number=old, new_dealer_number=new)
                for old, new in renumberings
            ],
            "new_dealer_rates": [],
        }


def write_messy_tables(spark: SparkSession, folder: Path, seed: int = 1) -> str:
    """Write the tables to ``folder`` as Parquet files and return its path."""
    tables = {
        name: table(spark, name, rows)
        for name, rows in _MessyTableGenerator(seed).tables().items()
    }
    for name, df in {**tables, "rule_routes": build_default_routes(spark)}.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
