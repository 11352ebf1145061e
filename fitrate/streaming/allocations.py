"""Compute recommendations and audit entries from streaming allocations and static rules."""

from __future__ import annotations

from abc import ABC

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from fitrate.operators import assignment, audit, routing
from fitrate.operators.joins import join_on
from fitrate.operators.units import filter_eligible_allocations, collect_distinct_units
from fitrate.plans.recommend import RunPlan
from fitrate.sources import schemas
from fitrate.sources.scratch import materialize
from fitrate.sources.versioned import VersionedTable
from fitrate.streaming.job import (
    StreamJob,
    append_batch_idempotently,
    deduplicate_stream,
)
from fitrate.terms import (
    BUSINESS_MONTH,
    CELL_KEY,
    CORRELATION,
    DEALER,
    FALLBACK_CATEGORY,
    NEW_PRODUCT,
    PRODUCT_KEY,
    PROVENANCE_COLUMNS,
    QUARTILE,
    SEGMENT,
)

# A dealer rule carries its own correlation category, so the cell's is stored in a separate column.
_STORED_CELL_KEY = (*PRODUCT_KEY, SEGMENT, "cell_correlation", QUARTILE)
_RATES_SCHEMA = schemas.schema(
    *schemas.DEALER_RECOMMENDATIONS, cell_correlation=schemas.TEXT
)
_FIRST_MONTHS_SCHEMA = schemas.schema(
    *(_RATES_SCHEMA[name] for name in _STORED_CELL_KEY), first_month=schemas.INT
)


class _AllocationJob(StreamJob, ABC):
    """Base class for allocation stream jobs. ``plan`` provides the settings and static tables."""

    stateful = True

    def __init__(self, plan: RunPlan, root: str) -> None:
        super().__init__(plan.inputs.spark, root)
        self.plan = plan
        self._coverage = materialize(
            routing.compute_rule_set_coverage(plan.rule_totals), "coverage"
        )

    def _routed(self, stream: DataFrame) -> DataFrame:
        inputs = self.plan.inputs
        eligible = filter_eligible_allocations(
            stream, inputs["run_manifest"], inputs["series_settings"]
        )
        return routing.with_tier(
            routing.apply_routes(eligible, self.plan.routes), self._coverage
        )


class RecommendationStream(_AllocationJob):
    """Maintains dealer recommendations for all allocations received so far.

    Allocations are deduplicated in the state store, and recommendations for new ones are appended.
    Dealer rules use their cell's earliest month, which late data can move earlier. That month is
    stored per cell and joined in at read time, so stored recommendations never need updating.
    """

    def __init__(self, plan: RunPlan, root: str) -> None:
        super().__init__(plan, root)
        self._rates = VersionedTable(
            self.spark, f"{root}/recommendations", _RATES_SCHEMA
        )
        self._months = VersionedTable(
            self.spark, f"{root}/cell_months", _FIRST_MONTHS_SCHEMA
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        # In cells that use dealer rules, split each row into a dealer record and a month record
        # so that the two are deduplicated independently.
        uses_dealer_rules = assignment.uses_dealer_rules()
        month_only = col("month_only")
        month_only_flags = explode(
            when(uses_dealer_rules, lit([False, True])).otherwise(lit([False]))
        )
        masked_columns = {
            DEALER: when(~month_only, col(DEALER)),
            BUSINESS_MONTH: when(month_only | ~uses_dealer_rules, col(BUSINESS_MONTH)),
            "correl": when(~uses_dealer_rules, col("correl")),
            NEW_PRODUCT: when(~uses_dealer_rules, col(NEW_PRODUCT)),
        }
        exploded = self._routed(stream).withColumn("month_only", month_only_flags)
        return deduplicate_stream(exploded.withColumns(masked_columns))

    def store(self, changes: DataFrame, batch_id: int) -> None:
        first_month = F.min(BUSINESS_MONTH).alias("first_month")
        cells = materialize(
            changes.groupBy(*CELL_KEY, *PROVENANCE_COLUMNS).agg(first_month), "cells"
        )
        months = cells.filter(assignment.uses_dealer_rules())
        append_batch_idempotently(
            self._months,
            months.withColumnRenamed(CORRELATION, "cell_correlation"),
            batch_id,
        )

        allocations = changes.filter(~col("month_only")).select(
            *schemas.ALLOCATIONS.names, col(CORRELATION).alias("cell_correlation")
        )
        inputs = self.plan.inputs.only(collect_distinct_units(cells))
        settings = self.plan.settings
        rule_totals = self.plan.rule_totals
        shared_rates = assignment.build_shared_rates(
            cells, inputs["peer_rules"], rule_totals, settings
        )
        rates = assignment.union_recommendations(
            assignment.fan_out_shared_rates(allocations, shared_rates),
            assignment.assign_dealer_rules(
                allocations, cells, inputs["dealer_rules"], settings
            ),
        )
        append_batch_idempotently(self._rates, rates, batch_id)

    def read(self) -> DataFrame:
        rates = self._rates.read()
        first_month = F.min("first_month").alias("first_month")
        months = self._months.read().groupBy(*_STORED_CELL_KEY).agg(first_month)
        rates_with_month = join_on(rates, months, _STORED_CELL_KEY, "left").withColumn(
            BUSINESS_MONTH, coalesce("first_month", BUSINESS_MONTH)
        )
        return assignment.conform_recommendations(rates_with_month, self.plan.settings)


class AuditRegisterStream(_AllocationJob):
    """Maintains one audit entry per product, business month and dealer that needs a fallback."""

    def __init__(self, plan: RunPlan, root: str) -> None:
        super().__init__(plan, root)
        path = f"{root}/register"
        self._register = VersionedTable(
            self.spark, path, schemas.AUDIT_LOG, key=audit.ENTRY_KEY
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        uncovered = routing.filter_uncovered_cells(self._routed(stream))
        flagged = audit.flag_new_models(uncovered, self.plan.inputs["audit_log"])
        entries = (
            audit.exclude_new_models(flagged)
            .groupBy(*audit.ENTRY_KEY)
            .agg(audit.rules_created(F.max("tier")).alias("rules_created"))
            .withColumn("category", lit(FALLBACK_CATEGORY))
        )
        return audit.set_brand(entries, self.plan.settings.brand)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(self._register, changes, batch_id)

    def read(self) -> DataFrame:
        return self._register.read()
