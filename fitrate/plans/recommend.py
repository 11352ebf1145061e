"""The pipeline for all units of a run: routing, fallback, rate assignment, roll-up and audit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fitrate.functions.classes import translate
from fitrate.functions.digests import DIGESTED_ROWS, digest_subtotals, row_hash
from fitrate.functions.totals import total
from fitrate.operators import assignment, audit, fallback, rollup, routing
from fitrate.operators.gathering import PoolLayout
from fitrate.operators.joins import join_on
from fitrate.operators.large_groups import get_skew_threshold, sample_for_size_estimates
from fitrate.operators.lookups import attach_lookups
from fitrate.operators.screening import screen_rules
from fitrate.operators.tasks import PARTITION_ID
from fitrate.operators.units import (
    MAX_UNITS,
    Unit,
    filter_eligible_allocations,
    lookup_grain,
    grain_error_reason,
    filter_to_units,
    is_in_units,
    listed_units,
    get_run_units,
    filter_valid_allocations,
)
from fitrate.session import run_concurrently
from fitrate.settings import RunSettings
from fitrate.sources import schemas
from fitrate.sources.inputs import Inputs
from fitrate.sources.scratch import materialize
from fitrate.sources.small_tables import (
    broadcast_settings,
    collect_bounded,
    is_broadcastable,
)
from fitrate.terms import ACCESSORY, CELL_KEY, DEALER, QUARANTINE_REASON, RATE, UNIT_KEY


class RunPlan:
    """The stages of a single run. Stages with several consumers are computed lazily and cached."""

    def __init__(self, inputs: Inputs, settings: RunSettings) -> None:
        self.inputs = inputs.with_segment_column(settings.segment_column)
        self.settings = settings
        self._rerouted_from: RunPlan | None = None
        self._own_rates_from: RunPlan | None = None

    def rerouted(
        self, mode: str | None = None, routes: DataFrame | None = None
    ) -> RunPlan:
        """Return a copy of this plan with a different ``mode`` or ``routes``.

        The copy reuses the route-independent stages: rule totals and dealer sales and districts.
        """
        inputs = (
            self.inputs if routes is None else self.inputs.replacing(rule_routes=routes)
        )
        plan = RunPlan(inputs, replace(self.settings, mode=mode or self.settings.mode))
        plan.rule_totals, plan._rerouted_from = self.rule_totals, self
        return plan

    def under(self, settings: RunSettings) -> RunPlan:
        """Return a plan for the same inputs with new ``settings``; the segment column must match.

        The new plan reuses the same stages as :meth:`rerouted`. If the dealer routes and the booster
        and reducer factors are unchanged, it also reuses the dealer-specific rates.
        """
        plan = RunPlan(self.inputs, settings)
        base_settings = self.settings
        plan.listed, plan.rule_totals, plan._rerouted_from = (
            self.listed,
            self.rule_totals,
            self,
        )
        same_factors = (base_settings.booster, base_settings.reducer) == (
            settings.booster,
            settings.reducer,
        )
        routes = self.inputs["rule_routes"]
        if same_factors and routing.has_same_dealer_routes(
            routes, base_settings.mode, settings.mode
        ):
            plan._own_rates_from = self
        return plan

    def store_stages(self) -> None:
        """Eagerly materialize the shared stages so that they last for the current scope."""
        _ = self._located_members_and_own_rates

    def limited_to(self, units: Sequence[Unit]) -> RunPlan:
        """Return a plan restricted to ``units``, pruning the files of all other units from scans."""
        if self.inputs.units is not None and set(units) == set(self.inputs.units):
            return self
        plan = RunPlan(self.inputs.only(units), self.settings)
        plan.listed = self.listed
        return plan

    def reason_to_skip(self, unit: Unit) -> str | None:
        """Return the reason to skip ``unit``, or None if it can run."""
        return self.listed[unit].problem if unit in self.listed else "not listed"

    @cached_property
    def units(self) -> DataFrame:
        """The listed units that have a valid grain."""
        units = get_run_units(
            self.inputs["run_manifest"], self.inputs["series_settings"]
        )
        return materialize(units, "units")

    @cached_property
    def listed(self) -> dict[Unit, Row]:
        """Each listed unit's ``grain`` and its validation error (``problem``), if any."""
        units = listed_units(
            self.inputs["run_manifest"], self.inputs["series_settings"]
        )
        validated = units.select(
            *UNIT_KEY, "grain", grain_error_reason(col("grain")).alias("problem")
        )
        return {row[:2]: row for row in collect_bounded(validated, MAX_UNITS, "units")}

    @cached_property
    def allocations(self) -> DataFrame:
        """The eligible allocation rows, with their series' grain."""
        df = self.inputs.pruned("allocations")
        inputs = self.inputs
        if inputs.units is None:
            return filter_eligible_allocations(
                df, inputs["run_manifest"], inputs["series_settings"]
            )
        # The scan is already pruned to known units, so a filter replaces two joins.
        grains = {
            unit: row.grain for unit, row in self.listed.items() if not row.problem
        }
        df = df.filter(~is_in_units(sorted(set(inputs.units) - grains.keys())))
        return filter_valid_allocations(df.withColumn("grain", lookup_grain(grains)))

    @cached_property
    def routes(self) -> DataFrame:
        """The routes for the run's mode."""
        return routing.filter_routes_by_mode(
            self.inputs["rule_routes"], self.settings.mode
        )

    @cached_property
    def rule_totals(self) -> DataFrame:
        """The rules of the listed units, aggregated over dealers.

        Explicitly selected units are written with a digest of their rules, so the digest subtotals
        are computed in the same scan.
        """
        tables = [self.inputs.pruned(name) for name in ("peer_rules", "dealer_rules")]
        if self.inputs.units is None:
            listed_rules = filter_to_units(
                fallback.union_rule_sets(*tables), self.inputs["run_manifest"]
            )
            return fallback.aggregate_over_dealers(listed_rules)
        hashed = (
            df.withColumn("hash", row_hash(*df.drop(*UNIT_KEY).columns))
            for df in tables
        )
        return fallback.aggregate_over_dealers(
            fallback.union_rule_sets(*hashed), *digest_subtotals("hash")
        )

    @cached_property
    def cells(self) -> DataFrame:
        """Each cell with its first month, route and fallback tier."""
        routed = routing.apply_routes(
            routing.cell_months(self.allocations), self.routes
        )
        coverage = routing.compute_rule_set_coverage(self.rule_totals)
        return materialize(routing.with_tier(routed, coverage), "cells")

    @cached_property
    def cell_rates(self) -> DataFrame:
        """The rates shared by all dealers in a cell, taken from its peer rules or its fallback."""
        peer_rules = self.inputs.pruned("peer_rules")
        return assignment.build_shared_rates(
            self.cells, peer_rules, self.rule_totals, self.settings
        )

    def own_rates(self, members: DataFrame) -> DataFrame:
        """Return recommendations for the ``members`` that use dealer-specific rules."""
        rules = self.inputs.pruned("dealer_rules")
        return assignment.assign_dealer_rules(members, self.cells, rules, self.settings)

    def dealer_recommendations(self) -> DataFrame:
        """Return a rate per allocated dealer and accessory before roll-up, with its provenance."""
        members = self.allocations.distinct()
        shared_rates = assignment.fan_out_shared_rates(members, self.cell_rates)
        return assignment.union_recommendations(shared_rates, self.own_rates(members))

    def recommendation_counts(self) -> DataFrame:
        """Return partial counts; ``count`` sums to the recommendations per dealer and product."""
        members = self.allocations.distinct()
        return assignment.count_recommendations(
            members, self.cell_rates, self.own_rates(members)
        )

    @cached_property
    def located_recommendations(self) -> DataFrame:
        """Dealer recommendations enriched with sales and geography; cheap to read repeatedly."""
        return self._fanned_out(*self._located_members_and_own_rates)

    def findings(self) -> DataFrame:
        """Count recommendations by unit and quarantine reason (null for valid rows).

        The counts match what the roll-up would produce, without shuffling or sorting its rows.
        """
        members, dealer_rates = self._located_members_and_own_rates
        threshold = self.settings.threshold
        screening_keys = col(ACCESSORY).isNull(), col(RATE) >= threshold
        counts = assignment.count_recommendations(
            members, self.cell_rates, dealer_rates, *screening_keys
        )
        screened = screen_rules(counts, threshold, self._level)

        rules = screen_rules(self.located_recommendations, threshold, self._level)
        candidate_groups = rollup.suspect_groups(rules, self._level)
        candidate_rules = self._fanned_out(
            *(
                rollup.prefilter_by_groups(df, candidate_groups)
                for df in (members, dealer_rates)
            )
        )
        candidate_rules = screen_rules(candidate_rules, threshold, self._level)
        groups_without_rate = rollup.find_groups_without_rate(
            candidate_rules, self._level, candidate_groups
        )
        # Screening counted these groups' rules as valid, so reassign their counts to NO_GROUP_RATE.
        adjustment_expr = f"stack(2, NULL, -count, '{rollup.NO_GROUP_RATE}', count)"
        adjustments = groups_without_rate.select(
            *UNIT_KEY, expr(adjustment_expr).alias(QUARANTINE_REASON, "count")
        )
        by_reason = (
            screened.select(*adjustments.columns)
            .union(adjustments)
            .groupBy(*UNIT_KEY, QUARANTINE_REASON)
        )
        return by_reason.agg(F.sum("count").alias("count"))

    def roll_up_input(
        self, unit_row_counts: Mapping[Unit, int] | None = None
    ) -> tuple[DataFrame, PoolLayout]:
        """Return the enriched recommendations in compact form and the roll-up's partition layout.

        Outside large areas, a dealer that uses its cell's shared rates stays a single row, and the
        layout fans out the rates after the shuffle. ``unit_row_counts`` restricts both results to
        units of known size.
        """
        unit_filter = (
            lit(True) if unit_row_counts is None else is_in_units(unit_row_counts)
        )
        members, dealer_rates = (
            df.filter(unit_filter) for df in self._located_members_and_own_rates
        )
        size_sample = self._fanned_out(
            sample_for_size_estimates(members), sample_for_size_estimates(dealer_rates)
        )
        if unit_row_counts is not None:
            skew_threshold = get_skew_threshold(members)
            size_sample = size_sample.filter(
                is_in_units(
                    unit
                    for unit, count in unit_row_counts.items()
                    if count > skew_threshold
                )
            )
        layout = replace(PoolLayout.of(size_sample), unit_rows=unit_row_counts)
        if not is_broadcastable(self.cell_rates):
            return self._fanned_out(members, dealer_rates), layout

        shared_rate_cells = broadcast_settings(
            self.cells.filter(~assignment.uses_dealer_rules())
        )
        deferred_members = join_on(
            members.filter(~layout.in_large_area),
            shared_rate_cells,
            CELL_KEY,
            "left_semi",
        )
        expanded = self._fanned_out(members.filter(layout.in_large_area), dealer_rates)
        expand_deferred = partial(
            assignment.serve_waiting_members, cell_rates=self.cell_rates
        )
        return assignment.with_deferred_members(expanded, deferred_members), replace(
            layout, on_arrival=expand_deferred
        )

    def rolled_up(self, unit_row_counts: Mapping[Unit, int]) -> DataFrame:
        """Return the final recommendations for the units in ``unit_row_counts``.

        Each unit gets only as many partitions as its row count requires, so the result can be
        written partitioned by unit, in few files, without another shuffle.
        """
        rules, layout = self.roll_up_input(unit_row_counts)
        return rollup.roll_up(rules, self.settings.threshold, self._level, layout)

    def recommendations(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the final recommendations for units with no quarantined rows.

        ``columns`` defaults to the published columns; selecting fewer makes the roll-up cheaper.
        """
        count_if_valid = when(F.count(QUARANTINE_REASON) == 0, F.sum("count")).alias(
            "rows"
        )
        units = collect_bounded(
            self.findings().groupBy(*UNIT_KEY).agg(count_if_valid), MAX_UNITS, "units"
        )
        valid_unit_counts = {
            (series, month): count for series, month, count in units if count
        }
        return self.rolled_up(valid_unit_counts).select(
            *(columns or schemas.RECOMMENDATIONS.names)
        )

    def gathered_recommendations(self, columns: Sequence[str]) -> DataFrame:
        """Return :meth:`recommendations` with ``PARTITION_ID``, which lets reports avoid a shuffle."""
        return self.recommendations([*columns, PARTITION_ID])

    def audit_events(self) -> DataFrame:
        """Return events for dealers that needed a fallback or received no rules, across all units."""
        return audit.audit_events(
            self.allocations, self.cells, self.inputs["audit_log"]
        )

    def audit_log(self) -> DataFrame:
        """Return the full audit log, updated with the entries and no-rules flags of all units."""
        return audit.update_audit_log(
            self.inputs["audit_log"], self.audit_events(), self.settings.brand
        )

    @property
    def _level(self) -> Column:
        return translate(col("grain"), self.settings.levels)

    @cached_property
    def _located_members(self) -> DataFrame:
        """Allocations with sales and geography, joined before the per-accessory fan-out."""
        if self._rerouted_from:
            return self._rerouted_from._located_members
        lookups = self.inputs.pruned("sales_history"), self.inputs["dealer_geography"]
        return materialize(
            attach_lookups(self.allocations, *lookups, distinct=True), "members"
        )

    @cached_property
    def _located_members_and_own_rates(self) -> tuple[DataFrame, DataFrame]:
        spark = self.inputs.spark
        members, _ = run_concurrently(
            spark, lambda: self._located_members, lambda: self.cells
        )
        dealer_rates, _ = run_concurrently(
            spark, lambda: self._stored_own_rates(members), lambda: self.cell_rates
        )
        return members, dealer_rates

    def _stored_own_rates(self, members: DataFrame) -> DataFrame:
        if self._own_rates_from:
            return self._own_rates_from._located_members_and_own_rates[1]
        if not is_broadcastable(self.cells):
            return materialize(self.own_rates(members), "own-rates")
        rules = self.inputs.pruned("dealer_rules")
        rule_count = self._dealer_rule_count()
        return assignment.materialize_dealer_rules(
            members, self.cells, rules, self.settings, rule_count
        )

    def _dealer_rule_count(self) -> int:
        if DIGESTED_ROWS not in self.rule_totals.columns:
            return self.inputs.pruned("dealer_rules").count()
        dealer_totals = self.rule_totals.filter(col("rule_kind") == "dealer")
        return dealer_totals.agg(total(DIGESTED_ROWS)).first()[0]

    def _fanned_out(self, members: DataFrame, dealer_rates: DataFrame) -> DataFrame:
        shared_rates = assignment.fan_out_shared_rates(
            members, broadcast_settings(self.cell_rates)
        )
        return assignment.union_recommendations(shared_rates, dealer_rates)
