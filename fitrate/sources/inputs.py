"""Load the jobs' input tables with consistent schemas and cleaning, regardless of their source."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from fitrate.errors import MissingColumnError
from fitrate.functions.rates import nan_to_null
from fitrate.operators.units import (
    MAX_UNITS,
    Unit,
    is_in_units,
    get_run_units,
    collect_distinct_units,
)
from fitrate.session import run_concurrently
from fitrate.sources import completeness, schemas
from fitrate.sources.catalog import Catalog, TableEntry, build_folder_catalog
from fitrate.sources.damage import CorruptFile, damaged_files
from fitrate.sources.deliveries import FileSource
from fitrate.sources.filesystem import exists
from fitrate.sources.scratch import create_app_scoped_folder
from fitrate.sources.small_tables import collect_bounded, create_literal_table
from fitrate.terms import (
    GRAINS,
    MODEL,
    QUARTILE,
    SEGMENT,
    SERIES,
    SERIES_GRAIN,
    TARGET_MONTH,
    UNRANKED,
)

# Entry names of the rule tables in a catalog of per-unit files, by input table and quartile.
RULE_ENTRIES = {
    "peer_rules": {
        "lowest": "rules_lowest_q",
        "low": "rules_low_q",
        "medium": "rules_medium_q",
        "high": "rules_high_q",
    },
    "dealer_rules": {
        "lowest": "rules_lowest_q_dealer",
        "high": "rules_high_q_dealer",
        UNRANKED: "rules_no_q_dealer",
    },
}

# Input tables in which every row belongs to a single unit.
UNIT_TABLES = ("allocations", "peer_rules", "dealer_rules", "sales_history")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, adding missing columns as null and replacing NaN with null."""
    present_columns = set(df.columns)
    column_exprs = {}
    for column in schema:
        if column.name not in present_columns:
            column_exprs[column.name] = lit(None).cast(column.dataType)
        elif column.dataType == schemas.DOUBLE:
            column_exprs[column.name] = nan_to_null(col(column.name))
    return (df.withColumns(column_exprs) if column_exprs else df).to(schema)


def has_unit_files(catalog: Catalog, table: str) -> bool:
    """Return whether a catalog of per-unit files provides the input ``table``."""
    names = RULE_ENTRIES[table].values() if table in RULE_ENTRIES else [table]
    return table in UNIT_TABLES and any(name in catalog for name in names)


@dataclass(frozen=True)
class Inputs:
    """Input tables accessed by name, such as ``inputs["allocations"]``.

    Each table is opened, and its files listed, lazily on first access. ``MissingColumnError`` is
    raised at that point if the table or any of its files is missing a required column. The model
    column is required for series that are planned at model grain.

    Attributes:
        catalog: Storage locations of the tables.
        segment_column: Source name of the dealer segment column, exposed to jobs as ``label``.
        given: DataFrames that override catalog entries.
        units: If set, tables keyed by unit are filtered to these units at scan time.
        unit_files: Entries that override those in the catalog; see the ``unit_files`` module.
    """

    spark: SparkSession
    catalog: Catalog = field(default_factory=dict)
    segment_column: str = SEGMENT
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    units: Collection[Unit] | None = None
    unit_files: Catalog = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )
    _pruned: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )
    _found: dict[str, list[FileSource]] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Inputs:
        """Create inputs from a folder that stores each table as ``<name>.parquet``."""
        return cls(spark, build_folder_catalog(data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name, self._deliveries(name))
        return self._opened[name]

    def pruned(self, name: str) -> DataFrame:
        """Return a table for jobs that need only the units in the run manifest.

        If the table is partitioned by unit, all other partitions are neither validated nor read.
        """
        sources = self._deliveries(name)
        if not any(source.units is None and source.is_by_unit for source in sources):
            return self[name]
        if name not in self._pruned:
            pruned_sources = [
                replace(source, manifest=self._stored_manifest) for source in sources
            ]
            self._pruned[name] = self._open(name, pruned_sources)
        return self._pruned[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of the files that arrive in its folder.

        A file missing a required column fails the stream before its micro-batch is written. JSON is
        exempt because records may omit null fields.
        """
        entry = self._entry(name)
        schema = self._declared(name)
        required = (
            []
            if entry.format == "json"
            else completeness.required_columns(name, schema)
        )
        df = entry.read_stream(
            self.spark, completeness.with_sentinel_defaults(schema, required)
        )
        if required:
            checks = completeness.lacks(schema, required, self._needs_model)
            df = completeness.with_missing_column_check(df, name, checks)
        return self._cleaned(name, df.filter(self._is_wanted(name)))

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the named tables overridden by the given DataFrames."""
        unknown = tables.keys() - schemas.INPUT_TABLES.keys()
        if unknown:
            raise KeyError(f"not input tables: {', '.join(sorted(unknown))}")
        return replace(self, given={**self.given, **tables})

    def with_segment_column(self, name: str) -> Inputs:
        """Return inputs that read the dealer segment from the column ``name``."""
        return (
            self if name == self.segment_column else replace(self, segment_column=name)
        )

    def reopened(self) -> Inputs:
        """Return a copy with empty caches, so that files are listed again."""
        return replace(self)

    def only(self, units: Collection[Unit]) -> Inputs:
        """Return a copy filtered to ``units``."""
        return replace(self, units=tuple(map(tuple, units)))

    def require_columns(self, *names: str) -> None:
        """Open the named tables concurrently to fail fast with ``MissingColumnError``."""
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def damaged_files(self) -> list[CorruptFile]:
        """Return the corrupt files of the tables that are partitioned by unit."""
        names = [
            n
            for n in UNIT_TABLES
            if n in self.catalog or has_unit_files(self.unit_files, n)
        ]
        sources = [source for name in names for source in self._deliveries(name)]
        results = run_concurrently(
            self.spark, *(partial(damaged_files, source) for source in sources)
        )
        return sorted(file for files in results for file in files)

    def _open(self, name: str, sources: list[FileSource]) -> DataFrame:
        if name in self.given:
            return self._cleaned(name, self._checked(name, self.given[name]))
        dfs = [source.read(lambda: self._needs_model) for source in sources]
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        empty_fallback = (
            [] if dfs else [create_literal_table(self.spark, [], self._declared(name))]
        )
        return self._cleaned(name, reduce(union_by_name, dfs + empty_fallback))

    def _checked(self, name: str, df: DataFrame) -> DataFrame:
        schema = schemas.INPUT_TABLES[name]
        present_columns = [
            SEGMENT if column == self.segment_column else column
            for column in df.columns
        ]
        completeness.validate_required_columns(name, schema, present_columns)
        df = df.filter(self._is_wanted(name))
        is_model_missing = (
            MODEL in completeness.required_columns(name, schema)
            and MODEL not in present_columns
        )
        if is_model_missing and not df.filter(self._needs_model).isEmpty():
            raise MissingColumnError(name, MODEL)
        return df

    def _cleaned(self, name: str, df: DataFrame) -> DataFrame:
        if self.segment_column != SEGMENT and self.segment_column in df.columns:
            df = df.withColumn(SEGMENT, col(self.segment_column))
        return conform_to_schema(df, schemas.INPUT_TABLES[name])

    def _deliveries(self, name: str) -> list[FileSource]:
        if name in self.given:
            return []
        if name not in self._found and has_unit_files(self.unit_files, name):
            self._found[name] = list(self._unit_deliveries(name))
        elif name not in self._found:
            source_args = self._entry(name), self._declared(name), self._units_of(name)
            self._found[name] = [FileSource(self.spark, name, *source_args)]
        return self._found[name]

    def _unit_deliveries(self, table: str) -> Iterator[FileSource]:
        """Yield a source per entry and grain, since series-grain files have no model column."""
        rule_sets = RULE_ENTRIES.get(table, {})
        constants_by_entry = {
            name: {QUARTILE: quartile} for quartile, name in rule_sets.items()
        } or {table: {}}
        for name, constants in constants_by_entry.items():
            entry = self.unit_files[name]
            for is_series_grain, omitted_columns in ((False, ()), (True, (MODEL,))):
                schema = schemas.drop_fields(
                    self._declared(table), *constants, *omitted_columns
                )
                units = [
                    unit
                    for unit, at_series_grain in self._run_units.items()
                    if at_series_grain == is_series_grain
                ]
                if units and exists(self.spark, entry.path):
                    yield FileSource(
                        self.spark, table, entry, schema, units, constants=constants
                    )

    @cached_property
    def _run_units(self) -> dict[Unit, bool]:
        """A mapping from each run unit to whether it is planned at series grain."""
        units_df = get_run_units(self["run_manifest"], self["series_settings"])
        unit_rows = collect_bounded(units_df, MAX_UNITS, "units")
        return {
            (row[SERIES], row[TARGET_MONTH]): row.grain == SERIES_GRAIN
            for row in unit_rows
        }

    @cached_property
    def _stored_manifest(self) -> DataFrame:
        """The manifest's distinct units, checked against the size limit and written to storage.

        Spark only prunes partitions with a broadcast of rows that were read from storage.
        """
        units_df = create_literal_table(
            self.spark,
            collect_distinct_units(self["run_manifest"]),
            schemas.RUN_MANIFEST,
        )
        entry = TableEntry(f"{create_app_scoped_folder(self.spark, 'manifest')}/units")
        entry.write(units_df)
        return broadcast(entry.read(self.spark, units_df.schema))

    @cached_property
    def _needs_model(self) -> Column:
        if "series_settings" not in {*self.given, *self.catalog}:
            return lit(False)
        grain = col("grain")
        model_grain_df = self["series_settings"].filter(
            grain.isin(*GRAINS) & (grain != SERIES_GRAIN)
        )
        series = [
            row[SERIES] for row in collect_bounded(model_grain_df, MAX_UNITS, "series")
        ]
        return col(SERIES).isin(series)

    def _entry(self, name: str) -> TableEntry:
        if name not in self.catalog:
            raise KeyError(f"the catalog has no entry for {name}")
        return self.catalog[name]

    def _declared(self, name: str) -> StructType:
        return schemas.rename_field(
            schemas.INPUT_TABLES[name], SEGMENT, self.segment_column
        )

    def _units_of(self, name: str) -> Collection[Unit] | None:
        return self.units if TARGET_MONTH in schemas.INPUT_TABLES[name].names else None

    def _is_wanted(self, name: str) -> Column:
        units = self._units_of(name)
        return lit(True) if units is None else is_in_units(units)
