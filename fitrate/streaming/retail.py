"""Streaming metrics computed from the retail vehicle sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, unix_micros, when

from fitrate.functions.months import MICROS_PER_SECOND, floor_divide, utc_date
from fitrate.operators.joins import join_on
from fitrate.retail.vehicles import VehicleTable, explode_codes
from fitrate.sources import schemas
from fitrate.sources.scratch import materialize
from fitrate.sources.versioned import VersionedTable
from fitrate.streaming.job import (
    StreamJob,
    append_batch_idempotently,
    deduplicate_stream,
)
from fitrate.terms import ACCESSORY, BUSINESS_MONTH, MODEL, SERIES

_PRODUCT_MONTH_KEY = (SERIES, MODEL, BUSINESS_MONTH)

INSTALL_RATES = schemas.schema(
    series_name=schemas.TEXT,
    model_number=schemas.LONG,
    business_month=schemas.INT,
    accessory_code=schemas.TEXT,
    vehicles=schemas.LONG,
    fitted=schemas.LONG,
    install_rate=schemas.DOUBLE,
)

REPORT_DELAYS = schemas.schema(
    series_name=schemas.TEXT,
    sale_date=schemas.DATE,
    reports=schemas.LONG,
    late_reports=schemas.LONG,
    early_reports=schemas.LONG,
    max_delay_seconds=schemas.LONG,
)


class InstallRateStream(StreamJob):
    """Maintains the share of vehicles fitted with each accessory, per product and month.

    Each batch adds its latest vehicle reports to the counts and retracts those they supersede.
    """

    stateful = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._vehicles = VehicleTable(spark, f"{root}/vehicles")
        key = (*_PRODUCT_MONTH_KEY, ACCESSORY)
        self._rates = VersionedTable(spark, f"{root}/rates", INSTALL_RATES, key)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, changes: DataFrame, batch_id: int) -> None:
        latest_reports = materialize(
            self._vehicles.newer_than_stored(changes), "standing"
        )
        retractions = self._vehicles.replaced_by(latest_reports).withColumn(
            "fitted", lit(-1)
        )
        changelog = latest_reports.withColumn("fitted", lit(1)).unionByName(retractions)
        # Write vehicles last so that a replayed batch computes the same retractions.
        append_batch_idempotently(self._rates, self._updated_rates(changelog), batch_id)
        append_batch_idempotently(self._vehicles.table, latest_reports, batch_id)

    def _updated_rates(self, changelog: DataFrame) -> DataFrame:
        key = self._rates.key
        net_fitted = F.sum("fitted").alias("fitted")
        deltas = materialize(
            explode_codes(changelog).groupBy(*key).agg(net_fitted), "deltas"
        )
        existing = join_on(self._rates.read(), deltas, _PRODUCT_MONTH_KEY, "left_semi")
        counts = (
            existing.select(*deltas.columns).union(deltas).groupBy(*key).agg(net_fitted)
        )
        vehicle_count = F.max(when(col(ACCESSORY).isNull(), col("fitted")))
        window = Window.partitionBy(*_PRODUCT_MONTH_KEY)
        counts_with_total = counts.withColumn("vehicles", vehicle_count.over(window))
        return counts_with_total.withColumn(
            "install_rate", try_divide("fitted", "vehicles")
        )

    def read(self) -> DataFrame:
        return self._rates.read().filter(
            col(ACCESSORY).isNotNull() & (col("fitted") > 0)
        )


class ReportDelayStream(StreamJob):
    """Maintains counts of reports that arrived late or before the sale, per series and sale date.

    The state store retains every report, since a duplicate can arrive arbitrarily late.
    """

    stateful = True

    def __init__(
        self, spark: SparkSession, root: str, late_after_hours: int = 48
    ) -> None:
        super().__init__(spark, root)
        self.late_after_hours = late_after_hours
        self._days = VersionedTable(
            spark, f"{root}/days", REPORT_DELAYS, (SERIES, "sale_date")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        delays = stream.select(
            "report_id",
            SERIES,
            utc_date(col("sold_at")).alias("sale_date"),
            (unix_micros("reported_at") - unix_micros("sold_at")).alias("delay"),
        )
        return deduplicate_stream(delays)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        key, delay = self._days.key, col("delay")
        count_conditions = {
            "reports": lit(True),
            "late_reports": delay > self.late_after_hours * 3600 * MICROS_PER_SECOND,
            "early_reports": delay < 0,
        }
        batch_stats = changes.groupBy(*key).agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            floor_divide(F.max(delay), MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
        existing = join_on(
            self._days.read(), batch_stats, key, "left_semi", null_safe=key
        )
        aggregations = [
            *(F.sum(name) for name in count_conditions),
            F.max("max_delay_seconds"),
        ]
        updated = existing.unionByName(batch_stats).groupBy(*key).agg(*aggregations)
        append_batch_idempotently(
            self._days, updated.toDF(*batch_stats.columns), batch_id
        )

    def read(self) -> DataFrame:
        return self._days.read()
