"""Streaming tests for late data, duplicates across batches and recovery from mid-batch failures."""

from datetime import date, timedelta
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from fitrate import Inputs, RunPlan, TableEntry
from fitrate.sources.versioned import VersionedTable
from fitrate.streaming.allocations import AuditRegisterStream, RecommendationStream
from fitrate.streaming.district_rates import DistrictRateStream
from fitrate.streaming.retail import InstallRateStream, ReportDelayStream
from fitrate.terms import RATE
from tests.builders import (
    MONTH,
    NAN,
    NOON,
    SETTINGS,
    multiset,
    inputs,
    report,
    row,
    collect_multiset,
    table,
)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run two batches, failing and restarting the job after each write in the second batch."""
    original_add = VersionedTable.add

    def add_then_fail(*args):
        original_add(*args)
        raise OSError("power cut")

    def run_batches(job, table_name, first_batch, second_batch):
        source = TableEntry(str(tmp_path / "inbox"))
        source.write(table(spark, table_name, first_batch))
        stream_df = Inputs(spark, {table_name: source}).stream(table_name)
        job.start(stream_df, state_partitions=2).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        after_first_batch = job.read().collect()

        source.write(table(spark, table_name, second_batch), append=True)
        monkeypatch.setattr(VersionedTable, "add", add_then_fail)
        for num_restarts in range(4):
            try:
                job.start(stream_df).awaitTermination()
            except StreamingQueryException as error:
                assert "power cut" in str(error)
            else:
                assert num_restarts > 0
                return after_first_batch, job.read().collect()
        pytest.fail("the job keeps rewriting a batch that it has stored")

    return run_batches


def test_late_allocation_updates_business_month_of_dealer_rules_in_same_cell(
    spark, tmp_path, feed
):
    first_batch = [row(dealer=1, quartile="high"), row(dealer=2, correl=NAN)]
    second_batch = [
        row(dealer=1, quartile="high", correl=0.7),
        row(dealer=2, correl=None),
        row(dealer=2, business_month=202202),
        row(dealer=3, quartile="high", business_month=202112),
    ]
    run_inputs = inputs(
        spark,
        allocations=first_batch,
        peer_rules=[row(quartile="medium")],
        dealer_rules=[row(dealer=1, quartile="high", correlation="Negative")],
    )
    job = RecommendationStream(RunPlan(run_inputs, SETTINGS), str(tmp_path / "job"))
    before, after = feed(job, "allocations", first_batch, second_batch)
    assert collect_multiset(before, "dealer business_month") == multiset(
        (1, MONTH), (2, MONTH)
    )
    assert collect_multiset(after, "dealer business_month") == multiset(
        (1, 202112), (2, MONTH), (2, 202202)
    )


def test_audit_register_prioritizes_no_rules_regardless_of_arrival_order(
    spark, tmp_path, feed
):
    first_batch = [row(dealer=1), row(dealer=2, quartile="lowest"), row(dealer=3)]
    second_batch = [row(dealer=1, quartile="lowest"), row(dealer=2), row(dealer=3)]
    second_batch.append(row(dealer=4, label=1))
    run_inputs = inputs(
        spark, allocations=first_batch, peer_rules=[row(quartile="medium", label=1)]
    )
    job = AuditRegisterStream(RunPlan(run_inputs, SETTINGS), str(tmp_path / "job"))
    before, after = feed(job, "allocations", first_batch, second_batch)
    assert collect_multiset(before, "dealer rules_created") == multiset(
        (1, "Yes"), (2, "No"), (3, "Yes")
    )
    assert collect_multiset(after, "dealer rules_created") == multiset(
        (1, "No"), (2, "No"), (3, "Yes")
    )


def test_district_rate_uses_median_across_batches_until_group_has_sales(
    spark, tmp_path, feed
):
    first_batch = [row(code=code, rate=0.1) for code in "ABC"]
    second_batch = [*[row(code="A", rate=0.7)] * 2, row(code="A", rate=NAN)]
    second_batch.append(row(code="B", dealer=2, rate=0.4))
    run_inputs = inputs(
        spark,
        sales_history=[row(dealer=2, sales=5)],
        dealer_geography=[row(dealer=1), row(dealer=2)],
    )
    job = DistrictRateStream(run_inputs, 0.5, str(tmp_path / "job"))
    _, after = feed(job, "dealer_rules", first_batch, second_batch)
    assert collect_multiset(
        after, "code rule_rows group_sales rate below_threshold"
    ) == multiset(
        ("A", 4, 0, 0.7, False), ("B", 2, 5, 0.4, True), ("C", 1, 0, 0.1, True)
    )


def test_rule_history_is_read_only_when_group_sales_net_to_zero(spark, tmp_path):
    sales = [row(dealer=2, sales=5), row(dealer=3, sales=-10)]
    run_inputs = inputs(
        spark, sales_history=sales, dealer_geography=[row(dealer=d) for d in (1, 2, 3)]
    )
    job = DistrictRateStream(run_inputs, 0.5, str(tmp_path))

    def process_batch(batch_id, dealer, rate):
        rules = [
            row(code="sold", dealer=dealer, rate=rate),
            row(code="unsold", rate=rate),
        ]
        job.store(job.changes(table(spark, "dealer_rules", rules)), batch_id)
        return collect_multiset(job.read(), "code group_sales rate")

    process_batch(0, 2, 0.1)
    backups = {
        file: file.read_bytes() for file in tmp_path.glob("tallies/*/*=false/*.parquet")
    }
    # Corrupt the files for one batch, so that it fails if it reads them.
    for file in backups:
        file.write_bytes(b"not for reading")
    assert backups and process_batch(1, 2, 0.2) == multiset(
        ("sold", 10, 0.15), ("unsold", 0, 0.15)
    )
    for file, content in backups.items():
        file.write_bytes(content)
    assert process_batch(2, 3, 0.9) == multiset(("sold", 0, 0.2), ("unsold", 0, 0.2))


def test_rate_equal_to_threshold_is_not_flagged_regardless_of_arrival_order(
    spark, tmp_path, feed
):
    orderings = enumerate(permutations([0.1, 0.2, 0.3]))
    rules = [
        row(code=str(code), rate=rate) for code, rates in orderings for rate in rates
    ]
    run_inputs = inputs(spark, sales_history=[row(sales=1)], dealer_geography=[row()])
    job = DistrictRateStream(run_inputs, 0.2, str(tmp_path / "job"))
    _, after = feed(job, "dealer_rules", rules[::3] + rules[1::3], rules[2::3])
    assert [(group[RATE], group.below_threshold) for group in after] == [
        (0.2, False)
    ] * 6


def test_correction_retracts_superseded_report(spark, tmp_path, feed):
    first_batch = [
        report(1, 1, "AB"),
        report(5, 2, "AA"),
        report(3, 3, "C"),
        report(4, 4, "D", model=9),
    ]
    second_batch = [
        report(6, 1, ["A", None]),
        report(2, 2, "Z"),
        report(5, 2, "AA"),
        report(7, 3, None),
        report(8, 4, ""),
    ]
    job = InstallRateStream(spark, str(tmp_path / "job"))
    before, after = feed(job, "retail_reports", first_batch, second_batch)
    assert len(before) == 4
    assert collect_multiset(after) == multiset(("A", None, MONTH, "A", 3, 2, 2 / 3))


def test_daily_delay_metrics_deduplicate_reports(spark, tmp_path, feed):
    def make_delayed_report(report_id, **delay):
        return report(report_id, 1, "", reported_at=NOON + timedelta(**delay))

    first_batch = [
        make_delayed_report(1, microseconds=-1),
        report(2, 1, "", sold_at=None),
    ]
    second_batch = [
        *first_batch,
        make_delayed_report(3, hours=48),
        *[make_delayed_report(4, hours=48, microseconds=1)] * 2,
    ]
    job = ReportDelayStream(spark, str(tmp_path / "job"))
    before, after = feed(job, "retail_reports", first_batch, second_batch)
    null_date_row = ("A", None, 1, 0, 0, None)
    sale_date = date(2022, 1, 10)
    assert collect_multiset(before) == multiset(
        null_date_row, ("A", sale_date, 1, 0, 1, -1)
    )
    assert collect_multiset(after) == multiset(
        null_date_row, ("A", sale_date, 3, 1, 1, 48 * 3600)
    )


def test_long_running_job_deduplicates_across_batches(spark, tmp_path):
    SparkSession.builder.config("spark.executor.memory", "1g").getOrCreate()
    source = TableEntry(str(tmp_path / "inbox"))
    source.write(table(spark, "retail_reports", [report(1, 1, "")]))
    job = ReportDelayStream(spark, str(tmp_path / "job"))
    stream_df = Inputs(spark, {"retail_reports": source}).stream("retail_reports")
    query = job.start(stream_df, every="100 milliseconds", state_partitions=2)
    try:
        query.processAllAvailable()
        source.write(
            table(spark, "retail_reports", [report(n, n, "") for n in (1, 2)]),
            append=True,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(job.read(), "reports") == multiset((2,))
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
