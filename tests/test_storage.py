"""Tests for atomic table updates and lossless file round trips."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from fitrate import Inputs, TableEntry
from fitrate.sources import scratch
from fitrate.sources.filesystem import partition_path
from fitrate.sources.inputs import RULE_ENTRIES
from fitrate.sources.schemas import LONG, TEXT, schema
from fitrate.sources.small_tables import create_literal_table
from fitrate.sources.unit_files import with_unit_files, write_unit_files
from fitrate.sources.versioned import VersionedTable
from tests.builders import MONTH, NAN, multiset, inputs, row, collect_multiset

ID_NAME_SCHEMA = schema(id=LONG, name=TEXT)
JOB_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_table(spark, rows, ID_NAME_SCHEMA)


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "odd [name]*"), ID_NAME_SCHEMA, key=["id"]
    )


def test_add_upserts_rows_by_key(stored, pairs):
    assert stored.read().isEmpty()
    stored.add(pairs((1, "a"), (2, "b"), (None, "c")))
    snapshot_df = stored.read()
    stored.add(pairs((2, None), (None, "d")), batch=4)
    assert collect_multiset(stored.read()) == multiset((1, "a"), (2, None), (None, "d"))
    assert collect_multiset(snapshot_df) == multiset((1, "a"), (2, "b"), (None, "c"))
    assert stored.has_batch(4) and not stored.has_batch(0)


def test_compaction_preserves_rows_and_reports_superseded_folders(stored, pairs):
    stored.add(pairs((1, "a")))
    stored.add(pairs((1, "b"), (2, "c")))
    stored.compact(max_versions=1)
    assert len(stored.versions()) == 1
    assert len(stored.superseded_folders()) == 2
    assert collect_multiset(stored.read()) == multiset((1, "b"), (2, "c"))


def test_compaction_does_not_rewrite_large_old_version(stored, pairs):
    stored.add(pairs(*((number, f"name {number}") for number in range(5000))))
    (oldest_folder,) = stored.folders()
    for name in "abc":
        stored.add(pairs((1, name)))
    stored.compact(max_versions=2)
    assert (
        stored.manifest()["folders"]
        == stored.folders()
        == [oldest_folder, "v000005-since2"]
    )
    assert collect_multiset(stored.read().filter("id < 2")) == multiset(
        (0, "name 0"), (1, "c")
    )


def test_failed_write_leaves_table_unchanged(stored, pairs):
    stored.replace(pairs((1, "a"), (2, "b")))
    failing_expr = when(col("id") == 2, raise_error("disk full")).otherwise("new")
    with pytest.raises(JOB_ERRORS, match="disk full"):
        stored.replace(stored.read().withColumn("name", failing_expr))
    assert collect_multiset(stored.read()) == multiset((1, "a"), (2, "b"))
    stored.replace(pairs())
    assert stored.read().isEmpty()


def test_catalog_entry_write_fails_if_path_exists(pairs, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        TableEntry(str(tmp_path)).write(pairs((1, "a")))


def test_partition_path_prevents_path_traversal():
    assert partition_path("out/", run_version="../a b") == "out/run_version=..%2Fa%20b"


def test_scratch_scope_removes_only_its_own_tables(spark, pairs):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.materialize(pairs((1, "a")), "outer"))
    with scratch.scratch_scope(spark):
        inner_file = get_first_input_file(scratch.materialize(pairs((1, "a")), "inner"))
        assert inner_file.is_relative_to(urlparse(scratch.shared_folder(spark)).path)
    assert outer_file.exists() and not inner_file.exists()


def test_loop_state_and_wrapped_query_clean_up_intermediates(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    state = scratch.LoopState(pairs((1, "a")), "state")
    for _ in range(2):
        state.advance(
            lambda: scratch.materialize(state.rows.union(state.rows), "helper")
        )
    query = scratch.keeps_only_result(
        lambda *_: scratch.materialize(state.rows, "helper")
    )
    assert query(spark, "tables").count() == 4
    assert sorted(path.name.split("-")[1] for path in tmp_path.iterdir()) == [
        "result",
        "state",
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert scratch.shared_folder(session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_missing_audit_log_columns_are_read_as_null(spark, tmp_path):
    entry = TableEntry(str(tmp_path / "log"))
    entry.write(spark.sql("SELECT 'A' AS series_name, 'note' AS category"))
    log_df = Inputs(spark, {"audit_log": entry})["audit_log"]
    assert collect_multiset(log_df) == multiset(
        ("A", None, "note", None, None, None, None)
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_unit_file_round_trip_preserves_values(spark, tmp_path, file_format):
    # Synthetic edge-case strings.
    texts = [
        None,
        "",
        " ",
        "None",
        "NA",
        "\\N",
        'a "b", c',
        '""',
        "x\r\ny\n",
        "#ü\\",
        " low ",
    ]
    allocations = [
        *(row(series=" 4x4/LWB ", model=1, quartile=text, new=text) for text in texts),
        *(row(series="007", correl=value) for value in (NAN, None, 1e-300, 0.1 + 0.2)),
    ]
    run_inputs = inputs(spark, allocations=allocations)
    entry = TableEntry(str(tmp_path / "files"), file_format)
    write_unit_files(run_inputs["allocations"], run_inputs["series_settings"], entry)
    loaded_df = with_unit_files(run_inputs, {"allocations": entry})["allocations"]
    assert sorted(loaded_df.collect(), key=repr) == sorted(
        run_inputs["allocations"].collect(), key=repr
    )


def test_large_unit_file_is_read_in_multiple_partitions(spark, tmp_path, configure):
    run_inputs = inputs(
        spark, allocations=[row(dealer=n, quartile=' "é", ') for n in range(3000)]
    )
    entry = TableEntry(str(tmp_path / "files"), "csv")
    write_unit_files(run_inputs["allocations"], run_inputs["series_settings"], entry)
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    loaded_df = with_unit_files(run_inputs, {"allocations": entry})["allocations"]
    assert len(loaded_df.inputFiles()) == 1
    assert loaded_df.select(spark_partition_id()).distinct().count() > 3
    assert collect_multiset(loaded_df) == collect_multiset(run_inputs["allocations"])


def test_type_mismatch_fails_load_only_for_listed_units(spark, tmp_path):
    partition_dir = tmp_path / "series_name=A" / f"target_month_min={MONTH}"
    partition_dir.mkdir(parents=True)
    # Synthetic file with a deliberately malformed quantity.
    (partition_dir / "sales.csv").write_text(
        "dealer_number_latest,quantity_retail_grain\n1,many\n"
    )
    catalog = {"sales_history": TableEntry(str(tmp_path), "csv")}

    other_unit_inputs = inputs(spark, allocations=[row(series="B")])
    assert with_unit_files(other_unit_inputs, catalog)["sales_history"].isEmpty()
    with pytest.raises(JOB_ERRORS, match="sales.csv"):
        with_unit_files(inputs(spark, allocations=[row()]), catalog)[
            "sales_history"
        ].collect()


def test_rule_table_without_files_is_empty(spark, tmp_path):
    entry_names = RULE_ENTRIES["peer_rules"].values()
    catalog = {name: TableEntry(str(tmp_path / name)) for name in entry_names}
    assert with_unit_files(inputs(spark, allocations=[row()]), catalog)[
        "peer_rules"
    ].isEmpty()
