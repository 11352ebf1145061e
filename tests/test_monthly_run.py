"""Tests for persisted runs: unit validation, reruns, resuming and the CLI."""

import json
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from fitrate import Inputs, MissingColumnError, TableEntry, cli
from fitrate.job_file import open_run
from fitrate.sources.unit_files import write_unit_files
from fitrate.terms import MODEL, RATE, UNIT_KEY
from tests.builders import MONTH, multiset, inputs, row, collect_multiset, settings

SERIES = (
    "exact",
    "pooled",
    "empty",
    "unplaced",
    "sold twice",
    "rateless",
    "trim",
    "unconfigured",
)

TABLES = {
    "allocations": [
        row(series=name, dealer=2 if name == "unplaced" else 1) for name in SERIES
    ],
    "series_settings": [
        *(row(series=name) for name in SERIES[:-2]),
        row(series="trim", grain="x"),
    ],
    "peer_rules": [
        row(quartile="medium", vehicles_sold=10, accessories_sold=3) | overrides
        for overrides in (
            row(series="exact"),
            row(series="pooled", label=1),
            row(series="unplaced", label=1),
            row(series="sold twice"),
            row(series="rateless", rate=None),
        )
    ],
    "sales_history": [row(series="sold twice", sales=1)] * 2,
    "dealer_geography": [row(dealer=1)],
}
EXPECTED_RATES = multiset(("exact", 0.1), ("pooled", 0.3))
EXPECTED_AUDIT_ENTRIES = multiset(("pooled", "Yes"), ("empty", "No"))


def read_store_contents(store):
    log_df = store.audit_log.read()
    return collect_multiset(store.recommendations(), "series rate"), collect_multiset(
        log_df, "series rules_created"
    )


def read_rates_with_pyarrow(root):
    table_path = root / "recommendations/run_version=v1/mode=lite"
    folders = json.loads(max(table_path.glob("_manifests/*.json")).read_text())[
        "folders"
    ]
    tables = [pq.read_table(table_path / name, partitioning=None) for name in folders]
    return sorted(rate for table in tables for rate in table[RATE].to_pylist())


def get_file_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


def test_job_file_supports_custom_segment_column_and_per_unit_files(
    spark, tmp_path, capsys
):
    allocations = [row(series="exact", label=4), row(series="levelless", model=1)]
    peer_rules = [allocation | row(quartile="medium") for allocation in allocations]
    run_inputs = inputs(spark, allocations=allocations, peer_rules=peer_rules)
    catalog_tables = ["run_manifest", "peer_rules", "dealer_rules", "sales_history"]
    catalog_tables += ["dealer_geography", "audit_log"]
    for name in catalog_tables:
        TableEntry(f"{tmp_path}/v7/{name}").write(
            run_inputs[name].withColumnRenamed("label", "cluster")
        )
    allocations_df = run_inputs["allocations"].withColumnRenamed("label", "cluster")
    write_unit_files(
        allocations_df,
        run_inputs["series_settings"],
        TableEntry(f"{tmp_path}/lite", "csv"),
    )

    job = {
        "parameters": {
            "mode": "lite",
            "brand": "Acme",
            "q4_booster": 0,
            "q1_reducer": 0,
            "cluster_col": "cluster",
            "aggregation_level": {"exact": "series", "levelless": "model"},
            "rule_aggregation": {
                "aggregation_threshold": 0.5,
                "series": "district-grain",
            },
        },
        "catalog": {
            name: {"path": f"{tmp_path}/{{run_version}}/{name}"}
            for name in catalog_tables
        },
        "unit_files": {
            "allocations": {"path": f"{tmp_path}/{{mode}}", "format": "csv"}
        },
        "output": f"{tmp_path}/output",
        "output_format": "csv",
        "outputs": {"audit_log": {"path": f"{tmp_path}/log", "format": "json"}},
    }
    (tmp_path / "job.json").write_text(json.dumps(job))
    assert cli.main(["run", str(tmp_path / "job.json"), "--run-version", "v7"]) == 1
    assert capsys.readouterr().out == "1 failed, 1 written\n"
    job_args = [str(tmp_path / "job.json"), "--run-version", "v7"]
    job["parameters"]["rule_aggregation"]["model"] = "district-grain"
    (tmp_path / "job.json").write_text(json.dumps(job))
    assert cli.main(["stale", *job_args]) == 1
    assert capsys.readouterr().out == f"levelless {MONTH}: level\n"
    output_df = spark.read.csv(f"{tmp_path}/output/recommendations", header=True)
    assert collect_multiset(output_df, "run_version series cluster rate") == multiset(
        ("v7", "exact", "4", "0.1")
    )
    store = open_run(spark, job, "v7").store
    assert collect_multiset(store.recommendations(), "model cluster rate") == multiset(
        (None, 4, 0.1)
    )
    assert store.audit_log.read().isEmpty() and list(tmp_path.glob("log/*/*/commit=*"))
    assert cli.main(["run", *job_args, "--month", str(MONTH)]) == 0
    assert capsys.readouterr().out == "2 written\n"


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_missing_columns_raise_only_when_required(spark, tmp_path, file_format):
    run_inputs = inputs(spark, allocations=[row(label=None, correl=None)])
    entry = TableEntry(str(tmp_path / "files"), file_format)
    without_model = run_inputs["allocations"].drop(MODEL)
    entry.write(without_model.withColumnRenamed("no_quartile_new_grain", "extra"))
    file_inputs = Inputs(spark, {"allocations": entry})
    file_inputs = file_inputs.replacing(series_settings=run_inputs["series_settings"])
    file_inputs.require_columns("allocations")
    assert collect_multiset(
        file_inputs["allocations"], "dealer model label new"
    ) == multiset((1, None, None, None))

    model_grain_settings = inputs(spark, allocations=[row(model=1)])["series_settings"]
    with pytest.raises(MissingColumnError, match=MODEL):
        file_inputs.replacing(series_settings=model_grain_settings).require_columns(
            "allocations"
        )
    with pytest.raises(MissingColumnError, match="label"):
        file_inputs.replacing(allocations=run_inputs["allocations"].drop("label"))[
            "allocations"
        ]


def test_cli_lists_queries_and_writes_results(spark, data_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "check_geography" in capsys.readouterr().out
    assert (
        cli.main(["query", "check_geography", data_dir, str(tmp_path / "findings")])
        == 0
    )
    assert "problem" in spark.read.parquet(str(tmp_path / "findings")).columns
