"""Test that a corrupt file fails only its unit, while a missing column fails every job.

All corrupt files here are synthetic and created deliberately for the tests.
"""

import gzip
import re
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitrate import Inputs, MissingColumnError, TableEntry
from fitrate.sources import damage
from fitrate.terms import MODEL, RATE, UNIT_KEY, WEIGHT
from tests.builders import MONTH, write_input_folder, inputs, report, row

HEADER = b"model_number,dealer_number_latest,quantity_retail_grain\n"
SALES = pa.table(
    {MODEL: [1] * 500, "dealer_number_latest": range(500), WEIGHT: range(500)}
)


def parquet(table):
    buffer = pa.BufferOutputStream()
    pq.write_table(
        table, buffer, row_group_size=100, compression=None, write_page_checksum=True
    )
    return buffer.getvalue().to_pybytes()


VALID_PARQUET = parquet(SALES)
GZIPPED_CSV = gzip.compress(
    HEADER + b"".join(b"1,%d,2\n" % dealer for dealer in range(50_000))
)
JSON_RECORD_TEMPLATE = (
    b'{"model_number": 1, "dealer_number_latest": 1, "quantity_retail_grain": %s}\n'
)

# Format -> file name -> (content, expected error pattern or None if valid). One file per unit.
FILES = {
    "csv": {
        "a.csv": (b"\x89\xff\x00junk\n\x01", "header"),
        "b.csv": (HEADER + b"1,1,\n,2,3\n", None),
        "header only.csv": (HEADER, None),
        "typo.csv": (
            HEADER + b"1,1,2\n1,2,many\n",
            f"1 of 2 .* {WEIGHT} is 'many', not bigint",
        ),
        "cut.csv": (HEADER + b"1,1,2\n1,2", "malformed: 1,2$"),
        "overlong.csv": (HEADER + b"1,1,2,3\n", "malformed: 1,1,2,3$"),
        "no bytes.csv": (b"", "no bytes"),
        "packed.csv.gz": (GZIPPED_CSV, None),
        "packed and cut.csv.gz": (GZIPPED_CSV[:-999], "end of input"),
    },
    "parquet": {
        "a.parquet": (VALID_PARQUET[: len(VALID_PARQUET) // 2], "not a Parquet file"),
        "b.parquet": (VALID_PARQUET, None),
        "no rows.parquet": (parquet(SALES[:0]), None),
        "no bytes.parquet": (b"", "no bytes"),
        "flipped.parquet": (
            VALID_PARQUET.replace((450).to_bytes(8, "little"), b"\x07" * 8),
            "CRC",
        ),
        "mistyped.parquet": (
            parquet(SALES.set_column(2, WEIGHT, [["x"] * 500])),
            WEIGHT,
        ),
    },
    "json": {
        "a.json": (
            JSON_RECORD_TEMPLATE % b"2" + JSON_RECORD_TEMPLATE % b'"many"',
            "1 of 2 .*many",
        ),
        "b.json": (JSON_RECORD_TEMPLATE % b"null", None),
        "no bytes.json": (b"", None),
    },
}


def write_partition_files(root, files):
    """Write each file to its own series partition, named after the file."""
    for name, content in files.items():
        partition_dir = (
            root / f"series_name=ü 4x4%2F{name}" / f"target_month_min={MONTH}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / name).write_bytes(content)
    return str(root)


def rewrite_file(path, transform):
    path.write_bytes(transform(path.read_bytes()))
    path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize("file_format", FILES)
def test_reports_each_corrupt_file_with_unit_and_reason(spark, tmp_path, file_format):
    files = FILES[file_format]
    path = write_partition_files(
        tmp_path, {name: content for name, (content, _) in files.items()}
    )
    corrupt_files = Inputs(
        spark, {"sales_history": TableEntry(path, file_format)}
    ).damaged_files()
    assert {Path(file.path).name for file in corrupt_files} == {
        n for n in files if files[n][1]
    }
    for unit, table, path, reason in corrupt_files:
        name = Path(path).name
        assert (unit, table) == ((f"ü 4x4/{name}", MONTH), "sales_history")
        assert Path(path.removeprefix("file:")).exists()
        assert re.search(files[name][1], reason), reason


@pytest.fixture
def scans(monkeypatch):
    """Record the number of files passed to each corruption scan."""
    file_counts, original_within = [], damage._within
    monkeypatch.setattr(
        damage,
        "_within",
        lambda files: file_counts.append(len(files)) or original_within(files),
    )
    return file_counts


def find_corrupt_file_names(spark, root, files, file_format):
    catalog = {
        "sales_history": TableEntry(write_partition_files(root, files), file_format)
    }
    return [Path(file.path).name for file in Inputs(spark, catalog).damaged_files()]


def test_avoids_full_table_scan_per_unreadable_file(spark, tmp_path, scans):
    compressed = gzip.compress(
        HEADER + b"".join(b"1,%d,2\n" % dealer for dealer in range(999))
    )
    files = {
        f"{n:02}.csv.gz": compressed[:-99] if n % 3 == 1 else compressed
        for n in range(48)
    }
    files["typo.csv"] = HEADER + b"1,2,many\n"
    assert find_corrupt_file_names(spark, tmp_path, files, "csv") == [
        n for n in files if files[n] != compressed
    ]
    assert sum(scans) <= len(files) * len(files).bit_length()


def test_detects_all_truncated_parquet_files_in_one_scan(spark, tmp_path, scans):
    files = {
        f"{n:02}.parquet": VALID_PARQUET[: -n - 1] if n % 2 else VALID_PARQUET
        for n in range(40)
    }
    assert (
        find_corrupt_file_names(spark, tmp_path, files, "parquet") == list(files)[1::2]
    )
    assert scans == [40]


def write_with_faulty_second_file(spark, path, table_name, missing_column):
    dealer_row = row(model=1, quartile="high")
    tables = dict.fromkeys(
        ["allocations", "dealer_rules", "sales_history"], [dealer_row]
    )
    write_input_folder(spark, path, retail_reports=[report(1, 1, "A")], **tables)
    table_path = path / f"{table_name}.parquet"
    arrow_table = pq.read_table(table_path)
    table_path.unlink()
    table_path.mkdir()
    pq.write_table(arrow_table, table_path / "first.parquet")
    pq.write_table(
        arrow_table.drop_columns(missing_column), table_path / "second.parquet"
    )
    return str(path)


@pytest.mark.parametrize("column", [WEIGHT, MODEL])
def test_rejects_missing_column_in_subsequent_csv_file(spark, tmp_path, column):
    partial_header = b",".join(
        name for name in HEADER.strip().split(b",") if name != column.encode()
    )
    path = write_partition_files(
        tmp_path, {"a.csv": HEADER + b"1,1,2\n", "b.csv": partial_header + b"\n1,1\n"}
    )
    with pytest.raises(MissingColumnError, match=f"{column} in .*b.csv"):
        Inputs(spark, {"sales_history": TableEntry(path, "csv")})["sales_history"]


def test_stream_fails_on_file_with_missing_column(spark, tmp_path):
    input_dir = write_with_faulty_second_file(spark, tmp_path, "dealer_rules", RATE)
    stream_df = (
        Inputs.from_folder(spark, input_dir).stream("dealer_rules").select(*UNIT_KEY)
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    with pytest.raises(
        StreamingQueryException, match=f"lacks the column {RATE} in .*second"
    ):
        writer.trigger(availableNow=True).start(format="noop").awaitTermination()
