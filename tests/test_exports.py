"""Tests for reading, auditing and ingesting CSV exports. The malformed files are synthetic."""

import gzip
import zipfile
from random import Random

import pytest
from pyspark.sql.functions import col

from starwharf.plans.bronze import audit, load
from starwharf.schemas import RAW_COLUMNS
from starwharf.sources import archive, exports
from starwharf.sources.warehouse import RAW_TABLE
from tests.support import (
    assert_same_rows,
    csv_bytes,
    create_dataframe,
    raw_row,
    rows,
    table,
    write_files,
)

HEADER = ",".join(RAW_COLUMNS)
UNQUOTED_VALUES = [
    "007",
    " padded ",
    "nan",
    "São",
    "\x85",
    "\t",
    "back\\slash",
    "#note",
    "NULL",
]
QUOTED_VALUES = [
    "",
    "a,b",
    'say "hi"',
    '"',
    '","',
    "two\nlines",
    "a\r\n\r\nb",
    "ends\\",
    "cr\r",
]


def make_edge_case_export(seed, count):
    """Return records with CSV edge-case values and their CSV bytes with mixed line endings."""
    rng = Random(seed)
    values = [None, *UNQUOTED_VALUES, *QUOTED_VALUES]
    records = [rng.choices(values, k=len(RAW_COLUMNS)) for _ in range(count)]
    records.append(["long\n" * 3000, *[None] * (len(RAW_COLUMNS) - 1)])

    def format_field(value):
        if value is None or value in UNQUOTED_VALUES:
            return value or ""
        return '"' + value.replace('"', '""') + '"'

    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    body = "".join(
        rng.choice(line_endings) + ",".join(map(format_field, record))
        for record in records
    )
    return records, (HEADER + body).encode("latin-1")


@pytest.fixture(params=["whole files", "split files"])
def large_file_bytes(request, settings):
    if request.param == "whole files":
        return exports.LARGE_FILE_BYTES
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return 4000


def test_read_by_position_preserves_all_values(spark, tmp_path, large_file_bytes):
    records, content = make_edge_case_export(1, 150)
    input_dir = write_files(
        tmp_path / "in", {"a.csv": content, "b.csv": content, "c.csv": b""}
    )
    parsed_df = exports.read_by_position(spark, input_dir, large_file_bytes)
    assert_same_rows(
        rows(parsed_df, "problem", *RAW_COLUMNS), [(None, *r) for r in records * 2]
    )


def test_read_by_header_preserves_values_but_converts_empty_strings_to_null(
    spark, tmp_path, large_file_bytes
):
    records, content = make_edge_case_export(2, 150)
    input_dir = write_files(tmp_path / "in", {"a.csv": content, "c.csv": b""})
    parsed_df = exports.read_by_header(spark, input_dir, large_file_bytes)
    expected = [(None, *[value or None for value in record]) for record in records]
    assert_same_rows(rows(parsed_df, "problem", *RAW_COLUMNS), expected)


@pytest.mark.parametrize("read", [exports.read_by_header, exports.read_by_position])
def test_records_with_wrong_field_count_are_rejected_with_raw_text(
    spark, tmp_path, large_file_bytes, read
):
    malformed = ["1,2", "x," * 53, " ", '""', "," * 30_000]
    content = "\r\n".join([HEADER, *malformed, ""]).encode()
    parsed_df = read(
        spark, write_files(tmp_path / "in", {"a b+c.csv": content}), large_file_bytes
    )
    expected = [("a b+c.csv", "wrong_field_count", record) for record in malformed]
    assert rows(load.rejected(parsed_df)) == sorted(expected)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": b"Order Id,Sales\n1,10\n",
        "b.csv": b'SALES,"Gift, wrapped",order-id\n20,yes,2\n',
        "c.csv": b"Order Id,order_id\n3,3\n",
    }
    parsed_df = exports.read_by_header(spark, write_files(tmp_path / "in", files))
    assert rows(
        load.filter_valid_records(parsed_df), "order_id", "sales", "market"
    ) == [
        ("1", "10", None),
        ("2", "20", None),
    ]
    assert rows(load.rejected(parsed_df)) == [("c.csv", "header_collision", "3,3")]


@pytest.mark.parametrize("land", [load.load_by_header, load.load_by_position])
def test_missing_directory_raises_file_not_found(warehouse, tmp_path, land):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        land(str(tmp_path / "nowhere"), warehouse)
    assert not warehouse.has(RAW_TABLE)


def test_load_overwrites_previous_load_and_preserves_other_tables(warehouse, tmp_path):
    warehouse.replace("bronze/other", create_dataframe("n int", [(1,)]))
    first_csv = csv_bytes(map(raw_row, range(7))) + b"too,short\n"
    load.load_by_position(
        write_files(tmp_path / "first", {"a.csv": first_csv}), warehouse
    )
    report = warehouse.read_report("raw_layer")
    assert (report["records_read"], report["rows"], len(report["sample"])) == (8, 7, 5)
    assert rows(warehouse.read(load.QUARANTINE_TABLE), "record") == [("too,short",)]

    second_dir = write_files(tmp_path / "second", {"a.csv": csv_bytes([raw_row(9)])})
    assert rows(load.load_by_position(second_dir, warehouse), "order_item_id") == [
        ("9",)
    ]
    assert warehouse.read(load.QUARANTINE_TABLE).isEmpty()
    assert rows(warehouse.read("bronze/other")) == [(1,)]


def test_profile_includes_only_source_columns(warehouse, tmp_path):
    content = b"Order Id,Sales\n1,10\n1,10\n2,\n3,40\n"
    raw_df = load.load_by_header(
        write_files(tmp_path / "in", {"a.csv": content}), warehouse
    )
    profile = warehouse.read_report("export_profile")
    assert raw_df.dtypes == [(name, "string") for name in RAW_COLUMNS]
    assert profile["shape_and_duplicates"] == [
        {
            "row_count": 4,
            "column_count": 2,
            "duplicate_rows": 1,
            "duplicate_order_ids": 1,
        }
    ]
    assert [entry["column_name"] for entry in profile["missing_values"]] == ["sales"]
    assert [entry["mean_value"] for entry in profile["numeric_summary"]] == [20]
    assert len(profile["sample"]) == 3


def test_audit_detects_schema_drift_malformed_records_and_duplicate_files():
    drifted_csv = b'Sales,Gift,SALES\n1,"a\nb",3\n\n1,2\n'
    files = [
        ("b", "2024-01-01", drifted_csv),
        ("a", "2024-01-02", drifted_csv),
        ("c", "2024-01-01", b""),
    ]
    assert rows(audit.audit_files(table("order_exports", files))) == [
        ("a", "sales,gift,sales", 52, 1, True, 2, 1, "b"),
        ("b", "sales,gift,sales", 52, 1, True, 2, 1, None),
        ("c", "", 53, 0, False, 0, 0, None),
    ]


def test_restore_handles_special_file_names_without_path_traversal(spark, tmp_path):
    file_names = [
        "../up.csv",
        "_hidden",
        ".dot",
        "a b+c%20*[é]:.csv",
        "x._COPYING_",
        "plain.gz",
    ]
    files_df = table(
        "order_exports", [(name, "2024-01-01", b"h\n\xe9") for name in file_names]
    )
    restore_dir = str(tmp_path / "in")
    archive.restore_exports(files_df, restore_dir)
    restored_df = exports.read_by_position(spark, restore_dir)
    result_df = restored_df.select(archive.archived_name(col("file_name")), "record")
    assert rows(result_df) == sorted((name, "é") for name in file_names)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize("read", [exports.read_by_header, exports.read_by_position])
def test_parsing_is_independent_of_file_splitting_and_compression(
    spark, tmp_path, large_file_bytes, read
):
    names = ["Dome"] * 200
    names[3], names[5], names[50], names[120], names[190] = (
        '12" Pan',
        'a""b',
        '"open',
        '"x"y',
        '"',
    )
    raw_rows = [raw_row(n, product_name=name) for n, name in enumerate(names)]
    content = csv_bytes(raw_rows).removesuffix(b"\n") + b"\r"
    input_dir = write_files(
        tmp_path / "in", {"a.csv": content, "é.csv.gz": gzip.compress(content)}
    )
    with zipfile.ZipFile(f"{input_dir}/c.ZIP", "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("inner.csv", content)

    parsed_df = read(spark, input_dir, large_file_bytes)
    malformed_ids = (50, 120, 190)
    valid_rows = rows(
        load.filter_valid_records(parsed_df),
        "order_item_id",
        "product_name",
        "shipping_mode",
    )
    expected_valid = [
        (str(n), name, "Road") for n, name in enumerate(names) if n not in malformed_ids
    ]
    assert valid_rows == sorted(expected_valid * 3)
    expected_rejected = [
        ("broken_record", content.decode().split("\n")[n + 1]) for n in malformed_ids
    ]
    assert rows(load.rejected(parsed_df), "problem", "record") == sorted(
        expected_rejected * 3
    )


def test_record_size_limit_is_enforced_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starwharf.sources.records.MAX_RECORD_BYTES", 100)
    content = b'Sales\n"open\n' + b"1\n" * 80 + b'2"\n' + b"x" * 250 + b"\n3\n"
    parsed_df = exports.read_by_header(
        spark, write_files(tmp_path / "in", {"a.csv": content}), 120
    )
    assert rows(load.filter_valid_records(parsed_df), "sales") == [("1",)] * 80 + [
        ('2"',),
        ("3",),
    ]
    expected_chunks = ['"open', "x" * 50, "x" * 100, "x" * 100]
    assert [
        record for (record,) in rows(load.rejected(parsed_df), "record")
    ] == expected_chunks


def test_large_export_does_not_leak_contents_to_shared_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "starwharf.storage.shared_folder", lambda _: str(tmp_path / "shared")
    )
    # The password is a dummy value.
    content = csv_bytes(raw_row(n, customer_password="made-up") for n in range(100))
    parsed_df = exports.read_by_header(
        spark, write_files(tmp_path / "in", {"a.csv": content}), 8000
    )
    assert parsed_df.count() == 100
    intermediate_df = spark.read.parquet(
        *map(str, tmp_path.rglob("*.parquet")), mergeSchema=True
    )
    assert [name for name, dtype in intermediate_df.dtypes if dtype == "string"] == [
        "path"
    ]
