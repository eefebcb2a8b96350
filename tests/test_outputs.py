"""Tests for job output files and log messages."""

import json
import logging
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fairway.plans import extraction, listings, market, pages, report_files, ships
from fairway.sources import markup
from tests.brute_force import csv_files as slow_files
from tests.brute_force import extraction as slow_extraction
from tests.brute_force import group_by
from tests.brute_force import pages as slow_pages
from tests.brute_force import ships as slow_ships
from tests.brute_force.csv_files import HEADERS
from tests.support import assert_same_rows, load_tables, read_csv_files, records


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def tables(odd_dir) -> dict:
    return load_tables(odd_dir)


def read_data_records(directory: Path, header: list[str]) -> list[list[str]]:
    files = read_csv_files(directory)
    assert all(file[0] == header for file in files)
    return [record for file in files for record in file[1:]]


def test_report_writes_csv_with_headers_and_logs_summary(
    spark, odd_dir, tables, out, caplog
):
    expected = list(slow_extraction.pilotage_report(tables))

    with caplog.at_level(logging.INFO, "fairway"):
        extraction.pilotage_report(spark, odd_dir, output=str(out))

    assert_same_rows(read_data_records(out, HEADERS), expected)
    assert f"Saved {len(expected)} rows" in caplog.text
    assert "listing responses failed" in caplog.text


def test_saturated_bloom_filter_does_not_change_report(
    spark, odd_dir, tables, monkeypatch
):
    monkeypatch.setattr(markup, "FILTER_WORDS", 1)

    assert_same_rows(
        extraction.pilotage_report(spark, odd_dir),
        slow_extraction.pilotage_report(tables),
    )


def test_duplicate_batch_request_produces_duplicate_rows(spark, odd_dir, tables):
    batch = [
        row[6:]
        for row in slow_extraction.pilotage_report_resume(tables)
        if row[2:6] == ("QXAAA", "dn", 2025, 1)
    ]

    assert batch
    assert_same_rows(
        extraction.pilotage_report(spark, odd_dir, ["QXAAA"], 2025, [1, 1], ["dn"]),
        batch * 2,
    )


def test_empty_report_is_not_written(spark, odd_dir, out):
    assert extraction.pilotage_report(
        spark, odd_dir, ports=["QXZZZ"], output=str(out)
    ).isEmpty()
    assert not out.exists()


def test_writes_one_report_per_non_empty_run(spark, odd_dir, out):
    counts = (
        extraction.pilotage_report_runs(spark, odd_dir, str(out))
        .groupBy("run_id")
        .sum("n_rows")
        .collect()
    )

    written = {
        partition.name: len(read_data_records(partition, HEADERS))
        for partition in out.glob("run_id=*")
    }
    assert written == {
        f"run_id={run_id}": n_rows for run_id, n_rows in counts if n_rows
    }


def test_single_call_report_writes_one_file_per_call_and_warns_on_missing_calls(
    spark, odd_dir, tables, out, caplog
):
    extraction.single_call_report(spark, odd_dir, output=str(out))

    written = {
        unquote(partition.name): read_csv_files(partition)
        for partition in out.glob("nomor_pkk=*")
    }
    requested_ids = {run["lookup_pkk"] for run in tables["crawl_runs"]}
    expected = {
        call_id: row
        for call_id, row in slow_extraction.reported(tables).items()
        if call_id in requested_ids
    }
    assert expected
    assert written == {
        f"nomor_pkk={call_id}": [[HEADERS, list(row)]]
        for call_id, row in expected.items()
    }
    assert "No data found for" in caplog.text


def test_single_call_report_looks_up_exact_call_id(spark, odd_dir, tables, out, caplog):
    call_id, row = slow_extraction.reported(tables).popitem()

    assert_same_rows(
        extraction.single_call_report(spark, odd_dir, call_id).drop("run_id"), [row]
    )
    assert extraction.single_call_report(
        spark, odd_dir, call_id.lower(), str(out)
    ).isEmpty()
    assert f"No data found for {call_id.lower()}" in caplog.text
    assert not out.exists()


def test_failed_requests_are_quarantined_with_their_payload(
    spark, odd_dir, tables, out
):
    outcomes = records(listings.listing_request_outcomes(spark, odd_dir, str(out)))

    fetches = sorted(
        tables["listing_fetches"],
        key=lambda fetch: (fetch["attempt"], fetch["listing_id"]),
    )
    payloads = {fetch["request_id"]: fetch["payload"] for fetch in fetches}
    failed = [row for row in outcomes if row["outcome"] not in ("listed", "empty")]
    assert_same_rows(
        pq.read_table(out).to_pylist(),
        (row | {"payload": payloads[row["request_id"]]} for row in failed),
    )


def test_unreadable_pages_are_quarantined_with_their_html(spark, odd_dir, tables, out):
    pages.page_validation(spark, odd_dir, str(out))

    html_by_id = {fetch["page_id"]: fetch["html"] for fetch in tables["detail_pages"]}
    error_statuses = ("fetch_failed", "empty_page", "no_title", "no_tables")
    expected = [
        (*row[:3], html_by_id[row[0]])
        for row in slow_pages.page_validation(tables)
        if row[2] in error_statuses
    ]
    assert_same_rows(pq.read_table(out).to_pylist(), expected)


def test_refetch_queue_contains_listed_calls_with_missing_pages(spark, odd_dir, out):
    mismatches_df = listings.listing_page_reconcile(spark, odd_dir, str(out))

    assert_same_rows(
        spark.read.parquet(str(out)),
        mismatches_df.filter(mismatches_df["problem"] != "unlisted"),
    )


def test_unreadable_files_are_reported(spark, odd_dir, tables, out):
    report_files.csv_file_scan(spark, odd_dir, str(out))

    scan_results = [
        (file["file_id"], file["file_name"], slow_files.read(file)[0])
        for file in tables["csv_files"]
    ]
    assert_same_rows(
        pq.read_table(out).to_pylist(), [result for result in scan_results if result[2]]
    )


def test_relabel_rewrites_each_valid_file_with_its_original_columns(
    spark, odd_dir, tables, out
):
    report_files.csv_folder_relabel(spark, odd_dir, str(out))

    for file, (_, outcome, *_) in zip(
        tables["csv_files"], slow_files.csv_folder_relabel(tables)
    ):
        written = read_csv_files(out, f"{file['file_id']}.csv")
        if outcome != "rewritten":
            assert not written
            continue
        _, header, source_records = slow_files.read(file)
        relabelled = slow_files.relabel_records(tables, header, source_records)
        expected_records = [[cell or "" for cell in record] for record in relabelled]
        assert written == [[["\ufeff" + header[0], *header[1:]], *expected_records]]


def test_relabel_table_output_matches_file_output(spark, odd_dir, tmp_path):
    report_files.csv_folder_relabel(spark, odd_dir, str(tmp_path / "files"))
    report_files.csv_folder_relabel(
        spark, odd_dir, str(tmp_path / "table"), as_table=True
    )

    files = {
        path.name: path.read_bytes().decode() for path in tmp_path.glob("files/*.csv")
    }
    rows = pq.read_table(tmp_path / "table").to_pylist()
    assert {f"{row['file_id']}.csv": row["csv_text"] for row in rows} == files


def test_relabel_writes_success_marker_and_rejects_existing_directory(
    spark, odd_dir, tmp_path
):
    output_dir = tmp_path / "laporan é 100%"

    report_files.csv_folder_relabel(spark, odd_dir, str(output_dir))

    assert (output_dir / "_SUCCESS").exists() and read_csv_files(output_dir)
    with pytest.raises(FileExistsError):
        report_files.csv_folder_relabel(spark, odd_dir, str(output_dir))


def test_wide_export_has_one_row_per_export_and_one_column_per_key(
    spark, odd_dir, tables, out
):
    ships.ship_info_expand(spark, odd_dir, str(out))

    header = read_csv_files(out)[0][0]
    rows = read_data_records(out, header)
    keys = ["nama_kapal" if name == "nama_kapal_2" else name for name in header[5:]]
    assert header[:5] == [
        "\ufeffexport_id",
        "scraped_at",
        "no_pkk",
        "nama_kapal",
        "nakhoda",
    ]
    assert sorted(keys) == sorted(row[0] for row in slow_ships.ship_info_schema(tables))
    assert len(rows) == len(tables["ship_exports"])
    assert_same_rows(
        (
            (int(row[0]), key, cell)
            for row in rows
            for key, cell in zip(keys, row[5:])
            if cell
        ),
        (cell for cell in slow_ships.ship_info_expand(tables) if cell[2]),
    )


def test_exports_without_nested_fields_are_copied(spark, tmp_path, out):
    pq.write_table(
        pa.table({"export_id": [1], "note": ["NA"]}), tmp_path / "ship_exports.parquet"
    )

    assert ships.ship_info_expand(spark, str(tmp_path), str(out)).isEmpty()
    assert read_data_records(out, ["\ufeffexport_id", "note"]) == [["1", "NA"]]


def test_table_records_are_saved_as_json_and_as_csv(spark, odd_dir, tables, out):
    pages.table_records_export(spark, odd_dir, str(out))

    fields_by_record = group_by(
        slow_pages.table_records_export(tables), lambda field: field[:2]
    )
    expected = [
        dict(field[2:] for field in fields) for fields in fields_by_record.values()
    ]
    header = [row[0] for row in slow_pages.table_key_union(tables)]
    lines = [
        line
        for path in out.glob("json/part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(list(json.loads(line).items()) for line in lines) == sorted(
        list(row.items()) for row in expected
    )
    assert_same_rows(
        read_data_records(out / "csv", header),
        ([row.get(key, "") for key in header] for row in expected),
    )


def test_empty_table_export_writes_no_files(spark, empty_dir, out):
    pages.table_records_export(spark, empty_dir, str(out))

    assert not out.exists()


def test_monthly_share_is_written_to_dashboard_csv(spark, odd_dir, out):
    shares = market.share_by_port_month(spark, odd_dir, str(out))

    written = read_data_records(out, shares.columns)
    assert_same_rows(
        (row[:2] for row in written),
        ((row.port_code, str(row.order_month)) for row in shares.collect()),
    )
