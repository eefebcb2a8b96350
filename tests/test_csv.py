"""Tests for reading, writing and relabelling CSV files. All rows, including corrupt ones, are synthetic."""

import csv
import random
import re
import tracemalloc
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem

from fairway.plans import pages, report_files, ships
from fairway.plans.report_files import MissingColumnError
from fairway.sources import csv_files, csv_records
from fairway.sources.csv_files import read_csv_fields, read_text_csv
from fairway.sources.csv_records import MalformedCsvError
from tests.brute_force import csv_files as slow_files
from tests.odd_tables import START_TIME
from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    read_csv_files,
    write_tables,
)

EDGE_CASE_TOKENS = [
    "a",
    " ",
    ",",
    ",",
    '"',
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "#",
    "\t",
    "\0",
    "\ufeff",
    "é",
    "NA",
]
REPORT_CSV = "Note,Kategori SPK,Layanan,Verifikator,a.b`c\n007,old,SPK PANDU,PT LISTED,N/A\nx,old,SPB,,\n y ,,SPK PANDU\n"


def generate_edge_case_texts(count: int, token_limit: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(token_limit)))
        for _ in range(count)
    ]


def read_csv_file(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_csv_file_scan_matches_reference_parser(spark, tmp_path):
    files = [
        {
            "file_id": file_id,
            "file_name": "f",
            "landed_at": START_TIME,
            "csv_text": "h,i,j\n" * (file_id % 2) + text,
        }
        for file_id, text in enumerate(generate_edge_case_texts(3_000, 25))
    ]

    cells_df = report_files.csv_file_scan(
        spark, write_tables(tmp_path, csv_files=files)
    )

    assert_same_rows(cells_df, slow_files.csv_file_scan({"csv_files": files}))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = generate_edge_case_texts(6_000, 6)
    rows = list(zip(texts[::2], texts[1::2]))
    path = tmp_path / "out"

    archive = [
        {"row_id": row_id, "no_pkk": a, "kategori_spk": b}
        for row_id, (a, b) in enumerate(rows)
    ]
    round_trip_df = report_files.report_csv_export(
        spark, write_tables(tmp_path, report_rows=archive), str(path)
    )

    expected = [(a or None, *[None] * 14, b or None) for a, b in rows]
    assert_same_rows(round_trip_df, expected)
    assert_same_rows(read_text_csv(spark, str(path))[0], expected)
    assert {tuple(file[0]) for file in read_csv_files(path)} == {
        ("\ufeffNo PKK", *slow_files.HEADERS[1:])
    }
    assert_same_rows(
        (
            (record[0], record[-1])
            for file in read_csv_files(path)
            for record in file[1:]
        ),
        rows,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_externally_written_csv_losslessly(spark, tmp_path, line_end):
    texts = generate_edge_case_texts(2_000, 6)
    rows = list(zip(texts[::2], texts[1::2]))
    path = tmp_path / "in.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([("A", "B"), *rows])

    assert_same_rows(
        read_text_csv(spark, str(path))[0], [(a or None, b or None) for a, b in rows]
    )


def test_empty_export_writes_no_files(spark, empty_dir, tmp_path):
    assert report_files.report_csv_export(
        spark, empty_dir, str(tmp_path / "out")
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_export_does_not_overwrite_existing_path(spark, odd_dir, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        report_files.report_csv_export(spark, odd_dir, str(tmp_path))


def test_relabel_rewrites_file_in_place_and_keeps_backup(spark, odd_dir, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text(REPORT_CSV)
    path.chmod(0o640)

    counts = report_files.relabel_csv(spark, str(path), odd_dir)

    assert counts == {"rows_before": 3, "rows_after": 2, "PELINDO": 1, "NON PELINDO": 1}
    assert read_csv_file(path) == [
        ["\ufeffNote", "Kategori SPK", "Layanan", "Verifikator", "a.b`c"],
        ["007", "PELINDO", "SPK PANDU", "PT LISTED", ""],
        [" y ", "NON PELINDO", "SPK PANDU", "", ""],
    ]
    assert [other.read_text() for other in tmp_path.iterdir() if other != path] == [
        REPORT_CSV
    ]

    assert path.stat().st_mode & 0o777 == 0o640
    first_run_bytes = path.read_bytes()
    report_files.relabel_csv(spark, str(path), odd_dir)
    assert path.read_bytes() == first_run_bytes


def test_relabel_without_pilotage_rows_writes_header_only(spark, odd_dir, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text("Verifikator,Layanan,Kategori SPK\nx,SPB,old\n")

    counts = report_files.relabel_csv(spark, str(path), odd_dir)

    assert (counts["rows_before"], counts["rows_after"]) == (1, 0)
    assert read_csv_file(path) == [["\ufeffVerifikator", "Layanan", "Kategori SPK"]]


def test_relabel_preserves_duplicate_and_empty_headers(spark, odd_dir, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text(
        ",layanan,Layanan,Verifikator,Kategori SPK,Layanan\n1,2,SPK PANDU,ONLY RELABEL,old,3\n"
    )

    report_files.relabel_csv(spark, str(path), odd_dir)

    assert read_csv_file(path) == [
        ["\ufeff", "layanan", "Layanan", "Verifikator", "Kategori SPK", "Layanan"],
        ["1", "2", "SPK PANDU", "ONLY RELABEL", "PELINDO", "3"],
    ]


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ("Layanan,Kategori SPK\nSPK PANDU,old\n", MissingColumnError, "Verifikator"),
        ("", MissingColumnError, "Verifikator"),
        (REPORT_CSV + "1,2,SPB,4,5,6\n", Exception, "longer than its header"),
        (
            REPORT_CSV + '1,"2,SPK PANDU\n3,4,SPK PANDU\n',
            Exception,
            "Record 5 of .* never closed",
        ),
        ('"' + REPORT_CSV, ValueError, "never closed"),
    ],
)
def test_relabel_leaves_rejected_report_unchanged(
    spark, odd_dir, tmp_path, text, error, message
):
    path = tmp_path / "report.csv"
    path.write_text(text)

    with pytest.raises(error, match=message):
        report_files.relabel_csv(spark, str(path), odd_dir)

    assert path.read_text() == text


@pytest.mark.parametrize(
    "text",
    [
        "Verifikator,Kategori SPK,Layanan\nKM A,,SPK PANDU\r\nb,,SPK PANDU\r\nc,,SPK PANDU\n",
        'Verifikator,Kategori SPK,Layanan\n"KM" A,,SPK PANDU\nb,,"SPK" PANDU\nc,,SPK PANDU',
        "\n" * 300
        + "Verifikator,Kategori SPK,Layanan\r\nKM A,,SPK PANDU\n\r\nb,,SPK PANDU\nc,,SPK PANDU\n",
    ],
    ids=["mixed line ends", "text behind quotes", "late header"],
)
def test_relabel_preserves_all_pilotage_rows_in_nonstandard_csv(
    spark, odd_dir, tmp_path, text
):
    path = tmp_path / "report.csv"
    path.write_bytes(text.encode())

    report_files.relabel_csv(spark, str(path), odd_dir)

    assert read_csv_file(path)[1:] == [
        [name, "NON PELINDO", "SPK PANDU"] for name in ("KM A", "b", "c")
    ]


def test_multi_split_read_matches_whole_file_parse(spark, tmp_path):
    # The texts are unquoted, so quotes can open and close anywhere. The last line closes any unterminated quote.
    text = (
        "," * 200 + "\n" + "\n".join(generate_edge_case_texts(3_000, 12)) + '\nend"\n'
    )
    (tmp_path / "in.csv").write_bytes(text.encode())
    files_df = spark.createDataFrame(
        [(1, "in.csv", text)], "file_id long, file_name string, csv_text string"
    )
    expected = csv_files.parse_csv_files(files_df).first().records

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = read_text_csv(spark, str(tmp_path / "in.csv"))[0].collect()

    assert [[value or "" for value in row] for row in rows] == [
        fields + [""] * (201 - len(fields)) for fields in expected
    ]


def test_large_file_is_split_across_partitions_in_order(spark, tmp_path):
    # Every hundredth value spans several splits.
    rows = [
        (str(i), 'a "b",\n\n' * (1_000 if i % 100 == 0 else i % 3) + "c")
        for i in range(1_000)
    ]
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("number", "note"), *rows])

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        partitions = (
            read_text_csv(spark, str(tmp_path / "in.csv"))[0].rdd.glom().collect()
        )

    assert [tuple(row) for partition in partitions for row in partition] == rows
    assert max(map(len, partitions)) <= len(rows) / 3


@pytest.mark.parametrize("split_bytes", [2, 7, 100])
def test_handles_arbitrary_split_boundaries_without_shuffling_text(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(csv_records, "BYTES_AT_ONCE", 3)
    text = '"a\n",b\r\n\n"é""\n\n,"x"\n1"2,"\n"\n"""",\r'
    (tmp_path / "_in.csv").write_text(text, "utf-8-sig", newline="")

    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        records_df, headers = read_csv_fields(spark, str(tmp_path))

    assert [(1, headers), *records_df.collect()] == list(
        enumerate(slow_files.split(text), start=1)
    )
    assert not re.search("Exchange|Sort|Window", get_executed_plan(records_df))


@pytest.mark.parametrize(
    "read", [csv_records._summarise_split, csv_records._iter_records]
)
def test_peak_memory_stays_below_half_of_split_size(tmp_path, read):
    size = (tmp_path / "in.csv").write_bytes((b'"a,b",' + b"c" * 93 + b"\n") * 100_000)

    tracemalloc.start()
    try:
        assert all(
            read(
                LocalFileSystem(),
                csv_records.Span(f"{tmp_path}/in.csv", size, 100, size),
            )
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak < size / 2


def test_multi_block_record_stays_intact_and_is_parsed_once(tmp_path, monkeypatch):
    texts = [
        b"a",
        b'b,"' + b'""c\n\n' * 2_000 + b'",d',
        b'"' + b"\n" * 500 + b'"',
        b"e",
    ]
    size = (tmp_path / "in.csv").write_bytes(b"\r\n".join(texts))
    blocks, original_cut = [], csv_records._cut
    monkeypatch.setattr(csv_records, "BYTES_AT_ONCE", 64)
    monkeypatch.setattr(
        csv_records, "_cut", lambda lines: blocks.append(lines) or original_cut(lines)
    )

    batches = csv_records._iter_records(
        LocalFileSystem(), csv_records.Span(f"{tmp_path}/in.csv", size, 0, size)
    )

    assert [text for batch in batches for text in batch["text"]] == texts
    assert sum(map(len, blocks)) < 2 * size


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (b"Jos\xe9,SPK PANDU,\n", "not UTF-8 from byte 13036"),
        (b'a,"b\n', "Record 1002 .* never"),
    ],
)
def test_rejects_mid_file_invalid_utf8_and_unclosed_quotes_before_writing(
    spark, tmp_path, monkeypatch, line, message
):
    monkeypatch.delattr(report_files, "write_csv_lines")
    content = b"Verifikator,Layanan,Kategori SPK\n" + line.join(
        [b"a,SPK PANDU,\n" * 1_000] * 2
    )
    (tmp_path / "report.csv").write_bytes(content)

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        with pytest.raises(MalformedCsvError, match=message):
            report_files.relabel_csv(spark, str(tmp_path / "report.csv"))

    assert [path.read_bytes() for path in tmp_path.iterdir()] == [content]


def test_every_part_file_of_large_partition_has_header(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(csv_files.CSV_WRITE_OPTIONS, "maxRecordsPerFile", 2)
    df = spark.range(-3, 3, numPartitions=2).filter("id >= 0")

    assert (
        csv_files.write_csv_lines(
            csv_files.to_csv_lines(df), ["a,b"], f"{tmp_path}/out", False, False
        )
        == 3
    )
    assert read_csv_files(tmp_path) == [
        [["a,b"]],
        [["a,b"], ["0"], ["1"]],
        [["a,b"], ["2"]],
    ]


@pytest.mark.parametrize("first_name", ["c", "", "a"])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, first_name):
    (tmp_path / "one.csv").write_text(f"{first_name},a,b\n0,1,2\n")
    (tmp_path / "other.csv").write_text(f"{first_name},b,a\n0,2,1\n")

    with pytest.raises(Exception, match="differs from the header"):
        read_text_csv(spark, str(tmp_path))[0].count()


def test_relabel_folder_defaults_to_built_in_verifier_list(spark, tmp_path):
    office = "KANTOR {} DAN OTORITAS PELABUHAN UTAMA TANJUNG PRIOK"
    records = "".join(
        f"{office.format(word)},SPK PANDU,\n"
        for word in ("KESYAHBANDAR", "KESYAHBANDARAN")
    )
    (tmp_path / "in/2024 é").mkdir(parents=True)
    (tmp_path / "in/2024 é/good.csv").write_text(
        f"Verifikator,Layanan,Kategori SPK\n{records}"
    )
    (tmp_path / "in/bad.csv").write_text("a;b\n")
    (tmp_path / "in/_b.csv").write_bytes(
        b"Verifikator,Layanan,Kategori SPK\nJos\xe9,SPK PANDU,\n"
    )
    (tmp_path / "in/.c.CSV").touch()

    outcomes_df = report_files.relabel_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    assert {row.file_name: row.outcome for row in outcomes_df.collect()} == {
        "2024 é/good.csv": "rewritten",
        "bad.csv": "missing_column",
        "_b.csv": "not_utf8",
        ".c.CSV": "empty",
    }
    assert sorted(path.name for path in (tmp_path / "out").rglob("[!.]*")) == [
        "2024 é",
        "_SUCCESS",
        "good.csv",
    ]
    output_records = read_csv_file(tmp_path / "out/2024 é/good.csv")
    assert [record[2] for record in output_records] == [
        "Kategori SPK",
        "PELINDO",
        "NON PELINDO",
    ]
    assert (tmp_path / "in/bad.csv").read_text() == "a;b\n"


def test_expand_csv_flattens_ship_info_into_columns(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "id,ShipInfo,note\n01,\"{'id': 7, 'a': {'b': 1.0}}\",x\n02,junk,NA\n"
    )

    ships.expand_csv(spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"))

    assert read_csv_files(tmp_path / "out") == [
        [
            ["\ufeffid", "note", "a.b", "id_2"],
            ["01", "x", "1.0", "7"],
            ["02", "", "", ""],
        ]
    ]


def test_expand_csv_resolves_column_name_collision_with_unused_suffix(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("a,ShipInfo\n0,\"{'A': 1, 'a': 2, 'a_2': 3}\"\n")

    ships.expand_csv(spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"))

    assert read_csv_files(tmp_path / "out") == [
        [["\ufeffa", "A", "a_3", "a_2"], ["0", "1", "2", "3"]]
    ]


def test_very_wide_ship_and_table_exports_have_one_column_per_key(spark, tmp_path):
    keys = [f"k{i:06d}" for i in range(100_001)]
    html = "<table>" + "".join(
        f"<tr>{''.join(f'<{tag}>{key}</{tag}>' for key in keys)}</tr>"
        for tag in ("th", "td")
    )
    export = {"export_id": 1, "ship_info": str(dict(zip(keys, keys)))}
    data_dir = write_tables(
        tmp_path, ship_exports=[export], table_pages=[(1, "url", START_TIME, html)]
    )

    ships.ship_info_expand(spark, data_dir, str(tmp_path / "ships"))
    pages.table_records_export(spark, data_dir, str(tmp_path / "tables"))

    assert [
        record[5:] for record in max(read_csv_files(tmp_path / "ships"), key=len)
    ] == [keys, keys]
    assert max(read_csv_files(tmp_path / "tables"), key=len) == [keys, keys]


def test_expand_csv_rejects_keys_exceeding_header_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_HEADER_BYTES", 2)
    (tmp_path / "raw.csv").write_text("ShipInfo\n\"{'a': 1, 'c': 3}\"\n{'b': 2}\n")

    with pytest.raises(ValueError, match="3 different keys"):
        ships.expand_csv(spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("header", ["Berth", ""])
def test_single_column_export_preserves_blank_record(spark, tmp_path, header):
    html = f"<table><tr><th>{header}</th></tr><tr><td>a</td></tr><tr><td></td></tr><tr><td>b</td></tr></table>"
    data_dir = write_tables(tmp_path, table_pages=[(1, "url", START_TIME, html)])

    pages.table_records_export(spark, data_dir, str(tmp_path / "out"))

    assert max(read_csv_files(tmp_path / "out"), key=len) == [
        [header],
        ["a"],
        [""],
        ["b"],
    ]


def test_expand_csv_copies_input_without_ship_info_column(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("id,note\n01,NA\n")

    ships.expand_csv(spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"))

    assert read_csv_files(tmp_path / "out") == [[["\ufeffid", "note"], ["01", "NA"]]]
