"""Tests for ingesting folders of files. All files, including corrupt ones, are synthetic."""

import os
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from fairway.plans import intake, pages, report_files
from fairway.plans.intake import import_saved_pages, intake_report_files
from fairway.sources import file_tree
from fairway.sources.file_tree import FileTreeReader
from tests.support import assert_same_rows


def save(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("n_tasks", [1, 3, 100])
@pytest.mark.parametrize("is_local", [True, False])
def test_lists_each_file_once_regardless_of_partitioning(tmp_path, n_tasks, is_local):
    folders = ["", "_a/", "_a/.b/", "_a/.b/c=1/", "d.csv/", "e/f/", "e/g/"]
    expected = {
        folder + name: b"x" * len(folder)
        for folder in folders
        for name in ("a.csv", "_b.CSV", ".csv")
    }
    save(tmp_path, expected | {"e/notes.txt": b"x"})
    reader = FileTreeReader(tmp_path.as_uri(), (".csv",), n_tasks)
    if not is_local:
        reader.files, reader.root = (
            SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem()),
            tmp_path.name,
        )

    partitions = reader.partitions()
    rows = [
        row
        for partition in partitions
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]

    assert sorted((row["name"], row["n_bytes"]) for row in rows) == sorted(
        zip(expected, map(len, expected.values()))
    )
    assert len(partitions) == min(n_tasks, 8)


def test_report_files_are_ingested_unchanged_or_rejected_with_error_offset(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(file_tree, "MAX_FILE_BYTES", 100)
    valid = {
        "a.csv": '\ufeffA,B\r\n"é\n',
        "_old/.b.CSV": "A\n\0\ufffd\n",
        "x=1/a.csv": "A\n\0\ufffd\n",
    }
    invalid = {
        "latin.csv": (b"A\nJos\xe9\n", 5),
        "wide.csv": ("A".encode("utf-16"), 0),
        "cut.csv": ("éé€".encode()[:-1], 4),
        "overlong.csv": (b"a\xc0\xaf", 1),
        "surrogate.csv": (b"ab\xed\xa0\x80", 2),
    }
    contents = {name: text.encode() for name, text in valid.items()} | {
        name: case[0] for name, case in invalid.items()
    }
    folder = save(
        tmp_path / "raw",
        contents | {"empty.csv": b"", "huge.csv": b"x" * 101, "notes.txt": b"x"},
    )
    os.symlink("nowhere", f"{folder}/gone.csv")
    os.symlink(folder, f"{folder}/circle")

    outcomes_df = intake_report_files(
        spark, folder, str(tmp_path), f"{tmp_path}/refused"
    )

    rejected = [
        (name, len(content), "not_utf8", offset)
        for name, (content, offset) in invalid.items()
    ]
    rejected += [("empty.csv", 0, "empty", None), ("huge.csv", 101, "too_large", None)]
    rejected += [("gone.csv", None, "unreadable", None)]
    assert_same_rows(
        outcomes_df,
        rejected + [(name, len(contents[name]), "landed", None) for name in valid],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/refused"), rejected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/csv_files.parquet").select(
            "file_name", "csv_text"
        ),
        valid.items(),
    )
    assert "Refused 8 files" in caplog.text and "latin.csv (not_utf8)" in caplog.text
    assert all(
        Path(folder, name).read_bytes() == content for name, content in contents.items()
    )
    assert report_files.csv_file_scan(spark, str(tmp_path)).count() == 2


def test_incremental_ingestion_reads_only_new_and_rejected_files(
    spark, tmp_path, monkeypatch
):
    folder = save(tmp_path / "raw", {"a.csv": b"A", "mended.csv": b"\xff"})
    opened_files = set()
    intake_report_files(spark, folder, str(tmp_path))
    (first_row,) = spark.read.parquet(f"{tmp_path}/csv_files.parquet").collect()

    def spy_read_files(files_df, folder):
        opened_files.update(row.name for row in files_df.collect())
        return file_tree.read_files(files_df, folder)

    monkeypatch.setattr(intake, "read_files", spy_read_files)
    changed_files = {os.fsdecode(b"caf\xe9.csv"): b"A", "mended.csv": b"B"}
    outcomes_df = intake_report_files(
        spark, save(tmp_path / "raw", changed_files), str(tmp_path)
    )

    ingested_rows = (
        spark.read.parquet(f"{tmp_path}/csv_files.parquet").orderBy("file_id").collect()
    )
    assert opened_files == {r"caf\udce9.csv", "mended.csv"}
    assert (
        ingested_rows[0] == first_row
        and len({row.file_id for row in ingested_rows}) == len(ingested_rows) == 3
    )
    assert {row.outcome for row in outcomes_df.collect()} == {"landed"}


def test_ingestion_accepts_empty_folder_and_raises_on_missing_folder(spark, tmp_path):
    assert intake_report_files(spark, str(tmp_path), f"{tmp_path}/data").isEmpty()
    with pytest.raises(NotADirectoryError):
        intake_report_files(spark, f"{tmp_path}/absent", f"{tmp_path}/data")


def test_saved_pages_are_ingested_once_unchanged_and_feed_table_export(
    spark, tmp_path, caplog
):
    table_html = (
        "\ufeff <table><tr><th>A</th></tr><tr><td>1 &amp; 2</td></tr></table>\r\n"
    )
    saved = {"a.html": table_html, "x=1/deep er/a.html": table_html}
    saved |= dict.fromkeys(["100% é.HTM", "_b.html", "_old/c.html", ".d.html"], " ")
    save(
        tmp_path / "saved",
        {name: text.encode() for name, text in saved.items()}
        | {"empty.html": b"", "a.txt": b"x"},
    )

    first_run_rows = import_saved_pages(
        spark, f"{tmp_path}/saved", str(tmp_path)
    ).collect()
    (tmp_path / "saved/later.Html").write_bytes(b"caf\xe9")
    second_run_rows = import_saved_pages(
        spark, f"{tmp_path}/saved/", str(tmp_path)
    ).collect()

    assert {row.url: row.html for row in first_run_rows} == saved
    assert sorted(second_run_rows)[:-1] == sorted(first_run_rows)
    assert (max(second_run_rows).url, max(second_run_rows).html) == (
        "later.Html",
        "caf\ufffd",
    )
    assert "1 files are empty or unreadable: empty.html" in caplog.text
    assert_same_rows(
        pages.table_records_export(spark, str(tmp_path)).select("field_value"),
        [("1 & 2",)] * 2,
    )
