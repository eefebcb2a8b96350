"""Tests for I/O on folders of plain files of any size. All rows and files, including corrupt ones, are synthetic."""

import csv
import io
import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from fairway.plans import publishing, report_files
from fairway.sources import file_tree, many_files
from fairway.sources.csv_records import split_into_spans, read_span_records
from fairway.sources.file_tree import list_files
from fairway.sources.many_files import join_parts, new_folder, write_part_files
from tests.brute_force import csv_files as slow_files
from tests.support import assert_same_rows, configured, get_executed_plan, load_tables
from tests.test_csv import generate_edge_case_texts
from tests.test_intake import save

CSV_HEADER = "Verifikator,Layanan,Kategori SPK,Note\n"


def contents(folder: Path) -> dict[str, bytes]:
    file_paths = (
        path
        for path in folder.rglob("*")
        if path.is_file() and "_SUCCESS" not in path.name
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def as_line(values: list) -> str:
    csv.writer(buffer := io.StringIO()).writerow(values)
    return buffer.getvalue().removesuffix("\r\n") + "\n"


@pytest.mark.parametrize("is_disk", [True, False])
def test_output_files_are_complete_and_ordered_after_task_retries(
    spark, tmp_path, monkeypatch, is_disk
):
    monkeypatch.setattr(many_files, "STRETCH_BYTES", 512)
    monkeypatch.setattr(many_files, "BYTES_AT_ONCE", 100)
    if not is_disk:
        filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
        monkeypatch.setattr(
            many_files,
            "task_file",
            lambda _, path: (filesystem, path.partition(f"{tmp_path}/")[2]),
        )
    header, row_id = "é" * 700, col("id")
    name = when(row_id < 4_000, "hot.txt").otherwise(
        format_string("_deep/%d é", floor(row_id / 50))
    )
    text = when(row_id % 7 > 0, format_string("%d🚢", row_id))
    df = spark.range(6_000, numPartitions=7).select(
        name, spark_partition_id(), text, row_id % 2 == 0
    )
    df = df.toDF("name", "part", "text", "n_even")

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            assert TaskContext.get().attemptNumber() > 0

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        with new_folder(spark, f"{tmp_path}/out") as staging_dir:
            parts_df = write_part_files(
                df.mapInArrow(fail_first_attempt, df.schema), staging_dir
            )
            join_parts(parts_df, staging_dir, header)

    ids_by_file = {"hot.txt": range(4_000)} | {
        f"_deep/{i} é": range(50 * i, 50 * i + 50) for i in range(80, 120)
    }
    expected = {
        name: header + "".join(f"{i}🚢" for i in ids if i % 7)
        for name, ids in ids_by_file.items()
    }
    assert contents(tmp_path) == {
        f"out/{name}": text.encode() for name, text in expected.items()
    }
    assert (tmp_path / "out/_SUCCESS").exists()
    assert parts_df.filter("name = 'hot.txt'").agg(
        count("*"), F.sum("n_even")
    ).first() == (5, 2_000)


def test_join_parts_reuses_python_worker_pool(spark, tmp_path, monkeypatch):
    original_writing_from = many_files._writing_from

    def emit_parent_pid(batches):
        return (
            pa.record_batch(
                {"name": ["a"], "part": batch["id"], "text": [str(os.getppid())]}
            )
            for batch in batches
        )

    def record_parent_pid(*args):
        (tmp_path / "parent").write_text(str(os.getppid()))
        return original_writing_from(*args)

    monkeypatch.setattr(many_files, "_writing_from", record_parent_pid)
    pid_df = spark.range(1, numPartitions=1).mapInArrow(
        emit_parent_pid, "name string, part long, text string"
    )
    with new_folder(spark, f"{tmp_path}/out") as staging_dir:
        join_parts(write_part_files(pid_df, staging_dir), staging_dir)

    assert (tmp_path / "out/a").read_text() == (tmp_path / "parent").read_text()


@pytest.mark.parametrize("name", ["../outside.csv", "/absolute.csv", None])
def test_path_traversal_or_null_file_name_fails_without_output(spark, tmp_path, name):
    df = spark.range(1, numPartitions=1).select(
        lit(name).cast("string"), "id", lit("x")
    )

    with pytest.raises(Exception, match="does not name a file"), new_folder(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        write_part_files(df.toDF("name", "part", "text"), staging_dir)

    assert list(tmp_path.iterdir()) == []


def test_relabel_folder_matches_reference_for_arbitrary_split_boundaries(
    spark, odd_dir, tmp_path
):
    tables = load_tables(odd_dir)
    notes = generate_edge_case_texts(600, 30)
    large_csv = CSV_HEADER + "".join(
        as_line([note[:1] or "PT LISTED", "SPK PANDU", "old", note]) for note in notes
    )
    texts = [file["csv_text"] or "" for file in tables["csv_files"]]
    texts += [f"{CSV_HEADER}PT LISTED,SPK PANDU,{note}" for note in notes[:150]]
    texts += [
        large_csv,
        large_csv + "a,b,c,d,e\n",
        large_csv + '"open',
        "a,b\n" + large_csv,
    ]
    texts += ['"' + "\n" * 300 + '",' + large_csv, "\ufeff\r\n"]
    files = [
        {"file_id": f"_{i % 3}/{i}.CSV", "csv_text": text}
        for i, text in enumerate(texts)
    ]
    folder = save(
        tmp_path / "in", {file["file_id"]: file["csv_text"].encode() for file in files}
    )
    save(
        tmp_path / "in",
        {
            "latin.csv": large_csv.encode() + b"Jos\xe9\n",
            os.fsdecode(b"caf\xe9.csv"): b"a\n",
        },
    )
    os.symlink("nowhere", f"{folder}/gone.csv")
    original_contents = contents(tmp_path / "in")

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "47"}):
        outcomes_df = report_files.relabel_folder(
            spark, folder, f"{tmp_path}/out", odd_dir
        )

    expected_outcomes = list(
        slow_files.csv_folder_relabel(tables | {"csv_files": files})
    )
    expected_contents = {}
    for file in (
        file
        for file, outcome in zip(files, expected_outcomes)
        if outcome[1] == "rewritten"
    ):
        _, header, records = slow_files.read(file)
        lines = map(
            as_line, [header, *slow_files.relabel_records(tables, header, records)]
        )
        expected_contents[file["file_id"]] = "".join(lines).encode("utf-8-sig")
    rejected = [("latin.csv", "not_utf8", None), ("gone.csv", "unreadable", None)]
    rejected += [(r"caf\udce9.csv", "missing_column", "Verifikator")]
    assert_same_rows(
        outcomes_df.drop("file_id"),
        expected_outcomes + [row + (None,) * 4 for row in rejected],
    )
    assert {row[1] for row in expected_outcomes} == {
        "rewritten",
        "empty",
        "malformed",
        "missing_column",
    }
    assert contents(tmp_path / "out") == expected_contents
    assert contents(tmp_path / "in") == original_contents


def test_large_file_is_read_in_parallel_without_shuffling_text(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tree, "BYTES_PER_TASK", 100_000)
    folder = save(
        tmp_path,
        {
            "large.csv": b"".join(b'"%d\n"\n' % i for i in range(50_000)),
            "small.csv": b"a",
        },
    )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        spans_df = split_into_spans(list_files(spark, folder, [".csv"]), folder)
    records_df = read_span_records(spans_df, folder).withColumn(
        "task", spark_partition_id()
    )

    large_file_records = (
        records_df.filter("name = 'large.csv'").toArrow().sort_by("number")
    )
    assert large_file_records["text"].to_pylist() == [f'"{i}\n"' for i in range(50_000)]
    assert len(large_file_records["task"].unique()) >= 5
    assert "Exchange" not in get_executed_plan(records_df).partition("MapInArrow")[0]

    (tmp_path / "small.csv").write_text("grown")
    with pytest.raises(Exception, match="changed while it was read"):
        read_span_records(spans_df, folder).collect()


def test_failed_part_merge_leaves_no_output_and_can_be_retried(
    spark, odd_dir, tmp_path, monkeypatch
):
    def join_and_fail(parts, staging_dir, opening):
        join_parts(parts.limit(1), staging_dir, opening)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(publishing, "join_parts", join_and_fail)
        publishing.publish_port_reports(spark, odd_dir, f"{tmp_path}/100% é")
    assert list(tmp_path.iterdir()) == []

    counts_df = publishing.publish_port_reports(spark, odd_dir, f"{tmp_path}/100% é")

    files = {
        name: slow_files.split(content.decode())
        for name, content in contents(tmp_path / "100% é").items()
    }
    assert_same_rows(
        counts_df, ((name, len(records) - 1) for name, records in files.items())
    )
    assert {",".join(records[0]) for records in files.values()} == {
        "\ufeff" + ",".join(slow_files.HEADERS)
    }
    with pytest.raises(FileExistsError):
        publishing.publish_port_reports(spark, odd_dir, f"{tmp_path}/100% é")
