"""Tests for bucketed storage of ingested pages. The pages and corrupt files are synthetic test data."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, sha2, when

from fairway.plans import extraction, lookups
from fairway.schema import DETAIL_PAGES_SCHEMA
from fairway.sources import buckets
from fairway.sources.buckets import read_buckets, write_buckets
from tests.brute_force import extraction as slow_extraction
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows, configured, load_tables, write_tables


def append_detail_pages(spark, data_dir, *pages, **extra_columns):
    rows = [
        (page_id, call_number, None, START_TIME, 200, html)
        for page_id, call_number, html in pages
    ]
    pages_df = spark.createDataFrame(rows, DETAIL_PAGES_SCHEMA).withColumns(
        extra_columns
    )
    pages_df.coalesce(1).write.parquet(f"{data_dir}/detail_pages.parquet", "append")


def get_bucket_id(path: Path | str) -> int:
    return int(re.search(r"_(\d+)\.c\d+", str(path))[1])


@pytest.mark.parametrize("few_keys", [0, 10])
def test_lookup_scans_only_matching_bucket_files(
    spark, tmp_path, monkeypatch, few_keys
):
    monkeypatch.setattr(buckets, "FEW_KEYS", few_keys)
    write_buckets(spark.range(10_000), f"{tmp_path}/table", "id", 32)

    result_df = read_buckets(f"{tmp_path}/table", "id long", spark.range(7, 10), "id")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert {7, 8, 9} <= {row.id for row in result_df.collect()}

    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() <= 3
    assert len(list(tmp_path.glob("table/part-*"))) == 32
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_single_call_report_succeeds_when_other_buckets_are_corrupt(
    spark, odd_dir, tmp_path
):
    tables = load_tables(odd_dir)
    data_dir = write_tables(tmp_path, **tables)
    call_number, _ = slow_extraction.reported(tables).popitem()
    expected = extraction.single_call_report(spark, data_dir, call_number).collect()

    lookups.bucket_landed_pages(spark, data_dir)

    pages_df = spark.read.parquet(f"{data_dir}/detail_pages.parquet")
    assert_same_rows(pages_df, tables["detail_pages"])
    assert_same_rows(
        extraction.single_call_report(spark, data_dir),
        slow_extraction.single_call_report(tables),
    )
    bucket_id = get_bucket_id(
        pages_df.filter(col("nomor_pkk") == call_number)
        .select("_metadata.file_name")
        .first()[0]
    )
    other_files = [
        file
        for file in tmp_path.glob("detail_pages.parquet/part-*")
        if get_bucket_id(file) != bucket_id
    ]
    for file in other_files:
        file.write_bytes(b"broken")
    assert other_files and expected
    assert (
        extraction.single_call_report(spark, data_dir, call_number).collect()
        == expected
    )


def test_lookup_finds_appended_pages_and_bucketing_preserves_extra_columns(
    spark, tmp_path
):
    append_detail_pages(
        spark, tmp_path, (1, "A", "old"), (2, "A", "old"), (3, "B", "other")
    )
    append_detail_pages(spark, tmp_path, (4, "A", ""), note=lit("kept"))
    lookups.bucket_landed_pages(spark, str(tmp_path))
    append_detail_pages(spark, tmp_path, (5, "A", "new"), (6, "C", "first"))

    def collect_versions():
        versions_df = lookups.page_versions(
            spark, str(tmp_path), ["A", "A", "C", "unknown"]
        )
        return sorted(
            versions_df.select("page_id", "n_fetches", "is_current", "html").collect()
        )

    assert (versions_before := collect_versions()) == [
        (2, 2, False, "old"),
        (5, 1, True, "new"),
        (6, 1, True, "first"),
    ]
    lookups.bucket_landed_pages(spark, str(tmp_path), n_buckets=3)
    assert collect_versions() == versions_before
    assert (
        spark.read.parquet(f"{tmp_path}/detail_pages.parquet")
        .filter("note = 'kept'")
        .count()
        == 1
    )


def test_files_with_different_bucket_spec_are_never_pruned(spark, tmp_path):
    write_buckets(spark.range(100), f"{tmp_path}/table", "id", 16)
    write_buckets(spark.range(100), f"{tmp_path}/other", "id", 1)
    (file,) = tmp_path.glob("other/part-*")
    (tmp_path / "table" / file.name).write_bytes(file.read_bytes())

    assert (
        read_buckets(f"{tmp_path}/table", "id long", spark.range(3), "id").count() == 6
    )


def test_concurrent_append_aborts_table_replacement(spark, tmp_path, monkeypatch):
    def write_and_append(*args):
        write_buckets(*args)
        append_detail_pages(spark, tmp_path, (2, "B", "late"))

    append_detail_pages(spark, tmp_path, (1, "A", "early"))
    monkeypatch.setattr(lookups, "write_buckets", write_and_append)

    with pytest.raises(OSError, match="changed"):
        lookups.bucket_landed_pages(spark, str(tmp_path))

    assert spark.read.parquet(f"{tmp_path}/detail_pages.parquet").count() == 2
    assert [entry.name for entry in tmp_path.iterdir()] == ["detail_pages.parquet"]


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), sha2(col("id").cast("string"), 256)
    )

    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"}):
        write_buckets(df.toDF("key", "text"), f"{tmp_path}/table", "key", 16)

    hot_key_df = read_buckets(
        f"{tmp_path}/table", "key long", spark.range(1).toDF("key"), "key"
    )
    rows_per_file = [
        row["count"]
        for row in hot_key_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) <= 10_000
