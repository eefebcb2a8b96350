"""Tests for crawling a fake portal whose responses come from a function or a table."""

import json
import re
import threading
import time
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fairway.plans import extraction
from fairway.schema import (
    CRAWL_RUNS_SCHEMA,
    DETAIL_PAGES_SCHEMA,
    LISTING_FETCHES_SCHEMA,
)
from fairway.sources import portal as portal_jobs
from fairway.sources.portal import Portal, crawl, crawl_runs, create_lookups, http_get
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows, configured, write_tables

PAGE_HTML = """
    <h1>PKK.1 - KM A</h1><table></table>
    <table><tr><th>Layanan</th></tr>
    <tr><td>SPK PANDU</td><td/><td/><td/><td/><td>PT PELINDO JASA MARITIM</td></tr></table>
"""


def make_fake_portal() -> Portal:
    request_counts = Counter()
    listing = json.dumps(
        {
            "data": [
                {"nomor_pkk": number} for number in ("PKK.1", "PKK.1", "gone & lost")
            ]
        }
    )
    responses = {
        "list/IDJKT/dn/2025/01": [
            (429, None),
            (200, "<html>busy</html>"),
            (200, listing),
        ],
        "list/IDJKT/dn/2025/02": [(200, "{}")],
        "page?nomor_pkk=PKK.1": [(200, PAGE_HTML)],
        "page?nomor_pkk=gone+%26+lost": [(404, None)],
    }

    def fake_get(url, timeout):
        request_counts[url] += 1
        return responses.get(url, [(None, None)] * 3)[request_counts[url] - 1]

    return Portal("list/", "page", tasks=2, longest_pause_seconds=0, get=fake_get)


def test_crawl_retries_listings_persists_all_responses_and_feeds_report(
    spark, tmp_path
):
    data_dir = str(tmp_path)
    create_lookups(spark, data_dir)
    ports_df = spark.read.parquet(f"{data_dir}/ports.parquet")
    run_df = spark.createDataFrame(
        [(1, START_TIME, ["IDJKT"], 2025, [1, 2, 3], ["dn"], None)], CRAWL_RUNS_SCHEMA
    )

    summary_df = crawl_runs(run_df, ports_df, make_fake_portal(), data_dir)

    listings_df = spark.read.parquet(f"{data_dir}/listing_fetches.parquet")
    assert_same_rows(summary_df, [("IDJKT", 3, 7, 2, 1)])
    assert_same_rows(
        listings_df.groupBy("request_id", "call_month").count().drop("request_id"),
        [(1, 3), (2, 1), (3, 3)],
    )
    assert_same_rows(
        listings_df.select("call_month", "attempt", "http_status"),
        [
            (1, 1, 429),
            (1, 2, 200),
            (1, 3, 200),
            (2, 1, 200),
            (3, 1, None),
            (3, 2, None),
            (3, 3, None),
        ],
    )
    report_df = extraction.pilotage_report(spark, data_dir)
    assert_same_rows(
        report_df.select("nama_kapal", "kategori_spk"), [("KM A", "PELINDO")] * 2
    )

    run_df = spark.createDataFrame(
        [(2, START_TIME, None, None, None, None, "PKK.1")], CRAWL_RUNS_SCHEMA
    )
    lookup_summary_df = crawl_runs(run_df, ports_df, make_fake_portal(), data_dir)

    assert_same_rows(lookup_summary_df, [(None, 0, 0, 1, 1)])
    stored_pages = (
        spark.read.parquet(f"{data_dir}/detail_pages.parquet")
        .orderBy("page_id")
        .collect()
    )
    assert len({page.page_id for page in stored_pages}) == 3
    assert [page.port_code for page in stored_pages] == ["IDJKT", "IDJKT", None]


def test_stored_crawls_repeat_duplicate_requests_against_live_portal(
    spark, tmp_path, monkeypatch
):
    listing = json.dumps(
        {"data": [{"nomor_pkk": number} for number in ("PKK.1", "PKK.1", "gone")]}
    )
    responses = {
        "p/IDJKT/dn/2025/01": listing,
        "p/IDJKT/dn/2025/02": "[]",
        "p/detail?nomor_pkk=PKK.1": "page",
    }

    def fake_get(url, timeout):
        return (200, responses[url]) if url in responses else (None, None)

    monkeypatch.setattr(
        portal_jobs,
        "Portal",
        lambda *urls: Portal(*urls, longest_pause_seconds=0, get=fake_get),
    )
    data_dir = write_tables(
        tmp_path, portal_crawls=[(7, START_TIME, ["IDJKT"], 2025, [1, 1, 2], ["dn"])]
    )

    assert_same_rows(
        portal_jobs.live_portal_crawl(spark, data_dir, "p/"),
        [(7, "IDJKT", 3, 1, 5, 6, 4, 16)],
    )


def test_replayed_crawl_output_matches_reported_request_counts(
    spark, odd_dir, tmp_path, caplog
):
    counts = (
        portal_jobs.live_portal_crawl(spark, odd_dir, output=str(tmp_path))
        .groupBy()
        .sum()
        .first()
    )

    listings_df = spark.read.parquet(f"{tmp_path}/listing_fetches.parquet")
    pages_df = spark.read.parquet(f"{tmp_path}/detail_pages.parquet")
    assert (listings_df.schema, pages_df.schema) == (
        StructType.fromDDL(LISTING_FETCHES_SCHEMA),
        StructType.fromDDL(DETAIL_PAGES_SCHEMA),
    )
    assert (
        listings_df.count()
        == listings_df.select("listing_id").distinct().count()
        == counts["sum(n_attempts)"]
    )
    assert (
        listings_df.select("request_id").distinct().count() == counts["sum(n_batches)"]
    )
    assert (
        pages_df.count()
        == pages_df.select("page_id").distinct().count()
        == counts["sum(n_pages)"]
        > 0
    )
    assert f"{counts['sum(n_failed)']} batches got no usable listing" in caplog.text


def test_replay_shuffles_bodies_at_most_once_and_never_checkpoints_them(
    spark, odd_dir, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().explainString(explain_mode)
        ) or action(df)

    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        portal_jobs.live_portal_crawl(spark, odd_dir)

    shuffle_counts = [
        len(re.findall(r"Exchange\nInput .*(?:body|payload|html)#", plan))
        for plan in plans
    ]
    assert shuffle_counts == [0, 0, 1, 0, 1]


def test_lookup_without_response_is_recorded_as_failure(spark, tmp_path):
    missing_url = (tmp_path / "absent").as_uri()
    create_lookups(spark, str(tmp_path))

    assert_same_rows(
        crawl(spark, str(tmp_path), missing_url, missing_url, call_number="PKK.1"),
        [(None, 0, 0, 1, 0)],
    )


def test_fetch_respects_per_task_concurrency_limit(spark):
    def fake_get(url, timeout):
        time.sleep(0.01)
        return (
            sum(
                thread.name.startswith("ThreadPool") for thread in threading.enumerate()
            ),
            None,
        )

    calls_df = spark.range(40).select(
        col("id").cast("string").alias("nomor_pkk"), lit("IDJKT").alias("port_code")
    )
    portal = Portal("list", "page", tasks=1, requests_per_task=3, get=fake_get)
    fetched_df = portal.fetch(calls_df, portal.ask_for_page, DETAIL_PAGES_SCHEMA)

    assert fetched_df.agg(F.max("http_status")).first()[0] == 3


def test_http_get_returns_none_status_and_body_on_failure(tmp_path):
    assert http_get((tmp_path / "absent").as_uri(), timeout=1) == (None, None)


def test_http_get_decodes_body_with_declared_charset():
    assert http_get("data:text/html;charset=latin-1,caf%E9", timeout=1)[1] == "café"
