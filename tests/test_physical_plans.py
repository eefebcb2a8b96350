"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from fairway.plans import extraction, listings, market, models, pages, services, ships
from fairway.sources import markup
from fairway.sources.storage import read_keyed_table, upsert
from tests.support import configured, get_executed_plan, write_archive


def test_orders_use_predicate_pushdown_column_pruning_and_partial_window_group_limit(
    spark, sample_dir
):
    plan = get_executed_plan(market.port_concentration(spark, sample_dir))

    (scan,) = re.findall(r"FileScan parquet \[(row_id.*?)\].*DataFilters: \[(.*)", plan)
    assert re.findall(r"(\w+)#", scan[0]) == [
        "row_id",
        "exported_at",
        "no_pkk",
        "eta",
        "layanan",
        "verifikator",
    ]
    assert "EqualTo(layanan,SPK PANDU)" in scan[1]
    assert re.search(r"WindowGroupLimit \[no_pkk.*Partial", plan)


def test_top_rival_customers_applies_window_group_limit_before_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(market.top_rival_customers(spark, sample_dir))

    assert re.search(r"WindowGroupLimit \[port_code.*Partial", plan)


@pytest.mark.parametrize(
    ("job", "parser"),
    [
        (services.service_unpivot, "MapInArrow"),
        (services.all_pilotage_services, "MapInArrow"),
        (listings.crawl_coverage, "MapInArrow"),
        (listings.listing_call_ids, "parseJson"),
        (ships.ship_export_clean, "ArrowEvalPython"),
        (ships.ship_info_schema, "ArrowEvalPython"),
    ],
)
def test_documents_are_parsed_once(spark, sample_dir, job, parser):
    assert get_executed_plan(job(spark, sample_dir)).count(parser) == 1


def test_listing_page_join_does_not_sort_or_shuffle_html(spark, sample_dir):
    plan = get_executed_plan(listings.listed_call_pages(spark, sample_dir))

    assert all(
        re.search("Generate|FileScan", line)
        for line in plan.splitlines()
        if "html#" in line
    )


@pytest.mark.parametrize(
    "job",
    [
        pages.call_cards,
        services.all_pilotage_services,
        services.hidden_pilotage_by_port,
        listings.crawl_coverage,
        None,
    ],
    ids=lambda job: job.__name__ if job else "extract_listed_calls",
)
def test_large_page_table_is_not_shuffled_or_sorted_before_parsing(
    spark, sample_dir, job
):
    large_table_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, large_table_conf):
        table_names = ("listing_fetches", "detail_pages", "verifier_lists")
        input_dfs = (
            spark.read.parquet(f"{sample_dir}/{name}.parquet") for name in table_names
        )
        plan = get_executed_plan(
            job(spark, sample_dir)
            if job
            else extraction.extract_listed_calls(*input_dfs)
        )

    parser_subplan = re.search(r"(?s)MapInArrow.*?FileScan parquet [^\n]*html#", plan)[
        0
    ]
    assert not re.search("Exchange|Sort", parser_subplan)


def test_prefilter_drops_unmatched_pages_with_fixed_size_bloom_filter(
    spark, monkeypatch
):
    fetches_df = spark.range(20_000).select(col("id").cast("string").alias("nomor_pkk"))

    assert (
        markup.prefilter_by_keys(
            fetches_df, fetches_df.limit(5_000), "nomor_pkk"
        ).count()
        == 5_000
    )
    monkeypatch.setattr(markup, "FILTER_WORDS", 1)
    assert (
        markup.prefilter_by_keys(
            fetches_df, fetches_df.limit(5_000), "nomor_pkk"
        ).count()
        == 20_000
    )


def test_ship_aggregate_join_splits_skewed_partition(spark, tmp_path):
    ship_name = when(col("id") % 3 == 0, "KM HOT").otherwise(col("id").cast("string"))
    data_dir = write_archive(
        tmp_path, spark.range(90_000).withColumn("nama_kapal", ship_name)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(spark, skew_join_conf):
        assert "Join(skew=true) [ship#" in get_executed_plan(
            models.unusual_call_scores(spark, data_dir)
        )


def test_keyed_table_lookup_uses_data_skipping(spark, tmp_path):
    history_df = spark.range(1_000_000, numPartitions=1).withColumn(
        "period", col("id") % 100
    )
    upsert(history_df, str(tmp_path), ["id"], 0, order="period")

    result_df = read_keyed_table(
        spark,
        str(tmp_path),
        "id long, period long",
        ["id"],
        within=col("period").isin([7]),
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(result_df.collect()) == 10_000

    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_keyed_table_lookup_filters_keys_before_deduplicating_versions(spark, tmp_path):
    for version in range(2):
        upsert(spark.range(10), str(tmp_path), ["id"], version)

    plan = get_executed_plan(
        read_keyed_table(
            spark, str(tmp_path), "id bigint", ["id"], matching=spark.range(2)
        )
    )

    assert plan.index("Partial") < plan.index("BroadcastHashJoin")
