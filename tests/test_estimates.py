"""Tests comparing sketch-based estimates and samples with exact results."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, length, when

from fairway.plans import estimates
from tests.brute_force import group_by
from tests.support import (
    assert_same_rows,
    load_tables,
    records,
    run_sql,
    write_archive,
    write_tables,
)


@pytest.fixture
def located_orders(data_dir) -> list[dict]:
    return [
        order
        for order in run_sql("pilotage_orders", data_dir).to_pylist()
        if order["port_code"]
    ]


def stratum(row: dict) -> tuple:
    return row["port_code"], row["category"]


def test_approx_distinct_ships_is_within_tolerance_at_every_grain(
    spark, data_dir, located_orders
):
    orders = [
        order for order in located_orders if order["ship"] and order["order_month"]
    ]
    groups = group_by(
        orders, lambda order: ("port_month", order["port_code"], order["order_month"])
    )
    groups |= group_by(orders, lambda order: ("port", order["port_code"], None)) | {
        ("all", None, None): orders
    }

    rows = estimates.approx_distinct_ships(spark, data_dir).collect()

    assert_same_rows(
        (row[:4] for row in rows),
        ((*key, len(members)) for key, members in groups.items()),
    )
    for row in rows:
        assert row.approx_ships == pytest.approx(
            len({order["ship"] for order in groups[row[:3]]}), rel=0.03, abs=1
        )


def test_high_cardinality_sketch_stays_compact_and_accurate(spark, tmp_path):
    calls_df = spark.range(400_000).select(
        "id",
        (col("id") % 150_000).cast("string").alias("nama_kapal"),
        format_string("2024-0%d-01 00:00:00", col("id") % 7 + 1).alias("eta"),
    )

    counts_df = estimates.approx_distinct_ships(
        spark, write_archive(tmp_path, calls_df), str(tmp_path / "sketches")
    )

    assert (
        spark.read.parquet(str(tmp_path / "sketches"))
        .agg(F.max(length("ships")))
        .first()[0]
        < 20_000
    )
    assert counts_df.filter(
        col("grain") == "all"
    ).first().approx_ships == pytest.approx(150_000, rel=0.03)


def test_tonnage_quantiles_are_within_rank_error_bound(spark, data_dir, located_orders):
    groups = group_by((order for order in located_orders if order["gt"]), stratum)

    rows = records(estimates.approx_tonnage_quantiles(spark, data_dir))

    assert Counter(map(stratum, rows)) == dict.fromkeys(groups, 5)
    for row in rows:
        tonnages = sorted(order["gt"] for order in groups[stratum(row)])
        ranks = [rank for rank, gt in enumerate(tonnages, 1) if gt == row["approx_gt"]]
        assert row["n_orders"] == len(tonnages)
        assert (
            min(abs(rank - len(tonnages) * row["pct"] / 100) for rank in ranks)
            <= len(tonnages) / 100 + 1
        )


def test_heavy_hitter_counts_are_exact_for_small_archive(spark, data_dir):
    counts = Counter(
        row["nama_perusahaan"]
        for row in load_tables(data_dir)["report_rows"]
        if row["nama_perusahaan"]
    )

    expected = [
        (name, count, counts.total())
        for name, count in counts.items()
        if count * 100 >= counts.total()
    ]
    assert_same_rows(estimates.approx_heavy_companies(spark, data_dir), expected)


def test_heavy_hitter_counts_stay_within_error_bound_when_sketch_overflows(
    spark, tmp_path
):
    bucket = col("id") % 1_000
    company = (
        when(bucket < 333, "third")
        .when(bucket < 343, "just enough")
        .when(bucket < 351, "too few")
    )
    archive_df = spark.range(500_000).withColumn(
        "nama_perusahaan", company.otherwise(col("id").cast("string"))
    )

    heavy_hitters = estimates.approx_heavy_companies(
        spark, write_archive(tmp_path, archive_df)
    ).collect()

    counts = {row.company: row.approx_rows for row in heavy_hitters}
    assert counts == pytest.approx({"third": 166_500, "just enough": 5_000}, abs=500)


def test_stratified_sample_is_unbiased_with_correct_sizes_and_weights(
    spark, data_dir, located_orders
):
    by_stratum = group_by(located_orders, stratum)
    strata = {
        key: sorted(order["no_pkk"] for order in orders)
        for key, orders in by_stratum.items()
    }

    sample = records(estimates.audit_sample(spark, data_dir))

    assert len({row["no_pkk"] for row in sample}) == len(sample)
    assert Counter(map(stratum, sample)) == {
        key: min(20, len(calls)) for key, calls in strata.items()
    }
    for key, rows in group_by(sample, stratum).items():
        assert (
            sum(row["weight"] for row in rows)
            == pytest.approx(len(strata[key]))
            == rows[0]["stratum_size"]
        )
    relative_ranks = [
        (strata[stratum(row)].index(row["no_pkk"]) + 0.5) / row["stratum_size"]
        for row in sample
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.2 / math.sqrt(len(relative_ranks))
    )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir, tmp_path):
    tables = load_tables(sample_dir)
    reversed_dir = write_tables(
        tmp_path, **tables | {"report_rows": tables["report_rows"][::-1]}
    )

    sample = set(estimates.audit_sample(spark, sample_dir, seed=1).collect())

    assert set(estimates.audit_sample(spark, reversed_dir, seed=1).collect()) == sample
    assert set(estimates.audit_sample(spark, sample_dir, seed=2).collect()) != sample


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(2, 5), Fraction(1)])
def test_shared_fleets_finds_all_pairs_meeting_jaccard_threshold(
    spark, tmp_path, many_partitions, threshold
):
    rng = random.Random(7)
    fleets = [
        {int(40 ** rng.random()) for _ in range(rng.randint(1, 14))} for _ in range(150)
    ]
    fleets = {f"PT {i:03d}": ships for i, ships in enumerate(fleets + fleets[:5])}
    calls = [
        (company, ship)
        for company, ships in fleets.items()
        for ship in [*ships, *ships, None]
    ]
    rows = [(row_id, *call) for row_id, call in enumerate(calls)]
    archive_df = spark.createDataFrame(
        rows, "id long, nama_perusahaan string, nama_kapal string"
    )

    actual_df = estimates.approx_shared_fleets(
        spark, write_archive(tmp_path, archive_df), threshold, min_ships=2
    )

    pairs = combinations(
        (company for company in fleets if len(fleets[company]) >= 2), 2
    )
    overlaps = [
        (a, b, len(fleets[a] & fleets[b]), len(fleets[a] | fleets[b])) for a, b in pairs
    ]
    expected = [
        (*pair, shared, shared / union)
        for *pair, shared, union in overlaps
        if shared >= threshold * union
    ]
    assert expected
    assert_same_rows(actual_df, expected)


def test_hot_key_ship_does_not_pair_all_fleets(spark, tmp_path):
    calls_df = spark.range(300_000).select(
        "id",
        floor(col("id") / 3).cast("string").alias("nama_perusahaan"),
        when(col("id") % 3 == 0, "KM HOT")
        .otherwise(col("id").cast("string"))
        .alias("nama_kapal"),
    )

    assert estimates.approx_shared_fleets(
        spark, write_archive(tmp_path, calls_df)
    ).isEmpty()
