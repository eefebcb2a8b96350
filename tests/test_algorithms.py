"""Tests comparing distributed algorithms with brute force on synthetic data where a hot key has a third of the rows."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fairway.operators.graph import connected_components
from fairway.operators.ordered import duration_statistics, running_window
from fairway.plans import identity, traffic
from tests.brute_force import group_by
from tests.support import assert_same_rows, configured, records, write_archive

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def draw_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", None, f"cold {rng.randrange(30)}"])


def write_sailings(spark, data_dir, sailings: list[tuple[str, str, int]]) -> str:
    """Write an archive with one ship per (origin, destination, seconds) sailing and return the directory."""
    calls = [
        (
            2 * ship_id + port_index,
            f"PKK.DN.{port:X<5}.{ship_id}.{port_index}",
            str(ship_id),
            *[f"2024-01-01 00:00:{port_index * seconds:02d}"] * 2,
        )
        for ship_id, (*ports, seconds) in enumerate(sailings)
        for port_index, port in enumerate(ports)
    ]
    schema = "id long, no_pkk string, nama_kapal string, eta string, etd string"
    return write_archive(data_dir, spark.createDataFrame(calls, schema))


def test_running_window_matches_native_window(spark, chance):
    rows = [
        (
            draw_skewed_key(chance),
            i,
            chance.randint(-3, 3),
            chance.choice([i, *[None] * 80]),
        )
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, at int, amount int, note int")
    window = Window.partitionBy("key").orderBy("at")

    actual_df = running_window(
        df,
        ["key"],
        ["at"],
        totals={"position": lit(1), "running": col("amount")},
        previous={"last_note": col("note"), "before": struct("note")},
    )

    expected_df = df.select(
        "*",
        row_number().over(window).alias("position"),
        F.sum("amount").over(window).alias("running"),
        last("note", True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("last_note"),
        lag(struct("note")).over(window).alias("before"),
    )
    assert_same_rows(actual_df, expected_df)


def test_running_window_splits_hot_key_across_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        df = spark.range(8_000).withColumn("key", lit("only"))
        numbered_df = running_window(df, ["key"], ["id"], totals={"number": lit(1)})
        partitions = group_by(
            records(numbered_df.withColumn("task", spark_partition_id())),
            lambda row: row["task"],
        )

    assert max(map(len, partitions.values())) < 2_000
    assert all(
        row["number"] == row["id"] + 1
        for partition in partitions.values()
        for row in partition
    )


def test_percentiles_are_exact_nearest_ranks(spark, chance):
    rows = [
        (
            str(draw_skewed_key(chance)),
            chance.choice([None, 5, chance.randrange(900_000)]),
        )
        for _ in range(900)
    ]
    rows.append(("untimed", None))

    def compute_stats(key, group_rows):
        values = sorted(value for _, value in group_rows if value is not None)
        if not values:
            return key, len(group_rows), 0, *[None] * 4
        percentiles = (
            values[-(-len(values) * percent // 100) - 1] for percent in (50, 90)
        )
        return (
            key,
            len(group_rows),
            len(values),
            sum(values) / len(values),
            *percentiles,
            values[-1],
        )

    actual_df = duration_statistics(
        spark.createDataFrame(rows, "key string, seconds long"), ["key"]
    )
    assert_same_rows(
        actual_df,
        (compute_stats(*group) for group in group_by(rows, lambda row: row[0]).items()),
    )


def test_finds_all_overlaps_for_stay_spanning_multiple_segments(spark, tmp_path):
    def format_timestamp(seconds):
        hour = floor(seconds / 3_600)
        minute = floor(seconds / 60) % 60
        return format_string("2024-01-01 %02d:%02d:%02d", hour, minute, seconds % 60)

    n_short_stays = 2 * traffic.STAYS_PER_BLOCK * traffic.BLOCKS_PER_SEGMENT + 5
    end_seconds = when(col("id") == 0, n_short_stays + 1).otherwise(col("id") + 1)
    stays_df = spark.range(n_short_stays + 2).withColumns(
        {
            "no_pkk": col("id").cast("string"),
            "nama_kapal": lit("KM A"),
            "eta": format_timestamp(col("id")),
        }
    )

    overlaps_df = traffic.overlapping_ship_calls(
        spark,
        write_archive(
            tmp_path, stays_df.withColumn("etd", format_timestamp(end_seconds))
        ),
    )

    assert_same_rows(
        overlaps_df, (("0", str(i + 1), "KM A", 1, None) for i in range(n_short_stays))
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_200)),
        (5_000, 5_000),
        (7, None),
    ]

    components_df = connected_components(
        spark.createDataFrame(edges * 2, "source long, target long")
    )

    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1_000) for node in [*range(1_001, 1_200), 2_000]
    ]
    assert_same_rows(components_df, expected)


def test_pagerank_redistributes_dangling_node_rank(spark, tmp_path):
    sailings = [("A", "B", 1)] * 3 + [("A", "C", 1), ("B", "C", 1)]

    ranks_df = traffic.port_rank(spark, write_sailings(spark, tmp_path, sailings))

    rank_b = 1 + 0.85 * 0.75
    rank_c = 1 + 0.85 * (0.25 + rank_b)
    total = 1 + rank_b + rank_c
    assert_same_rows(
        ranks_df,
        [
            ("AXXXX", 1 / total, 0, 4),
            ("BXXXX", rank_b / total, 3, 1),
            ("CXXXX", rank_c / total, 2, 0),
        ],
    )


def test_fastest_routes_prefer_fewer_hops_and_skip_unreachable_ports(spark, tmp_path):
    sailings = [
        ("A", "B", 1),
        ("B", "C", 1),
        ("A", "C", 2),
        ("C", "D", 1),
        ("A", "D", 9),
        ("D", "C", 5),
        ("D", "D", 1),
    ]

    routes = traffic.port_fastest_routes(
        spark, write_sailings(spark, tmp_path, sailings)
    ).collect()

    direct_routes = [
        ("AB", 1, 1, 1),
        ("AC", 2, 1, 2),
        ("BC", 1, 1, 1),
        ("CD", 1, 1, 1),
        ("DC", 5, 1, 5),
    ]
    actual = [
        (origin[0] + destination[0], *metrics)
        for origin, destination, *metrics in routes
    ]
    assert_same_rows(actual, [*direct_routes, ("AD", 3, 2, 9), ("BD", 2, 2, None)])


@pytest.mark.parametrize("section_length", [identity.SECTION_LENGTH, 3])
def test_one_edit_edges_are_valid_and_connect_all_matching_pairs(
    spark, chance, monkeypatch, section_length
):
    monkeypatch.setattr(identity, "SECTION_LENGTH", section_length)
    texts = sorted(
        {"".join(chance.choices("ABC", k=chance.randint(1, 7))) for _ in range(150)}
    )

    def is_within_one_edit(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    edges = identity.build_one_edit_edges(
        spark.createDataFrame(zip(texts, texts), "node string, plain string")
    ).collect()
    sources_by_target = {
        text: {source for source, target in edges if target == text} for text in texts
    }

    assert all(is_within_one_edit(*edge) for edge in edges)
    assert all(
        sources_by_target[left] & sources_by_target[right]
        for left, right in combinations(texts, 2)
        if is_within_one_edit(left, right)
    )


def test_long_names_are_compared_without_truncation(spark, chance, tmp_path):
    name = "".join(chance.choices("ABC", k=50_000))
    variants = [name, name, name[:-1] + "X", name[1:], name[:-2] + "YY"]
    archive_df = spark.createDataFrame(
        enumerate(variants), "id long, nama_perusahaan string"
    )

    groups = identity.company_name_groups(
        spark, write_archive(tmp_path, archive_df)
    ).collect()

    canonical_indices = {
        variants.index(row.company): variants.index(row.canonical) for row in groups
    }
    assert canonical_indices == {0: 0, 2: 0, 3: 0, 4: 4}
