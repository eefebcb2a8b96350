"""Tests for mixing sources according to target weights."""

import re
import time
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, regexp_count, when

from fairway.llm import WORD_PATTERN, mixing
from fairway.llm.mixing import mix_sources, route_words, allocate_budget, source_mix
from tests.support import get_executed_plan, records


def test_allocate_budget_redistributes_excess_from_capped_sources():
    targets = allocate_budget(
        80,
        {"a": 5, "b": 2, "c": 1, "d": 0},
        {"a": 10, "b": 30, "c": 100, "d": 100, "e": 100},
    )

    assert targets == {"a": 10, "b": 30, "c": 40, "d": 0, "e": 0}
    assert allocate_budget(80, {"a": 1, None: 1}, {"a": 0, None: 10}) == {
        "a": 0,
        None: 10,
    }


def test_route_words_matches_brute_force_min_cost_max_flow(chance, monkeypatch):
    monkeypatch.setattr(mixing, "STEPS_PER_EPOCH", 1)

    def score_flow(amounts, supply):
        used = Counter()
        for (members, _), amount in amounts.items():
            used[members] += amount
        cost = sum(
            used[members] + 2 * max(used[members] - size, 0)
            for members, size in supply.items()
        )
        return (
            all(used[members] <= 2 * size for members, size in supply.items()),
            used.total(),
            -cost,
        )

    for _ in range(25):
        patterns = chance.sample(
            [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
        )
        supply = {members: chance.randint(0, 2) for members in patterns}
        quotas = {name: chance.randint(0, 3) for name in "abc"}
        edges = [(members, name) for members in supply for name in members]
        all_flows = (
            dict(zip(edges, amounts))
            for amounts in product(*(range(quotas[name] + 1) for _, name in edges))
        )
        flows_within_quota = [
            amounts
            for amounts in all_flows
            if all(
                sum(n for (_, dst), n in amounts.items() if dst == name) <= quotas[name]
                for name in quotas
            )
        ]

        flow = route_words(supply, quotas, max_epochs=2)

        actual = {(members, name): flow[name][members] for members, name in edges}
        assert actual in flows_within_quota
        assert score_flow(actual, supply) == max(
            score_flow(amounts, supply) for amounts in flows_within_quota
        )


def test_routes_50k_overlapping_patterns_within_a_minute(chance):
    names, supply = [f"s{i}" for i in range(30)], {}
    while len(supply) < 50_000:
        supply[tuple(sorted(chance.sample(names, chance.randint(1, 5))))] = (
            chance.randint(1, 10_000)
        )
    weights = dict(zip(names, [5, 2, 1] * 10))
    quotas = {
        name: round(1.9 * sum(supply.values()) * weights[name] / 80) for name in names
    }

    start = time.process_time()
    flow = route_words(supply, quotas, max_epochs=2)

    assert time.process_time() - start < 60
    assert {name: flow[name].total() for name in names} == quotas
    assert all(
        n <= 2 * supply[members] for members, n in sum(flow.values(), Counter()).items()
    )


def test_assigns_shared_documents_to_minimize_repetition(spark, many_partitions):
    memberships = lit([["code"], ["code", "web", "code"], ["web"], ["web"]])
    documents = spark.range(4_000).select(
        col("id").alias("doc_id"),
        memberships[(col("id") % 4).cast("int")].alias("tags"),
    )

    mix = mix_sources(
        documents, col("tags"), lit(10), {"code": 2, "web": 1}, budget=1.125
    )

    rows = mix.documents.collect()
    sample_counts = Counter(
        (row.doc_id % 4, source) for row in rows for source in row.drawn_for
    )
    assert (
        sample_counts[0, "code"],
        sample_counts[1, "code"],
        sample_counts[1, "web"],
    ) == (1_500, 1_500, 0)
    assert sample_counts[2, "web"] + sample_counts[3, "web"] == 1_500
    assert {len(row.drawn_for) for row in rows if row.doc_id % 4 < 2} == {1, 2}
    assert {len(row.drawn_for) for row in rows if row.doc_id % 4 >= 2} == {0, 1}
    assert sorted(mix.quotas.collect()) == [
        ("code", 20_000, 30_000, 30_000),
        ("web", 30_000, 15_000, 15_000),
    ]
    assert "Exchange hashpartitioning(doc_id" not in get_executed_plan(mix.documents)


def test_oversubscribed_sources_miss_quota_instead_of_exceeding_max_epochs(spark):
    documents = spark.range(100).withColumnRenamed("id", "doc_id")

    mix = mix_sources(documents, lit(["a", "b"]), lit(1), (1,), budget=3)

    assert sorted(row.routed for row in mix.quotas.collect()) == [50, 150]
    assert Counter(tuple(row.drawn_for) for row in mix.documents.collect()) == {
        ("a", "a"): 50,
        ("a", "b"): 50,
    }


def test_sampling_depends_on_seed_not_row_order(spark):
    documents = spark.range(300).withColumnRenamed("id", "doc_id")

    def get_sampled_ids(df, seed):
        mixed = mix_sources(
            df, lit(["a"]), col("doc_id") % 7, budget=0.5, seed=seed
        ).documents
        return {row.doc_id for row in mixed.collect() if row.drawn_for}

    assert (
        get_sampled_ids(documents.repartition(5), 1)
        == get_sampled_ids(documents, 1)
        != get_sampled_ids(documents, 2)
    )


def test_each_sample_source_is_within_half_a_document_of_target(spark, sample_dir):
    documents = {
        row["doc_id"]: row
        for row in records(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    }
    sizes = Counter()
    for row in documents.values():
        sizes[row["source"]] += len(re.findall(WORD_PATTERN, row["text"]))
    weights, capped_sources = dict(zip(sorted(sizes), [5, 2, 1] * 9)), set()
    for _ in sizes:
        remaining_budget = 1.5 * sizes.total() - sum(
            2 * sizes[name] for name in capped_sources
        )
        words_per_weight = remaining_budget / sum(
            weights[name] for name in sizes.keys() - capped_sources
        )
        capped_sources |= {
            name for name in sizes if words_per_weight * weights[name] > 2 * sizes[name]
        }

    rows = source_mix(spark, sample_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for name in sizes:
        source_rows = [row for row in rows if documents[row.doc_id]["source"] == name]
        target = min(words_per_weight * weights[name], 2 * sizes[name])
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_preserves_edge_case_rows_and_columns(odd_documents, odd_rows):
    sources = when(~col("doc_id").eqNullSafe(3), array("source"))

    mix = mix_sources(odd_documents, sources, regexp_count("text", lit(WORD_PATTERN)))

    rows = mix.documents.collect()
    assert mix.documents.columns == odd_documents.columns
    assert Counter(row[:4] for row in rows) == Counter(odd_rows)
    assert {row["size"] for row in rows} == {"extra"}
    assert [row.drawn_for for row in rows if row.doc_id == 3] == [[]]
    assert [row.drawn_for for row in rows if row.source is None] == [[None, None]] * 2


@pytest.mark.parametrize(("n_copies", "n_taken"), [(1_000, 1_500), (1, 1)])
def test_samples_duplicate_rows_individually_and_rounds_half_document_down(
    spark, n_copies, n_taken
):
    documents = spark.range(n_copies).select(lit(7).alias("doc_id"))

    mix = mix_sources(documents, lit(["a"]), lit(4))

    assert mix.documents.agg(count("*"), F.sum(F.size("drawn_for"))).first() == (
        n_copies,
        n_taken,
    )


def test_samples_nothing_from_empty_or_zero_word_input(odd_documents, no_documents):
    assert mix_sources(no_documents, array("source"), lit(1)).documents.isEmpty()
    zero_word_documents = mix_sources(odd_documents, array("source"), lit(0)).documents
    assert {len(row.drawn_for) for row in zero_word_documents.collect()} == {0}


def test_rejects_too_many_membership_patterns(odd_documents):
    with pytest.raises(ValueError, match="max_memberships"):
        mix_sources(odd_documents, array("source"), lit(1), max_memberships=2)
