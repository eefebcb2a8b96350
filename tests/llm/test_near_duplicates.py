"""Tests for text and vector near-duplicate detection against a brute-force pairwise reference."""

import math
import tracemalloc
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fairway.llm import WORD_PATTERN, near_duplicates
from fairway.llm.near_duplicates import (
    cosine_groups,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.conftest import with_clashing_columns
from tests.support import assert_same_rows, records

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def fingerprint(text):
    words = re.findall(
        WORD_PATTERN,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(ids, edges):
    """Return the smallest non-null ID in each row's connected component."""
    groups = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            for member in groups[dst]:
                groups[member] = groups[src]
    return [
        min((ids[i] for i in group if ids[i] is not None), default=None)
        for group in groups
    ]


def find_text_components(ids, simhashes, max_distance=4):
    pairs = combinations(range(len(ids)), 2)
    return find_connected_components(
        ids,
        (
            (a, b)
            for a, b in pairs
            if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
        ),
    )


def find_vector_components(rows, threshold=0.9):
    def is_valid_vector(vector):
        return (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )

    def cosine_similarity(left, right):
        return np.dot(
            np.array(left) / math.hypot(*left), np.array(right) / math.hypot(*right)
        )

    ids, vectors = zip(*rows)
    pairs = combinations(
        [i for i, vector in enumerate(vectors) if is_valid_vector(vector)], 2
    )
    same_dim_pairs = ((a, b) for a, b in pairs if len(vectors[a]) == len(vectors[b]))
    edges = [
        (a, b)
        for a, b in same_dim_pairs
        if cosine_similarity(vectors[a], vectors[b]) >= threshold
    ]
    n_links = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return list(zip(ids, n_links, find_connected_components(ids, edges)))


def test_sample_text_groups_match_brute_force(spark, sample_dir):
    documents = records(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ids = [row["doc_id"] for row in documents]
    simhashes = [fingerprint(row["text"]) for row in documents]
    components = find_text_components(ids, simhashes)

    groups = near_duplicates.text_near_duplicates(spark, sample_dir)

    assert len(set(components)) < len(set(simhashes)) < len(ids)
    assert_same_rows(
        groups, zip(ids, (f"{value:016x}" for value in simhashes), components)
    )


@pytest.mark.parametrize(
    ("max_distance", "key_bytes", "block_size"),
    [(4, 1, 512), (4, 2, 8), (4, 3, 3), (6, 1, 16)],
)
def test_simhash_groups_match_brute_force_across_key_and_block_sizes(
    spark, chance, monkeypatch, max_distance, key_bytes, block_size
):
    def flip_bits(value, n_bytes):
        return value ^ sum(
            1 << 8 * position + chance.randrange(8)
            for position in chance.sample(range(8), n_bytes)
        )

    # Cover pairs at and just above max_distance that share as few bytes as possible, a dense cluster, and a chain.
    simhashes = [chance.getrandbits(64) for _ in range(400)]
    simhashes += [
        flip_bits(value, max_distance + i % 2) for i, value in enumerate(simhashes)
    ]
    simhashes += [flip_bits(simhashes[1], chance.randint(2, 4)) for _ in range(150)]
    for _ in range(12):
        simhashes.append(flip_bits(simhashes[-1], max_distance))
    monkeypatch.setattr(
        near_duplicates, "_fingerprint", lambda text, _: int(text) - 2**63
    )
    monkeypatch.setattr(near_duplicates, "PAIRS_AT_ONCE", 50)
    documents = spark.createDataFrame(
        pa.table({"doc_id": range(len(simhashes)), "text": list(map(str, simhashes))})
    )

    groups = simhash_groups(
        documents, max_distance=max_distance, key_bytes=key_bytes, block_size=block_size
    )

    expected = enumerate(
        find_text_components(range(len(simhashes)), simhashes, max_distance)
    )
    assert_same_rows(groups.select("doc_id", "component_id"), expected)


def test_dense_cluster_emits_spanning_tree_instead_of_all_pairs():
    cluster = [
        1 << bit_a | 1 << bit_b for bit_a, bit_b in combinations(range(16, 60), 2)
    ]

    edges = near_duplicates._link_fingerprints(
        pa.table({"node": cluster, "mask": [0xFFFF] * len(cluster)}), 2, 4
    )

    assert sorted(edges["source"].to_pylist()) == sorted(cluster)[1:]


def test_assigns_fingerprint_and_group_to_edge_case_texts(odd_documents, odd_rows):
    ids = [row.doc_id for row in odd_rows]
    simhashes = [fingerprint(row.text) for row in odd_rows]

    groups = simhash_groups(odd_documents).collect()

    actual = ((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups)
    assert_same_rows(actual, zip(ids, simhashes, find_text_components(ids, simhashes)))


def test_deduplication_keeps_one_row_per_group(odd_documents, odd_rows):
    sorted_rows = sorted(odd_rows, key=lambda row: (row.doc_id is None, row.doc_id))
    first_indices = set(
        find_text_components(
            range(len(sorted_rows)), [fingerprint(row.text) for row in sorted_rows]
        )
    )

    deduplicated = drop_near_duplicates(odd_documents)

    assert deduplicated.columns == odd_documents.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "lang", "source"),
        (sorted_rows[i] for i in first_indices),
    )


@pytest.mark.parametrize(
    ("threshold", "tile_size"), [(0.9, 16), (0.97, 50), (0.5, 2048)]
)
def test_cosine_groups_match_brute_force(spark, threshold, tile_size):
    rng = np.random.default_rng(3)
    transform = (
        np.geomspace(4, 0.2, 40)[:, None] * np.linalg.qr(rng.normal(size=(40, 40))).Q
    )
    centroids = rng.normal(size=(60, 40)) @ transform
    vectors = (
        centroids[np.minimum(rng.integers(90, size=300), 59)]
        + 0.3 * rng.normal(size=(300, 40)) @ transform
    )
    rows = list(
        enumerate(
            [*vectors.tolist(), *vectors[:20].tolist(), *(7 * vectors[:5]).tolist()]
        )
    )

    groups = cosine_groups(
        spark.createDataFrame(rows, VECTORS_SCHEMA), threshold, tile_size
    )

    assert_same_rows(groups, find_vector_components(rows, threshold))


def test_task_memory_is_bounded_for_high_dimensional_vectors(spark, monkeypatch):
    link_vectors = near_duplicates._link_vectors

    def link_with_memory_check(*args):
        tracemalloc.start()
        edges = link_vectors(*args)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak < 150_000_000
        return edges

    monkeypatch.setattr(near_duplicates, "_link_vectors", link_with_memory_check)
    vectors = np.random.default_rng(1).standard_normal((5_000, 1_536), np.float32)
    vectors[-10:] += 4 * vectors[:10]
    embeddings = pa.ListArray.from_arrays(
        np.arange(0, vectors.size + 1, 1_536), vectors.ravel()
    )

    groups = cosine_groups(
        spark.createDataFrame(
            pa.table({"vec_id": range(5_000), "embedding": embeddings})
        )
    )

    assert_same_rows(
        groups.filter("n_links > 0"),
        ((i + offset, 1, i) for i in range(10) for offset in (0, 4_990)),
    )


def test_links_edge_case_vectors_only_when_cosine_is_defined(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid = [
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-300, 4e-300],
        [-3.0, -4.0],
        [3.0, 4.0, 0.0],
        [3.0, 4.0, 0.1],
        [2.0],
        [5.0],
    ]
    rows = [
        *enumerate(invalid * 2 + valid),
        *[(40, [0.0, -1.0])] * 2,
        (None, [3.0, 4.0]),
        (None, [-1.0, 0.2]),
    ]

    groups = cosine_groups(
        with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA)), tile_size=2
    )

    assert_same_rows(groups, find_vector_components(rows))


def test_cosine_threshold_is_inclusive(spark, tmp_path):
    rows = [(1, [1.0, 0, 0, 0]), (2, [9.0, 3, 3, 1]), (3, [9.0, -3, -3, -1.000001])]
    df = spark.createDataFrame(
        [(vec_id, list(map(float, vector))) for vec_id, vector in rows], VECTORS_SCHEMA
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")

    groups = near_duplicates.embedding_near_duplicates(spark, str(tmp_path))

    assert_same_rows(groups, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_groups(spark, no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()
    assert cosine_groups(spark.createDataFrame([], VECTORS_SCHEMA)).isEmpty()
