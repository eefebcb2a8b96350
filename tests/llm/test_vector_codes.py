"""Tests for vector compression with product quantisation."""

import hashlib
import math
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif

from fairway.llm import vector_codes
from fairway.llm.vector_codes import (
    compress_vectors,
    decompress_vectors,
    encode_vectors,
)
from fairway.sources.storage import work_table
from fairway.statements import statement
from tests.llm.conftest import with_clashing_columns
from tests.support import assert_same_rows, configured, get_executed_plan

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def run_reference_lloyd(
    vectors: list[list[float]], n_subvectors: int, n_centroids: int, n_iterations: int
):
    """Return codes, errors, codebooks and reassignment counts per iteration. Vectors must be sorted by ID."""
    subvectors = np.array(
        [[math.floor(256 * x) for x in vector] for vector in vectors]
    ).reshape(len(vectors), n_subvectors, -1)
    codebooks = subvectors[:n_centroids].swapaxes(0, 1).copy()
    codes = -1
    reassignments = []
    for iteration in range(n_iterations + 1):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        reassignments.append((distances.argmin(axis=2) != codes).sum())
        codes = distances.argmin(axis=2)
        for subspace, centroid_id in (
            np.ndindex(codebooks.shape[:2]) if iteration < n_iterations else ()
        ):
            if len(members := subvectors[codes[:, subspace] == centroid_id, subspace]):
                codebooks[subspace, centroid_id] = members.sum(axis=0) // len(members)
    return (
        list(map(bytes, codes.tolist())),
        distances.min(axis=2).sum(axis=1).tolist(),
        codebooks,
        reassignments[:-1],
    )


def test_sample_codes_match_reference_lloyd_and_sql(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet").withColumn(
        "label", nullif("label", lit(3))
    )
    sample_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = sample_df.orderBy("vec_id").collect()
    codes, errors, codebooks, _ = run_reference_lloyd(
        [row.embedding for row in rows], 16, 64, 2
    )
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row.label] += error
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()

    encoded_rows = vector_codes.vector_codes(spark, str(tmp_path)).collect()

    assert_same_rows(
        encoded_rows,
        (
            (row.vec_id, code.hex(), error, error_by_label[row.label], digest)
            for row, code, error in zip(rows, codes, errors)
        ),
    )
    sql_result = duckdb.from_arrow(sample_df.toArrow()).query(
        "embeddings", statement("vector_codes")
    )
    assert_same_rows(encoded_rows, sql_result.fetchall())


@pytest.mark.parametrize("n_rounds", [0, 3])
def test_handles_ties_duplicates_and_invalid_vectors(
    spark, chance, many_partitions, n_rounds
):
    # Low-cardinality values produce many ties, and duplicate vectors leave some clusters empty.
    valid_rows = [
        (i // 2, [chance.randint(-3, 3) / 512 for _ in range(6)], 0) for i in range(200)
    ]
    valid_rows = (
        [(-1, [0.0] * 6, None)] * 3
        + valid_rows
        + [(500, [1.0] * 6, 1)] * 100
        + [(None, [-1.0] * 6, 1)]
    )
    unencodable_rows = [
        (600, [], 2),
        (601, [1.0] * 3, 2),
        (-602, [1.0] * 7, 2),
        (-603, [2.0**100] * 6, 2),
    ]
    invalid_rows = [
        (-9, vector and [*vector, *[0.0] * 5], 3)
        for vector in (None, [None], [math.nan], [-math.inf])
    ]
    df = with_clashing_columns(
        spark.createDataFrame(
            valid_rows + unencodable_rows + invalid_rows, EMBEDDINGS_SCHEMA
        )
    )

    encoded_df, codebooks, reassignments = compress_vectors(
        df.withColumns({"row": lit("x"), "error": lit("x")}), 3, 8, n_rounds
    )

    valid_rows.sort(
        key=lambda row: (row[0] is None, row[0], [math.floor(256 * x) for x in row[1]])
    )
    codes, errors, expected_codebooks, expected_reassignments = run_reference_lloyd(
        [vector for _, vector, _ in valid_rows], 3, 8, n_rounds
    )
    expected = [
        *zip((row[0] for row in valid_rows), codes, errors),
        *((row[0], None, None) for row in unencodable_rows),
    ]
    assert_same_rows(encoded_df.select("vec_id", "code", "error"), expected)
    assert (codebooks.tolist(), reassignments) == (
        expected_codebooks.tolist(),
        expected_reassignments,
    )
    assert encoded_df.select("row", "`a.b`").distinct().collect() == [("x", "extra")]


def test_reshuffles_only_reassigned_subvectors(spark, sample_dir, monkeypatch):
    shuffle_counts = []
    work_table = vector_codes.work_table

    def count_shuffle_records(df, path):
        if "residents" in path:
            df.collect()
            nodes = [df._jdf.queryExecution().executedPlan()]
            for node in nodes:
                nodes += [
                    node.children().apply(i) for i in range(node.children().size())
                ]
            exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
            shuffle_counts.append(
                sum(
                    node.metrics().apply("shuffleRecordsWritten").value()
                    for node in exchanges
                )
            )
        return work_table(df, path)

    monkeypatch.setattr(vector_codes, "work_table", count_shuffle_records)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        reassignments = compress_vectors(
            spark.read.parquet(f"{sample_dir}/embeddings.parquet"), n_rounds=3
        ).moved

    assert shuffle_counts == reassignments
    assert (
        500 * 16 == reassignments[0] > 4 * reassignments[1] > 4 * reassignments[2] > 0
    )


def test_round_trip_is_lossless_with_fewer_vectors_than_centroids(spark):
    rows = [
        (1, [0.5, -0.25, 0.0, 1.0], 0),
        (2, [2.0, 0.125, -3.0, 1.0], 0),
        (3, [1.0], 0),
    ]

    encoded_df, codebooks, _ = compress_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), n_parts=2
    )

    decoded_df = decompress_vectors(encoded_df, codebooks).select(
        "vec_id", "embedding", "error"
    )
    assert_same_rows(decoded_df, [*rows[:2], (3, None, None)])


def test_encodes_new_vectors_without_shuffle_or_rounding_errors(spark):
    offset = 2**29
    codebooks = np.array(
        [[[offset + 3, offset], [offset + 1, offset], [offset - 1, offset]]]
    )
    rows = [
        (1, [float(offset), float(offset)]),
        (2, [offset + 2.0, float(offset)]),
        (3, [offset - 1.0, offset + 1.0]),
        (4, [1.0]),
    ]

    encoded_df = encode_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        codebooks,
        scale=1,
    )

    assert_same_rows(
        encoded_df, [(1, b"\1", 1), (2, b"\0", 1), (3, b"\2", 1), (4, None, None)]
    )
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_empty_input_yields_empty_codebooks_that_encode_to_null(spark):
    vectors_df = spark.createDataFrame([(1, [0.5] * 16, 0)], EMBEDDINGS_SCHEMA)

    encoded_df, codebooks, reassignments = compress_vectors(vectors_df.limit(0))

    assert (encoded_df.collect(), codebooks.size, reassignments) == ([], 0, [0, 0])
    assert encode_vectors(vectors_df, codebooks).collect() == [(1, 0, None, None)]


def test_retains_at_most_two_subvector_checkpoints(
    spark, chance, tmp_path, monkeypatch
):
    vectors = [[chance.randrange(-9, 9) / 8 for _ in range(4)] for _ in range(60)]
    checkpoint_counts = []

    def checkpoint_and_count(df, path):
        checkpointed_df = work_table(df, path)
        checkpoint_counts.append(len(list(tmp_path.glob("*/residents-*"))))
        return checkpointed_df

    monkeypatch.setattr(vector_codes, "ensure_checkpoint_dir", lambda _: str(tmp_path))
    monkeypatch.setattr(vector_codes, "work_table", checkpoint_and_count)
    vectors_df = spark.createDataFrame(
        [(i, vector, 0) for i, vector in enumerate(vectors)], EMBEDDINGS_SCHEMA
    ).coalesce(2)
    encoded_df, _, reassignments = compress_vectors(
        vectors_df, n_parts=2, n_entries=4, n_rounds=4
    )

    codes, errors, _, expected_reassignments = run_reference_lloyd(vectors, 2, 4, 4)
    assert (checkpoint_counts, list(tmp_path.iterdir()), reassignments) == (
        [1, 2, 2, 2],
        [],
        expected_reassignments,
    )
    assert encoded_df.orderBy("vec_id").select("code", "error").collect() == list(
        zip(codes, errors)
    )
