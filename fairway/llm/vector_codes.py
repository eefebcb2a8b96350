"""Vector compression by product quantisation, using exact integer arithmetic.

Vectors are split into subvectors (parts), and a codebook is trained for each position with k-means (Lloyd's algorithm).
Subvectors are partitioned by position, assigned centroid (``entry``) and a salt that mitigates skew in large clusters.
Each group is summed locally, and after a centroid update only the reassigned subvectors are shuffled.
The final assignment updates no centroids, so it encodes whole vectors without a shuffle to reassemble their subvectors.
"""

import hashlib
import logging
import math
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    count_if,
    floor,
    forall,
    greatest,
    lit,
    lower,
    mode,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    transform,
    try_sum,
    when,
)

from fairway.sources.storage import (
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    work_table,
)

log = logging.getLogger(__name__)


class CompressionResult(NamedTuple):
    """Encoded ``vectors``, ``codebooks`` by (position, centroid, component), and subvectors ``moved`` per round."""

    vectors: DataFrame
    codebooks: np.ndarray
    moved: list[int]


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite vector's hex code, its quantisation error, its label's total error and the codebook digest."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    encoded, codebooks, _ = compress_vectors(
        embeddings.select("vec_id", "label", "embedding")
    )
    encoded = work_table(
        encoded, f"{ensure_checkpoint_dir(spark)}/coded-vectors-{uuid4()}"
    )

    label_errors = encoded.groupBy(col("label").alias("of_label")).agg(
        try_sum("error").alias("label_error")
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    # AQE only splits a skewed label if the other side of the join is not already partitioned by the join key.
    return encoded.join(
        label_errors.hint("rebalance"), col("label").eqNullSafe(col("of_label")), "left"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def compress_vectors(
    embeddings: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = 256,
) -> CompressionResult:
    """Replace each ``embedding`` with its ``code`` (a byte for each of ``n_parts`` subvectors) and squared ``error``.

    Each component ``x`` is quantised to ``floor(scale * x)``. Codebooks are initialised from the ``n_entries`` vectors
    with the smallest ``vec_id``, or from all vectors if there are fewer. Each of the ``n_rounds`` rounds assigns every
    subvector to its nearest centroid, then sets each centroid to its cluster mean, rounded down. Empty clusters keep
    their centroid. A code holds the indices of the nearest final centroids.

    Ties go to the lower centroid index. Rows whose vector is null or has a null or non-finite component are dropped.
    Codebooks are trained for the most common dimension divisible by ``n_parts``. Vectors of another dimension, or with
    a component large enough to overflow the error, are kept with a null code and error. Duplicate rows all count.
    During initialisation, equal ids are ordered by vector and null ids sort last. Empty input returns no rows and empty
    codebooks. Existing ``code`` and ``error`` columns are overwritten; other columns pass through.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError(
            "n_entries must be between 1 and 256, so that an entry's number fits a byte"
        )
    spark = embeddings.sparkSession
    work_dir = f"{ensure_checkpoint_dir(spark)}/vector-codes-{uuid4()}"
    fs, work_path = resolve_hadoop_path(spark, work_dir)

    finite_vectors = _filter_finite_vectors(embeddings)
    length = size("embedding")
    modal_length = finite_vectors.filter((length > 0) & (length % n_parts == 0)).agg(
        mode(length, deterministic=True)
    )
    width = modal_length.first()[0] or n_parts
    part_width = width // n_parts
    valid_vectors = finite_vectors.filter(_is_valid_vector(width, scale)).select(
        "vec_id", _quantize_components(scale).alias("components")
    )

    seeds = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "components")
        .select("components")
        .take(n_entries)
    )
    codebooks = (
        np.array(seeds, np.int64).reshape(-1, n_parts, part_width).swapaxes(0, 1).copy()
    )

    # Use enough salts that no group exceeds an average shuffle partition, even if a position has only one cluster.
    n_salts = math.ceil(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")) / n_parts
    )
    # The partition id spreads duplicate rows and, unlike a row's position in the partition, is stable on task retry.
    initial_salt = pmod(F.hash("vec_id", spark_partition_id()), n_salts)
    parts = array(
        *(
            F.slice("components", start + 1, part_width)
            for start in range(0, width, part_width)
        )
    )
    subvectors = valid_vectors.withColumn("salt", initial_salt).select(
        "salt", posexplode(parts).alias("position", "part")
    )
    moved_counts = []
    for round_idx in range(n_rounds):
        assigned = _with_nearest_centroids(subvectors, codebooks)
        is_unchanged = col("entry") == col("nearest") if round_idx else lit(False)
        # Reassigned rows get a new salt range, so each group stays in one partition and unchanged rows need no shuffle.
        salt = round_idx * n_salts + col("salt") % n_salts
        reassigned = (
            assigned.filter(~is_unchanged)
            .select(
                "position", "part", col("nearest").alias("entry"), salt.alias("salt")
            )
            .repartition("position", "entry", "salt")
        )
        updated = (
            assigned.filter(is_unchanged).drop("nearest").unionByName(reassigned)
            if round_idx
            else reassigned
        )
        subvectors = work_table(updated, f"{work_dir}/residents-{round_idx}")
        # The new table no longer depends on the previous one. Deleting that caps shared storage at two copies.
        if round_idx:
            fs.delete(work_path.suffix(f"/residents-{round_idx - 1}"), True)

        component_sums = array(*(F.sum(col("part")[i]) for i in range(part_width)))
        moved_count = count_if(col("salt") >= round_idx * n_salts)
        cluster_stats = (
            subvectors.groupBy("position", "entry")
            .agg(component_sums, count("*"), moved_count)
            .collect()
        )
        codebooks = codebooks.copy()
        for position, centroid_id, totals, cluster_size, _ in cluster_stats:
            codebooks[position, centroid_id] = [
                total // cluster_size for total in totals
            ]
        moved_counts.append(sum(n_moved for *_, n_moved in cluster_stats))
        log.info("%d parts moved in round %d", moved_counts[-1], round_idx + 1)

    fs.delete(work_path, True)
    return CompressionResult(
        encode_vectors(embeddings, codebooks, scale), codebooks, moved_counts
    )


def encode_vectors(
    embeddings: DataFrame, codebooks: np.ndarray, scale: int = 256
) -> DataFrame:
    """Replace each ``embedding`` with its ``code`` and ``error`` using trained ``codebooks``, without a shuffle.

    This is the final assignment step of ``compress_vectors`` and follows its rules. It can also encode new vectors.
    """
    n_parts, n_entries, part_width = codebooks.shape

    @arrow_udf("code binary, error long")
    def encode_udf(vectors: pa.Array) -> pa.Array:
        parts = vectors.flatten().to_numpy().reshape(-1, n_parts, part_width)
        centroid_ids = np.zeros((len(parts), n_parts), np.uint8)
        errors = np.zeros(len(parts), np.int64)
        for position in range(n_parts if len(parts) else 0):
            centroid_ids[:, position], distances = _find_nearest_centroids(
                parts[:, position], codebooks[position]
            )
            errors += distances
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        columns = pa.array(map(bytes, centroid_ids), pa.binary()), pa.array(errors)
        return pa.StructArray.from_arrays(
            [column.take(indices) for column in columns], ["code", "error"]
        )

    components = when(
        _is_valid_vector(n_parts * part_width, scale) & lit(n_entries > 0),
        _quantize_components(scale),
    )
    encoded = (
        _filter_finite_vectors(embeddings)
        .drop("code", "error")
        .withColumn("embedding", encode_udf(components))
    )
    return encoded.select("*", "embedding.*").drop("embedding")


def decompress_vectors(
    encoded: DataFrame, codebooks: np.ndarray, scale: int = 256
) -> DataFrame:
    """Add the ``embedding`` reconstructed from each ``code``, or null if the code is null."""
    n_parts = len(codebooks)

    @arrow_udf("array<double>")
    def decode_udf(codes: pa.Array) -> pa.Array:
        centroid_ids = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, n_parts)
        offsets = (
            np.cumsum([0, *codes.is_valid().to_pylist()]) * n_parts * codebooks.shape[2]
        )
        values = codebooks[np.arange(n_parts), centroid_ids].ravel() / scale
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values, mask=codes.is_null()
        )

    return encoded.withColumn("embedding", decode_udf("code"))


def _filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(forall("embedding", lambda x: F.abs(x) < math.inf))


def _is_valid_vector(width: int, scale: int) -> Column:
    """Check that a finite vector has ``width`` components, all small enough that squared distances cannot overflow."""
    max_abs = (math.isqrt(2**63 // width) // 2 - 1) / scale
    return (size("embedding") == width) & (
        greatest(array_max("embedding"), -array_min("embedding")) <= max_abs
    )


def _quantize_components(scale: int) -> Column:
    return transform("embedding", lambda x: floor(x.cast("double") * scale).cast("int"))


def _find_nearest_centroids(
    parts: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index and squared distance. Ties go to the lower index."""
    parts = parts.astype(np.int64)
    max_abs = int(max(np.abs(parts).max(), np.abs(codebook).max()))
    # Matrix multiplication is much faster in float64, and is exact as long as every sum stays below 2**53.
    centroids = (
        codebook.astype(np.float64)
        if 3 * max_abs**2 * parts.shape[1] < 2**53
        else codebook
    )
    centroid_ids = (
        np.square(centroids).sum(axis=1)
        - parts.astype(centroids.dtype) @ (2 * centroids.T)
    ).argmin(axis=1)
    return centroid_ids, np.square(parts - codebook[centroid_ids]).sum(axis=1)


def _with_nearest_centroids(parts: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``nearest``, the index of each subvector's nearest centroid in the codebook for its position."""

    @arrow_udf("int")
    def nearest_centroid_udf(positions: pa.Array, values: pa.Array) -> pa.Array:
        row_positions = positions.to_numpy()
        points = values.flatten().to_numpy().reshape(-1, codebooks.shape[2])
        centroid_ids = np.zeros(len(points), np.int32)
        for position in np.unique(row_positions):
            mask = row_positions == position
            centroid_ids[mask], _ = _find_nearest_centroids(
                points[mask], codebooks[position]
            )
        return pa.array(centroid_ids)

    # Mark the UDF nondeterministic so Spark evaluates it only once, despite the downstream filter on its result.
    return parts.withColumn(
        "nearest", nearest_centroid_udf.asNondeterministic()("position", "part")
    )
