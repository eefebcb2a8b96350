"""Near-duplicate detection using SimHash for text and cosine similarity for embeddings.

Both searches are exact. Exact duplicates are collapsed first, dense regions are split into tiles of bounded size, and
each task returns a spanning forest of the edges it finds, so a large cluster is never materialized as all of its pairs.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    lower,
    lpad,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from fairway.operators.graph import connected_components
from fairway.operators.ordered import running_window
from fairway.sources.storage import ensure_checkpoint_dir

SHINGLE_SEED = 42

# Limits on how much data a task holds in memory at once.
POSTINGS_PER_SHARD = 100_000
PAIRS_AT_ONCE = 250_000
COMPONENTS_PER_TILE = 2_000_000

# Posting list keys use enough bytes to bring the expected list length below this value.
EXPECTED_LIST_LENGTH = 64

DIMENSIONS_PER_STEP = 16
CELLS_PER_UNIT = 64
# Tolerance for pruning bounds. It far exceeds the floating-point error of a rotation, so no true match is pruned.
EPSILON = 1e-9


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest ``doc_id`` in its cluster."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_groups(documents).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.9, its cluster, and whether deduplication keeps it."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return cosine_groups(embeddings).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest ``doc_id`` in each ``simhash_groups`` cluster.

    Null ids sort last. Ties between rows with the same id, including duplicate rows, are broken deterministically.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    min_doc_key = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash"))
    canonical_keys = (
        simhash_groups(documents, shingle_words, max_distance)
        .groupBy("root")
        .agg(min_doc_key.alias("first"))
        .select(struct("first.doc_id", "first.text_hash").alias("identity"))
    )
    dedup_window = Window.partitionBy("identity").orderBy("row_hash")
    return (
        documents.select(struct("*").alias("document"), doc_key.alias("identity"))
        .withColumn("row_hash", xxhash64(to_json(col("document").dropFields("text"))))
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .join(canonical_keys, "identity", "left_semi")
        .select("document.*")
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_bytes: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Cluster documents by transitively linking 64-bit fingerprints within a Hamming distance of ``max_distance``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` (the cluster's smallest
    fingerprint) and ``component_id`` (its smallest id). A shingle is ``shingle_words`` ASCII-lowercased words, or all
    the words of a shorter text. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Matching fingerprints agree in at least ``8 - max_distance`` byte positions. An inverted index on (position, byte)
    counts the bytes each pair shares, and candidates that reach that count are verified. A single-byte key would put
    1/256 of the corpus in each posting list, so the lists for a pair's first ``key_bytes`` shared positions are
    intersected up front by using them as the shuffle key. ``key_bytes`` and ``block_size`` affect only the plan, not
    the result.

    Null or blank text has fingerprint zero and is matched normally, and long text is not truncated. Duplicate rows are
    preserved. Rows with a null ``doc_id`` are included, and ``component_id`` is null only if every id in the cluster is
    null. Empty input returns no rows, and extra columns are ignored.
    """
    min_shared_bytes = 8 - max_distance
    if not 2 <= min_shared_bytes <= 8:
        raise ValueError("max_distance must be between 0 and 6")
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    hashed_docs = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        simhash(col("text").cast("binary")).alias("node"),
    ).checkpoint()
    nodes = (
        hashed_docs.groupBy("node").agg(F.min("doc_id").alias("first_id")).checkpoint()
    )
    n_nodes = nodes.count()

    # The key must leave room for the remaining shared bytes after it, so only the leading positions are eligible.
    key_bytes = key_bytes or math.ceil(
        math.log(max(n_nodes / EXPECTED_LIST_LENGTH, 2), 256)
    )
    key_bytes = min(key_bytes, min_shared_bytes - 1)
    key_positions = list(combinations(range(max_distance + key_bytes), key_bytes))
    masks = [
        lit(sum(0xFF << 8 * position for position in positions)).cast("long")
        for positions in key_positions
    ]
    postings = nodes.select("node", explode(array(*masks)).alias("mask")).withColumn(
        "key", col("node").bitwiseAND(col("mask"))
    )

    # Short posting lists share shards. A hot key's list is hashed into blocks, with one tile per pair of blocks.
    hot_keys = (
        postings.groupBy("mask", "key")
        .agg(ceil(count("*") / block_size).alias("n_blocks"))
        .filter(col("n_blocks") > 2)
    )
    n_blocks = coalesce("n_blocks", lit(1))
    other_block = col("other")
    block = pmod(xxhash64("node"), n_blocks)
    tile_key = xxhash64("mask", "key", "tile")
    n_shards = max(
        math.ceil(n_nodes * len(masks) / POSTINGS_PER_SHARD),
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    edges = (
        postings.join(hot_keys.hint("rebalance"), ["mask", "key"], "left")
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .filter((other_block != block) | (n_blocks == 1))
        .withColumn(
            "tile", least(block, other_block) * n_blocks + greatest(block, other_block)
        )
        .select(
            "node",
            "mask",
            when(n_blocks == 1, pmod(tile_key, n_shards))
            .otherwise(tile_key)
            .alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(
            lambda tbl: _link_fingerprints(
                tbl, min_shared_bytes - key_bytes, max_distance
            ),
            "source long, target long",
        )
    )

    # AQE can split a skewed fingerprint only if the other side of the join is not already partitioned by fingerprint.
    return hashed_docs.join(
        _label_components(nodes, edges).hint("rebalance"), "node"
    ).select(
        "doc_id", "text_hash", col("node").alias("fingerprint"), "root", "component_id"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed integer. On bytes, ``lower`` and ``split`` are ASCII-only."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _link_fingerprints(
    shard: pa.Table, min_extra_bytes: int, max_distance: int
) -> pa.Table:
    """Return a spanning forest of matching fingerprints that share a key and at least ``min_extra_bytes`` after it."""
    fingerprints, masks = (
        shard[name].to_numpy().astype("<u8") for name in ("node", "mask")
    )
    nodes, node_idx = np.unique(shard["node"].to_numpy(), return_inverse=True)
    mask_idx, key_idx = (
        np.unique(values, return_inverse=True)[1]
        for values in (masks, fingerprints & masks)
    )

    # Build the inverted index: sort postings by (key, position, byte) and count the entries after each one in its list.
    rows, positions = np.nonzero(
        masks[:, None] >> np.arange(0, 64, 8, dtype=np.uint64) == 0
    )
    byte_values = fingerprints.view(np.uint8).reshape(-1, 8)[rows, positions]
    terms = (
        (mask_idx * len(shard) + key_idx)[rows] * 8 + positions
    ) * 256 + byte_values
    order = np.argsort(terms, kind="stable")
    postings, terms = rows[order], terms[order]
    n_following = (
        np.searchsorted(terms, terms, side="right") - np.arange(len(terms)) - 1
    )

    # Keep all postings of a row in one chunk so that the shared byte count of each of its pairs is complete.
    chunk_ids = (
        np.cumsum(np.bincount(postings, n_following, len(shard))) // PAIRS_AT_ONCE
    )[postings]
    roots = np.arange(len(nodes))
    for chunk_id in np.unique(chunk_ids):
        offsets = np.flatnonzero(chunk_ids == chunk_id)
        counts = n_following[offsets]
        candidates = postings[
            np.repeat(offsets + 1 - (np.cumsum(counts) - counts), counts)
            + np.arange(counts.sum())
        ]
        pairs, n_shared = np.unique(
            np.repeat(postings[offsets], counts) * len(shard) + candidates,
            return_counts=True,
        )
        left, right = np.divmod(pairs[n_shared >= min_extra_bytes], len(shard))
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        _union_components(roots, node_idx[left[is_match]], node_idx[right[is_match]])
    is_non_root = nodes[roots] != nodes
    return pa.table({"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]})


def cosine_groups(
    embeddings: DataFrame, threshold: float = 0.9, tile_size: int = 8192
) -> DataFrame:
    """Cluster vectors by transitively linking pairs with cosine similarity >= ``threshold``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches directly) and
    ``component_id`` (the smallest id in its cluster).

    Vectors are rotated onto their principal axes and range-partitioned into tiles along the first axis. Tile pairs too
    far apart to contain a match are skipped. For the rest, dot products are accumulated from the leading dimension, and
    a candidate pair is pruned once its suffix norms show that it cannot reach the threshold. If the vectors are spread
    evenly over all dimensions, few tile pairs are skipped and the cost is quadratic in the number of vectors. Each task
    holds two tiles of ``tile_size`` vectors, or fewer for high-dimensional vectors. Larger tiles shuffle less data.

    Vectors that are null, empty, zero or contain a null or non-finite element match nothing, and vectors of different
    dimensions never match. Identical vectors match, including those in duplicate rows. Rows with a null ``vec_id`` are
    included, and ``component_id`` is null only if every id in the cluster is null. Empty input returns no rows, and
    extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select("vec_id", "embedding")
    is_valid = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    nodes = (
        rows.filter(is_valid)
        .groupBy("embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"node": monotonically_increasing_id(), "width": size("embedding")}
        )
        .checkpoint()
    )

    # Fit the axes on all vectors of the most common width. The bounds hold in any basis, so the rest stay unrotated.
    width = nodes.agg(mode("width", deterministic=True)).first()[0] or 1
    common_width_nodes = nodes.filter(col("width") == width)

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            vectors, norms = _scaled_vectors(batch["embedding"], width)
            total += vectors.T @ (vectors / norms[:, None] ** 2)
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    moments = (
        common_width_nodes.select("embedding")
        .mapInArrow(compute_second_moments, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moment_matrix = np.zeros((width, width))
    moment_matrix.flat[moments["cell"].to_numpy()] = moments["moment"].to_numpy()
    axes = np.linalg.eigh(moment_matrix).eigenvectors[:, ::-1].copy()

    @arrow_udf("double")
    def project_onto_first_axis(column: pa.Array) -> pa.Array:
        vectors, norms = _scaled_vectors(column, width)
        return pa.array(vectors @ axes[:, 0] / norms)

    projected_nodes = common_width_nodes.withColumn(
        "lead", project_onto_first_axis("embedding")
    ).unionByName(nodes.filter(col("width") != width).withColumn("lead", lit(0.0)))
    vectors_per_tile = least(lit(tile_size), ceil(COMPONENTS_PER_TILE / col("width")))
    tiles = (
        running_window(
            projected_nodes, ["width"], ["lead", "node"], totals={"rank": lit(1)}
        )
        .groupBy("width", ceil(col("rank") / vectors_per_tile).alias("tile"))
        .agg(
            F.min("lead").alias("low"),
            F.max("lead").alias("high"),
            collect_list(struct("node", "copies", "embedding")).alias("members"),
        )
        .checkpoint()
    )

    # Pair each tile with itself and every later tile that starts within matching distance on the first axis.
    upper_bound = least(col("high") + math.sqrt(2 - 2 * threshold + EPSILON), lit(1.0))
    cells_from_start = sequence(floor(col("low") * CELLS_PER_UNIT), lit(CELLS_PER_UNIT))
    last_tile_by_cell = (
        tiles.select("width", "tile", explode(cells_from_start).alias("cell"))
        .groupBy("width", "cell")
        .agg(F.max("tile").alias("last"))
    )
    edges = (
        tiles.select(
            "width",
            col("tile").alias("one"),
            floor(upper_bound * CELLS_PER_UNIT).alias("cell"),
        )
        .join(last_tile_by_cell, ["width", "cell"])
        .select("width", "one", explode(sequence("one", "last")).alias("other"))
        .withColumn("tile", explode(array_distinct(array("one", "other"))))
        .join(tiles.select("width", "tile", "members"), ["width", "tile"])
        .groupBy("width", "one", "other")
        .applyInArrow(
            lambda pair: _link_vectors(pair, axes, threshold),
            "source long, target long, n_links long",
        )
        .checkpoint()
    )

    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    # Join rows to their clusters on a 128-bit hash to avoid shuffling the vectors again.
    digest = when(
        is_valid, array(*(xxhash64(lit(seed), "embedding") for seed in (1, 2)))
    ).alias("digest")
    clusters = (
        nodes.select("node", "copies", digest)
        .join(_label_components(nodes, edges), "node")
        .join(degrees, "node", "left")
        .select(
            "digest",
            "component_id",
            (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        )
    )
    hashed_rows = rows.select("vec_id", digest)
    return hashed_rows.join(clusters, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _scaled_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled float64 row vectors and their norms. Power-of-two scaling is exact and keeps squares in range."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(-1, width)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)


def _link_vectors(tiles: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Compare two tiles, or a tile with itself, and return the match count and tree root of each matched vector."""
    width = tiles["width"][0].as_py()
    n_left = len(tiles["members"][0])
    members = tiles["members"].combine_chunks().flatten()
    nodes = members.field("node").to_numpy()
    copy_counts = members.field("copies").to_numpy()
    vectors, norms = _scaled_vectors(members.field("embedding"), width)
    rotated = (vectors @ axes if width == len(axes) else vectors) / norms[:, None]

    # The first step bounds all pairs with one matrix product, using enough dimensions to prune nearly all unrelated
    # pairs. Later steps process only the remaining candidates.
    suffix_energy = np.cumsum(
        np.append(np.einsum("ij,ij->j", rotated, rotated), 0)[::-1]
    )[::-1] / len(nodes)
    n_leading = max(1, int(np.argmax(suffix_energy <= max(threshold - 0.3, 0))))
    steps = [
        rotated[:, start : start + DIMENSIONS_PER_STEP]
        for start in range(n_leading, width, DIMENSIONS_PER_STEP)
    ]
    squared_norms = [
        *(np.einsum("ij,ij->i", step, step) for step in steps),
        np.zeros(len(nodes)),
    ]
    suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
    prefixes = np.column_stack([rotated[:, :n_leading], suffix_norms[0]])
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    batch_size = max(1, PAIRS_AT_ONCE // (len(nodes) - n_left or n_left))
    for left_start in range(0, n_left, batch_size):
        right_start = n_left if len(tiles) == 2 else left_start
        upper_bounds = (
            prefixes[left_start : min(left_start + batch_size, n_left)]
            @ prefixes[right_start:].T
        )
        candidates = np.flatnonzero(upper_bounds >= threshold - EPSILON)
        left, right = np.divmod(candidates, upper_bounds.shape[1]) + np.array(
            [[left_start], [right_start]]
        )
        scores = (
            upper_bounds.ravel()[candidates] - prefixes[left, -1] * prefixes[right, -1]
        )
        left, right, scores = (
            left[left < right],
            right[left < right],
            scores[left < right],
        )
        for step, suffix_norm in zip(steps, suffix_norms[1:]):
            scores += np.einsum("ij,ij->i", step[left], step[right])
            candidates = (
                scores + suffix_norm[left] * suffix_norm[right] >= threshold - EPSILON
            )
            left = left[candidates]
            right = right[candidates]
            scores = scores[candidates]

        # Recompute similarities within EPSILON of the threshold from the unrotated vectors.
        borderline = np.flatnonzero(scores < threshold + EPSILON)
        for chunk in np.array_split(
            borderline, len(borderline) * width // COMPONENTS_PER_TILE + 1
        ):
            dot_products = np.einsum(
                "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
            )
            scores[chunk] = dot_products / (norms[left[chunk]] * norms[right[chunk]])
        left = left[scores >= threshold]
        right = right[scores >= threshold]
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        _union_components(roots, left, right)
    has_match = n_links > 0
    return pa.table(
        {
            "source": nodes[has_match],
            "target": nodes[roots[has_match]],
            "n_links": n_links[has_match],
        }
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge ``left`` with ``right`` using vectorized union-find, fully compressing the paths in ``roots`` in place."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component's ``root`` and smallest ``first_id`` (as ``component_id``)."""
    node_roots = (
        nodes.join(connected_components(edges), "node", "left")
        .select("node", "first_id", coalesce("component", "node").alias("root"))
        .checkpoint()
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return node_roots.join(component_ids.hint("rebalance"), "root").select(
        "node", "root", "component_id"
    )
