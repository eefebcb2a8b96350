"""Mix sources according to target weights, where one document may belong to several sources.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow over that small table
allocates each pattern's words to sources, and a seeded hash order selects the documents that fill each allocation.
Document text is not shuffled unless there are duplicate ids.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import cycle, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from fairway.llm import WORD_PATTERN
from fairway.operators.ordered import running_window
from fairway.sources.storage import ensure_checkpoint_dir

Source = str | None
MembershipPattern = tuple[Source, ...]

# A pattern's repetition cost is quadratic in its epochs, approximated by this many linear segments per epoch.
STEPS_PER_EPOCH = 16

MAX_BROADCAST_LOTS = 500_000


class MixResult(NamedTuple):
    """``documents`` with a ``drawn_for`` column, and ``quotas`` with each source's size, target and allocated words."""

    documents: DataFrame
    quotas: DataFrame


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")

    n_words = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = documents.select(
        "doc_id", array("source").alias("sources"), n_words.alias("size")
    ).checkpoint()
    mix = mix_sources(doc_sizes, sources=col("sources"), size=col("size"))

    quotas = broadcast(mix.quotas.withColumn("sources", array("source")))
    n_copies = F.size("drawn_for")
    return mix.documents.join(quotas, "sources").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * n_copies).alias("taken"),
        "source",
        n_copies.alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    sources: Column,
    size: Column,
    weights: Mapping[Source, float] | Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    max_memberships: int = 200_000,
) -> MixResult:
    """Sample whole documents, splitting ``budget`` times the corpus size across sources according to ``weights``.

    ``sources`` is each document's array of source names, and ``size`` is its word or token count. ``weights`` either
    maps names to weights or is a sequence cycled over the names in code point order, nulls last. Each input row is
    returned once with ``drawn_for``, an array of one source per sampled copy, up to ``max_epochs`` copies. Each
    pattern's allocation to a source is met to within one document. If the targets of overlapping sources exceed their
    combined capacity, ``routed`` in the quotas is less than ``target``. Sampling depends on ``seed`` and ``doc_id``,
    not on row order.

    A null name is treated as a regular source; a document with a null or empty array is never sampled. A null size
    counts as 0. Documents are never split, whatever their size, and one is excluded if exactly half of it would fit.
    Rows that share a ``doc_id``, including null ids and duplicate rows, are sampled independently. Empty input returns
    an empty mix. An existing ``drawn_for`` column is overwritten; all other columns pass through. The flow is solved in
    driver memory, so a ``ValueError`` is raised if the patterns list more than ``max_memberships`` sources in total.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = documents.select(
        struct("*").alias("document"),
        array_sort(array_distinct(sources)).alias("pattern"),
        _sampling_hash(lit(seed), col("doc_id")).alias("draw"),
        coalesce(size, lit(0)).alias("size"),
    )

    def aggregate_by_sampling_key(rows: DataFrame) -> DataFrame:
        grouped = rows.filter(F.size("pattern") > 0).groupBy("pattern", "draw")
        return grouped.agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        ).checkpoint()

    key_totals = aggregate_by_sampling_key(rows)
    duplicate_keys = key_totals.filter(col("n_rows") > 1).select("pattern", "draw")
    if n_duplicate_keys := duplicate_keys.count():
        rows = _resolve_hash_collisions(
            rows,
            (
                broadcast(duplicate_keys)
                if n_duplicate_keys <= MAX_BROADCAST_LOTS
                else duplicate_keys
            ),
        )
        key_totals = aggregate_by_sampling_key(rows)
    patterns = (
        key_totals.groupBy("pattern").agg(F.sum("size").alias("size")).checkpoint()
    )
    n_memberships = patterns.agg(F.sum(F.size("pattern"))).first()[0] or 0
    if n_memberships > max_memberships:
        raise ValueError(
            f"The patterns name {n_memberships} sources; merge sources or raise max_memberships"
        )
    supply = dict(
        sorted(((tuple(row.pattern), row.size) for row in patterns.collect()), key=repr)
    )

    source_sizes = Counter()
    for pattern, n_words in supply.items():
        source_sizes.update(dict.fromkeys(pattern, n_words))
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    if not isinstance(weights, Mapping):
        weights = dict(zip(source_names, cycle(weights)))
    limits = {name: max_epochs * source_sizes[name] for name in source_names}
    targets = allocate_budget(budget * sum(supply.values()), weights, limits)
    flow = route_words(
        supply, {name: round(target) for name, target in targets.items()}, max_epochs
    )
    quotas = spark.createDataFrame(
        [
            (name, source_sizes[name], targets[name], flow[name].total())
            for name in source_names
        ],
        "source string, source_size bigint, target double, routed bigint",
    )

    # A pattern's documents are ordered by sampling hash and repeated each epoch. Each source gets a contiguous range.
    ranges = []
    for pattern, n_words in supply.items():
        end = 0
        for name in pattern:
            if flow[name][pattern]:
                end += flow[name][pattern]
                ranges.append((list(pattern), name, end, *divmod(end, n_words)))
    range_ends = spark.createDataFrame(
        ranges,
        "pattern array<string>, source string, end bigint, epoch int, rest bigint",
    )

    # A range includes its boundary document if it covers more than half of it. Collect cutoffs in one row per pattern.
    offset_in_doc = col("rest") - (col("reach") - col("size"))
    exclusive_end = struct(
        "epoch",
        (col("draw") + (2 * offset_in_doc > col("size")).cast("long")).alias("draw"),
    )
    cutoffs = (
        running_window(key_totals, ["pattern"], ["draw"], totals={"reach": col("size")})
        .join(broadcast(range_ends), "pattern")
        .filter((offset_in_doc >= 0) & (offset_in_doc < col("size")))
        .groupBy("pattern")
        .agg(
            array_sort(
                collect_list(struct("end", exclusive_end.alias("beyond"), "source"))
            ).alias("cuts")
        )
    )

    def find_range(epoch: Column) -> Column:
        return get(
            F.filter(
                "cuts",
                lambda cutoff: struct(epoch.alias("epoch"), "draw") < cutoff["beyond"],
            ),
            0,
        )

    drawn_for = array_compact(transform(lit(list(range(max_epochs))), find_range))[
        "source"
    ]
    mixed_documents = (
        rows.join(broadcast(cutoffs), "pattern", "left")
        .select(col("document").withField("drawn_for", drawn_for).alias("document"))
        .select("document.*")
    )
    return MixResult(mixed_documents, quotas)


def _sampling_hash(*values: Column) -> Column:
    return shiftrightunsigned(xxhash64(*values), 2)


def _resolve_hash_collisions(rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Rehash rows whose (pattern, draw) key is in ``duplicate_keys``, salted with their row number within the key."""
    # Identical rows can be in any order, but need a tiebreaker so they can be distributed across tasks.
    sort_keys = {
        "row_hash": xxhash64(to_json("document")),
        "tie": monotonically_increasing_id(),
    }
    colliding_rows = rows.join(
        duplicate_keys, duplicate_keys.columns, "left_semi"
    ).withColumns(sort_keys)
    numbered = running_window(
        colliding_rows,
        duplicate_keys.columns,
        list(sort_keys),
        totals={"number": lit(1)},
    )
    rehashed = numbered.withColumn(
        "draw", _sampling_hash(col("draw"), col("number"))
    ).select(rows.columns)
    return rows.join(duplicate_keys, duplicate_keys.columns, "left_anti").unionByName(
        rehashed
    )


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, float]:
    """Split ``budget`` by weight, capping each target at its limit and redistributing the excess by weight."""
    targets = dict.fromkeys(limits, 0.0)
    weighted_sources = [name for name in limits if weights.get(name, 0) > 0]
    remaining_weight = sum(weights[name] for name in weighted_sources)
    for name in sorted(weighted_sources, key=lambda name: limits[name] / weights[name]):
        targets[name] = float(
            min(limits[name], budget * weights[name] / remaining_weight)
        )
        budget -= targets[name]
        remaining_weight -= weights[name]
    return targets


def route_words(
    supply: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[Source, Counter]:
    """Allocate words from patterns to sources, filling as much of the quotas as possible with minimal repetition.

    Uses the successive shortest path algorithm. Only the edges into a pattern have a cost, which increases with each
    step of an epoch, so the shortest paths are those that start on the lowest unsaturated step. The search runs over
    the sources only, and is repeated only when a cached augmenting path has no residual capacity.
    """
    flow = {name: Counter() for name in quotas}
    unmet = dict(quotas)
    used = dict.fromkeys(supply, 0)
    # Residual graph: residual[receiver][donor] holds the patterns whose words can be reassigned from donor to receiver.
    residual = {name: defaultdict(dict) for name in quotas}

    def add_flow(pattern: MembershipPattern, name: Source, amount: int) -> None:
        old_flow = flow[name][pattern]
        flow[name][pattern] = new_flow = old_flow + amount
        for receiver in pattern if not (old_flow and new_flow) else ():
            if new_flow:
                residual[receiver][name][pattern] = True
            else:
                del residual[receiver][name][pattern]

    def find_shortest_paths() -> dict[Source, tuple[Source, ...]]:
        """Return each source's shortest residual path to a source with an unmet quota, where one exists."""
        queue = [name for name in unmet if unmet[name] > 0]
        paths = {name: (name,) for name in queue}
        for receiver in queue:
            donors = [
                donor
                for donor, patterns in residual[receiver].items()
                if patterns and donor not in paths
            ]
            paths |= {donor: (donor, *paths[receiver]) for donor in donors}
            queue += donors
        return paths

    paths = find_shortest_paths()
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for start, n_words in supply.items():
            capacity = n_words * step // STEPS_PER_EPOCH
            while used[start] < capacity and (
                path := min(filter(None, map(paths.get, start)), key=len, default=None)
            ):
                if not unmet[path[-1]] or not all(
                    residual[receiver][donor] for donor, receiver in pairwise(path)
                ):
                    paths = find_shortest_paths()
                    continue
                transfers = [
                    (next(reversed(residual[receiver][donor])), donor, receiver)
                    for donor, receiver in pairwise(path)
                ]
                amount = min(
                    capacity - used[start],
                    unmet[path[-1]],
                    *(flow[donor][pattern] for pattern, donor, _ in transfers),
                )
                add_flow(start, path[0], amount)
                for pattern, donor, receiver in transfers:
                    add_flow(pattern, receiver, amount)
                    add_flow(pattern, donor, -amount)
                used[start] += amount
                unmet[path[-1]] -= amount
    return flow
