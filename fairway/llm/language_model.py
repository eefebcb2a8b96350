"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with sharded n-gram counts.

N-grams are partitioned by their *pivot*, the second-to-last word. All contexts of an n-gram end in that word, and all
its suffixes except the unigram share the same pivot, so a single shard lookup scores a token at every order. Only two
kinds of aggregates span shards, and they are joined back to the shards that need them: each word's continuation count
(the number of distinct words it follows), and the context sums of hot pivots, which are so frequent that they are
split across several shards, salted by the next word.

Counts and lookups are shuffled as packed blocks that encode frequent words by rank, at about five bytes per token.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter
from string import ascii_letters, digits
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from fairway.llm.blocks import pack_block, unpack_block
from fairway.sources.storage import (
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    work_table,
)

# A special token uses the same value as its token, shape and rank. A word's token is its hash, with its shape in the
# lowest bits and a high bit set to distinguish it from any rank.
START, END, STUTTER, FIRST_SHAPE = range(4)
N_SHAPES = 1000
SHAPE_MASK = 2**10 - 1
WORD_BIT = 2**62
KEY_MASK = 2**63 - 1
# A word shape collapses each run of uppercase letters, other letters or digits to a single symbol.
WORD_SHAPE_PATTERNS = {
    "A": r"\p{Lu}+",
    "a": r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+",
    "0": r"\p{N}+",
}
ASCII_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (ascii_letters + digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
    ),
    "u1",
)
# An n-gram model rates a frequent word as likely no matter how often it was just repeated, so consecutive repeats at
# or beyond this threshold are replaced with STUTTER.
REPETITION_THRESHOLD = 5

# Limits on how much data a task holds at once, and how much text it scores before its shard gets another replica.
BYTES_PER_CHUNK = 4_000_000
ANSWERS_PER_BATCH = 200
TOKENS_PER_SHARD, FEWEST_SHARDS = 600_000, 8
BYTES_PER_COPY = 100_000_000

# For a word, "n" is its continuation count. For a context, "total" is the count of everything that follows it and
# "freed" is the mass removed by discounting, stored in fixed point so that the sum is independent of addition order.
SUM_FIELDS = ["key", "n", "total", "freed"]
FREED_UNIT = 2.0**-26

# Block kinds in the order a scoring task receives them: its shard's sums and counts, lookups, then pass-through totals.
SUMS, COUNTS, LOOKUPS, TOTALS = range(4)
# A text's log probability is its floor (the score if all its tokens were unseen) plus the gains from all shards.
TOTAL_DTYPE = np.dtype([("key", "<i8"), ("n_tokens", "<i8"), ("floor", "<f8")])
GAIN_DTYPE = np.dtype([("text", "<i4"), ("gain", "<f4")])


class RankedVocabulary:
    """Vocabulary that encodes the most frequent ``tokens`` by rank and assigns each pair of ids to a shard.

    Ranked words are range partitioned: each takes a contiguous range sized by its entry in ``counts``, and the
    combined range is divided evenly among the shards.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, n_shards: int):
        self.tokens = pd.Index(tokens)
        self.n_shards = n_shards
        self.shard_length = math.ceil(counts.sum() / n_shards)
        self.counts = counts
        self.starts = np.cumsum(counts) - counts
        # Unranked ids are clipped to the trailing False sentinel.
        self.splits = np.append(2 * counts > self.shard_length, False)

    def ids(self, tokens: np.ndarray) -> np.ndarray:
        ranks = self.tokens.get_indexer(tokens)
        return np.where(ranks < 0, tokens, ranks)

    def is_split(self, ids: np.ndarray) -> np.ndarray:
        return self.splits.take(ids, mode="clip")

    def shapes(self, ids: np.ndarray) -> np.ndarray:
        return (
            np.where(ids < WORD_BIT, self.tokens.to_numpy().take(ids, mode="clip"), ids)
            & SHAPE_MASK
        )

    def shards(self, pivots: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        split_idx = np.flatnonzero(self.is_split(pivots))
        unranked_idx = np.flatnonzero(pivots >= WORD_BIT)
        offsets = self.starts.take(pivots, mode="clip")
        offsets[split_idx] += (
            _splitmix64(next_ids[split_idx]) % self.counts[pivots[split_idx]]
        )
        shards = offsets // self.shard_length
        shards[unranked_idx] = pivots[unranked_idx] // (SHAPE_MASK + 1) % self.n_shards
        return shards


class SmoothingParams(NamedTuple):
    """``discounts`` by n-gram length and count, unseen-word probabilities by shape, and the distinct bigram count."""

    discounts: dict[int, np.ndarray]
    floor: np.ndarray
    n_pairs: int

    def discounted(self, n: np.ndarray, length: int) -> np.ndarray:
        return n - self.discounts[length].take(n, mode="clip")


class LanguageModel(NamedTuple):
    """A trained, sharded n-gram model.

    ``counts`` holds each shard's highest-order n-grams as a block, and ``sums`` the cross-shard aggregates it needs.
    Two values are broadcast to every task: ``head``, the arguments for a ``RankedVocabulary``, and ``ranked``, each
    ranked word's probability above the floor along with the sums of the split pivots. ``loads`` is the number of
    training tokens per shard.
    """

    order: int
    counts: DataFrame
    sums: DataFrame
    head: Broadcast
    ranked: Broadcast
    base: SmoothingParams
    loads: np.ndarray


def train_language_model(
    corpus_df: DataFrame, order: int = 3, head_size: int = 1_000_000
) -> LanguageModel:
    """Train an n-gram model on the ``text`` column of ``corpus_df``. ``order`` must be at least 2.

    No words or n-grams are pruned. Up to ``head_size`` words are encoded by rank; the rest are encoded by hash, which
    takes more space but does not affect scores. An out-of-vocabulary word is scored by its shape, such as ``Aa,``, and
    is less likely than any known word of that shape.
    """
    spark = corpus_df.sparkSession
    work_dir = f"{ensure_checkpoint_dir(spark)}/language-model-{uuid4()}"
    texts_df = corpus_df.select(lit(0).alias("key"), "text")
    vocab_bc = spark.sparkContext.broadcast(
        _rank_words(texts_df, order, head_size, f"{work_dir}/words")
    )
    ranked_tokens, _, n_shards = vocab_bc.value

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = RankedVocabulary(*vocab_bc.value)
        for chunk in _chunks(batches, order):
            ngrams = chunk.grams(ranking, order)
            ngrams = ngrams.compress(ngrams[-1] != START, axis=1)
            counts = _merge_counts(
                [np.vstack([np.roll(ngrams, 2, axis=0), np.ones_like(ngrams[:1])])]
            )
            yield pa.record_batch(
                _partition_by_shard(counts, ranking.shards(counts[0], counts[1])),
                ["shard", "block"],
            )

    def merge_shard_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks, n_buffered = [], 0
        for block in (block for batch in batches for block in batch["block"]):
            blocks.append(unpack_block(block.as_py()))
            n_buffered += blocks[-1].shape[1]
            if n_buffered > max(2 * TOKENS_PER_SHARD, blocks[0].shape[1]):
                blocks, n_buffered = [_merge_counts(blocks)], 0
        counts = _merge_counts(blocks)
        count_of_counts = [
            np.bincount(n.clip(max=5), minlength=5)[1:5].tolist()
            for _, n in _iter_ngram_levels(counts)
        ]
        row = {
            "shard": key[0].as_py(),
            "block": pack_block(counts),
            "load": counts[-1].sum(),
            "times": count_of_counts,
        }
        yield pa.RecordBatch.from_pylist([row])

    counts_df = work_table(
        texts_df.mapInArrow(partition_ngrams, "shard long, block binary")
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            merge_shard_counts,
            "shard long, block binary, load long, times array<array<long>>",
        ),
        f"{work_dir}/counts",
    )
    loads, count_of_counts = np.zeros(n_shards), np.zeros((order, 4), int)
    for shard_stats in counts_df.drop("block").collect():
        loads[shard_stats.shard] = shard_stats.load
        count_of_counts += shard_stats.times
    discounts = {
        n: np.array([0, *kneser_ney_discounts(count_of_counts[order - n])])
        for n in range(2, order + 1)
    }

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ranking = RankedVocabulary(*vocab_bc.value)
        for shard, block in (row for batch in batches for row in zip(*batch.columns)):
            for ngrams, n in _iter_ngram_levels(unpack_block(block.as_py())):
                if len(ngrams) == 1:
                    sums = np.vstack([ngrams[0], n, np.zeros((2, len(n)), np.int64)])
                else:
                    spans_shards = ranking.is_split(ngrams[-2])
                    ngrams, sums = _context_sums(
                        ngrams.compress(spans_shards, axis=1),
                        n[spans_shards],
                        discounts,
                    )
                # A word's home shard is the one where it is the pivot. A context's home shard is the one where it is
                # looked up as an n-gram.
                shard_columns = [
                    pa.repeat(shard, sums.shape[1]),
                    ranking.shards(ngrams[-2:][0], ngrams[-1]),
                ]
                yield pa.record_batch(
                    [*sums, *shard_columns, ranking.shapes(ngrams[-1])], partial_columns
                )

    def pack_sums(table: pa.Table) -> pa.Table:
        sums = np.vstack(
            [
                column.to_numpy()
                for column in table.sort_by("key").select(SUM_FIELDS).columns
            ]
        )
        return pa.table({"shard": table["shard"][:1], "block": [pack_block(sums)]})

    partial_columns = [*SUM_FIELDS, "shard", "home", "shape"]
    partial_df = counts_df.select("shard", "block").mapInArrow(
        compute_partial_sums, ", ".join(f"{c} long" for c in partial_columns)
    )
    totals_df = partial_df.groupBy("key", "home", "shape").agg(
        *(F.sum(name).alias(name) for name in SUM_FIELDS[1:])
    )
    totals_df = work_table(totals_df, f"{work_dir}/totals")
    is_ranked = col("key") < len(ranked_tokens)
    shard_totals_df = (
        partial_df.where(~is_ranked)
        .select("key", "shard")
        .join(totals_df.where(~is_ranked), "key")
    )
    sums_df = work_table(
        shard_totals_df.where(col("shard") != col("home"))
        .unionByName(totals_df.where(~is_ranked).withColumn("shard", col("home")))
        .select("shard", *SUM_FIELDS)
        .groupBy("shard")
        .applyInArrow(pack_sums, "shard long, block binary"),
        f"{work_dir}/sums",
    )

    # Unigrams back off to word shapes. A shape's probability is its share of the vocabulary, spread uniformly over
    # (vocabulary size + 1) spellings so that some mass is always reserved for an unseen word.
    n_words = np.zeros((FIRST_SHAPE + N_SHAPES, 6))
    n_bigrams = 0
    shape_stats_df = (
        totals_df.where(col("n") > 0)
        .groupBy("shape", least("n", lit(5)))
        .agg(F.count("*"), F.sum("n"))
    )
    for shape, n, word_count, bigram_count in shape_stats_df.collect():
        n_words[shape, n] = word_count
        n_bigrams += bigram_count
    discounts[1] = np.array([0, *kneser_ney_discounts(n_words.sum(axis=0)[1:5])])
    backoff = (
        n_words.sum(axis=0) @ discounts[1].take(range(6), mode="clip") / n_bigrams
        if n_bigrams
        else 1.0
    )
    shape_counts = n_words.sum(axis=1) + 1
    floor = backoff * shape_counts / shape_counts[END:].sum() / (n_words.sum() + 1)
    smoothing = SmoothingParams(discounts, floor, max(n_bigrams, 1))

    ranked_sums = np.vstack(
        [
            column.to_numpy()
            for column in totals_df.where(is_ranked)
            .select(SUM_FIELDS)
            .toArrow()
            .columns
        ]
    )
    ranked_probs = np.zeros(len(ranked_tokens), np.float32)
    ranked_probs[ranked_sums[0]] = (
        smoothing.discounted(ranked_sums[1], 1) / smoothing.n_pairs
    )
    ranked_stats_bc = spark.sparkContext.broadcast(
        (ranked_probs, ranked_sums[:, ranked_sums[2] > 0])
    )

    # Delete the intermediate tables that the model no longer needs.
    fs, work_path = resolve_hadoop_path(spark, work_dir)
    for table_name in "words", "totals":
        fs.delete(work_path.suffix(f"/{table_name}"), True)
    return LanguageModel(
        order, counts_df, sums_df, vocab_bc, ranked_stats_bc, smoothing, loads
    )


def kneser_ney_discounts(times: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from ``times``, the numbers of n-grams with counts 1 to 4.

    Falls back to the customary 0.5, 1 and 1.5 if the counts are too sparse or irregular to give valid discounts.
    """
    if all(times):
        y = times[0] / (times[0] + 2 * times[1])
        discounts = [k - (k + 1) * y * times[k] / times[k - 1] for k in (1, 2, 3)]
        if min(discounts) > 0:
            return discounts
    return [0.5, 1.0, 1.5]


def perplexities(
    texts_df: DataFrame, model: LanguageModel, waves: int = 3
) -> DataFrame:
    """Compute ``n_tokens`` and ``perplexity`` for each ``key`` whose ``text`` contains at least one word.

    The end of a text counts as a token. Rows with the same key must have the same text.

    Every token is looked up in its shard. Hot shards are replicated across several tasks, each of which streams its
    share of the lookups. Texts are processed in ``waves`` passes, each freeing its shuffle data before the next starts:
    more waves need less scratch space but scan the input more often.
    """
    order, counts_df, sums_df, vocab_bc, ranked_stats_bc, smoothing, loads = model
    spark = texts_df.sparkSession
    work_dir = f"{ensure_checkpoint_dir(spark)}/perplexities-{uuid4()}"
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_replicas = (
        loads / max(loads.sum(), 1) * n_bytes / waves // BYTES_PER_COPY
    ).astype(int) + 1
    task_offsets = np.cumsum(n_replicas) - n_replicas
    n_tasks = int(n_replicas.sum())

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = RankedVocabulary(*vocab_bc.value)
        for chunk_idx, chunk in enumerate(
            _chunks(batches, order), start=TaskContext.get().partitionId() << 32
        ):
            lookups = chunk.lookups(ranking, order)
            shards, blocks = _partition_by_shard(
                lookups, ranking.shards(lookups[0], lookups[2])
            )

            log_floors = np.append(0, np.log(smoothing.floor[END:]))[
                chunk.tokens & SHAPE_MASK
            ][chunk.entries]
            totals = [
                chunk.keys,
                np.bincount(chunk.text_of) - order + 1,
                np.bincount(chunk.text_of, log_floors),
            ]
            (chunk_id,) = _splitmix64(np.array([chunk_idx]))
            tasks = np.append(
                task_offsets[shards] + chunk_id % n_replicas[shards], chunk_id % n_tasks
            )
            kinds = [LOOKUPS] * len(shards) + [TOTALS]
            blocks = [*blocks, np.rec.fromarrays(totals, TOTAL_DTYPE).tobytes()]
            yield pa.record_batch(
                [tasks, kinds, [chunk_id] * len(tasks), blocks],
                ["task", "kind", "chunk", "block"],
            )

    def score_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = RankedVocabulary(*vocab_bc.value)
        ranked_probs, split_sums = ranked_stats_bc.value
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for _, task_rows in groupby(rows, itemgetter("task")):
            shard_data = {
                SUMS: split_sums[:, :0],
                COUNTS: np.zeros((order + 1, 0), np.int64),
            }
            for kind, kind_rows in groupby(task_rows, itemgetter("kind")):
                if kind in shard_data:
                    shard_data[kind] = unpack_block(next(kind_rows)["block"])
                    continue
                if kind == LOOKUPS:
                    shard = ModelShard(
                        shard_data.pop(COUNTS),
                        np.hstack([split_sums, shard_data.pop(SUMS)]),
                        ranking,
                        ranked_probs,
                        smoothing,
                    )
                    _release_memory()
                    kind_rows = (
                        row | {"block": shard.score(row["block"]).tobytes()}
                        for row in kind_rows
                    )
                while batch_rows := list(islice(kind_rows, ANSWERS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(batch_rows).select(
                        ["chunk", "kind", "block"]
                    )

    def aggregate_scores(partial_scores: pa.Table) -> pa.Table:
        *gains, totals = partial_scores.sort_by("kind")["block"].to_pylist()
        gains = np.frombuffer(b"".join(sorted(gains)), GAIN_DTYPE)
        totals = np.frombuffer(totals, TOTAL_DTYPE)
        log_probability = totals["floor"] + np.bincount(gains["text"], gains["gain"])
        perplexity = np.exp(-log_probability / totals["n_tokens"])
        return pa.table(
            {
                "key": totals["key"],
                "n_tokens": totals["n_tokens"],
                "perplexity": perplexity,
            }
        )

    # The shard-to-task mapping has one row per task.
    shard_by_task = np.repeat(np.arange(len(n_replicas)), n_replicas)
    tasks_df = spark.createDataFrame(
        pa.table({"shard": shard_by_task, "task": np.arange(n_tasks)})
    )
    blocks_df = (
        counts_df.drop("load", "times")
        .withColumn("kind", lit(COUNTS))
        .union(sums_df.withColumn("kind", lit(SUMS)))
    )
    replicas_df = blocks_df.join(broadcast(tasks_df), "shard").drop("shard")
    for wave in range(waves):
        # Partial scores identify a text by its index in its chunk. Sort so that a retried task builds identical chunks.
        wave_df = (
            texts_df.select("key", "text")
            .where(pmod(xxhash64("key"), waves) == wave)
            .sortWithinPartitions("key")
        )
        partial_scores_df = (
            wave_df.mapInArrow(
                build_lookups, "task long, kind long, chunk long, block binary"
            )
            .unionByName(replicas_df, allowMissingColumns=True)
            .withColumn("task", col("task").cast("int"))
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("task", "kind")
            .mapInArrow(score_lookups, "chunk long, kind long, block binary")
        )
        scores_df = partial_scores_df.groupBy("chunk").applyInArrow(
            aggregate_scores, "key long, n_tokens long, perplexity double"
        )
        work_table(scores_df, f"{work_dir}/wave={wave}")
    dedup_aggs = (F.max(name).alias(name) for name in ("n_tokens", "perplexity"))
    return spark.read.parquet(work_dir).groupBy("key").agg(*dedup_aggs)


class ModelShard:
    """A single model shard, built from its ``ngram_counts`` and the cross-shard aggregates in ``shared_sums``."""

    def __init__(
        self,
        ngram_counts: np.ndarray,
        shared_sums: np.ndarray,
        ranking: RankedVocabulary,
        ranked_probs: np.ndarray,
        smoothing: SmoothingParams,
    ):
        self.ranking = ranking
        self.ranked = ranked_probs
        self.floor = smoothing.floor
        word_ids, n = shared_sums[:2, shared_sums[1] > 0]
        self.words = VectorizedHashTable(
            word_ids, smoothing.discounted(n, 1) / smoothing.n_pairs, missing=0
        )
        self.grams = {}
        context_sums = [shared_sums[:, shared_sums[2] > 0]]
        for ngrams, n in islice(
            _iter_ngram_levels(ngram_counts), len(smoothing.discounts) - 1
        ):
            self.grams[len(ngrams)] = VectorizedHashTable(
                _hash_ngrams(ngrams), smoothing.discounted(n, len(ngrams)), missing=-1
            )
            is_local = ~ranking.is_split(ngrams[-2])
            context_sums.append(
                _context_sums(
                    ngrams.compress(is_local, axis=1), n[is_local], smoothing.discounts
                )[1]
            )
        keys, _, total, discount_mass = np.hstack(context_sums)
        self.contexts = VectorizedHashTable(
            keys.copy(), total, discount_mass * FREED_UNIT, missing=1
        )

    def score(self, block: bytes) -> np.ndarray:
        """Return a ``GAIN_DTYPE`` record with the log-probability gain of each text that has lookups in ``block``."""
        pivot, text_idx, last_word, *earlier_words = unpack_block(block)
        ngrams = np.vstack([*earlier_words, pivot, last_word])
        is_predicted = last_word != START
        # A word's unigram probability is accounted for in the lookup where it is the pivot.
        gains = np.log(
            1 + self._above_floor(pivot) / self.floor[self.ranking.shapes(pivot)]
        )

        # Not every shard of a split pivot has all its contexts, so their backoff weights are applied one token early.
        apply_backoff = is_predicted & ~self.ranking.is_split(pivot)
        early_backoff_idx = np.flatnonzero(
            self.ranking.is_split(last_word)
            & (is_predicted | (ngrams[1:] == START).all(axis=0))
        )
        seen_idx = np.flatnonzero(is_predicted)
        probability = (
            self._above_floor(last_word) + self.floor[self.ranking.shapes(last_word)]
        )[seen_idx]
        for length in range(2, len(ngrams) + 1):
            total, discount_mass = self.contexts(
                _hash_ngrams(ngrams[1 - length :].take(early_backoff_idx, axis=1))
            )
            gains[early_backoff_idx] += np.log(discount_mass / total)
            context_keys = _hash_ngrams(ngrams[-length:-1])
            total, discount_mass = self.contexts(context_keys)
            gains += apply_backoff * np.log(discount_mass / total)

            # An n-gram seen in training scores higher than backoff alone. It can only have been seen if its suffix
            # was, in which case this shard also has its last word and its context.
            (discounted_counts,) = self.grams[length](
                _hash_ngrams([context_keys[seen_idx], last_word[seen_idx]])
            )
            match_idx = np.flatnonzero(discounted_counts >= 0)
            seen_idx = seen_idx[match_idx]
            discounted_counts = discounted_counts[match_idx]
            backoff_mass = discount_mass[seen_idx] * probability[match_idx]
            gains[seen_idx] += np.log(1 + discounted_counts / backoff_mass)
            probability = (discounted_counts + backoff_mass) / total[seen_idx]
        unique_text_idx = np.flatnonzero(np.bincount(text_idx))
        return np.rec.fromarrays(
            [unique_text_idx, np.bincount(text_idx, gains)[unique_text_idx]], GAIN_DTYPE
        )

    def _above_floor(self, ids: np.ndarray) -> np.ndarray:
        probs = self.ranked.take(ids, mode="clip")
        unranked_idx = np.flatnonzero(ids >= WORD_BIT)
        (probs[unranked_idx],) = self.words(ids[unranked_idx])
        return probs


class VectorizedHashTable:
    """A hash table from ``keys`` to ``columns`` with vectorized lookups."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray, missing: float):
        self.index = pd.Index(keys)
        self.columns = [
            np.append(column, missing).astype(np.float32) for column in columns
        ]

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        positions = self.index.get_indexer(keys)
        return [column[positions] for column in self.columns]


class TokenizedChunk(NamedTuple):
    """A batch of texts stored as one circular array of ``entries`` that index into ``tokens``.

    Each text consists of its words, then END, then START padding up to the next text.
    """

    keys: np.ndarray
    text_of: np.ndarray
    tokens: np.ndarray
    entries: np.ndarray

    def grams(self, ranking: RankedVocabulary, order: int) -> np.ndarray:
        """Return the n-gram ending at each position as a column of ids."""
        ids = ranking.ids(self.tokens)[self.entries]
        return np.vstack([np.roll(ids, lag) for lag in reversed(range(order))])

    def lookups(self, ranking: RankedVocabulary, order: int) -> np.ndarray:
        """Return the n-grams with rows (pivot, text index, last word, earlier words), sorted by the first two."""
        ids = ranking.ids(self.tokens)
        ordinals = np.empty_like(ids)
        ordinals[np.argsort(ids)] = np.arange(len(ids))
        # Packing each position into the low bits of its sort key is several times faster than argsort.
        positions = np.sort(
            np.roll(ordinals[self.entries], 1) << 32 | np.arange(len(self.entries))
        ) & (2**32 - 1)
        id_sequence = ids[self.entries]
        words = [
            id_sequence.take(positions - lag, mode="wrap")
            for lag in (1, 0, *range(order - 1, 1, -1))
        ]
        return np.vstack([words[0], self.text_of[positions], *words[1:]])


def _chunks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[TokenizedChunk]:
    """Tokenize texts in chunks of a few megabytes, skipping texts with no words."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // BYTES_PER_CHUNK
        )
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            word_lists = pc.ascii_split_whitespace(batch["text"][start:end])
            is_word = pc.not_equal(word_lists.flatten(), "")
            n_words = np.bincount(word_lists.value_parent_indices().filter(is_word))
            row_idx = np.flatnonzero(n_words)
            n_words = n_words[n_words > 0]
            if not len(row_idx):
                continue
            words = word_lists.flatten().filter(is_word).dictionary_encode()
            word_codes = words.indices.to_numpy()
            text_idx = np.arange(len(row_idx))

            positions = np.arange(len(word_codes)) + np.repeat(
                text_idx * order, n_words
            )
            is_run_start = (word_codes != np.roll(word_codes, 1)) | (
                positions != np.roll(positions, 1) + 1
            )
            is_excess_repeat = (
                positions - np.maximum.accumulate(positions * is_run_start)
                >= REPETITION_THRESHOLD
            )
            entries = np.full(len(word_codes) + len(row_idx) * order, START)
            entries[positions] = np.where(
                is_excess_repeat, STUTTER, FIRST_SHAPE + word_codes
            )
            entries[np.cumsum(n_words + order) - order] = END
            tokens = np.append(
                [START, END, STUTTER], _hash_words(words.dictionary.cast(pa.string()))
            )
            yield TokenizedChunk(
                batch["key"].to_numpy()[start + row_idx],
                np.repeat(text_idx, n_words + order),
                tokens,
                entries,
            )
        _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and should not retain their peak usage."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def _hash_words(words: pa.StringArray) -> np.ndarray:
    """Return each word's token. The hash is the sum of one pseudorandom value per (position, byte) pair."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    starts = offsets[:-1]
    positions = np.arange(len(data)) - np.repeat(starts, np.diff(offsets))
    hashes = np.add.reduceat(_splitmix64(positions << 8 | data), starts)

    # Collapsing ASCII runs first leaves few distinct values, and only those need the full Unicode patterns.
    symbols = ASCII_SHAPE_TABLE[data]
    keep_mask = (symbols != np.roll(symbols, 1)) | (symbols > 127)
    keep_mask[starts] = True
    offsets = np.append(0, np.cumsum(keep_mask)[offsets[1:] - 1]).astype(np.int32)
    partial_shapes = pa.StringArray.from_buffers(
        len(words), *map(pa.py_buffer, (offsets, symbols[keep_mask]))
    ).dictionary_encode()
    shapes = partial_shapes.dictionary
    for symbol, pattern in WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    checksums = [
        zlib.crc32(re.sub(r"(.)\1+", r"\1", shape).encode())
        for shape in shapes.dictionary.to_pylist()
    ]
    shape_ids = (
        FIRST_SHAPE
        + np.take(checksums, shapes.indices.take(partial_shapes.indices)) % N_SHAPES
    )
    return hashes % WORD_BIT & ~SHAPE_MASK | WORD_BIT | shape_ids


def _rank_words(
    texts_df: DataFrame, order: int, head_size: int, path: str
) -> tuple[np.ndarray, np.ndarray, int]:
    """Rank the special tokens and up to ``head_size`` of the most frequent words, using a power-of-two count cutoff."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, order):
            yield pa.record_batch(
                {"token": chunk.tokens, "n": np.bincount(chunk.entries)}
            )

    n = col("n")
    is_special_token = col("token") < WORD_BIT
    partial_counts_df = texts_df.mapInArrow(count_tokens, "token long, n long").where(
        n > 0
    )
    word_counts_df = work_table(
        partial_counts_df.groupBy("token").agg(F.sum(n).alias("n")), path
    )
    histogram = (
        word_counts_df.groupBy(F.floor(log2(n))).agg(F.count("*"), F.sum(n)).collect()
    )
    min_bucket = next(
        m
        for m in range(65)
        if sum(count for bucket, count, _ in histogram if bucket >= m) <= head_size
    )

    top_words = (
        word_counts_df.where(is_special_token | (F.floor(log2(n)) >= min_bucket))
        .toArrow()
        .to_pandas()
    )
    top_words = top_words.sort_values(["n", "token"], ascending=False).set_index(
        "token"
    )["n"]
    top_words = top_words.reindex(
        np.append([START, END, STUTTER], top_words.index[top_words.index >= WORD_BIT]),
        fill_value=1,
    )
    n_shards = math.ceil(
        sum(n_tokens for _, _, n_tokens in histogram) / TOKENS_PER_SHARD
    )
    return (
        top_words.index.to_numpy(),
        top_words.to_numpy(),
        max(n_shards, FEWEST_SHARDS),
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to 64-bit integers."""
    bits = values.view(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits ^ bits >> 31).view(np.int64)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each column of ids to a 63-bit key. A unigram's key is its id."""
    return reduce(lambda acc, ids: (_splitmix64(acc) & KEY_MASK) ^ ids, ngrams)


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``ngrams`` and the index of each input column among them."""
    group_ids, keys = pd.factorize(_hash_ngrams(ngrams), size_hint=ngrams.shape[1])
    unique_idx = np.empty(len(keys), np.intp)
    unique_idx[group_ids] = np.arange(len(group_ids))
    return ngrams.take(unique_idx, axis=1), group_ids


def _merge_counts(blocks: list[np.ndarray]) -> np.ndarray:
    """Merge blocks with rows (pivot, last word, earlier words, count) into one sorted block, summing by n-gram."""
    ngram_counts = np.hstack(blocks)
    ngrams, group_ids = _deduplicate_ngrams(ngram_counts[:-1])
    merged = np.vstack(
        [ngrams, np.bincount(group_ids, ngram_counts[-1]).astype(np.int64)]
    )
    return merged.take(np.lexsort([merged[1], merged[0]]), axis=1)


def _iter_ngram_levels(
    ngram_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams and their counts from the highest order down to unigrams. Lower orders use continuation counts."""
    ngrams = np.roll(ngram_counts[:-1], -2, axis=0)
    n = ngram_counts[-1]
    yield ngrams, n
    while len(ngrams) > 1:
        ngrams, group_ids = _deduplicate_ngrams(ngrams[1:])
        yield ngrams, np.bincount(group_ids)


def _context_sums(
    ngrams: np.ndarray, n: np.ndarray, discounts: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct contexts of ``ngrams`` and their ``SUM_FIELDS`` aggregates."""
    contexts, group_ids = _deduplicate_ngrams(ngrams[:-1])
    total = np.bincount(group_ids, n)
    discount_mass = np.bincount(group_ids, discounts[len(ngrams)].take(n, mode="clip"))
    sums = np.rint([np.zeros_like(total), total, discount_mass / FREED_UNIT]).astype(
        np.int64
    )
    return contexts, np.vstack([_hash_ngrams(contexts), sums])


def _partition_by_shard(columns: np.ndarray, shards: np.ndarray) -> list:
    """Partition ``columns`` by shard, preserving order. Return the non-empty shard ids and a packed block for each."""
    sort_idx = np.argsort(
        shards.astype(np.min_scalar_type(shards.max())), kind="stable"
    )
    starts = np.flatnonzero(np.diff(shards[sort_idx], prepend=-1))
    return [
        shards[sort_idx[starts]],
        [
            pack_block(columns.take(idx, axis=1))
            for idx in np.split(sort_idx, starts[1:])
        ],
    ]
