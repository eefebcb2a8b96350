"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Inserting, deleting or substituting one letter changes at most two elements of a word's letter multiset. Encoded as
binary vectors with one dimension for the first "a", one for the second "a" and so on, words one edit apart are
therefore within Hamming distance 2. PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006)
generates a few signatures per vector so that any two such vectors share at least one. An equi-join on the signature
then finds every matching pair without a cross join.
"""

import math
from itertools import combinations, count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_prepend,
    array_repeat,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from fairway.sources.storage import ensure_checkpoint_dir, work_table

LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MAX_HAMMING = 2
MAX_BROADCAST_SIGNATURES = 1_000_000
# Spark's levenshtein takes quadratic time even with a threshold, so longer words are verified by comparing suffixes.
SHORT_WORD_LENGTH = 200


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' words with their frequency, neighbour count, preferred form and root."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_spellings(extract_words(documents))


def extract_words(documents: DataFrame) -> DataFrame:
    """Tokenize each full ``text`` into ASCII-lowercased runs of Latin-1 letters, returning ``doc_id`` and ``word``.

    Null or empty text produces no rows, duplicate rows are each tokenized, and extra columns are ignored.
    """
    word = col("word")
    lowered = when(
        word.rlike("[A-Z]"), translate(word, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    ).otherwise(word)
    tokens = explode(regexp_extract_all("text", lit(LETTER_RUN_PATTERN), 0))
    return documents.select("doc_id", tokens.alias("word")).withColumn("word", lowered)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Group spelling variants among words with at least ``min_length`` code points and ``min_count`` occurrences.

    Returns one row per eligible word: ``word``, ``form``, ``root``, ``n`` (its frequency), ``n_near`` (the number of
    eligible neighbours at edit distance 1) and ``form_n`` (the frequency of ``form``). ``form`` is the most frequent
    neighbour if it is at least ``min_ratio`` times as frequent as the word, and null otherwise. ``root`` is the last
    word in the chain of forms, or the word itself if it has no form.

    Ties between equally frequent neighbours are broken by code point order. Null words are skipped, and long words are
    not truncated. Empty input returns no rows, and extra columns are ignored.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    work_dir = f"{ensure_checkpoint_dir(occurrences.sparkSession)}/spellings-{uuid4()}"
    word_counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = work_table(word_counts.filter(col("n") >= min_count), f"{work_dir}/words")

    symmetric_pairs = array(
        *(struct(col(a).alias("own"), col(b).alias("near")) for a, b in ("ab", "ba"))
    )
    neighbours = (
        find_one_edit_pairs(words)
        .select(inline(symmetric_pairs))
        .groupBy(col("own.word").alias("word"))
        .agg(
            F.count("*").alias("n_near"),
            min_by("near", struct(-col("near.n"), "near.word")).alias("best"),
        )
    )
    form = when(col("best.n") >= min_ratio * col("n"), col("best"))
    word_forms = words.join(neighbours, "word", "left").withColumns(
        {"form": form["word"], "form_n": form["n"]}
    )
    word_forms = work_table(
        word_forms.fillna(0, "n_near").drop("best"), f"{work_dir}/forms"
    )

    # Resolve roots by pointer jumping: each iteration points a word at its grandparent, halving the remaining path.
    roots = word_forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    for iteration in count():
        next_hops = roots.select(
            col("word").alias("root"), col("root").alias("further")
        )
        updated_roots = roots.join(next_hops, "root", "left").withColumn(
            "root", coalesce("further", "root")
        )
        roots = work_table(updated_roots, f"{work_dir}/roots-{iteration}")
        if roots.filter(col("further").isNotNull()).isEmpty():
            break
        roots = roots.drop("further")
    return word_forms.join(roots, "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame, n_groups: int = 1, n_parts: int = 7, block_size: int = 2_000
) -> DataFrame:
    """Return all row pairs, as structs ``a`` and ``b``, whose distinct ``word`` values are exactly one edit apart.

    Dimensions are hashed into ``n_groups`` groups of ``n_parts`` parts. By the pigeonhole principle, some group holds
    at most ``k = MAX_HAMMING // n_groups`` of a pair's differences, so the words agree on at least ``n_parts - k`` of
    its parts. Every combination of that many parts is a signature. More parts produce more signatures and fewer
    candidates. To limit skew, the words of a hot signature are hashed into blocks of about ``block_size``, and each
    pair of blocks gets its own join key. None of these three parameters affects the result.
    """
    n_excluded = math.ceil((MAX_HAMMING + 1) / n_groups) - 1
    if n_parts <= n_excluded:
        raise ValueError(f"n_parts must be above {n_excluded}")
    word = col("word")

    def hash_occurrences(letter: Column) -> Column:
        n_occurrences = length(word) - length(replace(word, letter))
        return transform(
            array_repeat(letter, n_occurrences), lambda _, i: xxhash64(letter, i)
        )

    def xor_reduce(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))

    def hash_part(part: Column) -> Column:
        return xor_reduce(
            F.filter(
                "dimensions",
                lambda dimension: pmod(dimension, n_groups * n_parts) == part,
            )
        )

    def encode_bigram(first: Column, second: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("long"), F.hash(first, second))

    spark = words.sparkSession
    work_dir = f"{ensure_checkpoint_dir(spark)}/near-words-{uuid4()}"
    dimensions = flatten(transform(array_distinct("letters"), hash_occurrences))
    vectors = work_table(
        words.select(struct("*").alias("row"), word)
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), word)
        .withColumn("letters", split(word, ""))
        # Exploding a single-element array prevents Spark from recomputing the dimensions for every part.
        .withColumn("dimensions", explode(array(dimensions)))
        .withColumn("parts", transform(lit(list(range(n_groups * n_parts))), hash_part))
        .withColumn(
            "sketch",
            xor_reduce(
                zip_with(array_prepend("letters", "^"), "letters", encode_bigram)
            ),
        )
        .select("row", "parts", "sketch"),
        f"{work_dir}/vectors",
    )
    groups = [
        range(start, start + n_parts) for start in range(0, n_groups * n_parts, n_parts)
    ]
    part_subsets = [
        parts for group in groups for parts in combinations(group, n_parts - n_excluded)
    ]
    signatures = [
        xxhash64(lit(i), *map(col("parts").getItem, parts))
        for i, parts in enumerate(part_subsets)
    ]
    word_signatures = vectors.select(
        explode(array(*signatures)).alias("signature"), "row", "sketch"
    )

    block_counts = word_signatures.groupBy("signature").agg(
        ceil(F.count("*") / block_size).alias("n_blocks")
    )
    hot_keys = work_table(
        block_counts.filter(col("n_blocks") > 2), f"{work_dir}/crowded"
    )
    hot_keys = (
        broadcast(hot_keys)
        if hot_keys.count() <= MAX_BROADCAST_SIGNATURES
        else hot_keys
    )
    n_blocks = coalesce("n_blocks", lit(1))
    other_block = col("other")
    block = pmod(xxhash64("row.word"), n_blocks)
    tiled = (
        word_signatures.join(hot_keys, "signature", "left")
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .filter((other_block != block) | (n_blocks == 1))
        .select(
            xxhash64(
                "signature", least(block, other_block), greatest(block, other_block)
            ),
            "row",
            "sketch",
        )
    )

    # Each character bigram flips one bit of a word's sketch, so a single edit changes at most four bits.
    # This prefilter rejects most anagrams before the edit distance is computed.
    passes_prefilter = bit_count(col("a_sketch").bitwiseXOR(col("b_sketch"))) <= 4
    a, b = col("a.word"), col("b.word")
    is_match = when(passes_prefilter & (a < b), _one_edit_apart(a, b))
    candidates = tiled.toDF("key", "a", "a_sketch").join(
        tiled.toDF("key", "b", "b_sketch").hint("merge"), "key"
    )
    return work_table(
        candidates.filter(is_match).select("a", "b").distinct(), f"{work_dir}/pairs"
    )


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Check whether two distinct words are at edit distance 1.

    Short words use ``levenshtein``. Long words match if their suffixes are equal after one edit at the first mismatch.
    """
    char_matches = zip_with(split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y))
    suffix_length = (
        greatest(length(a), length(b)) - array_position(char_matches, False)
    ).cast("int")
    suffixes_match = (F.abs(length(a) - length(b)) <= 1) & (
        right(a, suffix_length) == right(b, suffix_length)
    )
    return when(
        octet_length(a) <= SHORT_WORD_LENGTH, levenshtein(a, b, 1) == 1
    ).otherwise(suffixes_match)
