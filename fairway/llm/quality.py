"""Document quality filters based on heuristic rules and on perplexity under a model trained on trusted text."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    floor,
    greatest,
    left,
    length,
    lit,
    log,
    ltrim,
    percentile,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from fairway.llm import WORD_PATTERN
from fairway.llm.language_model import perplexities, train_language_model
from fairway.sources.storage import ensure_checkpoint_dir


class QualityRule(NamedTuple):
    """A document fails if ``measure`` is below ``low`` or above ``high``."""

    measure: str
    low: float = -math.inf
    high: float = math.inf


BASE_RULES = (
    QualityRule("n_words", low=50),
    QualityRule("repeat_word_ratio", high=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("stop_word_ratio", low=0.03),
    QualityRule("upper_case_ratio", high=0.5),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from have not or but we you he she they
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les en un du une que est pour qui dans par au sur pas avec il ne
    el y los se del las por con no una su para al lo como
""".split()

MAX_BROADCAST_IDS = 5_000_000
# Quantiles are computed from a log-perplexity histogram with this many bins per unit, so they are accurate to 0.1%.
BINS_PER_NAT = 1000


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its failed rules, and flags for failing a base rule and passing all rules."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.measure for rule in BASE_RULES])
    )
    return apply_rules(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute metrics on each full text and check them against ``rules``, in one projection with no shuffle or UDF.

    Returns one row per input row: ``doc_id``, the counts and ratios defined below, ``failed_rules`` and ``kept``. Lines
    without words are ignored. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.

    Null text is treated as empty: all its metrics are 0, so it fails the length rule. Rule bounds are inclusive. Null
    ids and duplicate rows are processed normally. Empty input returns no rows, and extra columns are ignored.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    # Sorting makes duplicate trigrams adjacent. No lambda references a whole array, so long texts stay O(n log n) even
    # when the optimizer inlines these expressions into a filter.
    n_words = size(words)
    second = F.slice(words, 2, n_words)
    third = F.slice(words, 3, n_words)
    positions = sequence(lit(0), n_words)
    trigrams = arrays_zip(
        words.alias("a"), second.alias("b"), third.alias("c"), positions.alias("at")
    )
    duplicate_pairs = F.filter(
        arrays_zip(
            col("windows").alias("one"), F.slice("windows", 2, n_words).alias("next")
        ),
        lambda pair: (pair.one.c == pair.next.c)
        & (pair.one.b == pair.next.b)
        & (pair.one.a == pair.next.a),
    )
    repeat_positions = flatten(
        transform(concat("twins.one.at", "twins.next.at"), lambda i: sequence(i, i + 2))
    )

    counts = {
        "n_words": n_words,
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_stop_words": size(
            F.filter(
                words, lambda word: word.isin(*stop_words, *map(str.title, stop_words))
            )
        ),
        "n_upper_case": regexp_count(text, lit(r"\p{Lu}{2,}")),
        "n_repeat_words": size(array_distinct(repeat_positions)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•‣◦"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "upper_case_ratio": ("n_upper_case", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    failures = [
        when(~col(rule.measure).between(rule.low, rule.high), rule.measure)
        for rule in rules
    ]
    return (
        documents.select("doc_id", coalesce(text, lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("windows", sort_array(trigrams))
        .withColumn("twins", duplicate_pairs)
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumns(
            {
                name: col(numer) / greatest(denom, lit(1))
                for name, (numer, denom) in ratios.items()
            }
        )
        .withColumn(
            "failed_rules", array_compact(array(*failures).cast("array<string>"))
        )
        .withColumn("kept", size("failed_rules") == 0)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it passes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return classify_by_perplexity(documents, corpus=documents, labels=labels).drop(
        "key"
    )


def classify_by_perplexity(
    documents: DataFrame,
    corpus: DataFrame,
    labels: DataFrame,
    quantile: float = 0.99,
    margin: float = 3.0,
) -> DataFrame:
    """Accept documents whose perplexity is at most ``margin`` times the ``quantile`` of their language's trusted text.

    A ``corpus`` row is trusted if its id has a ``quality`` of 1 in ``labels``. Three quarters of the trusted rows train
    the model. The rest are held out to calibrate the thresholds, since perplexity is biased low on training data.
    Identical texts always fall in the same split. Documents are weighted by token count, so a few short outliers do not
    shift a threshold. A language with no trusted text falls back to ``margin`` times the median of its own documents,
    which reflects good text as long as low-quality documents account for less than half of the tokens.
    Returns one row per row of ``documents``: ``doc_id``, ``key`` (see ``document_key``), ``lang``, ``perplexity``,
    ``threshold`` and ``kept``.

    Text that is null or has no words gets a null perplexity and is rejected. A null language forms its own group, a
    null label is not trusted, and the threshold is inclusive. Each row is scored on its own untruncated text, even if
    its id is duplicated or null. If there is no trusted text at all, every text gets the same score and is kept. Empty
    input returns no rows, and extra columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id")
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        trusted_ids = broadcast(trusted_ids)
    trusted_docs = corpus.select("doc_id", "lang", "text").join(
        trusted_ids, "doc_id", "left_semi"
    )
    holdout_filter = pmod(xxhash64("text"), 4) == 0
    model = train_language_model(trusted_docs.filter(~holdout_filter))

    input_docs, holdout_docs = (
        df.select(
            "doc_id",
            "lang",
            "text",
            document_key().alias("key"),
            lit(is_holdout).alias("is_yardstick"),
        )
        for df, is_holdout in [
            (documents, False),
            (trusted_docs.filter(holdout_filter), True),
        ]
    )
    all_docs = input_docs.unionByName(holdout_docs)
    # When the input is the corpus itself, it already contains the holdout documents, so avoid scoring them twice.
    scores = perplexities(
        input_docs if documents.sameSemantics(corpus) else all_docs, model
    )
    scored_docs = (
        all_docs.drop("text").join(scores.hint("rebalance"), "key", "left").checkpoint()
    )

    # Each task pre-aggregates its own histogram, so a skewed language only adds partial histograms to merge.
    upper_edge = floor(log("perplexity") * BINS_PER_NAT) + 1
    holdout_quantile = percentile(
        when(col("is_yardstick"), upper_edge), quantile, col("n_tokens")
    )
    fallback_median = percentile(upper_edge, 0.5, col("n_tokens"))
    thresholds = (
        scored_docs.filter(col("perplexity").isNotNull())
        .groupBy(col("lang").alias("language"))
        .agg(
            (
                margin * exp(coalesce(holdout_quantile, fallback_median) / BINS_PER_NAT)
            ).alias("threshold")
        )
    )
    passes_threshold = coalesce(col("perplexity") <= col("threshold"), lit(False))
    return (
        scored_docs.filter(~col("is_yardstick"))
        .join(
            thresholds.hint("rebalance"),
            col("lang").eqNullSafe(col("language")),
            "left",
        )
        .select(
            "doc_id",
            "key",
            "lang",
            "perplexity",
            "threshold",
            passes_threshold.alias("kept"),
        )
    )


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into the join key for perplexity scores, since different texts may share an id."""
    return xxhash64("doc_id", coalesce("text", lit("")))
