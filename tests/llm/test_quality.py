"""Tests for quality rules and the perplexity classifier. The low-quality text in this module is synthetic."""

import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from fairway.llm import WORD_PATTERN, language_model, quality
from fairway.llm.blocks import pack_block, unpack_block
from fairway.llm.language_model import (
    END,
    FIRST_SHAPE,
    N_SHAPES,
    START,
    STUTTER,
    kneser_ney_discounts,
    perplexities,
    train_language_model,
)
from fairway.llm.quality import QualityRule, apply_rules, classify_by_perplexity
from tests.llm.conftest import (
    DOCUMENTS_SCHEMA,
    Document,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan, records

LABELS_SCHEMA = "doc_id long, quality int"


def compute_base_counts(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_base_counts_match_reference(
    spark, sample_dir, odd_documents, chance, tmp_path
):
    repetitive_rows = [(i, " ".join(chance.choices("abcde", k=i))) for i in range(120)]
    documents = odd_documents.unionByName(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), allowMissingColumns=True
    ).unionByName(
        spark.createDataFrame(repetitive_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    rows = quality.quality_rules(spark, str(tmp_path)).collect()

    assert_same_rows(
        (row[:7] for row in rows),
        (compute_base_counts(*row[:2]) for row in documents.collect()),
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_rule_flags_only_its_own_violation(spark, chance):
    words = generate_prose(chance, 200).split()
    lines = [" ".join(words[i : i + 20]) for i in range(0, 200, 20)]
    texts = {
        None: " ".join(words[:50]),
        "n_words": " ".join(words[:49]),
        "repeat_word_ratio": " ".join(words + words[:80]),
        "mean_word_length": " ".join(
            word * 3 if len(word) > 4 else word for word in words
        ),
        "symbol_ratio": " ".join(word + "#" * (len(word) > 4) for word in words),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "upper_case_ratio": " ".join(
            word.upper() if len(word) > 3 else word for word in words
        ),
        "dup_line_ratio": " ".join(words) + "\nhome" * 5,
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}…" for line in lines),
    }

    results = apply_rules(
        spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    ).collect()

    assert {row.doc_id: (row.failed_rules, row.kept) for row in results} == {
        name: ([name] if name else [], not name) for name in texts
    }


def test_custom_rules_run_without_python_udfs_or_shuffle(odd_documents, no_documents):
    filtered = apply_rules(
        odd_documents, [QualityRule("n_words", low=2, high=3)]
    ).filter(col("kept"))

    assert not re.search("Python|Arrow|Exchange|UDF", get_executed_plan(filtered))
    assert sorted(row.doc_id for row in filtered.collect()) == [4, 5]
    assert apply_rules(odd_documents, []).filter(~col("kept")).isEmpty()
    assert apply_rules(no_documents).isEmpty()


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = {ngram[-1] for ngram in counts}
        self.shapes = range(END, FIRST_SHAPE + N_SHAPES)
        self.n_known = Counter(map(self.shape, self.tokens))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = [
                0,
                *kneser_ney_discounts([n[1], n[2], n[3], n[4]]),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def shape(self, word):
        """Return the word's shape ID. Markers map to themselves; a negative ID denotes an unseen word of that shape."""
        if isinstance(word, int):
            return abs(word)
        categories = zip(word, map(unicodedata.category, word))
        symbols = (
            (
                "A"
                if category == "Lu"
                else {"L": "a", "M": "a", "N": "0"}.get(category[0], char)
            )
            for char, category in categories
        )
        return (
            FIRST_SHAPE
            + zlib.crc32("".join(symbol for symbol, _ in groupby(symbols)).encode())
            % N_SHAPES
        )

    def grams(self, text):
        words = re.findall(WORD_PATTERN, text or "")
        tokens = [
            STUTTER if words[max(i - 5, 0) : i] == [word] * 5 else word
            for i, word in enumerate(words)
        ]
        padded = [START] * (self.order - 1) + tokens + [END]
        return (
            [tuple(padded[i : i + self.order]) for i in range(len(tokens) + 1)]
            if words
            else []
        )

    def probability(self, ngram):
        if len(ngram) > 1:
            lower_order_prob = self.probability(ngram[1:])
        else:
            shape_prob = (self.n_known[self.shape(ngram[0])] + 1) / (
                len(self.tokens) + len(self.shapes)
            )
            lower_order_prob = shape_prob / (len(self.tokens) + 1)
        next_counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count, backoff_mass = next_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        counts = Counter(self.grams(text))
        return math.exp(
            -sum(n * math.log(self.probability(ngram)) for ngram, n in counts.items())
            / counts.total()
        )


def test_computes_discounts_from_counts_of_counts():
    assert kneser_ney_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        kneser_ney_discounts([5, 0, 1, 1])
        == kneser_ney_discounts([1, 1, 50, 1])
        == [0.5, 1, 1.5]
    )


@pytest.mark.parametrize(("order", "head_size"), [(2, 10**6), (3, 300), (4, 0)])
def test_perplexities_match_reference_model(spark, odd_rows, chance, order, head_size):
    trusted = [
        *(generate_prose(chance, chance.randint(1, 150)) for _ in range(60)),
        None,
        "",
        "a a a a a a a a",
    ]
    texts = [row.text for row in odd_rows] + trusted[:5]

    model = train_language_model(
        spark.createDataFrame(pa.table({"text": trusted})), order, head_size=head_size
    )
    scored = perplexities(
        spark.createDataFrame(pa.table({"key": range(len(texts)), "text": texts})),
        model,
    )

    reference = ReferenceKneserNeyModel(trusted, order)
    expected = {
        key: pytest.approx(reference.perplexity(text), 1e-5)
        for key, text in enumerate(texts)
        if reference.grams(text)
    }
    assert {row.key: row.perplexity for row in scored.collect()} == expected
    unseen_counts = {
        -shape: len(reference.tokens) + 1 - reference.n_known[shape]
        for shape in reference.shapes
    }
    words_per_token = dict.fromkeys(reference.tokens, 1) | unseen_counts
    for ngram in reference.grams(trusted[0])[:3]:
        assert sum(
            n * reference.probability((*ngram[:-1], token))
            for token, n in words_per_token.items()
        ) == pytest.approx(1)


@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**63 - 1)] * 3)))
def test_block_packing_round_trips(rows):
    block = np.array(sorted(rows), np.int64).reshape(-1, 3).T

    assert unpack_block(pack_block(block)).tolist() == block.tolist()


def test_hot_key_is_split_across_shards_and_task_retries_preserve_scores(
    spark, chance, monkeypatch
):
    texts = [" hot ".join(generate_prose(chance, 60).split()) for _ in range(60)]
    df = spark.createDataFrame(pa.table({"key": range(60), "text": texts}))
    model = train_language_model(df.filter("key < 40"), head_size=20)

    chunks = language_model._chunks
    monkeypatch.setattr(
        language_model,
        "_chunks",
        lambda *args: chunks(*args) if TaskContext.get().attemptNumber() else 0,
    )
    monkeypatch.setattr(language_model, "BYTES_PER_CHUNK", 2_000)
    monkeypatch.setattr(language_model, "BYTES_PER_COPY", 3_000)
    scored = perplexities(df, model, waves=1).orderBy("key").collect()

    reference = ReferenceKneserNeyModel(texts[:40], 3)
    assert [row.perplexity for row in scored] == pytest.approx(
        list(map(reference.perplexity, texts)), 1e-5
    )
    assert model.loads.max() < model.loads.sum() / 4


def test_rare_words_and_word_order_affect_perplexity(spark, chance):
    # Synthetic phrases of random letters. In 40,000 training words, one appears three times and another once.
    repeated, singleton, unseen = (
        ["".join(chance.choices("cdfghjlpq", k=9)) for _ in range(20)] for _ in range(3)
    )
    trusted = [
        *(generate_prose(chance, 200) for _ in range(200)),
        *[" ".join(repeated)] * 3,
        " ".join(singleton),
    ]
    texts = [
        " ".join(words)
        for words in (repeated, repeated[::-1], singleton, singleton[::-1], unseen)
    ]

    model = train_language_model(spark.createDataFrame(pa.table({"text": trusted})))
    scored = perplexities(
        spark.createDataFrame(pa.table({"key": range(len(texts)), "text": texts})),
        model,
    )

    (
        repeated_ppl,
        repeated_reversed_ppl,
        singleton_ppl,
        singleton_reversed_ppl,
        unseen_ppl,
    ) = (row.perplexity for row in scored.orderBy("key").collect())
    assert 10 * repeated_ppl < repeated_reversed_ppl < unseen_ppl
    assert 10 * singleton_ppl < singleton_reversed_ppl < unseen_ppl


def test_classifier_generalizes_to_held_out_labels(spark, sample_root):
    documents = spark.read.parquet(f"{sample_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{sample_root}/sf0.1/labels.parquet")
    held_out = labels.filter(col("doc_id") % 3 == 0)

    results = classify_by_perplexity(
        documents.join(held_out, "doc_id"), documents, labels.subtract(held_out)
    )

    pass_rates = dict(
        results.join(held_out, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05
    thresholds = results.select("lang", "threshold").distinct().collect()
    assert len(thresholds) == len({row.threshold for row in thresholds}) == 4


def test_classifies_every_edge_case_row(
    spark, odd_documents, odd_rows, chance, monkeypatch
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", 0)
    corpus = spark.createDataFrame(
        [*(Document(i, generate_prose(chance, 100)) for i in range(200)), odd_rows[-1]],
        DOCUMENTS_SCHEMA,
    )
    labels = spark.createDataFrame(
        [*((i // 2, 1) for i in range(380)), (None, 1), (199, None)], LABELS_SCHEMA
    )

    results = classify_by_perplexity(
        odd_documents, *map(with_clashing_columns, (corpus, labels))
    ).collect()

    assert Counter(row.doc_id for row in results) == Counter(
        row.doc_id for row in odd_rows
    )
    assert {row.doc_id for row in results if row.perplexity is None} == {0, 1, 2, None}
    assert not {0, 1, 2, 8, 9, 10, 15} & {row.doc_id for row in results if row.kept}
    assert all(
        row.kept
        for row in results
        if row.doc_id in (12, 13, 14, 50, 51, -(2**63), 2**63 - 1)
    )
    assert sorted(row.kept for row in results if row.doc_id is None) == [
        False,
        True,
        True,
        True,
    ]
    assert all(abs(row.key) > 2**32 for row in results if row.doc_id is None)


def test_thresholds_match_exact_quantiles_and_duplicate_ids_are_classified_separately(
    spark, chance
):
    trusted = [
        Document(i, generate_prose(chance, chance.randint(20, 200)), "xy"[i % 2])
        for i in range(200)
    ]
    corpus = spark.createDataFrame(trusted, DOCUMENTS_SCHEMA)
    duplicate_id_rows = [
        Document(1, text, lang)
        for text in (trusted[1].text, trusted[1].text.upper(), None)
        for lang in "xy"
    ]

    results, corpus_results = (
        classify_by_perplexity(
            documents, corpus, corpus.withColumn("quality", lit(1)), 0.8, margin=2
        ).collect()
        for documents in (
            spark.createDataFrame(duplicate_id_rows, DOCUMENTS_SCHEMA),
            corpus,
        )
    )

    assert {row.lang: row.threshold for row in corpus_results} == {
        row.lang: row.threshold for row in results
    }
    held_out = {
        row.doc_id for row in corpus.filter(pmod(xxhash64("text"), 4) == 0).collect()
    }
    reference = ReferenceKneserNeyModel(
        [row.text for row in trusted if row.doc_id not in held_out], 3
    )
    for lang in "xy":
        texts = [
            row.text for row in trusted if row.doc_id in held_out and row.lang == lang
        ]
        token_weighted_ppl = np.repeat(
            list(map(reference.perplexity, texts)),
            [len(reference.grams(text)) for text in texts],
        )
        expected_threshold = 2 * np.quantile(
            token_weighted_ppl, 0.8, method="inverted_cdf"
        )
        lang_rows = sorted(
            (row for row in results if row.lang == lang),
            key=lambda row: row.perplexity or math.inf,
        )
        assert all(
            0.9999 * expected_threshold < row.threshold < 1.0011 * expected_threshold
            for row in lang_rows
        )
        assert [row.kept for row in lang_rows] == [True, False, False]


def test_perplexity_threshold_is_inclusive(spark, monkeypatch):
    def fake_perplexities(texts, model):
        return texts.select(
            "key",
            lit(1).alias("n_tokens"),
            col("text").cast("double").alias("perplexity"),
        )

    monkeypatch.setattr(quality, "train_language_model", lambda _: None)
    monkeypatch.setattr(quality, "perplexities", fake_perplexities)
    documents = spark.createDataFrame(
        map(Document, range(5), ["0.9999"] * 3 + ["2", "2.000001"]), DOCUMENTS_SCHEMA
    )

    results = classify_by_perplexity(
        documents, documents, spark.createDataFrame([], LABELS_SCHEMA), margin=2
    )

    assert results.orderBy("doc_id").select("threshold", "kept").collect() == [
        (2, True)
    ] * 4 + [(2, False)]


def test_low_quality_text_does_not_skew_threshold_for_language_without_trusted_text(
    spark, chance
):
    corpus = spark.createDataFrame(
        [Document(i, generate_prose(chance, 100)) for i in range(200)], DOCUMENTS_SCHEMA
    )
    labels = spark.createDataFrame([(i, 1) for i in range(200)], LABELS_SCHEMA)
    # Uppercase 40% of the documents to simulate low-quality text.
    texts = [generate_prose(chance, 100) for _ in range(60)] + [
        generate_prose(chance, 100).upper() for _ in range(40)
    ]
    rows = [Document(i, text, "xx" if i % 2 else None) for i, text in enumerate(texts)]

    results = classify_by_perplexity(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), corpus, labels
    ).collect()

    assert {row.doc_id for row in results if row.kept} == set(range(60))


def test_keeps_all_documents_with_words_when_no_trusted_text_exists(
    spark, odd_documents
):
    results = records(
        classify_by_perplexity(
            odd_documents, odd_documents, spark.createDataFrame([], LABELS_SCHEMA)
        )
    )

    assert {row["doc_id"] for row in results if not row["kept"]} == {0, 1, 2, None}
