"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import math
import zlib
from itertools import islice, product

import pytest
from pyspark.sql.functions import col, size

from fairway.llm import toxicity
from fairway.llm.toxicity import LEXICON, learn_lexicon, score_toxicity
from tests.llm.conftest import generate_prose, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan

TEXTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_matches_obfuscated_terms_and_ignores_benign_uses(spark):
    expected = {
        "You IDIOT!!": ["idiot"],
        "1d10t, id!ot, ídíót, ｉｄｉｏｔ, іdіоt, id\u200biot": ["idiot"] * 6,
        "$tup1d l0$er, 1oser, scum$$$ a$$holes": [
            "stupid",
            "loser",
            "loser",
            "scum",
            "asshole*",
        ],
        "just SHUT\n\tup": ["shut up"],
        "an idiom about a scumble, closer to an oxymoron": [],
        "Empty the trash cans; the garbage-collector is idiot-proof.": [],
        "trash can trash": ["trash"],
        "You idiot!Go away": ["idiot"],
        "@asshole go away, @$$hole|id!ot!Now": ["asshole*", "asshole*", "idiot"],
        "@you trash can!trash, an idiom!oxymoron": ["trash"],
        "Call 5417 or 1d107": ["idiot"],
    }

    scored_df = score_toxicity(spark.createDataFrame(zip(expected), "text string"))

    assert {row.text: row.matches for row in scored_df.collect()} == expected


def test_scores_match_brute_force_search(spark, chance):
    lexicon = {"ab": 1.0, "ab cd": 0.5, "c*": 0.25, "d": 2.0}
    exceptions = ["x ab", "d d*"]
    texts = [
        chance.choices(
            ["ab", "cd", "c", "d", "dd", "x", "abc"], k=chance.randrange(300)
        )
        for _ in range(60)
    ]

    def find_spans(words, phrase):
        tokens = phrase.rstrip("*").split()
        for start in range(len(words) - len(tokens) + 1):
            *leading, last = words[start : start + len(tokens)]
            if leading == tokens[:-1] and (
                last.startswith(tokens[-1]) if "*" in phrase else last == tokens[-1]
            ):
                yield set(range(start, start + len(tokens)))

    def compute_score(words):
        exception_spans = [
            span for phrase in exceptions for span in find_spans(words, phrase)
        ]
        matches = [
            term
            for term in lexicon
            for span in find_spans(words, term)
            if not any(span <= e for e in exception_spans)
        ]
        return 1 / (
            1
            + math.exp(
                4.5
                - sum(map(lexicon.get, matches))
                / 10
                / math.sqrt(max(len(words) / 100, 1))
            )
        )

    documents_df = spark.createDataFrame(enumerate(map(" ".join, texts)), TEXTS_SCHEMA)
    scored_df = score_toxicity(
        documents_df,
        {term: weight / 10 for term, weight in lexicon.items()},
        exceptions,
    )

    assert_same_rows(
        scored_df.select("doc_id", "score"), enumerate(map(compute_score, texts))
    )


def test_learns_new_toxic_terms_and_ignores_incidental_words(spark, chance):
    def make_text(doc_id):
        insults = [
            f"zork{chance.choice('abcdefgh')}{chance.choice('aeou')}"
            for _ in range(3 * (doc_id % 8 == 0))
        ]
        return " ".join(
            [
                generate_prose(chance, 60),
                *insults,
                "bystander" * (doc_id in (0, 8, 16, 24)),
                "clown" * (doc_id % 3 == 1),
            ]
        )

    documents_df = spark.createDataFrame(
        [*((i, make_text(i)) for i in range(400)), (None, "a"), (400, None)],
        TEXTS_SCHEMA,
    )
    labels_df = spark.createDataFrame(
        [*((i, int(i % 8 == 0)) for i in range(401)), (None, 1), (1, None)],
        LABELS_SCHEMA,
    )

    lexicon = learn_lexicon(
        with_clashing_columns(documents_df), labels_df.union(labels_df)
    )

    assert lexicon["zork*"] > 2
    assert lexicon["clown"] < LEXICON["clown"] / 2
    assert lexicon["idiot"] == LEXICON["idiot"]
    assert all(term.startswith("zork") for term in lexicon.keys() - LEXICON.keys())


def test_learns_all_predictive_terms_in_large_vocabulary(spark):
    stems = list(map("".join, islice(product("bcdfghjkm", repeat=4), 5_200)))
    texts = [" ".join(stem + suffix for suffix in "nopqrstuvw") for stem in stems] + [
        f"well{stem}" for stem in stems
    ]
    documents_df = spark.createDataFrame(enumerate(texts), TEXTS_SCHEMA)

    lexicon = learn_lexicon(
        documents_df,
        documents_df.withColumn("toxic", (col("doc_id") < len(stems)).cast("int")),
    )

    assert lexicon.keys() - LEXICON.keys() == {f"{stem}*" for stem in stems}


def test_threshold_is_inclusive_and_duplicate_normalised_terms_use_last_weight(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "learn_lexicon",
        lambda *_: {"z0rk": 1.0, "zork": -toxicity.CLEAN_LOG_ODDS},
    )
    monkeypatch.setattr(toxicity, "TOXIC_FROM", 0.5)
    for table in "documents", "labels":
        spark.createDataFrame([(1, "zork")], TEXTS_SCHEMA).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    assert toxicity.toxicity_scores(spark, str(tmp_path)).select(
        "score", "predicted"
    ).collect() == [(0.5, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_sample_has_high_recall_and_low_false_positive_rate(
    spark, sample_root, scale
):
    labels_df = spark.read.parquet(f"{sample_root}/{scale}/labels.parquet")

    scores_df = toxicity.toxicity_scores(spark, f"{sample_root}/{scale}")

    positive_rates = dict(
        scores_df.filter(col("held_out"))
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] > 0.88
    assert positive_rates[0] < 0.01


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    flipped_labels = [
        (row.doc_id, row.toxic ^ (zlib.crc32(str(row.doc_id).encode()) % 4 == 2))
        for row in labels
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scores = toxicity.toxicity_scores(spark, sample_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert_same_rows(toxicity.toxicity_scores(spark, str(tmp_path)), scores)


def test_edge_case_rows_are_scored_once_as_non_toxic(odd_documents, odd_rows):
    non_toxic_df = score_toxicity(odd_documents).filter(
        col("score").between(0.01, 0.011)
    )

    assert_same_rows(non_toxic_df.select("doc_id", "text", "lang", "source"), odd_rows)
    assert get_executed_plan(non_toxic_df).count("ArrowEvalPython") == 1
    assert score_toxicity(odd_documents, {}, []).filter(size("matches") > 0).isEmpty()


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)], [(3, 1)], [(3, 1), (4, 0)]])
def test_insufficient_labels_leave_lexicon_unchanged(spark, odd_documents, labels):
    assert (
        learn_lexicon(odd_documents, spark.createDataFrame(labels, LABELS_SCHEMA))
        == LEXICON
    )
