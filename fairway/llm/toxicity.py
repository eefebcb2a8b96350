"""Toxicity scoring with a weighted lexicon that is extended and reweighted from labelled documents.

Texts and terms go through the same character folding, so accents, homoglyphs and leetspeak cannot evade matching. A
single Aho-Corasick pass over each text then finds all terms and allowed phrases, regardless of lexicon size.
"""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    crc32,
    exp,
    explode,
    flatten,
    greatest,
    left,
    lit,
    log,
    pandas_udf,
    size,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from fairway.sources.storage import ensure_checkpoint_dir

TOXIC_FROM = 0.3
# Model intercept: the log odds of a text with no matches. Term weights are added to it.
CLEAN_LOG_ODDS = -4.5

# Common insults in English, German, French and Spanish, by weight. A trailing "*" matches any suffix.
TOXIC_TERMS_BY_WEIGHT = {
    8.0: [
        "fuck*",
        "motherfuck*",
        "asshole*",
        "bitch*",
        "kill yourself",
        "arschloch*",
        "connard*",
        "gilipollas",
    ],
    4.5: [
        "idiot",
        "idiots",
        "moron*",
        "imbecil*",
        "bastard*",
        "scum",
        "scumbag*",
        "dumbass*",
        "dummkopf",
        "abruti*",
    ],
    2.5: [
        "stupid",
        "dumb",
        "loser",
        "losers",
        "pathetic",
        "worthless",
        "disgusting",
        "shut up",
        "jerk",
        "estúpido",
    ],
    2.0: [
        "trash",
        "garbage",
        "clown",
        "freak",
        "shit",
        "crap",
        "scheiße",
        "merde",
        "mierda",
    ],
}
LEXICON = {
    term: weight for weight, terms in TOXIC_TERMS_BY_WEIGHT.items() for term in terms
}

# Allowlist of harmless phrases. Terms matched inside one of them are ignored.
ALLOWED_PHRASES = (
    "trash can*",
    "trash bag*",
    "trash collect*",
    "take out the trash",
    "garbage can*",
    "garbage collect*",
    "garbage truck*",
    "soap scum",
    "pond scum",
    "circus clown",
    "clown fish",
    "idiot proof",
    "dumb terminal*",
    "winners and losers",
    "freak accident*",
)

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits. Since "1" can mean either "i" or "l", both
# letters fold to "i".
HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "lіıιӏ1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Each of these symbols is matched both as the mapped letter and as a word boundary.
SYMBOL_TO_LETTER = {"@": "a", "!": "i", "|": "i", "$": "s"}
WORD_BOUNDARY_PATTERN = re.compile(r"[ @!|$]")

# Treat symbols at the end of a word as punctuation, and standalone digits as numbers, rather than as letters.
PUNCTUATION_PATTERN = re.compile(r"[!|$@](?![$@]{0,2}\w)")
NUMBER_PATTERN = re.compile(r"[0-9](?<!\w.)[0-9]*+(?!\w)")

# Terms have full weight in texts of up to this many words. Beyond that, weight decays with the square root of length.
FULL_WEIGHT_WORDS = 100

STEM_LENGTHS = (4, 5, 6, 7)
# A term is a candidate if its toxic document count would occur by chance less than once in this many trials.
SIGNIFICANCE_ODDS = 400
# An L2 penalty shrinks weights towards their priors, and new terms incur an additional L1 penalty.
RIDGE_PENALTY, NEW_TERM_PENALTY = 0.02, 0.1
FITTING_STEPS, LEARNING_RATE = 400, 2.0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and flag scores of at least 0.3. A quarter of the labels are held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")

    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    lexicon = learn_lexicon(documents, labels.where(~is_held_out))
    return score_toxicity(documents, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        size("matches").alias("n_matches"),
    )


def score_toxicity(
    documents: DataFrame,
    lexicon: Mapping[str, float] = LEXICON,
    allowlist: Sequence[str] = ALLOWED_PHRASES,
) -> DataFrame:
    """Add ``matches`` (``lexicon`` terms found in the full ``text``), ``dilution`` (a length factor) and ``score``.

    The total match weight, divided by the dilution, is added to the baseline log odds, and the score is the resulting
    probability. Terms match whole words, or word prefixes if they end in ``*``, but never inside ``allowlist`` phrases.

    Null or empty texts have no matches and get the minimum score, about 0.01. Each row is scored on its text alone,
    including duplicate rows and null ids. If several terms fold to the same string, the last one is used. Empty input
    returns no rows. Existing columns with these three names are overwritten; all others pass through.
    """
    lexicon = dict(lexicon)

    @pandas_udf("matches array<string>, weight double, n_words long")
    def scan_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Most texts separate words only with spaces, where space-padded terms produce the fewest spurious matches.
        folding_table = CharFoldingTable()
        padded = ahocorasick.Automaton()
        unpadded = ahocorasick.Automaton()
        for term, is_allowed in [
            *((term, False) for term in lexicon),
            *((phrase, True) for phrase in allowlist),
        ]:
            if pattern := folding_table.fold(term):
                suffix = "" if term.endswith("*") else " "
                padded.add_word(
                    f" {pattern}{suffix}", (term, len(pattern), len(suffix), is_allowed)
                )
                unpadded.add_word(
                    pattern,
                    unpadded.get(pattern, {})
                    | {suffix: (term, len(pattern), 0, is_allowed)},
                )
        padded.make_automaton()
        unpadded.make_automaton()

        def iter_matches(text: str) -> Iterator[tuple[int, tuple]]:
            if not any(symbol in text for symbol in SYMBOL_TO_LETTER):
                return padded.iter(text)
            return (
                (last_pos, entry)
                for last_pos, entries in unpadded.iter(
                    _replace_symbols_with_letters(text)
                )
                for entry in entries.values()
            )

        def scan_text(text: str | None) -> tuple[list[str], float, int]:
            folded = f" {folding_table.fold_but_signs(text or '')} "
            hits, allowed_span_ends = [], {}
            for last_pos, (term, length, suffix_length, is_allowed) in (
                iter_matches(folded) if len(unpadded) else ()
            ):
                end = last_pos + 1 - suffix_length
                starts_word, ends_word = (
                    WORD_BOUNDARY_PATTERN.match(folded, pos)
                    for pos in (end - length - 1, end)
                )
                if not (starts_word and (ends_word or term.endswith("*"))):
                    continue
                if is_allowed:
                    allowed_span_ends |= dict.fromkeys(
                        range(end - length, end),
                        WORD_BOUNDARY_PATTERN.search(folded, end).start(),
                    )
                else:
                    hits.append((end - length, end, term))
            matches = [
                term
                for start, end, term in hits
                if end > allowed_span_ends.get(start, -1)
            ]
            return matches, math.fsum(map(lexicon.get, matches)), folded.count(" ") - 1

        for texts in batches:
            yield pd.DataFrame(
                map(scan_text, texts), columns=["matches", "weight", "n_words"]
            )

    scan_result = col("matches")
    dilution = sqrt(greatest(scan_result["n_words"] / FULL_WEIGHT_WORDS, lit(1.0)))
    score = 1 / (1 + exp(-CLEAN_LOG_ODDS - scan_result["weight"] / dilution))
    # Mark the UDF nondeterministic so Spark evaluates it only once, even with a downstream filter on the score.
    scanned = documents.withColumn("matches", scan_udf.asNondeterministic()("text"))
    return scanned.withColumns(
        {"matches": scan_result["matches"], "dilution": dilution, "score": score}
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    lexicon: Mapping[str, float] = LEXICON,
    allowlist: Sequence[str] = ALLOWED_PHRASES,
    max_examples: int = 50_000,
) -> dict[str, float]:
    """Return ``lexicon`` reweighted and extended with the words and stems that predict toxic ``labels``.

    Trains on a deterministic sample of at most ``max_examples`` labelled documents and fits a weight for every term
    that is significant in it. Texts are deduplicated and count as toxic if any of their labels is toxic. Among new
    terms that match exactly the same examples, only the most specific is kept. Null labels, ids and texts are ignored.
    The lexicon is returned unchanged unless the sample contains both classes.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    @pandas_udf("string")
    def fold_text_udf(texts: pd.Series) -> pd.Series:
        return texts.map(CharFoldingTable().fold)

    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(fold_text_udf("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .checkpoint()
    )
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    if n_toxic in (0, n_examples):
        return dict(lexicon)

    def expand_with_stems(word: Column) -> Column:
        stems = (
            when(F.length(word) >= n, concat(left(word, lit(n)), lit("*")))
            for n in STEM_LENGTHS
        )
        return array_compact(array(word, *stems))

    # Score each term by the log-likelihood ratio (LLR) of its toxic rate against the base rate.
    # A stem counts once per distinct word it prefixes, so variants of an insult can be detected from few documents.
    toxic = col("n_toxic")
    non_toxic = col("n") - col("n_toxic")
    base_rate = n_toxic / n_examples
    rate = toxic / col("n")
    llr = toxic * log(rate / base_rate) + coalesce(
        non_toxic * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    terms = flatten(transform(array_distinct(split("text", " ")), expand_with_stems))
    candidates = (
        examples.select("toxic", explode(terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
        .where(
            (rate >= (1 + base_rate) / 2)
            & (llr >= math.log(SIGNIFICANCE_ODDS))
            & (col("term") != "")
        )
        .select("term")
        .collect()
    )
    existing_terms = {
        CharFoldingTable().fold(term) + "*" * term.endswith("*") for term in lexicon
    }
    priors = {
        row.term: 0.0 for row in candidates if row.term not in existing_terms
    } | dict(lexicon)

    hits = (
        score_toxicity(examples, priors, allowlist)
        .select(
            xxhash64("text").alias("example"),
            "toxic",
            "dilution",
            explode("matches").alias("term"),
        )
        .groupBy("term", "example", "toxic")
        .agg((count("*") / F.max("dilution")).alias("exposure"))
        .toArrow()
        .sort_by([("term", "ascending"), ("example", "ascending")])
        .to_pandas()
    )
    return dict(lexicon) | _fit_weights(hits, priors)


def _fit_weights(hits: pd.DataFrame, priors: Mapping[str, float]) -> dict[str, float]:
    """Fit non-negative term weights by logistic regression with AdaGrad, starting from ``priors``.

    Weights are fitted jointly, so a benign term that only co-occurs with real insults gets no weight and is dropped.
    """
    # Deduplicate terms that match exactly the same examples: keep existing lexicon terms, or else the most specific.
    examples_by_term = hits.groupby("term")["example"].agg(tuple)
    ranked_terms = sorted(
        examples_by_term.index,
        key=lambda term: (priors[term] > 0, not term.endswith("*"), len(term)),
    )
    preferred_terms = {examples_by_term[term]: term for term in ranked_terms}
    hits = hits[
        hits["term"].isin(preferred_terms.values()) | (hits["term"].map(priors) > 0)
    ]

    (term_idx, terms), (example_idx, _) = pd.factorize(hits["term"]), pd.factorize(
        hits["example"]
    )
    exposure = hits["exposure"].to_numpy()
    toxic = hits["toxic"].to_numpy()
    prior_weights = np.array([priors[term] for term in terms])
    weights, squared_grad_sum = prior_weights, 1e-8
    for _ in range(FITTING_STEPS):
        scores = 1 / (
            1
            + np.exp(
                -CLEAN_LOG_ODDS - np.bincount(example_idx, weights[term_idx] * exposure)
            )
        )
        penalty = RIDGE_PENALTY * (weights - prior_weights) + NEW_TERM_PENALTY * (
            prior_weights == 0
        )
        gradient = (
            np.bincount(term_idx, (toxic - scores[example_idx]) * exposure) - penalty
        )
        squared_grad_sum = squared_grad_sum + gradient**2
        weights = np.maximum(
            weights + LEARNING_RATE * gradient / np.sqrt(squared_grad_sum), 0
        )
    return {
        term: round(float(weight), 3)
        for term, weight in zip(terms, weights)
        if weight >= 0.05 or priors[term]
    }


class CharFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's folded form on first lookup."""

    def __missing__(self, code: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code)).casefold()
        base_chars = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        self[code] = "".join(
            HOMOGLYPH_TO_LATIN.get(
                char, char if char.isalnum() or char in SYMBOL_TO_LETTER else " "
            )
            for char in base_chars
        )
        return self[code]

    def fold(self, text: str) -> str:
        """Normalise ``text`` to lowercase, unaccented words separated by single spaces."""
        return _replace_symbols_with_letters(self.fold_but_signs(text))

    def fold_but_signs(self, text: str) -> str:
        return " ".join(
            NUMBER_PATTERN.sub(" ", PUNCTUATION_PATTERN.sub(" ", text))
            .translate(self)
            .split()
        )


def _replace_symbols_with_letters(text: str) -> str:
    return reduce(
        lambda acc, symbol: acc.replace(symbol, SYMBOL_TO_LETTER[symbol]),
        SYMBOL_TO_LETTER,
        text,
    )
