"""Detect licence statements in documents.

A sparse logistic regression over word n-grams predicts each paragraph's licence family. Predictions below a calibrated
confidence threshold are labelled ``unknown``, and the rest are validated against the templates of all families. The
corpus is processed with built-in Spark functions only (no UDFs).
"""

import json
import logging
import random
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    exp,
    explode,
    from_json,
    lit,
    lower,
    percentile,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fairway.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

NONE, UNKNOWN = "none", "unknown"

# Licence names and aliases by family. The "unknown" entries are examples of licences outside the supported families.
LICENSE_NAMES = {
    "MIT": ["MIT", "the MIT License", "the MIT/Expat License"],
    "Apache": [
        "Apache-2.0",
        "the Apache License, Version 2.0",
        "the Apache Software License",
    ],
    "BSD": ["BSD-3-Clause", "BSD-2-Clause", "the BSD License", "a BSD-style license"],
    "GPL": [
        "GPL-3.0-or-later",
        "GPLv2",
        "GPLv3",
        "GPL license",
        "the GNU GPL",
        "the GNU General Public License, version 3",
    ],
    "LGPL": [
        "LGPL-2.1",
        "the GNU LGPL",
        "the GNU Lesser General Public License, version 3",
    ],
    "AGPL": [
        "AGPL-3.0",
        "the GNU AGPL",
        "the GNU Affero General Public License, version 3",
    ],
    "MPL": ["MPL-2.0", "the Mozilla Public License, v. 2.0"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-Non-Commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "Creative Commons Attribution-No Derivative Works",
    ],
    "public-domain": [
        "CC0 1.0",
        "the Unlicense",
        "the Creative Commons Public Domain Dedication",
    ],
    "proprietary": ["a proprietary license"],
    UNKNOWN: [
        "the Eclipse Public License, version 2.0",
        "the European Union Public License",
        "the Artistic License 2.0",
        "the Boost Software License",
        "the zlib License",
        "the SIL Open Font License, version 1.1",
        "the Open Database License",
        "the Open Government License v3.0",
        "the Academic Free License",
        "the Common Development and Distribution License",
        "the GNU Free Documentation License",
        "the ISC License",
        "a custom license",
        "the license in the accompanying file",
    ],
}

# Version and edition wording that can surround any Creative Commons licence name, so it does not identify the family.
EDITION_TEMPLATES = [
    "{} 4.0",
    "a {} License",
    "a {} 3.0 Unported License",
    "the {} 4.0 International",
    "the {} 2.0 Generic",
]

# Sentence templates with a placeholder for the licence name.
STATEMENT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "Copyright the authors. All rights reserved. Published under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]

# Standard wording of public licences and notices that identifies a family without naming it.
LICENSE_EXCERPTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "Apache": ["you may not use this file except in compliance with the License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ],
    "GPL": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "public-domain": [
        "unencumbered software released into the public domain",
        "dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Copyright the publisher. All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}

# Synthetic hard negatives: sentences that use licence vocabulary but do not grant a licence.
NEGATIVE_EXAMPLES = [
    "She renewed her fishing license before the season began.",
    "The prisoners were released under the terms of the treaty.",
    "He studied physics at MIT and later taught there.",
    "Wir fahren mit dem Zug und kommen mit den Kindern.",
    "The Apache lived in the mountains of the southwest.",
    "A gnu stood under the tree, in full view of the general public.",
    "Version 2.0 of the software was released in March, and version 3 is available now.",
    "All seats are reserved, and all guests have the same rights.",
    "The commons were a creative answer to the lack of pasture.",
    "This work is hard, and the source of the error is not in this file.",
    "Entry is free of charge to any person with written permission.",
    "The engine has 250 cc and was rated 4.0 out of 5 by 3 of 4 buyers.",
    "The bar is licensed to sell wine under a new law.",
    "The results were published under her own name and distributed to the authors.",
    "Copyright law was the subject of the lecture.",
    "The domain of the function is open, and its code is 1.0.2.1.",
    "Nothing else happened that day.",
]

# N-grams that consist only of these words are uninformative.
STOP_WORDS = "a all an and any are be by can de for in is it may no not of on or that the this to with you".split()

VERSION_PATTERN = r"(?i)(version|v\.)? ?\b[0-9][0-9.]*"

# A newline ends a paragraph if it follows the end of a sentence or is next to a blank line. Otherwise it is a line wrap.
PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?\n]\r?\n)(?<!\bv\.\n)|(?=\r?\n))"

# Negations are ignored up to the end of their clause. Each additional name in a licensing sentence starts a new statement.
NAME_START_PATTERN = r"(?:(?:the|an?)\s+)?(?-i:(?=MIT|Apache|BSD|GNU|[AL]?GPL|Mozilla|MPL|CC|Creative|Unlicense|proprietary))"
GRANT_VERB_PATTERN = r"(?:(?:re)?licen[sc]ed|released|distributed|published|offered|provided|available|covered|governed|falls?)"
NEGATION_PATTERN = (
    rf"(?is)(?:\b(?:not|never|neither|no\s+longer)|n['’]t)\s+(?:(?:be|been|yet|\w+ly)\s+(?<!only\s))?"
    rf"(?:{GRANT_VERB_PATTERN}\s+(?:under|by)\b|(?:under\s+)?{NAME_START_PATTERN}).*?(?=;|[.!?](?:\s|\z)|\b(?:but|instead|it)\b|\z)"
)
ADDITIONAL_LICENSE_PATTERN = (
    r"(?is)(?:\b(?:or|and)\s|[,;]|\n(?=[\w-]*licen))\s*(?:\(?at\s+your\s+option[,)]?\s+)?"
    r"(?:under\s+)?(?:the\s+terms\s+of\s+)?(?:[\w-]*licen[\w-]*(?::|\s+under)\s+)?"
    rf"(?={NAME_START_PATTERN})(?<=(?:licen|{GRANT_VERB_PATTERN}\sunder).{{0,200}})"
)
CLAUSE_SEPARATOR = "\u2029"

NUM_VARIANTS = 6
DROPOUT_PERCENT = 15
TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0]


class LicenseModel(NamedTuple):
    """Trained licence classifier.

    ``weights`` has one row per vocabulary ``gram``, with one weight per label. ``confidence`` is the minimum
    probability required to accept a predicted family.
    """

    labels: list[str]
    intercepts: list[float]
    weights: DataFrame
    temperature: float = 1.0
    confidence: float = 0.0


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary ``license``, all detected ``families``, and its licence statement count.

    The primary licence is the most frequently stated family, or ``none`` if there are no statements. ``proprietary``
    is selected only if no other known family is found, and ``unknown`` only if nothing else is found. Results are
    aggregated across all rows that share a ``doc_id``, including null ids.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    statements = find_license_statements(documents, train_license_model(spark))

    family = col("family")
    ranking_key = struct(
        family != UNKNOWN,
        family != "proprietary",
        "n",
        "probability",
        "family",
        "similarity",
    )
    findings = (
        statements.groupBy(col("doc_id").alias("id"), family)
        .agg(
            count("*").alias("n"),
            *(F.max(name).alias(name) for name in ("probability", "similarity")),
        )
        .groupBy("id")
        .agg(
            F.max(ranking_key).alias("best"),
            array_sort(collect_list(family)).alias("families"),
            F.sum("n").alias("n_statements"),
        )
    )
    return (
        documents.select("doc_id")
        .join(findings.hint("rebalance"), col("doc_id").eqNullSafe(col("id")), "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(NONE)).alias("license"),
            "best.probability",
            "best.similarity",
            coalesce("families", array()).alias("families"),
            coalesce("n_statements", lit(0)).alias("n_statements"),
        )
    )


def find_license_statements(
    documents: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.6,
    separator: str = PARAGRAPH_END_PATTERN,
) -> DataFrame:
    """Classify each paragraph in the ``text`` column and return one row per licence statement.

    Each paragraph is one statement, or one per licence name if it offers several. Negated clauses are excluded. The
    output columns are ``doc_id``, the zero-based indexes of the ``paragraph`` and of the ``statement`` within it, the
    ``predicted`` class and its ``probability``, the nearest ``template`` of that class, ``similarity`` (the fraction
    of that template's n-grams found in the statement), and ``family``. ``family`` is ``unknown`` unless the probability
    reaches ``model.confidence``, the similarity reaches ``min_similarity``, and no other family has a template that is
    at least as similar and matches a strict superset of the nearest template's matched n-grams.

    Null or empty text yields no statements, and long text is never truncated. Statements from duplicate rows are
    deduplicated, and null ids are preserved. Thresholds are inclusive, and ties go to the name that sorts last. Empty
    input returns no rows, and extra columns are ignored.
    """
    text = col("text")
    has_grant_keyword = (
        text.contains("icen")
        | text.contains("ICEN")
        | text.contains("under")
        | text.contains("covered")
    )
    without_negations = regexp_replace(text, NEGATION_PATTERN, ";")
    clauses = split(
        regexp_replace(
            without_negations,
            ADDITIONAL_LICENSE_PATTERN,
            f"{CLAUSE_SEPARATOR}licensed under ",
        ),
        CLAUSE_SEPARATOR,
    )
    clause_ngrams = (
        documents.select(
            "doc_id", posexplode(split(text, separator)).alias("paragraph", "text")
        )
        .select(
            "doc_id",
            "paragraph",
            posexplode(when(has_grant_keyword, clauses).otherwise(array(text))),
        )
        .toDF("doc_id", "paragraph", "statement", "text")
        .withColumn("text_hash", xxhash64(text))
        .transform(_with_ngrams)
    )
    statements = _classify(clause_ngrams, model).filter(
        col("probabilities")[model.labels.index(NONE)] < 0.5
    )

    # The family does not depend on the licence version, so strip version numbers from templates before comparing.
    template_rows = [
        (family, text)
        for texts_by_family in (LICENSE_NAMES, LICENSE_EXCERPTS)
        for family in texts_by_family
        for text in texts_by_family[family]
    ]
    templates = (
        _literal_table(
            documents.sparkSession, template_rows, "family string, template string"
        )
        .filter(col("family") != UNKNOWN)
        .withColumn("text", regexp_replace("template", VERSION_PATTERN, ""))
        .transform(_with_ngrams)
        .agg(
            collect_list(
                struct(
                    "family",
                    "template",
                    _informative_ngrams(col("grams")).alias("grams"),
                )
            ).alias("templates")
        )
        .withColumn("predicted", explode(lit(model.labels)))
    )

    def score_template(template: Column) -> Column:
        matched_ngrams = array_intersect(template.grams, "grams")
        similarity = (size(matched_ngrams) / size(template.grams)).alias("similarity")
        template_fields = (
            template[name].alias(name) for name in ("template", "family")
        )
        return struct(
            similarity,
            size(template.grams),
            *template_fields,
            matched_ngrams.alias("found"),
        )

    def is_better_match(candidate: Column) -> Column:
        is_superset = size(array_except("nearest.found", candidate.found)) == 0
        is_competing_match = (candidate.family != col("predicted")) & (
            candidate.similarity >= col("nearest.similarity")
        )
        return (
            is_competing_match
            & is_superset
            & (size(candidate.found) > size("nearest.found"))
        )

    meets_thresholds = (col("probability") >= model.confidence) & (
        col("nearest.similarity") >= min_similarity
    )
    family = when(
        meets_thresholds & ~exists("compared", is_better_match), col("predicted")
    ).otherwise(UNKNOWN)
    position_cols = ["doc_id", "paragraph", "statement"]
    return (
        statements.join(broadcast(templates), "predicted")
        .withColumn("compared", transform("templates", score_template))
        .withColumn(
            "nearest",
            array_max(
                F.filter(
                    "compared", lambda candidate: candidate.family == col("predicted")
                )
            ),
        )
        .select(
            *position_cols,
            "predicted",
            "probability",
            "nearest.template",
            "nearest.similarity",
            family.alias("family"),
        )
    )


def train_license_model(
    spark: SparkSession,
    labelled: DataFrame | None = None,
    max_examples: int = 20_000,
    unknown_error: float = 0.05,
    max_iterations: int = 100,
) -> LicenseModel:
    """Train the classifier on the built-in examples plus at most ``max_examples`` rows of ``labelled``.

    ``labelled`` holds paragraph ``text`` and its ``label``: a family, ``unknown`` or ``none``. Every example is
    augmented with n-gram dropout. Some variants of each example, and all examples for a third of the unknown licences,
    are held out. The holdout set calibrates the softmax temperature and the confidence threshold, chosen so that at
    most an ``unknown_error`` fraction of unknown licences reach it for a known family. If training has not converged
    after ``max_iterations``, a warning is logged and the model is still returned.
    """
    ensure_checkpoint_dir(spark)
    labels = [NONE, *LICENSE_NAMES]
    unseen_names = LICENSE_NAMES[UNKNOWN][::3]
    rows = [
        (family, template.format(name_variant), name in unseen_names)
        for family, names in LICENSE_NAMES.items()
        for name in names
        for name_variant in _generate_name_variants(family, name)
        for template in STATEMENT_TEMPLATES
    ]
    rows += [
        (family, text, False)
        for family, texts in (LICENSE_EXCERPTS | {NONE: NEGATIVE_EXAMPLES}).items()
        for text in texts
    ] * 4
    # Add random bags of words as negatives: most paragraphs containing these words have only a few, scattered by chance.
    words = [
        word
        for _, text, is_unseen in rows
        if not is_unseen
        for word in re.findall(r"\w+", text.lower())
    ]
    rng = random.Random(0)
    distinct_words = sorted(set(words))
    negative_samples = [[word] for word in distinct_words] + [
        rng.choices(words, k=rng.randint(1, 6)) for _ in rows
    ]
    examples = (
        _literal_table(spark, list(zip(negative_samples)), "grams array<string>")
        .withColumns(
            {"row": col("row") + len(rows), "label": lit(NONE), "unseen": lit(False)}
        )
        .unionByName(
            _with_ngrams(
                _literal_table(spark, rows, "label string, text string, unseen boolean")
            )
        )
    )
    if labelled is not None:
        valid_examples = labelled.select("label", "text").filter(
            col("label").isin(labels) & col("text").isNotNull()
        )
        sample = _with_ngrams(
            valid_examples.orderBy(xxhash64("text", "label")).limit(max_examples)
        )
        examples = examples.unionByName(
            sample.withColumns({"unseen": lit(False), "row": F.hash("grams")})
        )

    def should_keep_ngram(ngram: Column) -> Column:
        return (col("variant") == 0) | (
            pmod(xxhash64("row", "variant", ngram), 100) >= DROPOUT_PERCENT
        )

    variants = (
        examples.withColumn("variant", explode(sequence(lit(0), lit(NUM_VARIANTS - 1))))
        .select(
            "row",
            "variant",
            (array_position(lit(labels), col("label")) - 1).cast("int").alias("label"),
            (col("unseen") | (col("variant") == NUM_VARIANTS - 1)).alias("held_out"),
            F.filter(_informative_ngrams(col("grams")), should_keep_ngram).alias(
                "grams"
            ),
        )
        .checkpoint()
    )
    training = variants.filter(~col("held_out"))
    vocabulary = sorted(
        row[0] for row in training.select(explode("grams")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        regParam=1e-3, elasticNetParam=0.1, maxIter=max_iterations, tol=1e-3
    )
    regression_model = regression.fit(vectorizer.transform(training))
    if regression_model.summary.totalIterations >= max_iterations:
        log.warning(
            "The licence model has not converged after %d iterations", max_iterations
        )

    coefficients = regression_model.coefficientMatrix.toArray()
    weights = _literal_table(
        spark,
        list(zip(vocabulary, coefficients.T.tolist())),
        "gram string, weights array<double>",
    )
    model = LicenseModel(
        labels, regression_model.interceptVector.toArray().tolist(), weights.drop("row")
    )

    holdout_logits = (
        _classify(variants.filter(col("held_out")), model)
        .select("label", "logits")
        .checkpoint()
    )
    losses = holdout_logits.agg(
        *(avg(-F.log(_softmax(candidate)[col("label")])) for candidate in TEMPERATURES)
    ).first()
    _, temperature = min(zip(losses, TEMPERATURES))
    max_family_probability = array_max(
        F.slice(_softmax(temperature), 2, len(labels) - 2)
    )
    unknown_logits = holdout_logits.filter(col("label") == labels.index(UNKNOWN))
    confidence = unknown_logits.agg(
        percentile(max_family_probability, 1 - unknown_error)
    ).first()[0]
    return model._replace(temperature=temperature, confidence=confidence)


def _generate_name_variants(family: str, name: str) -> list[str]:
    editions = (
        [edition.format(name) for edition in EDITION_TEMPLATES]
        if family.startswith("CC-")
        else []
    )
    return sorted({name, re.sub(VERSION_PATTERN, "", name), *editions})


def _classify(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Score paragraphs with at least one in-vocabulary n-gram. All columns except ``grams`` form the grouping key."""
    key_cols = [name for name in paragraphs.columns if name != "grams"]
    logits = [
        intercept + F.sum(col("weights")[label_index])
        for label_index, intercept in enumerate(model.intercepts)
    ]
    license_scores = F.slice(
        arrays_zip("probabilities", lit(model.labels).alias("label")),
        2,
        len(model.labels),
    )
    # Keep the shuffle small: shuffle only in-vocabulary n-grams, deduplicated per paragraph, then join their weights.
    return (
        paragraphs.select(*key_cols, explode("grams").alias("gram"))
        .join(broadcast(model.weights), "gram", "left_semi")
        .groupBy(*key_cols)
        .agg(array_sort(collect_set("gram")).alias("grams"))
        .select(*key_cols, explode("grams").alias("gram"))
        .join(broadcast(model.weights), "gram")
        .groupBy(*key_cols)
        .agg(collect_list("gram").alias("grams"), array(*logits).alias("logits"))
        .withColumn("probabilities", _softmax(model.temperature))
        .withColumn("best", array_max(license_scores))
        .withColumns(
            {"predicted": col("best.label"), "probability": col("best.probabilities")}
        )
    )


def _softmax(temperature: float) -> Column:
    exp_logits = transform(
        "logits", lambda logit: exp((logit - array_max("logits")) / temperature)
    )
    return aggregate(
        exp_logits,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(exp_logits, lambda x: x / total),
    )


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``grams``: its lowercase unigrams and bigrams, with the spelling of "license" normalized."""
    normalized_text = replace(
        replace(lower("text"), lit("licenc"), lit("licens")),
        lit("licenses"),
        lit("license"),
    )
    words = regexp_extract_all(normalized_text, lit(r"[\p{L}\p{N}]+"), 0)
    bigrams = zip_with(
        "words", F.slice("words", 2, size("words")), lambda a, b: concat(a, lit(" "), b)
    )
    return (
        paragraphs.withColumn("words", words)
        .withColumn("grams", concat("words", bigrams))
        .drop("text", "words")
    )


def _informative_ngrams(ngrams: Column) -> Column:
    """Return the distinct n-grams, excluding those that consist only of stop words."""
    return F.filter(
        array_distinct(ngrams),
        lambda ngram: exists(split(ngram, " "), lambda word: ~word.isin(STOP_WORDS)),
    )


def _literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame by embedding ``rows`` as a single literal in the query plan, with a ``row`` index column.

    Unlike ``createDataFrame``, this does not require a Python worker.
    """
    column_names = [field.split()[0] for field in schema.split(",")]
    literal = from_json(
        lit(json.dumps([dict(zip(column_names, row)) for row in rows])),
        f"array<struct<{schema}>>",
    )
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(literal).alias("row", "value"))
        .select("row", "value.*")
    )
