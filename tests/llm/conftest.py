"""Shared fixtures with documents covering a wide range of edge cases. All documents are synthetic."""

import random
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    blocks copies copy count cuts document draw drawn_for fingerprint grams identity kept key label lines matches n node
    pattern piece pool row_hash score size slice toxic width words a.b
""".split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences that mix random pseudowords with English stop words."""
    words = []
    for i in range(n_words):
        pseudoword = "".join(
            rng.choices(
                ["ba", "ro", "ne", "tu", "mi", "ka", "so", "ve"], k=rng.randint(2, 4)
            )
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.35
            else pseudoword
        )
        suffix = "." if rng.random() < 0.1 or i == n_words - 1 else ""
        words.append(
            (word.title() if not words or words[-1].endswith(".") else word) + suffix
        )
    return " ".join(words)


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def odd_rows() -> list[Document]:
    rng = random.Random(5)
    base_text = generate_prose(rng, 120)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One TWO",
        "a b c",
        "a b c a b c",
        "x\nx\n\n \n \nx\r\nx",
        "ÉCOLE İstanbul straße\xa0no break 海洋 🚢 \x00 \x1c!\x1c z",
        "  two  spaces \n\n then <|endoftext|> and ▁marks ▁ it's # $5 & <b> 100% *|* ",
        "word " * 3_000,
        "y" * 30_000,
        "\n".join(generate_prose(rng, 100) for _ in range(300)),
        base_text,
        base_text,
        base_text.upper(),
    ]
    return [
        *(Document(doc_id, text) for doc_id, text in enumerate(texts)),
        Document(-(2**63), generate_prose(rng, 80), None, None),
        Document(2**63 - 1, generate_prose(rng, 80), "xx", ""),
        *[Document(50, generate_prose(rng, 70))] * 3,
        Document(51, generate_prose(rng, 60)),
        Document(51, generate_prose(rng, 90)),
        Document(None, generate_prose(rng, 60)),
        Document(None, generate_prose(rng, 75)),
        Document(None, base_text),
        Document(None, None, None, None),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd-documents") / "documents.parquet")
    with_clashing_columns(
        spark.createDataFrame(odd_rows, DOCUMENTS_SCHEMA)
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(odd_documents) -> DataFrame:
    return odd_documents.limit(0)
