"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last preserve
the input schema regardless of column names, and empty input produces empty output. Texts are never truncated. The two
filters are trained on the labelled documents in the data directory.

Usage: ``spark-submit corpus_pipeline.py run DATA_DIR --output FOLDER``.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, explode, lit, regexp_count, struct

from fairway import cli
from fairway.llm import WORD_PATTERN
from fairway.llm.mixing import mix_sources
from fairway.llm.near_duplicates import drop_near_duplicates
from fairway.llm.quality import classify_by_perplexity, document_key
from fairway.llm.tokens import pack_documents
from fairway.llm.toxicity import TOXIC_FROM, learn_lexicon, score_toxicity
from fairway.sources.storage import ensure_checkpoint_dir


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents above their language's perplexity threshold, using a model trained on the trusted documents.

    Null texts and texts with no words are dropped. A null language is treated as a separate language, documents exactly
    at the threshold are kept, and rows with duplicate ids are each scored on their own text.
    """
    corpus = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")

    predictions = classify_by_perplexity(docs, corpus, labels)
    rejected = predictions.filter(~col("kept")).select(
        struct("key", "lang").alias("identity")
    )
    return (
        docs.select(
            struct("*").alias("document"),
            struct(document_key().alias("key"), "lang").alias("identity"),
        )
        .join(rejected, "identity", "left_anti")
        .select("document.*")
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Training excludes the same holdout labels as ``toxicity_scores``.

    Each row is scored on its text alone. Null and empty texts are kept; rows exactly at the threshold are dropped.
    """
    corpus = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")

    lexicon = learn_lexicon(
        corpus, labels.filter(crc32(col("doc_id").cast("string")) % 4 != 2)
    )
    scored = score_toxicity(docs.select(struct("*").alias("document"), "text"), lexicon)
    return scored.filter(col("score") < TOXIC_FROM).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash over four-word shingles, with a maximum Hamming distance of four.

    The smallest id in each group is kept, with nulls ordered last. Identical rows are deduplicated, and null texts and
    texts with no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to a budget of 150% of the input word count, with source weights cycling through 5, 2 and 1.

    Each document is sampled at most twice and yields one row per sample. A null source is treated as a separate source,
    a null text counts as zero words, and rows with duplicate ids are sampled separately.
    """
    mixed = mix_sources(
        docs.select(struct("*").alias("document"), "doc_id"),
        sources=array("document.source"),
        size=regexp_count("document.text", lit(WORD_PATTERN)),
    )
    return mixed.documents.select("document", explode("drawn_for")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every input row into 1,024-token sequences, returning each chunk's token ids and position.

    A null or empty text becomes a single end token. Duplicate rows and null ids are packed like any other row.
    """
    return pack_documents(docs, capacity=1024).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_well_written),
    ("toxicity", keep_civil),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output`` as the next stage's input."""
    output = output or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
