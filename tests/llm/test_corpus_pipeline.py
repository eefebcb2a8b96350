"""Tests for the pipeline from documents to packed sequences, and for every job on empty input. All text is synthetic."""

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from fairway import cli
from fairway.llm import tokens
from fairway.llm.__main__ import COMMANDS
from tests.llm.conftest import (
    DOCUMENTS_SCHEMA,
    Document,
    generate_prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_consumes_previous_stage_output(
    spark, odd_rows, chance, tmp_path, monkeypatch
):
    clean_rows = [
        Document(
            100 + i, generate_prose(chance, 100 + 3_000 * (i == 0)), source=f"s{i % 3}"
        )
        for i in range(240)
    ]
    bad_rows = [
        Document(900, " | ".join(generate_prose(chance, 80).upper().split())),
        Document(
            901,
            generate_prose(chance, 60)
            + " You stupid 1d1ot, you worthless scum. "
            + generate_prose(chance, 60),
        ),
        Document(902, clean_rows[1].text),
        Document(903, clean_rows[0].text + " The end."),
    ]
    documents = with_clashing_columns(
        spark.createDataFrame(odd_rows + clean_rows + bad_rows, DOCUMENTS_SCHEMA)
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame(
        [(row.doc_id, 1, 0) for row in clean_rows[80:]], LABELS_SCHEMA
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    # Fail the first attempt of every packing task to force a retry.
    pack_lengths = tokens.pack_lengths
    monkeypatch.setattr(
        tokens,
        "pack_lengths",
        lambda *a: pack_lengths(*a) if TaskContext.get().attemptNumber() else 0,
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    high_quality, non_toxic, deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert {901, 902, 903} <= high_quality.keys() and not {
        0,
        1,
        2,
        900,
    } & high_quality.keys()
    assert high_quality - non_toxic == {901: 1}
    assert non_toxic - deduped == {14: 1, 50: 2, None: 1, 902: 1, 903: 1}
    assert {row.doc_id for row in clean_rows} <= deduped.keys()
    assert mixed.keys() <= deduped.keys() and {
        n for doc_id, n in mixed.items() if deduped[doc_id] == 1
    } == {1, 2}
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == mixed


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, odd_documents, odd_rows, chance, tmp_path, name, stage
):
    corpus = spark.createDataFrame(
        [Document(i, generate_prose(chance, 100)) for i in range(200)], DOCUMENTS_SCHEMA
    )
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    corpus.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    result_df = stage(spark, odd_documents, str(tmp_path))

    rows = result_df.collect()
    blank_rows = [row for row in odd_rows if not (row.text or "").strip()]
    if name == "best_fit_packing":
        assert Counter(row.doc_id for row in rows if row.piece == 0) == Counter(
            row.doc_id for row in odd_rows
        )
        assert [row.length for row in rows if row.doc_id in (0, 1)] == [1, 1]
        return
    output_counts = Counter(Document(*row[:4]) for row in rows)
    input_counts = Counter(odd_rows)
    assert result_df.dtypes == odd_documents.dtypes
    if name == "quality_classifier":
        assert (
            not output_counts.keys() & blank_rows
            and output_counts[odd_rows[12]] == 1
            and output_counts[odd_rows[18]] == 3
        )
    elif name == "toxicity":
        assert output_counts == input_counts
    elif name == "simhash_near_dedup":
        assert output_counts.keys() & blank_rows == {odd_rows[0]} and set(
            output_counts.values()
        ) == {1}
    else:
        assert (
            output_counts <= input_counts + input_counts
            and output_counts[odd_rows[16]] == 2
        )


def test_jobs_run_from_the_command_line(spark, sample_root, tmp_path):
    cli.main(
        ["--save", f"{tmp_path}/verdicts", "quality-rules", f"{sample_root}/sf0.001"],
        COMMANDS,
    )

    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 200


@pytest.mark.parametrize(
    "job", [*COMMANDS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_job_returns_no_rows_for_empty_input(spark, sample_dir, tmp_path, job):
    for table in "documents", "labels", "embeddings", "pages", "conversations":
        spark.read.parquet(f"{sample_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    assert job(spark, str(tmp_path)).collect() == []
