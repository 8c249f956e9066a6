"""End-to-end tests for the corpus pipeline. The insults, benchmark question and key are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.__main__ import main
from ledgerlake.llm.tokenizing import tokenize
from tests.comparing import assert_results_equal
from tests.llm.corpora import (
    collect_by_id,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)

QUESTION = "Which of the seven moons of Vatu rises first in the long winter"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus(spark, folder, texts, labels, duplicate_ids=()):
    rows = [
        (doc_id, texts[doc_id], None, "a", len(texts[doc_id] or ""))
        for doc_id in (*texts, *duplicate_ids)
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, DOCUMENT_SCHEMA, rows), "score", "spans", "ids"
        ),
        "labels": table(spark, "doc_id long, toxic int", labels),
        "benchmark": table(
            spark, "item_id long, text string", [(1, QUESTION)] if texts else []
        ),
    }
    return write_corpus(folder, tables)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_texts = {doc_id: prose(rng, 60) for doc_id in range(100)}
    base_texts |= {
        doc_id: f"{base_texts[doc_id]} nitwit {prose(rng, 5)} dimwit"
        for doc_id in range(30)
    }
    return base_texts | {
        100: base_texts[40].upper(),
        101: f"{base_texts[41]} more",
        102: f"{prose(rng, 30)} {QUESTION}",
        103: "log in with password=made-up-key today",
        104: None,
        105: "",
    }


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, texts):
    folder = make_corpus(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id < 30)) for doc_id in range(5, 90)],
        [50],
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, expected = docs.schema, dict(texts)
    expected_changes = {
        "toxicity": (range(30), {}),
        "near_duplicates": ([100, 101], {}),
        "decontamination": ([], {102: texts[102].replace(QUESTION, "\n")}),
        "secrets": ([], {103: "log in with [REDACTED] today"}),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs, (dropped_ids, updated_texts) = (
            spark.read.parquet(f"{folder}/{name}"),
            expected_changes[name],
        )
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert docs.schema == schema
        assert dict(docs.select("doc_id", "text").collect()) == expected
        assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()

    assert len(collect_by_id(docs)) == len(expected)
    packed = corpus_pipeline.run(spark, folder)
    assert_results_equal(
        packed.select("doc_id", "ids"), tokenize(docs).select("doc_id", "ids")
    )


def test_empty_input_returns_no_segments(spark, tmp_path):
    assert corpus_pipeline.run(spark, make_corpus(spark, tmp_path, {}, [])).isEmpty()


def test_cli_runs_single_job(spark, tmp_path, texts):
    folder = make_corpus(spark, tmp_path, texts, [])
    main(["secret_findings", "--data", folder, "--out", f"{folder}/out"])
    assert list(
        collect_by_id(spark.read.parquet(f"{folder}/out").filter("n_assign = 1"))
    ) == [103]
