"""Tests for stage chaining, intermediate table cleanup and resuming after a failure."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.stages import resume_stages, run_stages
from ledgerlake.sinks.scratch import get_shared_folder
from tests.comparing import sorted_rows
from tests.llm.corpora import make_documents, write_corpus


@pytest.fixture
def corpus(spark, tmp_path):
    return write_corpus(tmp_path, {"documents": make_documents(spark, ["x", None])})


def appending(name, suffix=None):
    suffix_col = F.lit(name) if suffix is None else suffix
    return name, lambda spark, docs, folder: docs.withColumn(
        "text", F.concat("text", suffix_col)
    )


def test_shared_folder_retains_only_final_stage_output(spark, corpus):
    existing_paths = set(Path(get_shared_folder(spark)).iterdir())
    result = run_stages(spark, corpus, list(map(appending, "abc")))
    assert sorted_rows(result) == [(0, "xabc"), (1, None)]
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - existing_paths) == 1


def test_resumes_from_failed_stage(spark, corpus):
    work_dir = f"{corpus}/work"
    failing_expr = F.raise_error("stopped").cast("string")
    with pytest.raises(Exception, match="stopped"):
        resume_stages(
            spark, corpus, [appending("a"), appending("b", failing_expr)], work_dir
        )
    result = resume_stages(
        spark, corpus, [appending("a", failing_expr), appending("b")], work_dir
    )
    assert sorted_rows(result) == [(0, "xab"), (1, None)]
    with pytest.raises(ValueError, match="another pipeline"):
        resume_stages(spark, corpus, [appending("b")], work_dir)
