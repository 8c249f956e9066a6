"""Tests for per-host boilerplate line removal and for text metrics against a SQL reference."""

import random
import re
from collections import Counter

import duckdb
import pytest

from ledgerlake.llm.jobs import quality_verdicts
from ledgerlake.llm.line_frequency import (
    LineLimits,
    add_text_metrics,
    remove_frequent_lines,
)
from ledgerlake.llm.statements import TEXT_MEASURES_SQL
from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)

SMALL_LIMITS = LineLimits(max_documents=2, max_host_share=1.0, min_words_left=2)


def run_line_cleaning(spark, rows, limits=SMALL_LIMITS):
    docs = with_conflicting_columns(
        table(spark, "doc_id long, source string, text string", rows), "depleted"
    )
    result = remove_frequent_lines(docs, limits=limits).filter("key = 'extra'")
    return sorted_rows(
        result.select("doc_id", "clean_text", "n_removed_words", "depleted")
    )


def assert_metrics_match_sql(result, folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(TEXT_MEASURES_SQL)
    assert_results_equal(result.select(*expected.columns), expected)


@pytest.mark.parametrize("host", ["a", None])
def test_removes_frequent_lines_and_flags_depleted_documents(spark, host):
    rows = [
        (1, host, "Page 1\nfirst own text\n\nend"),
        (2, host, "just half\n page\t22 \r"),
        (3, host, "PAGE 3\nthree own words\nPage 4"),
        (4, "b", "Page 1\nother host"),
        (5, host, None),
        (6, host, ""),
    ]
    assert run_line_cleaning(spark, rows) == [
        (1, "first own text\n\nend", 2, False),
        (2, "just half", 2, False),
        (3, "three own words", 4, True),
        (4, "Page 1\nother host", 0, False),
        (5, None, 0, False),
        (6, "", 0, False),
    ]


def test_line_frequency_counts_distinct_documents(spark):
    rows = [(1, "a", "menu\nmenu\nmenu")] * 3 + [(None, "a", "menu")]
    assert {row[2] for row in run_line_cleaning(spark, rows)} == {0}
    assert run_line_cleaning(spark, [*rows, (2, "a", "menu\nown")]) == [
        *[(1, "", 3, True)] * 3,
        (2, "own", 1, True),
        (None, "", 1, True),
    ]


def test_small_hosts_use_share_threshold(spark):
    rows = [(n, "small", f"menu\n{'x' * (n + 1)}") for n in range(3)]
    rows += [(n, "large", "menu" if n < 13 else "x" * n) for n in range(10, 70)]
    assert [
        row[0] for row in run_line_cleaning(spark, rows, LineLimits()) if row[2]
    ] == [0, 1, 2]


def test_removes_all_frequent_lines_from_long_text(spark):
    rows = [
        (0, "a", "menu\nown words here\n" * 50_000),
        (1, "a", "menu"),
        (2, "a", "Menu"),
    ]
    assert run_line_cleaning(spark, rows)[0] == (
        0,
        "own words here\n" * 50_000,
        50_000,
        False,
    )


def test_metrics_match_sql_for_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "b ", "#é ", "a\n", "\n", " ", "<|>\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        prose(rng, 49),
        prose(rng, 50),
        prose(rng, 200_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "source", "n_words", "kept"
    )
    folder = write_corpus(tmp_path, {"documents": docs})
    assert_metrics_match_sql(quality_verdicts(spark, folder), folder)
    assert (
        add_text_metrics(docs).filter("n_repeat_words < n_words - 190000").count() == 1
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_export):
    def get_line_keys(row):
        tokenized_lines = (
            line.split()
            for line in re.sub("[0-9]+", "0", row["text"].lower()).split("\n")
        )
        return [(row["source"], *words) for words in tokenized_lines if words]

    result = quality_verdicts(spark, sample_export)
    docs = read_stored_rows(sample_export, "documents")
    assert_metrics_match_sql(result, sample_export)
    doc_frequencies = Counter(line for row in docs for line in set(get_line_keys(row)))
    docs_per_host = Counter(row["source"] for row in docs)
    results_by_id = collect_by_id(result)
    frequent_lines = {
        line
        for line, n in doc_frequencies.items()
        if n > 6 or n >= 3 and n > docs_per_host[line[0]] / 20
    }
    for row in docs:
        actual = results_by_id[row["doc_id"]]
        n_removed_words = sum(
            len(line) - 1 for line in get_line_keys(row) if line in frequent_lines
        )
        is_depleted = n_removed_words and actual["n_words"] - n_removed_words < max(
            n_removed_words, 30
        )
        assert actual["n_removed_words"] == n_removed_words
        assert actual["kept"] == (not actual["base_failed"] and not is_depleted)
    assert frequent_lines and not re.search(
        "Python|Arrow|Cartesian", get_executed_plan(result)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        run_line_cleaning(spark, []) == []
        and add_text_metrics(make_documents(spark, [])).isEmpty()
    )
