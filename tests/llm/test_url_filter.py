"""Tests for rule precedence and label propagation through path templates. All URLs are synthetic."""

import re

import duckdb
import pytest

from ledgerlake.llm.jobs import UNWANTED_URL_WORDS, URL_RULES, url_verdicts
from ledgerlake.llm.statements import URL_RULE_MATCHES_SQL
from ledgerlake.llm.url_filter import UrlRule, filter_urls
from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import get_executed_plan, table, with_conflicting_columns


def run_url_filter(spark, urls, labelled_urls=(), rules=()):
    pages = with_conflicting_columns(
        table(spark, "url string", zip(urls)), "host", "template", "is_bad"
    )
    result = filter_urls(
        pages, table(spark, "url string, is_bad boolean", labelled_urls), rules
    )
    rows = result.collect()
    assert len(rows) == len(urls) and all(
        row.is_bad == row.key == "extra" for row in rows
    )
    return {row.url: row for row in rows}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://M.Example.ORG/es/1?x=/y#z": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x/?u=://É.com/de/a://b\nc": ("É.com", "/de/a://b\nc", "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows_by_url = run_url_filter(
        spark, [*expected, *expected], [(None, None)], URL_RULES
    )
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in rows_by_url.items()
    } == expected


def test_templates_generalise_merge_and_block_unseen_urls(spark):
    site = "https://shop.example"
    bad_urls = [
        f"{site}/{section}/{n}" for section in ("tag", "search") for n in range(20)
    ]
    good_urls = [f"{site}/news/{n}" for n in range(10)]
    profile_urls = [
        f"{site}/user/{name}/likes" for name in "ana bo cy dee eli flo".split()
    ]
    labelled_urls = [
        (url, url not in good_urls) for url in (*bad_urls, *good_urls, *profile_urls)
    ]
    expected = {
        f"{site}/tag/999": ("/*/{n}", "block"),
        f"{site}/search/998?q=1": ("/*/{n}", "block"),
        f"{site}/search/777": ("/*/{n}", "allow"),
        f"{site}/news/999": ("/news/{n}", "allow"),
        f"{site}/news/0a1b2c3d4e.html": ("/news/{id}.html", "allow"),
        f"{site}/user/gus/likes": ("/*/{rare}/likes", "block"),
        "https://other.example/tag/1": ("/{rare}/{n}", "allow"),
    }
    rules = [
        UrlRule(verdict, "shop.example", "/search/777")
        for verdict in ("allow", "block")
    ]
    rows_by_url = run_url_filter(spark, list(expected), labelled_urls, rules)
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected
    assert rows_by_url[f"{site}/tag/999"].purity == pytest.approx(
        (40 + 2 * (46 + 0.2) / 58) / 42
    )


def test_siblings_dissimilar_to_most_labelled_path_form_separate_clusters(spark):
    sections = {
        "news": (1000, 0, "/*/{n}", "allow"),
        "blog": (50, 0, "/*/{n}", "allow"),
        "forum": (40, 16, "/*forum/{n}", "allow"),
        "wiki": (30, 13, "/*forum/{n}", "allow"),
        "shop": (100, 10, "/shop/{n}", "allow"),
        "tag": (7, 7, "/*tag/{n}", "block"),
        "search": (7, 7, "/*tag/{n}", "block"),
    }
    labelled_urls = [
        (f"http://a.example/{name}/{n}", n < n_bad)
        for name, (n_labels, n_bad, _, _) in sections.items()
        for n in range(n_labels)
    ]
    expected = {
        f"http://a.example/{name}/9999": case[2:] for name, case in sections.items()
    }
    rows_by_url = run_url_filter(spark, list(expected), labelled_urls)
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected


def test_single_bad_label_does_not_block_similar_urls(spark):
    rows_by_url = run_url_filter(
        spark, ["http://a.example/2"], [("http://a.example/1", True)]
    )
    assert rows_by_url["http://a.example/2"].verdict == "allow"


def test_handles_long_urls_and_empty_input(spark):
    url = "http://a.example" + "/x" * 2000 + "/" + "f" * 100_000
    assert run_url_filter(spark, [url])[url].template == "/{rare}" * 2001
    assert run_url_filter(spark, []) == {}


def test_job_matches_reference_sql_without_python_udfs(spark, sample_export):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_export}/pages.parquet").create_view("pages")
    result = url_verdicts(spark, sample_export)
    rule_verdicts = result.selectExpr(
        *result.columns[:4], "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_results_equal(rule_verdicts, connection.sql(URL_RULE_MATCHES_SQL))
    unmatched_rows = sorted_rows(
        result.filter("rule IS NULL").select("host", "verdict")
    )
    assert {verdict for _, verdict in unmatched_rows} == {"allow", "block"}
    for host, verdict in unmatched_rows:
        assert (verdict == "allow") == set(re.split("[.-]", host)).isdisjoint(
            UNWANTED_URL_WORDS
        )
    assert not re.search("Python|Arrow|Cartesian", get_executed_plan(result))
