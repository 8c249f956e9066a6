"""Test suffix automaton decontamination against a brute-force n-gram search."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlake.llm.decontamination import decontaminate, find_contamination
from ledgerlake.llm.jobs import benchmark_overlaps
from ledgerlake.llm.suffix_automaton import SuffixAutomaton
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
)

QUESTION = "Which of the seven made-up moons of Vatu rises first in the long winter?"


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def split(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def make_searcher(items, min_words=10, min_item_fraction=1.0):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split(text)) for item_id, text in items):
        ngram_size = min(min_words, math.ceil(min_item_fraction * len(words)))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))

    def search(text):
        words = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in ngram_sizes:
            for start in range(len(words) - ngram_size + 1):
                if (ngram := words[start : start + ngram_size]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        return len(words), len(matched_positions), sorted(matched_item_ids - {None})

    return search


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(sequences, text):
    lengths = [length for _, length in SuffixAutomaton(sequences).matches(text)]
    assert lengths == [
        max(n for n in range(end + 1) if text[end - n : end] in " ".join(sequences))
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize("min_words, share", [(10, 1.0), (6, 0.5)])
def test_contamination_matches_brute_force(spark, min_words, share):
    rng = random.Random(min_words)

    def generate_text(min_length, max_length):
        return rng.choice(" ,\n_").join(
            rng.choices("aAé7", k=rng.randint(min_length, max_length))
        )

    items = [(rng.choice([None, *range(12)]), generate_text(5, 20)) for _ in range(25)]
    items += [(90, None), (91, "?!"), (92, "ONE")]
    texts = [
        generate_text(0, 40) + rng.choice([" ", " unknown "]) + generate_text(0, 20)
        for _ in range(200)
    ]
    texts += EDGE_CASE_TEXTS
    args = (
        make_documents(spark, texts),
        make_benchmark(spark, items),
        min_words,
        share,
    )
    result_df = find_contamination(*args)
    search = make_searcher(items, min_words, share)
    rows = collect_by_id(result_df.select("doc_id", "n_words", "n_hit", "item_ids"))
    assert [tuple(rows[doc_id].values())[1:] for doc_id in range(len(texts))] == list(
        map(search, texts)
    )
    assert_results_equal(find_contamination(*args, item_bytes_per_pass=400), result_df)
    assert "Exchange" not in get_executed_plan(result_df)


def test_job_matches_brute_force_on_sample_corpus(spark, sample_export):
    search = make_searcher(
        row.values() for row in read_stored_rows(sample_export, "benchmark")
    )
    expected = []
    for row in read_stored_rows(sample_export, "documents"):
        n_words, n_hit, item_ids = search(row["text"])
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (row["doc_id"], n_words, n_hit, len(item_ids), digest, n_hit > 0)
        )
    assert any(row[-1] for row in expected)
    assert sorted(sorted_rows(benchmark_overlaps(spark, sample_export))) == sorted(
        expected
    )


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    prefix = "𝒳 " + prose(random.Random(1), 200_000)
    suffix = prose(random.Random(2), 20)
    rows = [
        (1, f"{prefix} {QUESTION.upper()} {suffix}"),
        (2, f"Q: {QUESTION}"),
        (None, None),
    ]
    docs_df = table(
        spark, "doc_id long, text string", [*rows, (3, suffix), (3, suffix), (4, "")]
    )
    docs_df = with_conflicting_columns(docs_df, "spans", "n_hit")
    cleaned_df = decontaminate(docs_df, make_benchmark(spark, [(1, QUESTION)]))
    assert cleaned_df.columns == docs_df.columns
    assert sorted_rows(cleaned_df.select("doc_id", "text", "spans")) == [
        (1, f"{prefix} \n? {suffix}", "extra"),
        *[(3, suffix, "extra")] * 2,
        (4, "", "extra"),
        (None, None, "extra"),
    ]


def test_multi_pass_matches_single_pass_on_duplicates_and_edge_cases(spark):
    rng = random.Random(3)
    items = [(k, prose(rng, 12)) for k in range(8)]
    contaminated_text = " ".join(text for _, text in items)
    rows = [
        *[(1, contaminated_text)] * 300,
        (None, contaminated_text),
        (2, None),
        (2, ""),
        (3, prose(rng, 50)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "spans", "ITEM_IDS"
    )
    result_df = find_contamination(
        docs_df, make_benchmark(spark, items), item_bytes_per_pass=250
    )
    assert_results_equal(
        result_df, find_contamination(docs_df, make_benchmark(spark, items))
    )
    assert (
        result_df.filter(
            "n_hit = 96 AND size(item_ids) = 8 AND size(spans) = 1"
        ).count()
        == 301
    )


def test_output_columns_replace_conflicting_input_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [QUESTION]), "N_HIT", "spans", "item_ids"
    )
    row = find_contamination(
        docs_df, make_benchmark(spark, [(1, QUESTION), (1, QUESTION)])
    ).first()
    assert (row.n_hit, row.item_ids, row.key) == (15, [1], "extra")


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    row = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (2, 0, [], [])
