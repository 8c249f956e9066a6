"""Test document scores against an in-memory Stupid Backoff reference model."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import frames, tally
from ledgerlake.llm.backoff import score_documents
from ledgerlake.llm.jobs import fluency_scores
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
)


def split(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def count_ngrams(texts, order):
    return Counter(
        words[end - length : end]
        for words in map(split, texts)
        for end in range(1, len(words) + 1)
        for length in range(min(order, end) + 1)
    )


def expected_scores(text, counts, held_out_counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1)
        count = counts[ngram] - held_out_counts[ngram]
        return (
            count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            if count
            else 0.4 * score_ngram(ngram[1:])
        )

    words = split(text)
    ngrams = [words[max(end - order, 0) : end] for end in range(1, len(words) + 1)]
    log10_score = sum(math.log10(score_ngram(ngram)) for ngram in ngrams)
    return {
        "n_words": len(words),
        "n_backoffs": sum(counts[ngram] == held_out_counts[ngram] for ngram in ngrams),
        "log10_score": pytest.approx(log10_score),
        "perplexity": (
            pytest.approx(10 ** (-log10_score / len(words))) if words else None
        ),
    }


def assert_leave_one_out_scores(scores_df, texts_by_id, order):
    counts = count_ngrams(texts_by_id.values(), order)
    assert collect_by_id(scores_df) == {
        doc_id: {
            "doc_id": doc_id,
            **expected_scores(text, counts, count_ngrams([text], order), order),
        }
        for doc_id, text in texts_by_id.items()
    }


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_use_leave_one_out_counts(spark, monkeypatch, order):
    monkeypatch.setattr(frames, "BATCH_BYTES", 300)
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 500)
    rng = random.Random(order)
    texts = [" ".join(rng.choices("aAbc,d", k=rng.randint(1, 40))) for _ in range(80)]
    texts += [prose(rng, 30) for _ in range(20)] + EDGE_CASE_TEXTS + texts[:3]
    scores_df = score_documents(make_documents(spark, texts), order=order)
    assert_leave_one_out_scores(scores_df, dict(enumerate(texts)), order)


def test_job_matches_reference_on_sample_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_stored_rows(corpus_dir, "documents")
    }
    assert_leave_one_out_scores(fluency_scores(spark, corpus_dir), texts_by_id, 3)


def test_scores_with_counts_from_separate_corpus(spark):
    corpus_df = make_documents(spark, ["the cat sat", "the cat ran", "a dog sat", None])
    docs_df = make_documents(spark, ["The cat sat!", "the dog sat", "fox"])
    scores = collect_by_id(score_documents(docs_df, corpus_df))
    assert [
        10 ** scores[doc_id]["log10_score"] for doc_id in range(3)
    ] == pytest.approx([2 / 9 * 1 * 1 / 2, 2 / 9 * (0.4 / 9) * (0.4 * 1), 0.4 / 9])


def test_scores_long_texts_without_truncation(spark):
    texts_by_id = {0: prose(random.Random(1), 200_000), 1: "ba ba ba " * 20_000}
    assert_leave_one_out_scores(
        score_documents(make_documents(spark, texts_by_id.values())), texts_by_id, 3
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = table(
        spark, "doc_id long, text string", [(1, "a b"), (1, "a b"), (None, None)]
    )
    scores_df = score_documents(with_conflicting_columns(docs_df, "n_words", "block"))
    assert sorted_rows(scores_df.drop("perplexity")) == [
        *[(1, 2, 0, pytest.approx(math.log10(1 / 2)))] * 2,
        (None, 0, 0, 0.0),
    ]


def test_handles_empty_inputs(spark):
    assert score_documents(make_documents(spark, [])).isEmpty()
    assert (
        score_documents(make_documents(spark, ["a"]), make_documents(spark, []))
        .first()
        .n_backoffs
        == 1
    )
