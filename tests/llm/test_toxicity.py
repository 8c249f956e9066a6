"""Tests for the subsequence kernel and for the toxicity model on held-out synthetic sentences."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jobs, toxicity
from ledgerlake.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from ledgerlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)

INSULTS = ["nitwit", "dimwit", "numbskull", "blockhead"]


def make_sentence(rng, insult=""):
    return f"{prose(rng, rng.randint(2, 8))} {insult} {prose(rng, rng.randint(2, 8))}."


def make_labels(spark, values):
    return table(spark, "doc_id long, toxic int", enumerate(values))


def predict_scores(spark, model, texts):
    rows = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    return np.array([rows[doc_id]["score"] for doc_id in range(len(texts))])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [make_sentence(rng, insult) for insult in [*INSULTS * 20, *[""] * 300]]
    return train_toxicity(
        make_documents(spark, texts), make_labels(spark, [1] * 80 + [0] * 300)
    )


def test_kernel_sums_over_all_shared_subsequences():
    kernel = SubsequenceKernel()
    rng = random.Random(2)

    def build_feature_vector(word):
        padded_word, features = f"^{word}$", Counter()
        for length in kernel.lengths:
            for indices in combinations(range(len(padded_word)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    features["".join(padded_word[index] for index in indices)] += (
                        kernel.decay**gaps
                    )
        return {
            key: value / math.hypot(*features.values())
            for key, value in features.items()
        }

    words = ["".join(rng.choices("abé𝒳", k=rng.randint(1, 12))) for _ in range(40)]
    vectors = list(map(build_feature_vector, words))
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) for b in vectors[:10]]
        for a in vectors
    ]
    landmarks = Landmarks(kernel, words[:10])
    weights = np.linspace(-1, 2, 10)
    assert landmarks.similarities(words) == pytest.approx(np.array(expected), abs=1e-5)
    assert landmarks.weighted_sums(words, weights) == pytest.approx(expected @ weights)


def test_svm_separates_classes_with_fewer_landmarks_than_words():
    words = [*INSULTS, *prose(random.Random(3), 300).split()]
    labels = np.array([1.0] * 4 + [-1.0] * 300)
    landmarks = Landmarks(SubsequenceKernel(), words[:40])
    svm = fit_svm(landmarks, words, labels, np.full(304, 50.0))
    assert (labels * svm.margins(words)).min() > 0.9


def test_classifies_held_out_sentences(spark, model):
    rng = random.Random(4)
    assert (
        predict_scores(
            spark, model, [make_sentence(rng, insult) for insult in INSULTS * 25]
        ).min()
        >= 0.5
    )
    assert (
        predict_scores(spark, model, [make_sentence(rng) for _ in range(300)]).max()
        < 0.5
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d i m w i t",
        "numb-skull",
        "you,blockhead",
        "nit2wit",
    ]
    obfuscated += [
        "nitwiit",
        "dimxwit",
        "numbskuull",
        "blockkhead",
        "bloqckhead",
        "di\u200bmwit",
    ]
    rng = random.Random(5)
    scores = predict_scores(
        spark, model, [make_sentence(rng, insult) for insult in obfuscated]
    )
    assert [insult for insult, score in zip(obfuscated, scores) if score < 0.5] == []


def test_edge_cases_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = prose(random.Random(6), 100_000)
    edge_cases = [*EDGE_CASE_TEXTS, "x" * 200_000, "x " * 100_000, "1234 ?!"]
    *edge_scores, baseline_score, insult_score = predict_scores(
        spark, model, [*edge_cases, long_text, f"{long_text} nitwit"]
    )
    assert (
        0 <= min(edge_scores)
        and max(*edge_scores, baseline_score) < 0.5
        and insult_score > baseline_score
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, model):
    rows = [(1, "ba ce"), (1, "ba ce"), (2, "you nitwit"), (None, None)]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "score"
    )
    assert_results_equal(
        drop_toxic(docs, model), docs.filter("doc_id IS DISTINCT FROM 2")
    )
    assert score_toxicity(docs, model).filter("score >= 0.5").count() == 1
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [0, 0, 0], [None, 1, 0]])
def test_uninformative_labels_produce_constant_low_score(spark, marks):
    texts = ["you nitwit", None, "ba"]
    constant_model = train_toxicity(
        make_documents(spark, texts), make_labels(spark, marks)
    )
    (score,) = set(predict_scores(spark, constant_model, texts))
    assert 0 < score < 0.5


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents(spark, ["x" * 100] * 300 + ["x" * 5000])
    labels = make_labels(spark, [0, 0, 1] * 100 + [1])
    assert Counter(
        toxicity._sample_training_texts(docs, labels, 20, 10**6)["toxic"].to_pylist()
    ) == {0: 10, 1: 10}
    sample = toxicity._sample_training_texts(docs, labels, 1000, 1250)
    assert len(sample) == 12
    assert sample == toxicity._sample_training_texts(
        docs.union(docs).repartition(7), labels, 1000, 1250
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_export, tmp_path
):
    result = jobs.toxicity_scores(spark, sample_export)
    rows = collect_by_id(result)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    confusion_matrix = Counter(
        (label["toxic"], rows[label["doc_id"]]["predicted"])
        for label in read_stored_rows(sample_export, "labels")
        if rows[label["doc_id"]]["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )

    tables = {
        name: jobs.read_table(spark, sample_export, name)
        for name in ("documents", "labels")
    }
    flipped_labels = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    tables["labels"] = tables["labels"].withColumn("toxic", flipped_labels)
    flipped_result = jobs.toxicity_scores(spark, write_corpus(tmp_path, tables))
    assert sorted_rows(flipped_result) == sorted_rows(result)
