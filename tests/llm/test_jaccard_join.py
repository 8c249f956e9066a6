"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import frames, jaccard_join
from ledgerlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from ledgerlake.llm.jobs import near_duplicates
from ledgerlake.llm.partenum import PartEnum
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_stored_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.metrics import task_metrics


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_pairs(shingle_sets, threshold):
    return {
        (a, b): overlap / union_size
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        if overlap
        >= Fraction(str(threshold))
        * (union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def brute_force_groups(texts_by_id, threshold=0.75, width=5):
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in texts_by_id.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in brute_force_pairs(shingle_sets, threshold):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    )


def generate_near_duplicates(seed):
    """Generate edit chains of varied text lengths, many near the threshold, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 5, 7, 8, 12, 28, 36, 60, 68, 130, 260):
        variants = [words(rng, size)]
        for _ in range(20):
            edited = list(rng.choice(variants))
            position = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(0, size // 3 + 1)
            )
            variants.append(edited)
        texts += variants
    passage = words(rng, 60)
    texts += [passage + words(rng, rng.randint(5, 40)) for _ in range(60)]
    texts = [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]
    texts += [text.upper() for text in rng.sample(texts, 20)] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold, width", [(0.75, 5), (0.5, 1), (0.9, 2)])
def test_groups_match_brute_force(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(frames, "BATCH_BYTES", 4000)
    monkeypatch.setattr(jaccard_join, "_SHINGLES_PER_TILE", 300)
    monkeypatch.setattr(jaccard_join, "_SHINGLES_AT_ONCE", 50)
    texts = generate_near_duplicates(width)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), threshold, width
    )
    assert sorted(sorted_rows(groups_df)) == brute_force_groups(
        dict(enumerate(texts)), threshold, width
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_export):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in read_stored_rows(sample_export, "documents")
    }
    assert sorted(
        sorted_rows(near_duplicates(spark, sample_export))
    ) == brute_force_groups(texts_by_id)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(7)
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in enumerate(texts)}
    canonical_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }
    pairs_df, members_df = find_similar_pairs(make_documents(spark, texts))
    expected = brute_force_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 0.75
    )
    assert {
        (a, b): similarity for a, b, similarity in sorted_rows(pairs_df)
    } == expected
    assert dict(sorted_rows(members_df)) == {
        doc_id: canonical_ids[shingle_set] if shingle_set else doc_id
        for doc_id, shingle_set in shingle_sets.items()
    }


def test_matches_sets_skewed_into_one_partition(spark, monkeypatch):
    def make_skewed_signatures(scheme, elements, band):
        return np.array([[elements.sum(), elements.sum(), 0]], np.uint64)

    monkeypatch.setattr(PartEnum, "signatures", make_skewed_signatures)
    texts = generate_near_duplicates(3)
    groups_df = find_near_duplicate_groups(make_documents(spark, texts))
    assert sorted(sorted_rows(groups_df)) == brute_force_groups(dict(enumerate(texts)))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.integers(0, 2**32),
    st.sampled_from([(3, 1), (4, 2), (1, 0)]),
)
def test_sets_at_threshold_share_signature_after_prefix_filtering(
    overlap, seed, scheme_params
):
    rng = np.random.default_rng(seed)
    scheme = PartEnum(Fraction(3, 4), *scheme_params)
    elements = rng.integers(1, 2**64, overlap + overlap // 3, np.uint64)
    offset = rng.integers(overlap // 3 + 1)
    pair = np.sort(elements[: overlap + offset]), np.sort(elements[offset:])
    band = scheme.bands(max(map(len, pair)))[0]

    def select_signatures(element_set):
        assert band in scheme.bands(len(element_set))
        signatures = scheme.signatures(element_set, band)
        order = np.argsort(signatures.ravel())[::-1]
        prefix = set(
            signatures.ravel()[scheme.shortest_prefix(order, len(element_set), band)]
        ) - {0}
        is_skewed = not scheme.rule_out(signatures != 0, len(element_set), band)
        return prefix.union(scheme.element_signatures(element_set) if is_skewed else ())

    assert select_signatures(pair[0]) & select_signatures(pair[1])


def test_large_groups_and_shared_passages_avoid_quadratic_shuffle(spark):
    rng = random.Random(4)
    original = words(rng, 150)
    passage = words(rng, 80)
    variants = [
        [*original[: k % 150], f"edit{k}", *original[k % 150 + 1 :]]
        for k in range(2000)
    ]
    shared_passage_texts = [passage + words(rng, 40) for _ in range(2000)]
    docs_df = make_documents(
        spark, map(" ".join, [*variants, *shared_passage_texts, *[original] * 2000])
    )
    with task_metrics(spark) as tasks:
        group_sizes = (
            find_near_duplicate_groups(docs_df)
            .groupBy("component_id")
            .count()
            .collect()
        )
    assert sorted(size for _, size in group_sizes) == [1] * 2000 + [4000]
    assert sum(task.shuffled_rows for task in tasks) < 2000 * 2000 / 2


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A  B"),
        (7, "a b"),
        (None, "c"),
        (8, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "component_id", "digest"
    )
    assert sorted_rows(find_near_duplicate_groups(docs_df)) == [
        *[(5, 1, 5)] * 2,
        (7, 1, 5),
        *[(8, 0, 8)] * 2,
        (None, 1, 5),
        (None, 1, None),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [5, 8, None, None]


def test_compares_long_texts_without_truncation(spark):
    prefix, suffix, other_suffix = (
        " ".join(words(random.Random(seed), 150_000)) for seed in range(3)
    )
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {other_suffix}",
        f"{prefix} changed {suffix}",
    ]
    groups_df = find_near_duplicate_groups(make_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert sorted_rows(groups_df) == [(0, 0), (1, 1), (2, 0)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
