"""Tests that key counts are exact regardless of the number of aggregation levels."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import frames, tally
from ledgerlake.llm.words import IDENTITY_TRANSLATION
from tests.llm.corpora import make_documents, prose

NUM_SHARDS = 60


@pytest.fixture
def texts(monkeypatch):
    """Force many small blocks and return skewed texts in which a third of the words are "the"."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    monkeypatch.setitem(frames._STEP_SETTINGS, config_key, "2")
    rng = random.Random(1)
    return [prose(rng, 60) + " the" * 30 for _ in range(120)] + ["", None]


def explode_words(spark, texts):
    blocks, _ = tally.build_word_blocks(
        make_documents(spark, texts), IDENTITY_TRANSLATION
    )
    return blocks, tally.explode_keys(blocks, lambda block: block.words, NUM_SHARDS)


def totals_by_document(blocks, exploded_keys):
    def split_totals(block, totals):
        return {
            "doc_id": block.ids,
            "totals": np.split(totals(block.words), block.bounds[1:-1]),
        }

    joined_totals = [tally.join_totals(exploded_keys, NUM_SHARDS)]
    result = tally.map_blocks(
        blocks, joined_totals, split_totals, "doc_id long, totals array<long>"
    )
    return dict(result.collect())


def expected_counts(texts, corpus):
    counts = Counter(word for text in corpus for word in (text or "").split())
    return {
        doc_id: [counts[word] for word in (text or "").split()]
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("fan_out", [NUM_SHARDS, 8, 4])
def test_block_fan_out_is_bounded_and_totals_are_exact(
    spark, monkeypatch, texts, fan_out
):
    monkeypatch.setattr(tally, "MAX_FAN_OUT", fan_out)
    blocks, exploded_keys = explode_words(spark, texts)
    rows_per_block = [
        count for _, count in exploded_keys.groupBy("block").count().collect()
    ]
    assert len(rows_per_block) >= 60 and max(rows_per_block) <= fan_out
    assert totals_by_document(blocks, exploded_keys) == expected_counts(texts, texts)


def test_aggregation_keeps_query_and_corpus_keys_separate(spark, monkeypatch, texts):
    monkeypatch.setattr(tally, "MAX_FAN_OUT", 8)
    blocks, query_keys = explode_words(spark, texts[:40])
    _, corpus_keys = explode_words(spark, texts[40:])
    actual = totals_by_document(
        blocks, tally.union_query_and_corpus_keys(query_keys, corpus_keys)
    )
    assert actual == expected_counts(texts[:40], texts[40:])
