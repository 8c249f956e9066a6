"""Tests that sequence packing respects limits and is lossless. All chat turns are synthetic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import jobs
from ledgerlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_by_dot_product,
)
from ledgerlake.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    tokenize,
    tokenize_conversations,
)
from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
)


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_texts(texts, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    ids_per_text = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*token_ids, 1], "<u4").tobytes() for token_ids in ids_per_text]


def validate_and_group_sequences(segments, limits):
    """Group segments by sequence in offset order, asserting they are contiguous and within limits."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        sequences[segment["sequence_id"]].append(segment)
    for sequence_segments in sequences.values():
        *offsets, total_tokens = accumulate(
            (segment["length"] for segment in sequence_segments), initial=0
        )
        assert [segment["offset"] for segment in sequence_segments] == offsets
        assert (
            total_tokens <= limits.tokens and len(sequence_segments) <= limits.segments
        )
        assert (
            sum(segment.get("loss_tokens", 0) for segment in sequence_segments)
            <= limits.loss_tokens
        )
    return sequences


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    rng = random.Random(1)
    fragments = [
        *map(chr, range(256)),
        *"İΣǰ\u030c\u0301\u2003東🙂",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    fragments += [" ", "J", "e", ".", "the"] * 30
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    rows = collect_by_id(
        tokenize(
            with_conflicting_columns(make_documents(spark, texts), "ids"),
            tokenizer_file(name),
        )
    )
    assert [rows[doc_id]["ids"] for doc_id in range(len(texts))] == encode_texts(
        texts, name
    )


def test_job_packs_each_token_once_with_low_padding(spark, sample_export):
    docs = read_stored_rows(sample_export, "documents")
    encoded_docs = dict(
        zip((row["doc_id"] for row in docs), encode_texts(row["text"] for row in docs))
    )
    segments = jobs.packed_documents(spark, sample_export).toArrow().to_pylist()
    packed_bytes = dict.fromkeys(encoded_docs, 0)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        doc_id, start_byte = segment["doc_id"], 4 * segment["start"]
        assert (start_byte, 4 * segment["doc_tokens"]) == (
            packed_bytes[doc_id],
            len(encoded_docs[doc_id]),
        )
        packed_bytes[doc_id] += 4 * segment["length"]
        assert segment["ids_crc32"] == zlib.crc32(
            encoded_docs[doc_id][start_byte : packed_bytes[doc_id]]
        )
    assert packed_bytes == {
        doc_id: len(token_bytes) for doc_id, token_bytes in encoded_docs.items()
    }
    assert sum(packed_bytes.values()) / 4 > 0.99 * 2048 * len(
        validate_and_group_sequences(segments, SequenceLimits())
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=64)
    texts = [prose(rng, rng.randint(1, 50)) for _ in range(150)] + [
        prose(rng, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    examples = tokenize(make_documents(spark, texts))
    segments = pack_examples(examples, limits=limits, pieces_per_pool=100)
    sequences = collect_by_id(assemble_sequences(segments, 64), "sequence_id")
    reconstructed = defaultdict(bytes)
    rows = segments.orderBy("start").toArrow().to_pylist()
    for segment in rows:
        token_bytes = sequences[segment["sequence_id"]]["ids"][4 * segment["offset"] :]
        reconstructed[segment["doc_id"]] += token_bytes[: 4 * segment["length"]]

    assert reconstructed == dict(enumerate(encode_texts(texts)))
    for sequence_id, sequence_segments in validate_and_group_sequences(
        rows, limits
    ).items():
        n_tokens = sum(segment["length"] for segment in sequence_segments)
        assert len(sequences[sequence_id]["ids"]) == 4 * (
            n_tokens if n_tokens.bit_count() == 1 else 64
        )
    assert_results_equal(
        pack_examples(examples.repartition(5), limits=limits, pieces_per_pool=100),
        segments,
    )


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([[7, 7, 3, 3, 3], [1, 1, 1, 1, 1], [1, 1, 3, 3, 0]])
    bins, offsets = place_by_dot_product(demands, np.array([10, 2, 4]))
    assert [sorted(np.flatnonzero(bins == bin_id)) for bin_id in range(3)] == [
        [0, 2],
        [1, 3],
        [4],
    ]
    with pytest.raises(ValueError, match="exceeds"):
        place_by_dot_product(demands, np.array([10, 2, 2]))


def test_only_assistant_tokens_contribute_to_loss(spark):
    turns = [(1, 1, "assistant", "ba ce"), (1, 0, "user", "di"), (1, 0, "user", "di")]
    turns += [(1, 300, "assistant", "di"), (None, None, None, None)]
    turns = table(spark, "conv_id long, turn long, role string, text string", turns)
    question, answer, empty_turn = encode_texts(["di", "ba ce", ""])
    assert sorted_rows(tokenize_conversations(turns)) == [
        (
            1,
            0,
            question + answer,
            b"\0" * (len(question) // 4) + b"\1" * (len(answer) // 4),
        ),
        (1, 1, question, b"\1" * (len(question) // 4)),
        (None, 0, empty_turn, b"\0"),
    ]


def test_packed_conversations_respect_token_segment_and_loss_limits(
    spark, sample_export
):
    limits = jobs.CHAT_LIMITS
    segments = jobs.packed_conversations(spark, sample_export).toArrow().to_pylist()
    validate_and_group_sequences(segments, limits)
    turns = jobs.read_table(spark, sample_export, "conversations")
    for conv_id, example in collect_by_id(
        tokenize_conversations(turns), "conv_id"
    ).items():
        conv_segments, mask = [
            segment for segment in segments if segment["conv_id"] == conv_id
        ], example["loss_mask"]
        assert sum(segment["length"] for segment in conv_segments) == len(mask)
        assert sum(segment["loss_tokens"] for segment in conv_segments) == sum(mask)
        assert (len(conv_segments) == 1) == (
            len(mask) <= limits.tokens and sum(mask) <= limits.loss_tokens
        )


def test_handles_duplicate_rows_nulls_and_conflicting_columns(spark):
    rows = [
        (1, b"abcd", b"\0"),
        (1, b"abcd", b"\0"),
        (None, b"efgh", None),
        (2, None, None),
    ]
    examples = table(
        spark, "doc_id long, ids binary, loss_mask binary", [*rows, (3, b"", b"")]
    )
    segments = pack_examples(with_conflicting_columns(examples, "start", "sequence_id"))
    assert sorted_rows(segments.select("doc_id", "loss_tokens")) == [
        (1, 0),
        (1, 0),
        (None, 1),
    ]
    sequence = assemble_sequences(segments, 4).first()
    assert (sequence.ids, sequence.loss_mask) == (b"efghabcdabcd\0\0\0\0", b"\1\0\0\0")


def test_skewed_duplicate_rows_are_distributed_across_pools(spark):
    examples = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "X'01000000' ids"
    )
    segments = pack_examples(examples, pieces_per_pool=2000).toArrow().to_pylist()
    validate_and_group_sequences(segments, SequenceLimits())
    assert Counter(segment["doc_id"] is None for segment in segments) == {
        True: 10_000,
        False: 20_000,
    }
    assert (
        max(Counter(segment["sequence_id"] >> 32 for segment in segments).values())
        < 3000
    )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_examples(tokenize(make_documents(spark, [])))
    ).isEmpty()
