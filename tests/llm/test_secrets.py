"""Tests for secret detection against a Python reference scanner. All keys and passwords are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import secrets
from ledgerlake.llm.jobs import secret_findings
from ledgerlake.llm.secrets import find_secrets, mask_secrets, max_window_entropy
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    read_stored_rows,
    table,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zp2LmX9vRt4KbW8nYc3HdF"
PATTERNS = [
    ("assign", secrets.ASSIGNMENT, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def entropy(text, window):
    return max(
        -sum(
            n / window * math.log2(n / window)
            for n in Counter(text[k : k + window]).values()
        )
        for k in range(len(text) - window + 1)
    )


def scan(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    spans += [
        (char_class.kind, *match.span())
        for char_class in secrets.CHARACTER_CLASSES
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        )
        if re.search(char_class.shape, match[0])
        and entropy(match[0], char_class.window) >= char_class.min_bits
        if not any(
            re.search(allow_pattern, match[0]) for allow_pattern in secrets.ALLOW_LIST
        )
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, **options):
    rows = collect_by_id(find_secrets(make_documents(spark, texts), **options))
    return [
        [tuple(span.values()) for span in rows[doc_id]["secrets"]]
        for doc_id in range(len(texts))
    ]


def test_findings_match_reference_scanner(spark):
    rng = random.Random(1)

    def generate_fragment():
        alphabet = rng.choice(
            ["0123456789abcdef", "AKI0123", ascii_letters + digits + "+/"]
        )
        literals = [
            "token",
            "API_key",
            "passwd'",
            "toKen",
            "=",
            " : ",
            '"',
            "AKIA",
            " ",
            "é𝒳",
            "\n",
        ]
        return rng.choice(
            [*literals, "secret=", "".join(rng.choices(alphabet, k=rng.randint(1, 40)))]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 60)))
        for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=1234567",
        "token=12345678",
        "token=token= 12345678",
        "f" * 31,
        "f" * 32,
    ]
    texts += [RANDOM_KEY.upper(), RANDOM_KEY.lower()]
    findings = collect_secret_spans(spark, texts)
    assert findings == list(map(scan, texts))
    assert len({span[0] for spans in findings for span in spans}) == 7


def test_incremental_max_window_entropy_matches_reference(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcd"[: k % 4 + 1], k=rng.randint(6, 30)))
        for k in range(99)
    ]
    result = make_documents(spark, [*texts, "abc"]).select(
        max_window_entropy(F.col("text"), "abcd", 6)
    )
    expected = [pytest.approx(entropy(text, 6), abs=1e-9) for text in texts]
    assert [max_entropy for (max_entropy,) in result.collect()] == [*expected, None]


def test_detects_most_random_keys_and_ignores_benign_strings(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choices(ascii_letters + digits, k=32)) for _ in range(200)]
    assert (
        sum(map(bool, collect_secret_spans(spark, [*keys, "a" * 200 + RANDOM_KEY])))
        >= 198
    )
    benign_texts = [
        "AbstractSingletonProxyFactoryBean",
        "org/wiki/2024/the-quick-brown-fox_jumps",
        "Donaudampfschifffahrtsgesellschaft",
        "3f2b8c1e-9a47-4d65-b0e3-7c5d1a9f8e26",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
        "31415926535897932384626",
    ]
    assert collect_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)


@pytest.mark.parametrize(
    "alphabet", [ascii_uppercase + "234567", ascii_lowercase + digits]
)
def test_detects_random_keys_from_smaller_alphabets(spark, alphabet):
    rng = random.Random(5)
    # Generate 300 fake keys of each length.
    keys = ["".join(rng.choices(alphabet, k=length)) for length in (20, 24, 32) * 300]
    findings = collect_secret_spans(spark, keys)
    assert min(sum(map(bool, findings[k::3])) for k in range(3)) >= 0.95 * 300


def test_allow_list_does_not_suppress_pattern_matches(spark):
    texts = [RANDOM_KEY, f"token={RANDOM_KEY}"]
    assert collect_secret_spans(spark, texts, allow_list=["^q7Z"]) == [
        [],
        [("assign", 0, 30)],
    ]
    assert collect_secret_spans(spark, texts[:1], allow_list=[]) == [
        [("entropy_mixed", 0, 24)]
    ]


def test_overlapping_findings_are_masked_once(spark):
    rows = [
        (1, f"𝒳 token = '{RANDOM_KEY}' é AKIA{'B' * 12}"),
        (2, "plain"),
        (2, "plain"),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", [*rows, (None, None)]), "secrets"
    )
    masked = mask_secrets(docs, "#")
    assert masked.columns == docs.columns
    expected = [(1, "𝒳 #' é #"), *rows[1:], (None, None)]
    assert sorted_rows(masked.select("doc_id", "text")) == expected
    assert find_secrets(docs).filter("size(secrets) = 0").count() == 4


def test_detects_and_masks_many_secrets_in_long_text(spark):
    blob = "".join(random.Random(4).choices(ascii_letters + digits + "/", k=50_000))
    text = "é password=12345678 " * 30_000 + "word/" * 20_000 + "1 " + blob
    assert collect_secret_spans(spark, [text]) == [scan(text)]
    masked = mask_secrets(make_documents(spark, [text]), "#").first().text
    assert masked == "é # " * 30_000 + "word/" * 20_000 + "1 #"


def test_job_matches_reference_without_python_udfs_or_shuffles(spark, sample_export):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for row in read_stored_rows(sample_export, "documents"):
        spans = scan(row["text"])
        counts = [
            sum(span[0] == kind for span in spans) for kind in secrets.PATTERN_KINDS
        ]
        pattern_findings = format_spans(
            span for span in spans if span[0] in secrets.PATTERN_KINDS
        )
        digest = hashlib.sha256(pattern_findings.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, format_spans(spans)))
    result = secret_findings(spark, sample_export)
    assert sorted(sorted_rows(result)) == sorted(expected)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_secret_spans(spark, []) == []
        and mask_secrets(make_documents(spark, [])).isEmpty()
    )
