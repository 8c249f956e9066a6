"""Detection and removal of benchmark contamination in training documents.

The normalised benchmark items are compiled into a generalised suffix automaton, which each task
uses to scan its documents. Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z
lower-cased, so matching ignores ASCII case, punctuation and whitespace.

A benchmark that fits in one automaton needs no shuffle. Larger benchmarks use additional automata,
each of which scans the texts and materialises only its hits. These hits are then joined to the
documents in a single join.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import (
    transform_texts,
    materialize,
    with_computed_columns,
    left_join_results,
)
from ledgerlake.llm.suffix_automaton import SuffixAutomaton
from ledgerlake.llm.words import ALPHANUMERIC_TRANSLATION, split_words
from ledgerlake.operators.frames import union_all

# An automaton takes about a hundred times the memory of its items.
ITEM_BYTES_PER_PASS = 2 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_item_ratio: float = 1.0,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Annotate documents with the spans that match benchmark items (`item_id`, `text`).

    A match must cover at least `min_words` words, or `min_item_ratio` of its item's words. Adds
    `n_words`; `n_hit`, the number of matched words; the sorted `item_ids` that matched; and
    `spans`, the `start` and exclusive `end` of each matched span in code points.

    Null document and item texts have no words and match nothing. Duplicate rows get the same
    result. Item IDs are deduplicated; an item with a null ID still matches but is not listed. A
    benchmark larger than `item_bytes_per_pass` is split into chunks with one pass each, which does
    not affect the result.
    """
    if min_words < 1 or not 0 < min_item_ratio <= 1:
        raise ValueError(
            "a match needs at least one word, and a share above 0 and at most 1"
        )
    ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    spans_type = "array<struct<start: long, end: long>>"
    schema = f"n_words long, n_hit long, item_ids {ids_type}, spans {spans_type}"
    hit_cols = ["item_ids", "spans"]
    null_hits = [F.lit(None).cast(ids_type), F.lit(None).cast(spans_type)]
    join_key = F.unhex(F.sha2("text", 256))

    def scan_documents(df: DataFrame, items: pa.Table, prior_hits: list) -> DataFrame:
        matcher = _BenchmarkMatcher(items, min_words, min_item_ratio)
        return with_computed_columns(
            df, ["text", *prior_hits], schema, lambda: matcher.scan
        )

    def find_hits(items: pa.Table) -> DataFrame:
        matched_df = scan_documents(docs.select("text"), items, null_hits).filter(
            "n_hit > 0"
        )
        return materialize(matched_df.select(join_key.alias("key"), *hit_cols), "hits")[
            0
        ]

    chunks = _parts(benchmark, item_bytes_per_pass)
    first_chunk = next(chunks)
    other_hits = list(map(find_hits, chunks))
    if not other_hits:
        return scan_documents(docs, first_chunk, null_hits)
    # Duplicate texts have identical hits, so each set holds at most one entry per chunk.
    agg_exprs = (F.flatten(F.collect_set(name)).alias(name) for name in hit_cols)
    hits_df, _ = materialize(
        union_all(other_hits).groupBy("key").agg(*agg_exprs), "hits"
    )
    return scan_documents(
        left_join_results(docs, join_key, hits_df), first_chunk, hit_cols
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_item_ratio: float = 1.0,
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Replace each span of `text` matched by `find_contamination` with a newline.

    A document is dropped if more than `max_hit_ratio` of its words match. Texts without a match,
    including null and empty ones, are unchanged, as are all other columns.
    """
    text, spans = F.col("text"), F.col("spans")
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text).cast("long")),
        lambda start, end: text.substr(start + 1, end - start),
    )
    clean_text = F.when(
        F.size(spans) > 0, F.array_join(clean_segments, "\n")
    ).otherwise(text)
    return transform_texts(
        docs,
        lambda df: find_contamination(df, benchmark, min_words, min_item_ratio)
        .filter(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
        .withColumn("text", clean_text),
    )


def _parts(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Collect the distinct items to the driver, one chunk of about `chunk_bytes` at a time."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_chunks = ceil(total_bytes / chunk_bytes)
    for chunk_id in range(n_chunks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_chunks) == chunk_id
        ).toArrow()


class _BenchmarkMatcher:
    """A suffix automaton over benchmark items, with the qualifying matches ending at each state."""

    def __init__(self, items: pa.Table, min_words: int, min_item_ratio: float):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION)
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        self._vocabulary = words.vocabulary
        self._automaton = automaton = SuffixAutomaton(sequences)

        # A match qualifies if it ends with a window: an item n-gram of the minimum match length.
        windows = defaultdict(set)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            width = min(
                min_words, max(1, ceil(round(min_item_ratio * len(sequence), 9)))
            )
            for state in automaton.window_states(sequence, width):
                windows[state].add((width, item_id))
        self._windows = dict(windows)
        self._narrowest = min(
            (w for entries in windows.values() for w, _ in entries), default=min_words
        )
        # For each state, the nearest state with windows along the suffix links, or the root.
        self._nearest = [0] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            inherited = self._nearest[automaton.link[state]]
            self._nearest[state] = state if state in windows else inherited

    def scan(
        self, texts: pa.Array, prior_item_ids: pa.Array, prior_spans: pa.Array
    ) -> Sequence:
        words = split_words(texts, ALPHANUMERIC_TRANSLATION)
        code_to_symbol = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = code_to_symbol[words.codes]
        ranges = defaultdict(list)
        matched_ids = defaultdict(set)
        for doc_index, start, end in self._known_runs(symbols, words.bounds):
            offset = start - int(words.bounds[doc_index])
            for match_end, width, item_id in self._windows_in(
                symbols[start:end].tolist()
            ):
                ranges[doc_index].append(
                    (offset + match_end - width, offset + match_end)
                )
                matched_ids[doc_index].add(item_id)

        n_hit = np.zeros(len(texts), np.int64)
        item_ids = [ids or [] for ids in prior_item_ids.to_pylist()]
        spans = [doc_spans or [] for doc_spans in prior_spans.to_pylist()]
        for i in ranges.keys() | {i for i, doc_spans in enumerate(spans) if doc_spans}:
            n_hit[i], spans[i] = _merge_matched_spans(
                texts[i].as_py(), ranges[i], spans[i]
            )
            item_ids[i] = sorted(matched_ids[i].union(item_ids[i]) - {None})
        return np.diff(words.bounds), n_hit, item_ids, spans

    def _known_runs(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return (document index, start, end) for each in-vocabulary run long enough to match.

        An out-of-vocabulary word resets the automaton to its root, so only these runs are scanned.
        """
        in_vocab = symbols >= 0
        is_edge = np.diff(in_vocab, prepend=False, append=False)
        is_edge[bounds] = True
        edges = np.flatnonzero(is_edge)
        starts, ends = edges[:-1], edges[1:]
        is_candidate = in_vocab[starts] & (ends - starts >= self._narrowest)
        doc_indices = np.searchsorted(bounds, starts[is_candidate], side="right") - 1
        return zip(
            doc_indices.tolist(),
            starts[is_candidate].tolist(),
            ends[is_candidate].tolist(),
        )

    def _windows_in(self, symbols: list[int]) -> Iterator[tuple[int, int, object]]:
        """Yield the exclusive end, width and item ID of every window found in `symbols`."""
        for end, (state, match_length) in enumerate(
            self._automaton.matches(symbols), 1
        ):
            if match_length < self._narrowest:
                continue
            while state := self._nearest[state]:
                for width, item_id in self._windows[state]:
                    if width <= match_length:
                        yield end, width, item_id
                state = self._automaton.link[state]


def _merge_matched_spans(
    text: str, ranges: list[tuple], spans: list[dict]
) -> tuple[int, list[dict]]:
    """Merge word `ranges` and code point `spans`; return the matched word count and the spans."""
    starts, ends = np.array([word.span() for word in _WORD.finditer(text)]).T
    is_hit = np.zeros(len(starts), bool)
    for start, end in [
        *ranges,
        *(np.searchsorted(starts, [s["start"], s["end"]]) for s in spans),
    ]:
        is_hit[start:end] = True
    edges = np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(-1, 2)
    return is_hit.sum(), [
        {"start": starts[start], "end": ends[end - 1]} for start, end in edges
    ]
