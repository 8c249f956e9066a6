"""Document fluency scoring with a stupid-backoff n-gram model.

The model follows Brants et al., "Large Language Models in Machine Translation" (2007). A word's
score is count(n-gram) / count(context) for the longest observed n-gram ending in it, multiplied by
`backoff` for each step down in order. The context count for a unigram is the corpus size. An
out-of-vocabulary word backs off once more and is given a count of 1.

The model is fully distributed. Its count tables, one per n-gram length, are hash-partitioned by
n-gram and joined in turn to the exploded n-grams of the documents. The log scores are then summed
per document.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import tally
from ledgerlake.llm.frames import materialize
from ledgerlake.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    extend_hashes,
    mark_run_starts,
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_backoffs`, `log10_score` and `perplexity` for each input row.

    N-grams are counted over all of `corpus`. If it is omitted, scoring is leave-one-out over
    `docs`: a row's own n-grams are excluded, but duplicate texts and rows still count. Words are
    runs of ASCII alphanumeric or non-ASCII characters, with A-Z lower-cased. `n_backoffs` counts
    the words whose longest n-gram was not observed. A text that is null or has no words scores 0
    and has a null perplexity. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff above 0 and at most 1"
        )
    doc_blocks, n_words = tally.build_word_blocks(docs, ALPHANUMERIC_TRANSLATION)
    corpus_blocks, n_corpus_words = doc_blocks, n_words
    if corpus is not None:
        corpus_blocks, n_corpus_words = tally.build_word_blocks(
            corpus, ALPHANUMERIC_TRANSLATION
        )
    n_shards = tally.estimate_shard_count(
        docs.sparkSession, max(n_words, n_corpus_words)
    )

    def join_ngram_counts(n: int) -> DataFrame:
        def explode_ngrams(blocks: DataFrame) -> DataFrame:
            return tally.explode_keys(
                blocks, lambda block: _hash_ngrams(block, n)[1], n_shards
            )

        ngrams = explode_ngrams(doc_blocks)
        if corpus is not None:
            ngrams = tally.union_query_and_corpus_keys(
                ngrams, explode_ngrams(corpus_blocks)
            )
        return materialize(tally.join_totals(ngrams, n_shards), "counts")[0]

    scores = tally.map_blocks(
        doc_blocks,
        [join_ngram_counts(n) for n in range(1, order + 1)],
        partial(
            _sum_scores,
            backoff=backoff,
            total=n_corpus_words,
            leave_own_out=corpus is None,
        ),
        "doc_id long, n_words long, n_backoffs long, log10_score double",
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _hash_ngrams(block: tally.DocumentBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and hashes of the n-grams that do not cross a document boundary."""
    offsets = np.arange(len(block.words)) - np.repeat(
        block.bounds[:-1], np.diff(block.bounds)
    )
    ends = np.flatnonzero(offsets >= n - 1)
    hashes = block.words
    for _ in range(n - 1):
        hashes = extend_hashes(np.roll(hashes, 1), block.words)
    return ends, hashes[ends]


def _sum_scores(
    block: tally.DocumentBlock,
    *by_length: tally.TotalsLookup,
    backoff: float,
    total: int,
    leave_own_out: bool
) -> dict:
    doc_lengths = np.diff(block.bounds)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    context_counts = np.maximum(total - leave_own_out * doc_lengths, 1)[doc_indices]
    scores = 1 / context_counts
    backed_off = np.zeros(len(doc_indices), bool)
    for n, lookup_counts in enumerate(by_length, 1):
        ends, hashes = _hash_ngrams(block, n)
        counts = lookup_counts(hashes)
        if leave_own_out:
            counts = counts - _count_occurrences(
                extend_hashes(hashes, doc_indices[ends].astype(np.uint64))
            )
        relative_freqs = counts / np.maximum(context_counts[ends], 1)
        scores[ends] = np.where(counts > 0, relative_freqs, backoff * scores[ends])
        backed_off[ends] = counts == 0
        # The n-gram that ends at one word is the context of the next word's (n+1)-gram.
        context_counts = np.zeros(len(doc_indices) + 1, np.int64)
        context_counts[ends + 1] = counts
    return {
        "doc_id": block.ids,
        "n_words": doc_lengths,
        "n_backoffs": np.bincount(doc_indices[backed_off], minlength=len(doc_lengths)),
        "log10_score": np.bincount(doc_indices, np.log10(scores), len(doc_lengths)),
    }


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the occurrence count for each element of `keys`, in input order."""
    order = np.argsort(keys)
    run_lengths = np.diff(
        np.flatnonzero(mark_run_starts(keys[order])), append=len(keys)
    )
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts
