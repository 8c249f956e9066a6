"""Score texts for toxicity with a string-kernel support vector machine (SVM).

A label indicates that a sentence or document contains a toxic word, but not which one. The SVM is
therefore trained with multiple-instance learning (Andrews et al., 2002): the words that best
explain the toxic texts (the witnesses) are the positives, and the words of clean texts are the
negatives. The subsequence kernel generalizes to spellings with inserted characters, and letters
separated by spaces or punctuation are treated as one word. A logistic regression then pools the
margins of all words in a text into a probability.

There is no built-in word list. Training runs on a bounded sample; scoring needs no shuffle.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import (
    split_batches_by_size,
    transform_texts,
    with_computed_columns,
)
from ledgerlake.llm.string_kernel import (
    KernelSVM,
    Landmarks,
    SubsequenceKernel,
    fit_svm,
)
from ledgerlake.llm.words import LOWERCASE_TRANSLATION, extend_hashes, split_words

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_TEXTS = 8_000
MAX_TRAINING_BYTES = 24 << 20

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_MAX_WORD_LENGTH = 48
_MIN_SPACED_LETTERS = 4
_STEM_LENGTH = 5
_WITNESSES_PER_TEXT = 8
_MINING_PASSES = 3
_WORDS_PER_PASS = 3_000
_SVM_COST = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic regression weights that pool its margins into a text score.

    `machine` is None if the training data yielded no positive or no negative words.
    """

    machine: KernelSVM | None
    pooling: np.ndarray

    def scorer(self) -> Callable[[pa.Array], Sequence]:
        """Return a function that scores texts, caching the margins of recently seen words."""
        margin_cache: dict[str, float] = {}

        def score_batch(texts: pa.Array) -> Sequence:
            bags = _Bags.of(texts)
            if len(margin_cache) > 500_000:
                margin_cache.clear()
            uncached = [word for word in bags.words if word not in margin_cache]
            margin_cache.update(
                zip(uncached, _compute_margins(self.machine, uncached).tolist())
            )
            margins = np.array([margin_cache[word] for word in bags.words])
            return [_sigmoid(bags.pooled(margins) @ self.pooling)]

        return score_batch


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, where 0.5 or more means likely toxic.

    Null and empty texts score the same as non-toxic words, and duplicate rows get the same score.
    """
    return with_computed_columns(docs, ["text"], "score double", model.scorer)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    is_clean = F.col("score") < threshold
    return transform_texts(docs, lambda df: score_toxicity(df, model).where(is_clean))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    num_landmarks: int = 512,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train a model on the sentences or documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    The sample is limited to `max_texts` full texts, at most half per class, and `max_bytes` in
    total. Sampling uses a hash of the ids, so it is independent of partitioning and row order.
    Other labels and null texts are skipped, rows are deduplicated, and a text with both labels is
    treated as toxic. Unless both classes are present, every text gets the same score.
    """
    sample = _TrainingSample(_sample_training_texts(docs, labels, max_texts, max_bytes))
    svm = _fit_word_classifier(sample, num_landmarks, kernel)
    features = sample.bags.pooled(_compute_margins(svm, sample.bags.words))
    return ToxicityModel(svm, _fit_pooling(features, sample.is_toxic, sample.weights))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    toxic_label = F.max(F.col("toxic").cast("int")).alias("toxic")
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(toxic_label)
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    clean_labels, toxic_labels = (
        doc_labels.where(f"toxic = {label}").orderBy("draw").limit(max_texts // 2)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    candidates = (
        texts.join(F.broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .distinct()
        .persist()
    )
    try:
        sizes = (
            candidates.groupBy("draw")
            .agg(F.sum(F.octet_length("text")))
            .orderBy("draw")
            .collect()
        )
        selected_hashes, remaining_bytes = [], max_bytes
        for id_hash, size in sizes:
            if size <= remaining_bytes:
                selected_hashes.append(id_hash)
                remaining_bytes -= size
        selected = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_hashes, pa.int64())})
        )
        sample = candidates.join(F.broadcast(selected), "draw").toArrow()
    finally:
        candidates.unpersist()
    return sample.sort_by([("draw", "ascending"), ("text", "ascending")])


@dataclass(frozen=True)
class _Bags:
    """Bags of words for `count` texts: occurrence k is word `words[codes[k]]` in text `texts[k]`."""

    words: list[str]
    codes: np.ndarray
    texts: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        tokens = split_words(texts, LOWERCASE_TRANSLATION)
        words_by_token = list(map(_extract_candidate_words, tokens.strings()))
        candidates = list(chain.from_iterable(words_by_token))
        sizes = np.fromiter(map(len, words_by_token), np.int64, len(words_by_token))
        repeats = sizes[tokens.codes]
        candidate_ids = np.repeat(
            np.cumsum(sizes)[tokens.codes] - np.cumsum(repeats), repeats
        )
        candidate_ids += np.arange(len(candidate_ids))
        text_ids = np.repeat(
            np.repeat(np.arange(len(texts)), np.diff(tokens.bounds)), repeats
        )

        # A run of consecutive single letters also counts as the word it spells.
        letter_positions = np.flatnonzero(
            (np.fromiter(map(len, candidates), np.int64, len(candidates)) == 1)[
                candidate_ids
            ]
        )
        run_starts = np.flatnonzero(
            np.diff(letter_positions + text_ids[letter_positions], prepend=-2) != 1
        )
        run_lengths = np.diff(run_starts, append=len(letter_positions))
        is_long_run = run_lengths >= _MIN_SPACED_LETTERS
        spaced_words = []
        spaced_text_ids = []
        for start, length in zip(
            letter_positions[run_starts[is_long_run]], run_lengths[is_long_run]
        ):
            chunks = _split_long_word(
                "".join(candidates[i] for i in candidate_ids[start : start + length])
            )
            spaced_words += chunks
            spaced_text_ids += [text_ids[start]] * len(chunks)

        codes, words = pd.factorize(np.array(candidates + spaced_words, object))
        return cls(
            words.tolist(),
            np.concatenate([codes[candidate_ids], codes[len(candidates) :]]),
            np.concatenate([text_ids, np.array(spaced_text_ids, np.int64)]),
            len(texts),
        )

    def pooled(self, margins: np.ndarray) -> np.ndarray:
        """Return per-text features: an intercept and the max, saturated sum and density of word scores."""
        word_scores = np.clip(margins + 0.5, 0, 1) ** 2
        hits = np.flatnonzero((word_scores > 0)[self.codes])
        text_ids = self.texts[hits]
        hit_scores = word_scores[self.codes[hits]]
        max_scores = np.zeros(self.count)
        np.maximum.at(max_scores, text_ids, hit_scores)
        total_scores = np.bincount(text_ids, hit_scores, self.count)
        density = (
            100
            * total_scores
            / np.maximum(np.bincount(self.texts, minlength=self.count), 100)
        )
        saturated = np.tanh(total_scores / 2), np.tanh(density)
        return np.column_stack([np.ones(self.count), max_scores, *saturated])


class _TrainingSample:
    """Labelled texts stored as `bags` of words and as distinct (word, text) `pairs` per batch.

    Texts with the same minimum trigram hash are near-duplicates, and their `weights` sum to 1.
    """

    def __init__(self, rows: pa.Table):
        self.is_toxic = rows["toxic"].to_numpy() == 1
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        vocabulary: dict[str, int] = {}
        min_hashes = np.iinfo(np.uint64).max - np.arange(len(rows), dtype=np.uint64)
        occurrences = [np.zeros((2, 0), np.int32)]
        offset = 0
        for batch in split_batches_by_size(rows.select(["text"]).to_batches()):
            batch_bags = _Bags.of(batch["text"])
            global_codes = np.array(
                [
                    vocabulary.setdefault(word, len(vocabulary))
                    for word in batch_bags.words
                ],
                int,
            )
            codes = global_codes[batch_bags.codes]
            text_ids = batch_bags.texts + offset
            offset = offset + batch_bags.count
            occurrences.append(np.array([codes, text_ids], np.int32))
            distinct_pairs = np.divmod(
                pd.unique(codes * len(rows) + text_ids), len(rows)
            )
            self.pairs.append(tuple(np.array(distinct_pairs, np.int32)))

            hashes = codes.astype(np.uint64)
            in_same_text = text_ids[:-2] == text_ids[2:]
            trigrams = extend_hashes(
                extend_hashes(hashes[:-2], hashes[1:-1]), hashes[2:]
            )
            np.minimum.at(
                min_hashes, text_ids[2:][in_same_text], trigrams[in_same_text]
            )
        self.bags = _Bags(list(vocabulary), *np.hstack(occurrences), len(rows))
        _, group_ids, group_sizes = np.unique(
            min_hashes, return_inverse=True, return_counts=True
        )
        self.weights = 1 / group_sizes[group_ids]

    def holding(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's weighted document frequency over the texts selected by `text_mask`."""
        weights = self.weights * text_mask
        doc_freq = np.zeros(len(self.bags.words))
        for codes, text_ids in self.pairs:
            np.add.at(doc_freq, codes, weights[text_ids])
        return doc_freq


def _extract_candidate_words(token: str) -> list[str]:
    """Return the candidate words in a token: its runs of letters and their concatenation."""
    token = token.lower()
    if token.isalpha():
        return _split_long_word(token)
    runs = [run for run in _NOT_LETTERS.split(token) if run]
    if len(runs) > 1:
        runs = [*(run for run in runs if len(run) > 1), "".join(runs)]
    return [chunk for run in runs for chunk in _split_long_word(run)]


def _split_long_word(word: str) -> list[str]:
    """Split a word into overlapping chunks if it exceeds `_MAX_WORD_LENGTH`."""
    if len(word) <= _MAX_WORD_LENGTH:
        return [word]
    stride = _MAX_WORD_LENGTH // 2
    return [
        word[start : start + _MAX_WORD_LENGTH]
        for start in range(0, len(word) - stride, stride)
    ]


def _compute_margins(svm: KernelSVM | None, words: Sequence[str]) -> np.ndarray:
    return np.full(len(words), -1.0) if svm is None else svm.margins(words)


def _fit_word_classifier(
    sample: _TrainingSample, num_landmarks: int, kernel: SubsequenceKernel
) -> KernelSVM | None:
    """Fit an SVM that separates witnesses from clean words, using hard negative mining."""
    words = np.array(sample.bags.words, object)
    support = _compute_witness_support(sample)
    clean_freq = sample.holding(~sample.is_toxic)
    witnesses = _select_top_k(np.flatnonzero(support), support, _WORDS_PER_PASS)
    negative_pool = np.flatnonzero((clean_freq > 0) & (support == 0))
    if not len(witnesses) or not len(negative_pool):
        return None

    positive_words = list(words[witnesses])
    costs = list(np.minimum(support[witnesses], 8) / 2)
    for word, cost in list(zip(positive_words, costs))[: num_landmarks // 2]:
        variants = _generate_obfuscations(word)
        positive_words += variants
        costs += [cost / len(variants) / 2] * len(variants)
    hard_negatives = negatives = _select_top_k(
        negative_pool, clean_freq, _WORDS_PER_PASS
    )
    max_margins = np.full(len(words), -np.inf)
    for remaining_passes in reversed(range(_MINING_PASSES + 1)):
        landmark_codes = np.concatenate(
            [witnesses[: num_landmarks // 2], hard_negatives]
        )[:num_landmarks]
        svm = fit_svm(
            Landmarks(kernel, words[landmark_codes]),
            [*positive_words, *words[negatives]],
            np.repeat([1.0, -1.0], [len(positive_words), len(negatives)]),
            _SVM_COST
            * np.concatenate([costs, np.minimum(clean_freq[negatives], 8) / 2]),
        )
        if remaining_passes:
            margins = np.full(len(words), -np.inf)
            margins[negative_pool] = svm.margins(words[negative_pool])
            negatives = np.union1d(
                negatives, _select_top_k(negative_pool, margins, _WORDS_PER_PASS // 2)
            )
            max_margins = np.maximum(max_margins, margins)
            negative_pool = _select_top_k(
                negative_pool, max_margins, 10 * _WORDS_PER_PASS
            )
            hard_negatives = negative_pool[:num_landmarks]
    return svm


def _compute_witness_support(sample: _TrainingSample) -> np.ndarray:
    """Return each word's weighted count of toxic texts in which it is among the best predictors.

    A word's evidence measures how strongly it and its stem are associated with toxic texts beyond chance.
    """
    bags = sample.bags
    is_toxic = sample.is_toxic
    weights = sample.weights
    if not len(bags.codes) or is_toxic.all() or not is_toxic.any():
        return np.zeros(len(bags.words))
    base_rate = np.average(is_toxic, weights=weights)
    toxic_freq = sample.holding(is_toxic)
    clean_freq = sample.holding(~is_toxic)

    def log_likelihood_ratio(clean_ratio: float) -> np.ndarray:
        """Test against chance the hypothesis that clean texts contain a word `clean_ratio` times as often."""
        return toxic_freq * np.log(
            (1 - clean_ratio * (1 - base_rate)) / base_rate
        ) + clean_freq * np.log(clean_ratio)

    word_evidence = np.maximum(log_likelihood_ratio(0.05), 0)
    stem_codes, _ = pd.factorize(
        np.array([word[:_STEM_LENGTH] for word in bags.words], object)
    )
    evidence = np.sqrt(
        word_evidence
        * np.maximum(
            word_evidence,
            np.bincount(stem_codes, log_likelihood_ratio(0.3))[stem_codes],
        )
    )

    codes, text_ids = np.hstack(
        [
            np.compress(is_toxic[pair[1]] & (evidence[pair[0]] > 0), pair, 1)
            for pair in sample.pairs
        ]
    )
    max_evidence = np.zeros(bags.count)
    np.maximum.at(max_evidence, text_ids, evidence[codes])
    is_witness = evidence[codes] >= 0.5 * max_evidence[text_ids]
    # Down-weight texts with many witnesses, since they provide little evidence for any one word.
    codes = codes[is_witness]
    text_ids = text_ids[is_witness]
    witness_weights = weights[text_ids] * np.minimum(
        1, _WITNESSES_PER_TEXT / np.bincount(text_ids)[text_ids]
    )
    support = np.bincount(codes, witness_weights, len(bags.words))
    return np.where(support >= min(0.25, support.max()), support, 0)


def _select_top_k(candidates: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _generate_obfuscations(word: str) -> list[str]:
    """Return variants with one letter doubled or followed by "_", a placeholder for any inserted character."""
    return [
        word[:k] + inserted + word[k:]
        for k, letter in enumerate(word, 1)
        for inserted in (letter, "_")
    ]


def _fit_pooling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with non-negative slopes, so higher word scores never lower a text's score.

    One synthetic clean example with no toxic words makes "clean" the default prediction.
    """
    features = np.vstack([features, np.eye(1, features.shape[1])])
    labels = np.append(labels, False)
    weights = np.append(weights, 1.0)
    while (coefficients := _fit_logistic(features, labels, weights))[1:].min() < 0:
        features[:, 1 + coefficients[1:].argmin()] = 0
    return coefficients


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    ridge = 0.1 * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge @ coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
