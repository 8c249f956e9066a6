"""Subsequence string kernel for words, and SVMs trained on its Nystroem approximation.

Following Lodhi et al., "Text Classification using String Kernels" (2002), word similarity is based
on shared subsequences, whose weight decays with each skipped character. An inserted character
therefore weakens a match instead of breaking it.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from ledgerlake.llm.words import mark_run_starts, mix64

_CHARS_PER_BATCH = 10_000
_WORDS_PER_BATCH = 512
_GAP_BITS = 3


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalized kernel over subsequences of given `lengths` that skip up to `max_gaps` characters.

    Start-of-word and end-of-word markers count as characters.
    """

    lengths: tuple[int, ...] = (3, 4)
    decay: float = 0.7
    max_gaps: int = 3

    def __post_init__(self) -> None:
        if min(self.lengths) < 2 or not 0 <= self.max_gaps < 2**_GAP_BITS:
            raise ValueError(
                f"need lengths of 2 or more, and fewer than {2**_GAP_BITS} gaps"
            )

    def features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sparse unit vectors as (word index, subsequence hash, value) arrays."""
        indices_by_length = defaultdict(list)
        for index, word in enumerate(words):
            indices_by_length[len(word) + 2].append(index)
        for length, indices in indices_by_length.items():
            batch_size = _CHARS_PER_BATCH // length + 1
            for batch in (
                indices[k : k + batch_size] for k in range(0, len(indices), batch_size)
            ):
                delimited = np.array(
                    [f"^{words[index]}$" for index in batch], f"U{length}"
                )
                rows, keys, values = self._vectors(
                    delimited.view(np.uint32).reshape(-1, length)
                )
                yield np.array(batch)[rows], keys, values

    def _vectors(
        self, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_words, width = characters.shape
        # Reserve the low hash bits for the gap count, so one sort groups duplicate subsequences.
        terms = [
            mix64(characters + np.uint64(position + 1 << 32)) << _GAP_BITS
            for position in range(max(self.lengths))
        ]
        hash_blocks = [np.zeros((n_words, 0), np.uint64)]
        for length in self.lengths:
            for offsets in combinations(
                range(1, min(length + self.max_gaps, width)), length - 1
            ):
                n_starts = width - offsets[-1]
                hashes = sum(
                    term[:, k : k + n_starts] for term, k in zip(terms, (0, *offsets))
                )
                hash_blocks.append(hashes + np.uint64(offsets[-1] + 1 - length))
        sorted_hashes = np.sort(np.concatenate(hash_blocks, axis=1), axis=1)
        hashes_per_word = max(sorted_hashes.shape[1], 1)
        keys = sorted_hashes.ravel() >> _GAP_BITS
        is_run_start = mark_run_starts(keys)
        is_run_start[::hashes_per_word] = True
        run_starts = np.flatnonzero(is_run_start)
        gaps = sorted_hashes.ravel().view(np.int64) & (2**_GAP_BITS - 1)
        weights = (self.decay ** np.arange(self.max_gaps + 1))[gaps]
        rows = run_starts // hashes_per_word
        values = np.bincount(np.cumsum(is_run_start) - 1, weights)
        return (
            rows,
            keys[run_starts],
            values / np.sqrt(np.bincount(rows, values * values))[rows],
        )


class Landmarks:
    """Reference words that inputs are compared against, avoiding an all-pairs comparison."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        landmark_ids, keys, values = map(
            np.concatenate, zip(*kernel.features(self.words))
        )
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(keys[order]))
        self._owners = landmark_ids[order]
        self._values = values[order]
        self._keys = pd.Index(keys[order][run_starts])
        self._bounds = np.append(run_starts, len(keys))

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between `words` and the landmarks."""
        starts = range(0, len(words), _WORDS_PER_BATCH)
        return np.vstack(
            [self._compared(words[k : k + _WORDS_PER_BATCH]) for k in starts]
        )

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute `similarities(words) @ weights`; per-word cost is independent of landmark count."""
        key_weights = np.add.reduceat(
            weights[self._owners] * self._values, self._bounds[:-1]
        )
        sums = np.zeros(len(words))
        for rows, key_indices, values in self._shared(words):
            np.add.at(sums, rows, key_weights[key_indices] * values)
        return sums

    def _compared(self, words: Sequence[str]) -> np.ndarray:
        matrix = np.zeros((len(words), len(self.words)), np.float32)
        for rows, key_indices, values in self._shared(words):
            counts = self._bounds[key_indices + 1] - self._bounds[key_indices]
            entries = np.repeat(
                self._bounds[key_indices] - np.cumsum(counts) + counts, counts
            )
            entries += np.arange(len(entries))
            flat_indices = (
                np.repeat(rows, counts) * len(self.words) + self._owners[entries]
            )
            products = np.repeat(values, counts) * self._values[entries]
            np.add.at(matrix.ravel(), flat_indices, products.astype(np.float32))
        return matrix

    def _shared(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for rows, keys, values in self.kernel.features(words):
            key_indices = self._keys.get_indexer(keys)
            matched = np.flatnonzero(key_indices >= 0)
            yield rows[matched], key_indices[matched], values[matched]


@dataclass(frozen=True)
class KernelSVM:
    """SVM whose margin is a weighted sum of a word's landmark similarities, plus a bias."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        return self.landmarks.weighted_sums(words, self.weights) + self.bias


def fit_svm(
    landmarks: Landmarks, words: Sequence[str], labels: np.ndarray, costs: np.ndarray
) -> KernelSVM:
    """Fit an SVM to words labeled 1 or -1, with a misclassification cost per word.

    The Nystroem feature map of Williams and Seeger (2001) approximates the kernel as a dot product
    of vectors with one entry per landmark, so a linear SVM can be fitted to those vectors.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.similarities(landmarks.words).astype(np.float64)
    )
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = landmarks.similarities(words) @ whitening.astype(np.float32)
    solution = _minimize_squared_hinge(
        np.pad(features, [(0, 0), (0, 1)], constant_values=1), labels, costs
    )
    return KernelSVM(landmarks, whitening @ solution[:-1], float(solution[-1]))


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Run primal Newton steps (least squares on the support vectors) until that set is stable."""
    support_mask = np.ones(len(labels), bool)
    for _ in range(25):
        scale = np.sqrt(costs[support_mask]).astype(np.float32)
        scaled = features[support_mask] * scale[:, None]
        normal_matrix = scaled.T @ scaled + np.eye(features.shape[1])
        solution = np.linalg.solve(
            normal_matrix, (scale * labels[support_mask]).astype(np.float32) @ scaled
        )
        previous_mask = support_mask
        support_mask = labels * (features @ solution.astype(np.float32)) < 1
        if np.array_equal(previous_mask, support_mask):
            break
    return solution
