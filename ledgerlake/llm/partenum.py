"""PartEnum signatures: Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).

Sets with a Jaccard similarity of at least t have a Hamming distance of at most k, where k is
(1 - t) / (1 + t) times their combined size. The element domain is partitioned into groups, and each
group into parts. With enough groups, some group contains at most `tolerated` of the k differences,
so the two sets agree on all but that many of its parts. A set's signatures are the hashes of its
elements in every such subset of parts in every group, so similar sets share at least one.

The number of groups scales with set size, in power-of-two bands. Two sets are compared in the
larger set's band, so a set near the top of its band also emits signatures for the next.
"""

from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

from ledgerlake.llm.words import mix64

_MIN_BAND = 5
# Use more groups than the guarantee requires, so that a set can drop its frequent signatures.
_SPARE_GROUPS = 1.25


class PartEnum:
    """Signature scheme for one similarity threshold. Sets are sorted arrays of 64-bit hashes."""

    def __init__(self, threshold: Fraction, parts: int = 3, tolerated: int = 1):
        if not 0 < threshold <= 1 or not 0 <= tolerated < parts:
            raise ValueError(
                "need a threshold above 0 and up to 1, and more parts than tolerated"
            )
        self._common = threshold.numerator
        self._union = threshold.denominator
        self._parts, self._tolerated = parts, tolerated
        subsets = list(combinations(range(parts), parts - tolerated))
        # An odd multiplier per subset avoids collisions between subsets with the same elements.
        membership = np.array(
            [[part in subset for subset in subsets] for part in range(parts)]
        )
        self._subsets = membership * np.arange(1, 2 * len(subsets), 2, np.uint64)
        self._flags = 1 << np.arange(len(subsets))
        self._cost = np.array(
            [_min_differing_parts(subsets, mask) for mask in range(2 ** len(subsets))]
        )

    def bands(self, size: int) -> range:
        """Return the bands a set emits signatures for. Band b covers sizes up to 2 ** b."""
        min_band, max_band = (
            max((n - 1).bit_length(), _MIN_BAND)
            for n in (size, self._largest_partner(size))
        )
        return range(min_band, max_band + 1) if size else range(0)

    def signatures(self, elements: np.ndarray, band: int) -> np.ndarray:
        """Return one signature per group and subset of parts, or 0 where those parts are empty."""
        max_distance = self._most_differences(2**band, band)
        n_groups = ceil(_SPARE_GROUPS * (max_distance + 1) / (self._tolerated + 1))
        part_sums = np.zeros(n_groups * self._parts, np.uint64)
        np.add.at(
            part_sums, (elements % np.uint64(len(part_sums))).astype(np.intp), elements
        )
        return mix64(
            part_sums.reshape(n_groups, -1) @ self._subsets * np.uint64(band << 32 | 1)
        )

    def rule_out(self, unmatched: np.ndarray, size: int, band: int) -> bool:
        """Return whether a set sharing no `unmatched` signature must be below the threshold."""
        return self._cost[unmatched @ self._flags].sum() > self._most_differences(
            size, band
        )

    def shortest_prefix(self, order: np.ndarray, size: int, band: int) -> np.ndarray:
        """Return the shortest prefix of `order` that can `rule_out` any set with no match in it.

        This is prefix filtering: if all sets use the same signature order, the first signature
        shared by two similar sets is in both prefixes.
        """
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        rank = rank.reshape(-1, len(self._flags))
        preceding_mask = (rank[:, None, :] < rank[:, :, None]) @ self._flags
        gain = (
            self._cost[preceding_mask | self._flags] - self._cost[preceding_mask]
        ).ravel()[order]
        return order[np.cumsum(gain) - gain <= self._most_differences(size, band)]

    def element_signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return single-element signatures, of which similar sets also share at least one.

        Empty signatures are skipped because they would match unrelated sets. Rarely, a set is
        concentrated in so few parts that its remaining signatures rule out nothing. It then adds
        these as a fallback so that similar sets are still found.
        """
        min_overlap = -(-len(elements) * self._common // self._union)
        return elements[: len(elements) - min_overlap + 1]

    def _largest_partner(self, size: int) -> int:
        return size * self._union // self._common

    def _most_differences(self, size: int, band: int) -> int:
        combined_size = size + min(2**band, self._largest_partner(size))
        return (
            combined_size * (self._union - self._common) // (self._union + self._common)
        )


def _min_differing_parts(subsets: list[tuple[int, ...]], mask: int) -> int:
    """Return how many parts of a group must differ for all subsets in `mask` to differ."""
    selected = [set(subset) for k, subset in enumerate(subsets) if mask >> k & 1]
    parts = set().union(*selected)
    return next(
        count
        for count in range(len(parts) + 1)
        for differing in combinations(parts, count)
        if not any(subset.isdisjoint(differing) for subset in selected)
    )
