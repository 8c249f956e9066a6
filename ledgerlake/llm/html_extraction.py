"""Main text extraction from web pages using maximum subsequence segmentation.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). A page is a sequence of words (positive scores) and tags (negative scores),
and its content is the contiguous span with the highest sum. Labelled pages provide the probability
p that each token type is content. A word scores p and a tag log p, so a paragraph break has a
negligible penalty and the end of an article a large one.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import with_computed_columns
from ledgerlake.llm.markup import (
    BOILERPLATE,
    INLINE_TAGS,
    TEXT_BLOCK_TAGS,
    Page,
    Token,
    parse_page,
)

# Token zones: inside or outside the page's declared content element or, if the page declares none,
# in the container with the most prose or elsewhere.
_INSIDE = "inside"
_OUTSIDE = "outside"
_DENSEST = "densest"
_ELSEWHERE = "elsewhere"
_SMOOTHING = 5
_PROBABILITY_EPSILON = 1e-4


@dataclass(frozen=True)
class TokenWeights:
    """Content and total counts of labelled tokens, keyed by zone and feature."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def of(self, zone: str, feature: str) -> float:
        """Return the score of a single word or tag."""
        n_content, n_total = self.counts.get((zone, feature), (0, 0))
        prob = (n_content + _SMOOTHING * _content_prior(zone, feature)) / (
            n_total + _SMOOTHING
        )
        prob = min(max(prob, _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON)
        return math.log(prob) if feature.startswith("<") else prob


def learn_weights(pages: DataFrame) -> TokenWeights:
    """Learn token weights from pages whose `html` labels its content with `<article>` or `<main>`.

    Manually labelled pages can be supplied in the same format. Each page is counted a second time
    using inferred zones, which gives the weights for unlabelled pages. Unlabelled and null pages
    are skipped. Features come from a fixed list, so the result has under a thousand entries.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html in batch["html"]:
                for key, count in _label_tokens(parse_page(html.as_py() or "")):
                    counts[key] += count
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(
                columns, names=["zone", "feature", "is_content", "amount"]
            )

    counts_df = (
        pages.select("html")
        .mapInArrow(
            count_tokens, "zone string, feature string, is_content boolean, amount long"
        )
        .groupBy("zone", "feature")
        .agg(F.expr("sum(IF(is_content, amount, 0))"), F.sum("amount"))
    )
    return TokenWeights(
        {(row[0], row[1]): (row[2], row[3]) for row in counts_df.collect()}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a `text` column with the main text of each complete `html` page.

    The text is empty if the page is null or has no content. Adverts, forms and other boilerplate
    inside the highest-scoring span are removed. Character references are decoded, and whitespace
    within and between blocks is collapsed to one space. Ties go to the first span, and duplicate
    rows get the same result.
    """

    def make_extractor() -> Callable[[pa.Array], Sequence]:
        get_weight = cache(weights.of)
        return lambda htmls: [
            [_extract_page_text(html.as_py() or "", get_weight) for html in htmls]
        ]

    return with_computed_columns(pages, ["html"], "text string", make_extractor)


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first maximum-sum subarray (Kadane's algorithm)."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            start, current_sum = end, 0.0
        elif current_sum > best_sum:
            best_span, best_sum = (start, end), current_sum
    return best_span


def _extract_page_text(html: str, get_weight: Callable[[str, str], float]) -> str:
    page = parse_page(html)
    zoned_tokens = zip(_get_declared_zones(page) or _infer_zones(page), page.tokens)
    start, end = find_max_subarray(
        [
            get_weight(zone, token.feature) * _token_count(token)
            for zone, token in zoned_tokens
        ]
    )
    fragments = [
        token.text for token in page.tokens[start:end] if token.feature != BOILERPLATE
    ]
    return " ".join("".join(fragments).split())


def _label_tokens(page: Page) -> Iterator[tuple[tuple[str, str, bool], int]]:
    """Yield ((zone, feature, is_content), count) for each token's declared and inferred zone.

    Content is the prose in the declared element, plus the tags between its first and last word.
    """
    zones = _get_declared_zones(page)
    content_indices = {
        i
        for i, zone in enumerate(zones)
        if zone == _INSIDE and _is_prose(page.tokens[i])
    }
    first = min(content_indices, default=0)
    last = max(content_indices, default=0)
    for i, (declared, inferred, token) in enumerate(
        zip(zones, _infer_zones(page), page.tokens)
    ):
        is_content = i in content_indices if token.words else first < i < last
        for zone in (declared, inferred):
            yield (zone, token.feature, is_content), _token_count(token)


def _get_declared_zones(page: Page) -> list[str]:
    """Return the zone of each token, or an empty list if the page declares no content."""
    max_rank = max([token.rank for token in page.tokens if _is_prose(token)], default=0)
    return (
        [_INSIDE if token.rank >= max_rank else _OUTSIDE for token in page.tokens]
        if max_rank
        else []
    )


def _infer_zones(page: Page) -> list[str]:
    return [
        _DENSEST if i in page.densest else _ELSEWHERE for i in range(len(page.tokens))
    ]


def _is_prose(token: Token) -> bool:
    return token.words > 0 and token.feature != BOILERPLATE


def _token_count(token: Token) -> int:
    return 1 if token.feature[0] == "<" else token.words


def _content_prior(zone: str, feature: str) -> float:
    """Return the prior probability that a token with this zone and feature is content."""
    if feature == BOILERPLATE or zone == _OUTSIDE:
        return 0.001
    if zone != _ELSEWHERE:
        return 0.99
    if feature.startswith("<"):
        tag = feature.lstrip("</")
        return (
            0.6
            if tag != "a" and (tag in INLINE_TAGS or tag in TEXT_BLOCK_TAGS)
            else 0.02
        )
    return 0.02 if feature == "link" else 0.1
