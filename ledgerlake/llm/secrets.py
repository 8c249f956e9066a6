"""Finding and masking credentials in text, with SQL functions alone and without a shuffle.

Three patterns find secrets of a known shape. Others give themselves away by looking random: a run
of characters of one class is a secret if the Shannon entropy of any window of it reaches that
class's limit, unless an allow-list says that such a string is harmless.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import find_all, index_range, let, running

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_KEY = "[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """Candidates are the runs of `window` or more characters of `alphabet` that match `shape`."""

    kind: str
    alphabet: str
    window: int
    min_bits: float
    shape: str = ""


# A random window of 20 averages 3.4 bits a character in hexadecimal, 3.8 to 3.9 bits in base 32
# and base 36, and 4.0 bits in base 64.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_hex", hexdigits, 20, 3.0, shape="^(?=.*[0-9])(?=.*[A-Fa-f])"
    ),
    CharacterClass(
        "entropy_mixed",
        ascii_letters + digits + "+/_-",
        20,
        3.7,
        shape="^(?=.*[G-Zg-z])(?=.*(?:[0-9]|[a-z][A-Z]))",
    ),
    CharacterClass(
        "entropy_upper",
        ascii_uppercase + digits,
        20,
        3.3,
        shape="^(?=.*[G-Z])(?=.*[0-9])",
    ),
    CharacterClass(
        "entropy_lower",
        ascii_lowercase + digits,
        20,
        3.4,
        shape="^(?=.*[g-z])(?=.*[0-9])",
    ),
)

# Strings that look random and are no secret. A pattern may match any part of a candidate.
ALLOW_LIST = (
    # UUIDs.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Integrity checksums of packages and web resources.
    r"^sha(?:1|256|384|512)-",
    # Stand-ins from documentation.
    r"(?i)example|sample|placeholder|changeme|dummy|redacted|xxxxx",
    # Alphabets.
    r"(?i)abcdefgh|01234567|12345678",
    # Identifiers and paths: words, with or without separators, and a few numbers.
    r"^(?:[A-Z]?[a-z]{3,}+|(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?![A-Za-z])|[/_+-])++$",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and exclusive `end` of each finding, in code points.

    They are ordered by start and then by kind, patterns first. Findings of different kinds may
    overlap. An assignment is found with its name. The allow-list only holds for findings by
    entropy. A null or empty text has no secrets, and repeated rows get the same result.
    """
    return docs.withColumn(
        "secrets", _detect_secrets(F.coalesce("text", F.lit("")), classes, allow_list)
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace every finding in `text` by `mask`, once where findings overlap.

    No column is added, and all else stays as it is, null texts included.
    """
    text = F.col("text")

    def masked(secrets: Column) -> Column:
        return F.when(F.size(secrets) > 0, _replace(text, secrets, mask)).otherwise(
            text
        )

    return docs.withColumn(
        "text", let(_detect_secrets(text, classes, allow_list), masked)
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any `window` characters in a row.

    With counts c in a window, its entropy is log2(window) - sum(c * log2(c)) / window. Each step
    changes the counts of the entering and the leaving character, and so two terms of that sum.
    It is null for a candidate that is shorter than a window.
    """
    terms = F.lit([count * math.log2(max(count, 1)) for count in range(window + 2)])

    def counted(state: Column, symbol: Column, change: int) -> Column:
        count = state["counts"][symbol]
        counts = F.transform(
            state["counts"], lambda c, k: c + change * (k == symbol).cast("int")
        )
        total = state["total"] + terms[count + change] - terms[count]
        return F.struct(
            counts.alias("counts"), total.alias("total"), state["least"].alias("least")
        )

    def slide(symbols: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            left = F.when(
                k >= window, counted(state, symbols[k - window], -1)
            ).otherwise(state)
            return let(
                let(left, lambda rest: counted(rest, symbols[k], 1)),
                lambda now: now.withField(
                    "least",
                    F.when(k >= window - 1, F.least(now["least"], now["total"])),
                ),
            )

        start = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(None).cast("double").alias("least"),
        )
        return F.aggregate(index_range(F.size(symbols)), start, step)["least"]

    symbols = F.transform(
        F.split(candidate, ""), lambda c: F.position(c, F.lit(alphabet)) - 1
    )
    return math.log2(window) - let(symbols, slide) / window


def _detect_secrets(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def has_long_value(found: Column) -> Column:
        return (
            F.length(F.regexp_extract(found, ASSIGNMENT, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def looks_random(kind: CharacterClass) -> Callable[[Column], Column]:
        allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        return lambda found: F.when(
            found.rlike(kind.shape) & ~found.rlike(allowed),
            max_window_entropy(found, kind.alphabet, kind.window)
            >= kind.min_bits - 1e-9,
        )

    scans = [
        (ASSIGNMENT, has_long_value),
        (ACCESS_KEY, F.isnotnull),
        (HEX_KEY, F.isnotnull),
        *(
            (f"[{_to_regex_ranges(one.alphabet)}]{{{one.window},}}", looks_random(one))
            for one in classes
        ),
    ]
    kinds = F.lit([*PATTERN_KINDS, *(one.kind for one in classes)])
    found = [_find_match_spans(text, rank, *scan) for rank, scan in enumerate(scans)]
    return F.transform(
        F.sort_array(F.concat(*found)),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            *(span[at].alias(at) for at in ("start", "end")),
        ),
    )


def _find_match_spans(
    text: Column, rank: int, pattern: str, counts: Callable[[Column], Column]
) -> Column:
    """Where the matches of `pattern` lie that count, from the lengths of matches and gaps."""

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            where = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")
            )
            return F.when(counts(match), where)

        every = let(
            running(steps, add),
            lambda ends: F.transform(
                matches, lambda match, k: span(match, ends[k + 1])
            ),
        )
        return F.when(F.size(matches) > 0, F.array_compact(every)).otherwise(F.array())

    return let(find_all(text, pattern), located)


def _to_regex_ranges(alphabet: str) -> str:
    """The inside of a regex class. Java tests ranges much faster than lists of characters."""
    codes = set(map(ord, alphabet))
    firsts = sorted(code for code in codes if code - 1 not in codes)
    lasts = sorted(code for code in codes if code + 1 not in codes)
    return "".join(
        f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(firsts, lasts)
    )


def _replace(text: Column, spans: Column, mask: str) -> Column:
    def rebuilt(characters: Column, reached: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        # A span that starts inside an earlier one gives null, which joining skips.
        before = F.transform(
            spans["start"],
            lambda start, k: F.when(start >= reached[k], piece(reached[k], start)),
        )
        rest = piece(F.element_at(reached, -1), F.size(characters))
        return F.array_join(F.array_append(before, rest), mask)

    return let(
        F.split(text, ""),
        lambda characters: let(
            running(spans["end"], F.greatest),
            lambda reached: rebuilt(characters, reached),
        ),
    )
