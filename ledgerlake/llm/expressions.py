"""String and array column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    An expression used inside a lambda is otherwise re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to `count` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan (e.g. running sum or maximum) of an integer array, with a leading 0.

    Appending copies the array, so long arrays are scanned in chunks, and each chunk is then
    combined with the aggregate of the preceding chunks.
    """

    def scan(array: Column) -> Column:
        return F.aggregate(
            array,
            F.array(F.lit(0)),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def scan_chunks(array: Column) -> Column:
        return F.transform(
            index_range(F.ceil(F.size(array) / _SCAN_CHUNK).cast("int")),
            lambda i: scan(F.slice(array, i * _SCAN_CHUNK + 1, _SCAN_CHUNK)),
        )

    def apply_offsets(chunk_scans: Column) -> Column:
        return let(
            scan(F.transform(chunk_scans, lambda chunk: F.element_at(chunk, -1))),
            lambda offsets: F.transform(
                chunk_scans,
                lambda chunk, i: F.transform(
                    F.slice(chunk, 2, _SCAN_CHUNK),
                    lambda value: combine(offsets[i], value),
                ),
            ),
        )

    return F.array_prepend(F.flatten(let(let(values, scan_chunks), apply_offsets)), 0)
