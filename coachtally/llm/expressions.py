"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachtally.operators.columns import quoted

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))


def valid_text(column: str) -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def word_count(column: str) -> Column:
    """Count the words separated by ASCII whitespace; 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("bigint")


def uniform(seed: int, *columns: str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seed and columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(10**12)) / 10**12


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression inside a higher-order function for every array element, which
    makes extracting many substrings from a long text quadratic.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def byte_range(data: Column, start: Column, end: Column) -> Column:
    """Return the bytes in the zero-based, half-open range `[start, end)`."""
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
