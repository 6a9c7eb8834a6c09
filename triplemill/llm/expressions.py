"""Column expressions that process a whole text within one row, in near-linear time."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Return an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a higher-order function for every array element.
    """
    return F.transform(F.array(value), func)[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once regardless of downstream filters and projections."""
    return F.inline(F.array(struct))


def index_range(count: Column) -> Column:
    """Return the array ``0, 1, ..., count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Uses stride doubling, since appending to an array would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        passes = index_range(F.ceil(F.log2(F.size(array) + 1)).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return evaluate_once(values, scan)
