"""Helpers for building expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    greatest,
    ifnull,
    least,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def indexes(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def between(values: Column, start: Column, end: Column) -> Column:
    """Return the elements in [start, end), clamped to the array bounds. In a lambda, `slice` would copy the array."""
    start, end = greatest(start, lit(0)), least(end, size(values))
    return transform(indexes(end - start), lambda offset: values[start + offset])


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, which would take quadratic time. This uses a Hillis-Steele scan instead:
    successive passes add the element 1, 2, 4, ... positions earlier.
    """

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, index: x + ifnull(get(acc, index - offset), lit(0))
        )

    def scan(initial: Column) -> Column:
        passes = indexes(length(F.bin(size(initial))))
        return aggregate(
            transform(passes, lambda exponent: F.pow(2.0, exponent).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)
