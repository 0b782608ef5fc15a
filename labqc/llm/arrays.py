"""Array expressions that scale near-linearly with document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it wherever it is referenced inside a lambda.
    """
    return transform(array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array, doubling the stride on each pass."""
    passes = sequence(lit(0), floor(log2(size(values) + 1)).cast("int"))
    strides = transform(passes, lambda step: F.pow(2, step).cast("int"))

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + zeroifnull(get(sums, i - stride))
        )

    return aggregate(strides, values, add_shifted)


def merge_spans(starts: Column, width: Column | int) -> Column:
    """Merge fixed-width windows at the sorted ``starts`` into disjoint ``(start, end)`` spans."""

    def is_span_start(start: Column, i: Column) -> Column:
        return coalesce(get(starts, i - 1) + width < start, lit(True))

    def is_span_end(start: Column, i: Column) -> Column:
        return coalesce(start + width < get(starts, i + 1), lit(True))

    return zip_with(
        F.filter(starts, is_span_start),
        F.filter(starts, is_span_end),
        lambda first, last: struct(first.alias("start"), (last + width).alias("end")),
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return aggregate(spans, lit(0), lambda acc, span: acc + span["end"] - span["start"])
