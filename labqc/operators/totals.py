"""Pre-aggregations that reduce a feed before any join, sort or window.

Each uses map-side aggregation, so a hot plate or instrument shuffles only one row per task. A
downstream window over one instrument's daily rows is bounded by the number of calendar days.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, sort_array, struct

from labqc.functions import ColumnOrName
from labqc.functions.codes import distinct_codes
from labqc.functions.rates import sample_failed, well_failed
from labqc.functions.records import extract_plate_id
from labqc.functions.text import plain_number
from labqc.operators.lookups import with_model_and_site
from labqc.schemas import ROW_ORDER


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each partial count column, keeping the column's name."""
    return [F.sum(name).alias(name) for name in names]


def counts(**conditions: Column) -> list[Column]:
    """Return a ``count_if`` aggregate for each named condition."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, parts)


def union_labelled(label_col: str, **parts: DataFrame) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that names each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in parts.items()
    )


def aggregate_well_counts(wells: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count ``wells`` and ``failed`` wells per group."""
    return wells.groupBy(*keys).agg(
        count("*").alias("wells"), *counts(failed=well_failed())
    )


def aggregate_sample_totals(samples: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count ``tests`` and ``failed`` tests per group."""
    return samples.groupBy(*keys).agg(
        count("*").alias("tests"), *counts(failed=sample_failed())
    )


def filter_with_instrument_and_date(feed: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``instrument_id`` and ``test_date``."""
    return feed.filter(col("instrument_id").isNotNull() & col("test_date").isNotNull())


def aggregate_plate_totals(
    wells: DataFrame, first_row_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Aggregate wells to one row per ``plate``, excluding wells without a record id.

    The result has ``wells``, ``failed``, a count for each of ``conditions``, and ``src_row`` and
    ``first_row_cols`` from the plate's first row. Selecting a row forces a sort-based aggregate,
    so the feed is first reduced with only counts and minimums, which allow a hash aggregate.
    """
    return merge_plate_partials(
        aggregate_plate_partials(wells, first_row_cols, **conditions), first_row_cols
    )


def aggregate_plate_partials(
    wells: DataFrame, columns: Sequence[str], **conditions: Column
) -> DataFrame:
    """Compute partial counts and the minimum ``src_row``, grouped by plate id and ``columns``."""
    return (
        wells.filter(col("test_record_id").isNotNull())
        .groupBy(extract_plate_id(), *columns)
        .agg(
            F.min(ROW_ORDER).alias(ROW_ORDER),
            count("*").alias("wells"),
            *counts(failed=well_failed(), **conditions),
        )
    )


def merge_plate_partials(parts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum :func:`aggregate_plate_partials` per plate, taking ``columns`` from the first partial."""
    count_cols = parts.drop("plate", ROW_ORDER, *columns).columns
    first_row = min_by(struct(ROW_ORDER, *columns), ROW_ORDER).alias("first")
    return (
        parts.groupBy("plate")
        .agg(first_row, *sum_columns(*count_cols))
        .select("plate", "first.*", *count_cols)
    )


def aggregate_feed_totals(
    wells: DataFrame, samples: DataFrame, instruments: DataFrame, *keys: ColumnOrName
) -> DataFrame:
    """Count ``tests`` and ``failed`` per ``feed``, instrument and ``keys``, with model and site."""
    plate_totals = aggregate_well_counts(
        wells, "instrument_id", *keys
    ).withColumnRenamed("wells", "tests")
    sample_totals = with_model_and_site(
        aggregate_sample_totals(samples, "instrument_id", *keys), instruments
    )
    return union_labelled(
        "feed",
        plate=with_model_and_site(plate_totals, instruments),
        sample=sample_totals.withColumn("instrument_id", plain_number("instrument_id")),
    )


def count_tests_by_code_set(samples: DataFrame) -> DataFrame:
    """Count the failed ``tests`` per sorted set of ``codes``. A set has at most nine members."""
    codes = sort_array(distinct_codes()).alias("codes")
    return samples.filter(sample_failed()).groupBy(codes).agg(count("*").alias("tests"))
