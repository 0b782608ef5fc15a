"""Column profiling and consistency checks that apply to both feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    struct,
    when,
)

from labqc.functions.dates import month_start
from labqc.functions.rates import sample_failed, well_failed
from labqc.functions.text import format_as_text
from labqc.operators.totals import counts, union_all, union_labelled
from labqc.schemas import ROLE_FLAGS, SAMPLE_COLUMNS, WELL_COLUMNS
from labqc.sources.tables import Tables


def profile_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Compute exact row, null and distinct counts and the most frequent value for each column.

    Each column is scanned and aggregated separately in its native type. With a columnar format
    this reads no more than one full scan, and only the distinct values are converted to strings.
    """
    frequencies = [
        df.groupBy(name)
        .count()
        .select(
            lit(name).alias("column_name"),
            format_as_text(name, dtype).alias("text"),
            "count",
        )
        for name, dtype in column_types.items()
    ]
    # Add a zero count for every column so that it still appears in the profile of an empty table.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(column_types))).alias("column_name"),
        lit(None).cast("string").alias("text"),
        lit(0).cast("bigint").alias("count"),
    )
    has_value = col("text").isNotNull()
    most_frequent = F.min(when(has_value, struct(-col("count"), "text", "count")))
    return (
        union_all([zero_counts, *frequencies])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(has_value, 0).otherwise(col("count"))).alias("null_count"),
            count("text").alias("distinct_count"),
            most_frequent["text"].alias("top_value"),
            coalesce(most_frequent["count"], lit(0)).alias("top_count"),
        )
    )


def count_flag_conflicts(feed: DataFrame, is_failed: Column) -> DataFrame:
    """Per country and month, count rows whose flags contradict each other or ``is_failed``.

    A row with a null flag is counted only as ``incomplete``.
    """
    is_patient, is_control, patient_error, control_error = flags = [
        col(name) for name in ROLE_FLAGS
    ]
    is_complete = lit(True)
    for flag in flags:
        is_complete &= flag.isNotNull()
    has_error_flag = patient_error | control_error
    conflicts = {
        "unclear_role": is_patient == is_control,
        "wrong_role": (patient_error & ~is_patient) | (control_error & ~is_control),
        "unflagged_failures": is_failed & ~has_error_flag,
        "false_alarms": ~is_failed & has_error_flag,
    }
    return feed.groupBy("country_code", month_start()).agg(
        count("*").alias("tests"),
        *counts(
            incomplete=~is_complete,
            **{name: is_complete & c for name, c in conflicts.items()},
        ),
    )


def find_country_mismatches(feed: DataFrame) -> DataFrame:
    """Find the countries that each instrument reports other than its most frequent one."""
    instrument_window = Window.partitionBy("instrument_id")
    primary_country = first("country_code").over(
        instrument_window.orderBy(desc("tests"), "country_code")
    )
    instrument_id_text = format_as_text(
        "instrument_id", dict(feed.dtypes)["instrument_id"]
    )
    return (
        feed.filter(col("instrument_id").isNotNull() & col("country_code").isNotNull())
        .groupBy("instrument_id", "country_code")
        .agg(
            count("*").alias("tests"),
            F.min("test_date").alias("first_date"),
            F.max("test_date").alias("last_date"),
        )
        .withColumn("usual_country", primary_country)
        .withColumn("share", col("tests") / F.sum("tests").over(instrument_window))
        .filter(col("country_code") != col("usual_country"))
        .withColumn("instrument_id", instrument_id_text)
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both feeds: nulls, distinct values and the most frequent value."""
    tables = Tables(spark, data_dir)
    return union_labelled(
        "feed",
        plate=profile_columns(tables.wells, WELL_COLUMNS),
        sample=profile_columns(tables.samples, SAMPLE_COLUMNS),
    )


def flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose role and error flags contradict each other or the recorded errors."""
    tables = Tables(spark, data_dir)
    return union_labelled(
        "feed",
        plate=count_flag_conflicts(tables.wells, well_failed()),
        sample=count_flag_conflicts(tables.samples, sample_failed()),
    )


def country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find analysers that report from several countries, which splits their rows in the reports."""
    tables = Tables(spark, data_dir)
    return union_labelled(
        "feed",
        plate=find_country_mismatches(tables.wells),
        sample=find_country_mismatches(tables.samples),
    )
