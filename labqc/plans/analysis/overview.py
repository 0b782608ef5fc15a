"""Programme-wide volumes and failure rates across both feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_distinct, grouping_id

from labqc.functions.dates import month_start
from labqc.functions.rates import ratio
from labqc.operators.lookups import join_first_match
from labqc.operators.totals import (
    counts,
    aggregate_feed_totals,
    sum_columns,
    union_labelled,
)
from labqc.sources.tables import Tables

ROLLUP_LEVELS = ("test_year", "country_code", "supplier_site_id", "feed")
ROLES = ("patient", "control")


def roll_up_failures(
    wells: DataFrame, samples: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute totals at each rollup ``depth``: overall, then by year, country, site and feed.

    ``depth`` distinguishes subtotal nulls from nulls in the data. The rollup expands rows fivefold,
    so it runs on per-instrument totals rather than on the raw feeds.
    """
    year = F.year("test_date").alias("test_year")
    depth = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    return (
        aggregate_feed_totals(wells, samples, instruments, year, "country_code")
        .rollup(*ROLLUP_LEVELS)
        .agg(
            depth.alias("depth"),
            *sum_columns("tests", "failed"),
            count_distinct("feed", "instrument_id").alias("instruments"),
        )
        .select("depth", *ROLLUP_LEVELS, "tests", "failed", "instruments")
        .withColumn("failure_rate", ratio("failed", "tests"))
    )


def compute_error_rates_by_role(
    feed: DataFrame, assays: DataFrame, excluded_col: str
) -> DataFrame:
    """Compute patient and control error rates per assay class, country and month.

    Rates use the supplier's flags, treating null as false. Excluded rows count only towards
    ``excluded_rows``.
    """
    is_excluded = col(excluded_col).eqNullSafe(True)
    conditions = {"excluded_rows": is_excluded}
    agg_exprs = sum_columns("excluded_rows")
    for role in ROLES:
        tests, errors = f"{role}_tests", f"{role}_errors"
        conditions[tests] = ~is_excluded & col(f"is_{role}_test")
        conditions[errors] = conditions[tests] & col(f"{role}_test_error_flag")
        agg_exprs += [
            *sum_columns(tests, errors),
            ratio(F.sum(errors), F.sum(tests)).alias(f"{role}_rate"),
        ]
    grouped = feed.groupBy("test_type_id", "country_code", month_start())
    per_assay = grouped.agg(*counts(**conditions))
    classified = join_first_match(per_assay, assays, "test_type_id", ["test_type_psm"])
    return classified.groupBy("test_type_psm", "country_code", "month_start").agg(
        *agg_exprs
    )


def failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volumes and failure rates with subtotals by year, country, site and feed."""
    tables = Tables(spark, data_dir)
    return roll_up_failures(tables.wells, tables.samples, tables.instruments)


def patient_control_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patient and control error rates using supplier-provided flags."""
    tables = Tables(spark, data_dir)
    return union_labelled(
        "feed",
        plate=compute_error_rates_by_role(
            tables.wells, tables.assays, "excluded_tests"
        ),
        sample=compute_error_rates_by_role(
            tables.samples, tables.assays, "excluded_test"
        ),
    )
