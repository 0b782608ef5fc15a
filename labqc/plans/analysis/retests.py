"""Retest outcomes for failed wells, and first-pass and final yield.

An *attempt* is one record id on one date. Attempts are deduplicated by keeping the last row, so a
retransmitted record does not count as a retest.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
)

from labqc.functions.dates import month_start
from labqc.functions.rates import ratio, well_failed
from labqc.operators.joins import semi_join
from labqc.operators.lookups import with_model_and_site
from labqc.operators.ordering import last_per_key
from labqc.operators.totals import counts
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables


def _select_outcomes(wells: DataFrame, *columns: str) -> DataFrame:
    return wells.dropna(subset=["test_record_id", "test_date"]).select(
        ROW_ORDER,
        "test_record_id",
        "test_date",
        well_failed().alias("failed"),
        *columns,
    )


def summarise_retests(wells: DataFrame) -> DataFrame:
    """Summarise retest counts, days to retest and outcomes for failed wells, per code.

    A retest is the next attempt on a later date. Wells that never failed are filtered out before
    any sorting.
    """
    outcomes = _select_outcomes(wells, "error_type_id")
    outcomes = semi_join(outcomes, outcomes.filter("failed").select("test_record_id"))
    attempts = last_per_key(outcomes, ["test_record_id", "test_date"])
    record_window = Window.partitionBy("test_record_id").orderBy("test_date")
    retest = lead(struct("test_date", "error_type_id", "failed")).over(record_window)
    days_to_retest = datediff("retest.test_date", "test_date").cast("bigint")
    retest_failed = col("retest.failed")
    same_code = col("retest.error_type_id").eqNullSafe(col("error_type_id"))
    return (
        attempts.withColumn("retest", retest)
        .filter("failed")
        .groupBy("error_type_id")
        .agg(
            count("*").alias("failures"),
            count("retest").alias("retested"),
            *counts(recovered=~retest_failed, same_error=retest_failed & same_code),
            avg(days_to_retest).alias("mean_days"),
            F.max(days_to_retest).alias("max_days"),
        )
    )


def measure_yield(wells: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute the share of record ids that passed on their first attempt and on their last.

    Each id is counted once, under the site and month of its first attempt. The aggregation buffer
    per id is fixed-width, so Spark uses hash aggregation and avoids a sort.
    """
    # Encode date and row order in one numeric sort key; row order values span less than 10^20.
    date_key = unix_date("test_date").cast("decimal(10,0)") * lit(Decimal(10**20))
    earliest_key = date_key - col(ROW_ORDER)
    latest_key = date_key + col(ROW_ORDER)
    per_id = (
        with_model_and_site(_select_outcomes(wells, "instrument_id"), instruments)
        .withColumns({"earliest": earliest_key, "latest": latest_key})
        .groupBy("test_record_id")
        .agg(
            F.min("test_date").alias("test_date"),
            *(
                min_by(name, "earliest").alias(name)
                for name in ("supplier_site_id", "failed")
            ),
            max_by("failed", "latest").alias("lost"),
        )
    )
    first_failed = col("failed")
    last_failed = col("lost")
    return (
        per_id.groupBy("supplier_site_id", month_start())
        .agg(
            count("*").alias("record_ids"),
            *counts(
                failed_at_first=first_failed,
                recovered=first_failed & ~last_failed,
                lost=last_failed,
            ),
        )
        .withColumn("first_pass_yield", 1 - ratio("failed_at_first", "record_ids"))
        .withColumn("final_yield", 1 - ratio("lost", "record_ids"))
    )


def retest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per code how often and how soon failed wells are retested, and how often they pass."""
    return summarise_retests(Tables(spark, data_dir).wells)


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yield per site, separating unrecovered failures from wells that passed on retest."""
    tables = Tables(spark, data_dir)
    return measure_yield(tables.wells, tables.instruments)
