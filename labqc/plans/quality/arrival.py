"""Measure late-arriving wells in the plate feed to determine when monthly figures are reliable.

The feed has no arrival timestamp. A well's *delay* is instead the lag between its test date and
the latest test date that its instrument had sent up to that row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, last_day

from labqc.functions.dates import month_index, month_start
from labqc.operators.ordering import running_max
from labqc.operators.totals import (
    counts,
    filter_with_instrument_and_date,
    aggregate_well_counts,
)
from labqc.sources.tables import Tables


def with_latest_date(wells: DataFrame) -> DataFrame:
    """Add ``latest_date``, the running maximum of ``test_date`` per instrument.

    Wells without an instrument or a date are dropped.
    """
    return running_max(
        filter_with_instrument_and_date(wells),
        "latest_date",
        "test_date",
        ["instrument_id"],
    )


def measure_lateness(wells: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarise the delays per instrument and month."""
    delay_days = datediff("latest_date", "test_date").cast("bigint")
    return (
        with_latest_date(wells)
        .groupBy("instrument_id", month_start())
        .agg(
            count("*").alias("wells"),
            *counts(
                late_wells=delay_days > late_after_days,
                after_month_end=col("latest_date") > last_day("test_date"),
            ),
            F.max(delay_days).alias("max_delay_days"),
            avg(delay_days).alias("mean_delay_days"),
        )
    )


def compute_monthly_completeness(wells: DataFrame) -> DataFrame:
    """Count each month's wells by calendar months late, with cumulative share and failure rate."""
    months_late = month_index("latest_date") - month_index("test_date")
    arrivals = aggregate_well_counts(
        with_latest_date(wells), month_start(), months_late.alias("months_late")
    )
    month_window = Window.partitionBy("month_start")
    cumulative_window = month_window.orderBy("months_late")
    return arrivals.withColumns(
        {
            "share_so_far": F.sum("wells").over(cumulative_window)
            / F.sum("wells").over(month_window),
            "failure_rate_so_far": F.sum("failed").over(cumulative_window)
            / F.sum("wells").over(cumulative_window),
        }
    )


def late_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay of out-of-order wells to determine when monthly figures are final."""
    return measure_lateness(Tables(spark, data_dir).wells)


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each month's volume and failure rate converged as late wells arrived."""
    return compute_monthly_completeness(Tables(spark, data_dir).wells)
