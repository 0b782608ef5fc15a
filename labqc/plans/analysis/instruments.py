"""Analyser maintenance indicators: failure rate drift, bad plate streaks and idle periods.

Window functions run over an instrument's daily or weekly aggregates, never its raw rows, so window
partitions stay small even when a feed is skewed towards one analyser.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lead,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    unix_date,
    when,
)

from labqc.functions.dates import week_start
from labqc.functions.rates import is_bad_plate, ratio, well_has_code
from labqc.operators.ordering import first_per_key, running_sum
from labqc.operators.totals import (
    filter_with_instrument_and_date,
    aggregate_plate_totals,
    aggregate_sample_totals,
    sum_columns,
    aggregate_well_counts,
)
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables

# Floating-point tolerance for comparing rates and scores.
_TOLERANCE = 1e-9


def _instrument_window(date_col: str = "test_date") -> Window:
    return Window.partitionBy("instrument_id").orderBy(unix_date(date_col))


def _aggregate_daily_wells(wells: DataFrame) -> DataFrame:
    return aggregate_well_counts(
        filter_with_instrument_and_date(wells), "instrument_id", "test_date"
    )


def compute_rolling_failures(wells: DataFrame, days: int = 28) -> DataFrame:
    """Compute counts per instrument and active day, plus rolling totals and failure rate.

    The rolling window covers ``days`` calendar days, up to and including the current day.
    """
    window = _instrument_window().rangeBetween(1 - days, 0)
    rolling_wells = F.sum("wells").over(window)
    rolling_failed = F.sum("failed").over(window)
    return _aggregate_daily_wells(wells).withColumns(
        {
            f"wells_{days}d": rolling_wells,
            f"failed_{days}d": rolling_failed,
            f"failure_rate_{days}d": rolling_failed / rolling_wells,
        }
    )


def build_control_chart(
    samples: DataFrame, baseline_weeks: int = 12, sigmas: float = 3
) -> DataFrame:
    """Build a weekly failure rate p-chart per instrument, with limits from a trailing baseline."""
    weekly = aggregate_sample_totals(
        filter_with_instrument_and_date(samples), "instrument_id", week_start()
    )
    window = _instrument_window("week_start").rangeBetween(-7 * baseline_weeks, -7)
    baseline = col("baseline_rate")
    upper_limit = baseline + sigmas * sqrt(baseline * (1 - baseline) / col("tests"))
    excess = col("failure_rate") - col("upper_limit")
    return (
        weekly.withColumn("failure_rate", ratio("failed", "tests"))
        .withColumn(
            "baseline_rate", F.sum("failed").over(window) / F.sum("tests").over(window)
        )
        .withColumn("upper_limit", upper_limit)
        .withColumn("out_of_control", coalesce(excess > _TOLERANCE, lit(False)))
    )


def find_bad_plate_streaks(wells: DataFrame, min_plates: int = 2) -> DataFrame:
    """The runs of consecutive bad plates on one instrument, taking plates by date and then by row.

    The bad plates of one run all have the same number of good plates before them.
    """
    plates = filter_with_instrument_and_date(
        aggregate_plate_totals(wells, ["instrument_id", "test_date"])
    )
    is_good = (~is_bad_plate()).cast("int")
    sort_key = struct("test_date", ROW_ORDER)
    return (
        running_sum(
            plates,
            "good_before",
            is_good,
            keys=["instrument_id"],
            first_by=["test_date"],
        )
        .filter(is_bad_plate())
        .groupBy("instrument_id", "good_before")
        .agg(
            min_by("plate", sort_key).alias("first_plate"),
            max_by("plate", sort_key).alias("last_plate"),
            F.min("test_date").alias("start_date"),
            F.max("test_date").alias("end_date"),
            count("*").alias("plates"),
            *sum_columns("wells"),
            F.sum("failed").alias("failed_wells"),
        )
        .filter(col("plates") >= min_plates)
        .drop("good_before")
    )


def find_idle_periods(wells: DataFrame, min_idle_days: int = 14) -> DataFrame:
    """Find long gaps between an instrument's active days, with the last error code before each."""
    error_event = when(well_has_code(), struct("test_date", ROW_ORDER, "error_type_id"))
    active_days = (
        filter_with_instrument_and_date(wells)
        .groupBy("instrument_id", "test_date", "error_type_id")
        .agg(F.max(ROW_ORDER).alias(ROW_ORDER))
        .groupBy("instrument_id", "test_date")
        .agg(F.max(error_event).alias("last_error"))
    )
    return (
        active_days.withColumn(
            "next_active", lead("test_date").over(_instrument_window())
        )
        .withColumn("last_error", F.max("last_error").over(_instrument_window()))
        .select(
            "instrument_id",
            col("test_date").alias("last_active"),
            "next_active",
            (datediff("next_active", "test_date") - 1)
            .cast("bigint")
            .alias("idle_days"),
            col("last_error.error_type_id").alias("last_error_code"),
            col("last_error.test_date").alias("last_error_date"),
        )
        .filter(col("idle_days") >= min_idle_days)
    )


def detect_change_points(wells: DataFrame) -> DataFrame:
    """Find the date that best splits each instrument's history into two failure rates.

    The score is the sum of squares explained by the split. Ties are broken by earliest date.
    """
    prior_window = _instrument_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = Window.partitionBy("instrument_id")
    wells_before = F.sum("wells").over(prior_window)
    failed_before = F.sum("failed").over(prior_window)
    wells_after = F.sum("wells").over(full_window) - wells_before
    failed_after = F.sum("failed").over(full_window) - failed_before
    splits = _aggregate_daily_wells(wells).select(
        "instrument_id",
        col("test_date").alias("change_date"),
        wells_before.alias("wells_before"),
        wells_after.alias("wells_after"),
        (failed_before / wells_before).alias("rate_before"),
        (failed_after / wells_after).alias("rate_after"),
    )
    n_before = col("wells_before").cast("double")
    n_after = col("wells_after")
    score = (
        n_before
        * n_after
        / (n_before + n_after)
        * (col("rate_after") - col("rate_before")) ** 2
    )
    best_splits = (
        splits.withColumn("score", score)
        .withColumn("top_score", F.max("score").over(full_window))
        .filter(col("score") >= col("top_score") * (1 - _TOLERANCE))
        .drop("top_score")
    )
    return first_per_key(best_splits, ["instrument_id"], "change_date")


def instrument_rolling_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each plate analyser's failure rate over a rolling 28 days."""
    return compute_rolling_failures(Tables(spark, data_dir).wells)


def instrument_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weeks in which a sample analyser's failure rate exceeds its upper control limit."""
    return build_control_chart(Tables(spark, data_dir).samples)


def failing_plate_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bad plates on one instrument, a sign that it needs service."""
    return find_bad_plate_streaks(Tables(spark, data_dir).wells)


def instrument_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods of two weeks or more in which a plate analyser was idle."""
    return find_idle_periods(Tables(spark, data_dir).wells)


def instrument_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each plate analyser's failure rate shifted most."""
    return detect_change_points(Tables(spark, data_dir).wells)
