"""Analyser utilisation and reliability metrics for capacity and maintenance planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    percentile,
    product,
)

from labqc.functions.dates import month_start
from labqc.functions.rates import is_bad_day, ratio
from labqc.operators.joins import join_derived
from labqc.operators.lookups import with_model_and_site
from labqc.operators.totals import (
    counts,
    filter_with_instrument_and_date,
    aggregate_feed_totals,
    sum_columns,
    aggregate_well_counts,
)
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin


def measure_utilisation(
    wells: DataFrame, samples: DataFrame, instruments: DataFrame, quantile: float = 0.95
) -> DataFrame:
    """Compute each instrument's monthly test count as a share of its capacity on active days.

    The instruments table has no capacity data, so daily capacity (``full_day``) is estimated as the
    given ``quantile`` of daily test counts for instruments of the same model and feed.
    """
    model_keys = ["feed", "instrument_model"]
    daily = pin(
        filter_with_instrument_and_date(
            aggregate_feed_totals(wells, samples, instruments, "test_date")
        )
    )
    daily_capacity = daily.groupBy(*model_keys).agg(
        percentile("tests", quantile).alias("full_day")
    )
    monthly = daily.groupBy(
        *model_keys, "instrument_id", "supplier_site_id", month_start()
    ).agg(count("*").alias("active_days"), *sum_columns("tests"))
    joined = join_derived(monthly, daily_capacity, model_keys)
    monthly_capacity = col("active_days") * col("full_day")
    return joined.withColumn("utilisation", ratio("tests", monthly_capacity))


def build_survival_intervals(wells: DataFrame) -> DataFrame:
    """Split each instrument's active days into survival intervals.

    An interval either ends on a bad day or is right-censored at the end of the feed.
    """
    window = Window.partitionBy("instrument_id").orderBy("test_date")
    prior_bad_days = count_if(is_bad_day()).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        aggregate_well_counts(
            filter_with_instrument_and_date(wells), "instrument_id", "test_date"
        )
        .withColumn("spell_no", prior_bad_days)
        .groupBy("instrument_id", "spell_no")
        .agg(
            count("*").alias("active_days"), bool_or(is_bad_day()).alias("ended_badly")
        )
    )


def estimate_survival_curves(intervals: DataFrame, instruments: DataFrame) -> DataFrame:
    """Estimate each model's probability of running a number of active days without a bad day.

    Uses the Kaplan-Meier estimator: a right-censored interval stays in the risk set for as long as
    it was observed, so new instruments do not bias a model's survival downwards.
    """
    model_window = Window.partitionBy("instrument_model")
    conditional_survival = 1 - ratio("bad_days", "at_risk")
    return (
        with_model_and_site(intervals, instruments)
        .groupBy("instrument_model", "active_days")
        .agg(count("*").alias("spells"), *counts(bad_days=col("ended_badly")))
        .withColumn(
            "at_risk", F.sum("spells").over(model_window.orderBy(desc("active_days")))
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(model_window.orderBy("active_days")),
        )
    )


def instrument_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly utilisation to identify underused and overloaded analysers."""
    tables = Tables(spark, data_dir)
    return measure_utilisation(tables.wells, tables.samples, tables.instruments)


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each plate analyser model runs between bad days, to plan maintenance."""
    tables = Tables(spark, data_dir)
    return estimate_survival_curves(
        build_survival_intervals(tables.wells), tables.instruments
    )
