"""Per-code error analysis: Pareto ranking, fleet spread, recurrence and outbreaks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    lit,
    median,
    posexplode,
    row_number,
    sort_array,
    unix_date,
    year,
)

from labqc.functions.dates import month_start, week_start
from labqc.functions.rates import well_failed, well_has_code
from labqc.operators.lookups import with_model_and_site
from labqc.operators.slots import explode_codes
from labqc.operators.totals import counts, filter_with_instrument_and_date, sum_columns
from labqc.sources.tables import Tables


def rank_codes(
    wells: DataFrame, instruments: DataFrame, vital_percent: int = 80
) -> DataFrame:
    """Rank each model's codes by failed well count.

    The top codes needed to cover ``vital_percent`` of those wells are flagged as ``vital``.
    """
    per_instrument = (
        wells.filter(well_failed() & well_has_code())
        .groupBy("instrument_id", "error_type_id")
        .agg(count("*").alias("failed_wells"))
    )
    model_window = Window.partitionBy("instrument_model")
    rank_window = model_window.orderBy(desc("failed_wells"), "error_type_id")
    total = F.sum("failed_wells").over(model_window)
    running_total = F.sum("failed_wells").over(rank_window)
    return (
        with_model_and_site(per_instrument, instruments)
        .groupBy("instrument_model", "error_type_id")
        .agg(*sum_columns("failed_wells"))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "share": col("failed_wells") / total,
                "cumulative_share": running_total / total,
                "vital": (running_total - col("failed_wells")) * 100
                < total * vital_percent,
            }
        )
    )


def pivot_codes_by_month(samples: DataFrame) -> DataFrame:
    """Count the tests with each code per country and year, with one column per calendar month."""
    month_conditions = {
        f"m{month:02d}": F.month("test_date") == month for month in range(1, 13)
    }
    return (
        explode_codes(samples.filter(col("test_date").isNotNull()))
        .groupBy("country_code", year("test_date").alias("test_year"), "error_code")
        .agg(*counts(**month_conditions), count("*").alias("year_total"))
    )


def compute_fleet_spread(wells: DataFrame) -> DataFrame:
    """Count affected, newly affected and cumulatively affected instruments per code and month."""
    affected_months = (
        filter_with_instrument_and_date(wells.filter(well_has_code()))
        .groupBy("error_type_id", "instrument_id")
        .agg(
            F.min("test_date").alias("first_date"),
            sort_array(collect_set(month_start())).alias("months"),
        )
        .select(
            "error_type_id",
            "first_date",
            posexplode("months").alias("nth", "month_start"),
        )
    )
    cumulative_window = Window.partitionBy("error_type_id").orderBy("month_start")
    return (
        affected_months.groupBy("error_type_id", "month_start")
        .agg(
            count("*").alias("instruments"),
            *counts(new_instruments=col("nth") == 0),
            F.min("first_date").alias("first_date"),
        )
        .withColumn(
            "instruments_so_far", F.sum("new_instruments").over(cumulative_window)
        )
        .withColumn("first_seen", F.min("first_date").over(cumulative_window))
        .drop("first_date")
    )


def compute_recurrence_gaps(samples: DataFrame) -> DataFrame:
    """Summarise the gaps in days between error dates, per instrument and code."""
    keys = ["instrument_id", "error_code"]
    error_dates = (
        explode_codes(filter_with_instrument_and_date(samples))
        .select(*keys, "test_date")
        .distinct()
    )
    previous_date = lag("test_date").over(
        Window.partitionBy(*keys).orderBy("test_date")
    )
    return (
        error_dates.withColumn(
            "gap", datediff("test_date", previous_date).cast("bigint")
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("error_days"),
            F.min("test_date").alias("first_date"),
            F.max("test_date").alias("last_date"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )


def find_outbreaks(
    wells: DataFrame,
    baseline_weeks: int = 8,
    min_hits: int = 5,
    min_instruments: int = 2,
    spike_factor: int = 3,
) -> DataFrame:
    """Find weeks in which a code's share of a country's wells spikes above its trailing baseline.

    Weeks without the code have no error count row, so the baselines for ``wells`` and ``hits`` are
    computed separately.
    """

    def baseline_sum(count_col: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(unix_date("week_start"))
        return coalesce(
            F.sum(count_col).over(window.rangeBetween(-7 * baseline_weeks, -7)), lit(0)
        )

    def multiply_exact(left: str, right: str) -> Column:
        return col(left).cast("decimal(19,0)") * col(right).cast("decimal(18,0)")

    valid_wells = wells.filter(
        col("country_code").isNotNull() & col("test_date").isNotNull()
    )
    weekly_volumes = (
        valid_wells.groupBy("country_code", week_start())
        .agg(count("*").alias("wells"))
        .withColumn("baseline_wells", baseline_sum("wells", "country_code"))
    )
    weekly_errors = (
        valid_wells.filter(well_failed() & well_has_code())
        .groupBy("country_code", week_start(), "error_type_id")
        .agg(
            count("*").alias("hits"),
            count_distinct("instrument_id").alias("instruments"),
        )
        .withColumn(
            "baseline_hits", baseline_sum("hits", "country_code", "error_type_id")
        )
        .filter((col("hits") >= min_hits) & (col("instruments") >= min_instruments))
    )
    # Cross-multiply as decimals for an exact comparison; it is false without baseline wells.
    is_spike = (
        multiply_exact("hits", "baseline_wells")
        > multiply_exact("baseline_hits", "wells") * spike_factor
    )
    return (
        weekly_errors.join(weekly_volumes, ["country_code", "week_start"])
        .filter(is_spike)
        .select(
            "country_code",
            "week_start",
            "error_type_id",
            "wells",
            "hits",
            "instruments",
            "baseline_wells",
            "baseline_hits",
        )
    )


def error_code_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top codes that account for 80% of each plate analyser model's failed wells."""
    tables = Tables(spark, data_dir)
    return rank_codes(tables.wells, tables.instruments)


def code_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sample error counts by month, per country, year and code."""
    return pivot_codes_by_month(Tables(spark, data_dir).samples)


def code_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each plate error code spreads across the fleet, e.g. after a software update."""
    return compute_fleet_spread(Tables(spark, data_dir).wells)


def code_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between recurrences of each error code on each sample analyser."""
    return compute_recurrence_gaps(Tables(spark, data_dir).samples)


def error_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly spikes in a code across a country's instruments, e.g. from a bad reagent."""
    return find_outbreaks(Tables(spark, data_dir).wells)
