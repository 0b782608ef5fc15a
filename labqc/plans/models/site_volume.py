"""Forecast each laboratory's monthly test volume by exponential smoothing.

Volumes drift and show no seasonality, so the forecast is a constant level: a weighted mean of the
site's past months, with weights that shrink by a fixed decay factor for each month of age.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, explode, lit, zeroifnull

from labqc.functions.dates import month_index
from labqc.plans.analysis.sites import SITE, aggregate_site_months
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin

FORECAST_START = date(2024, 10, 1)
DECAYS = (0.3, 0.5, 0.6, 0.7, 0.8, 0.9)
BACKTESTS = 3


def choose_decay(history: DataFrame, first_month: date, horizon: int) -> float:
    """Return the decay with the lowest absolute error across all sites in recent backtests."""
    origins = [
        add_months(lit(first_month), -horizon * n) for n in range(1, BACKTESTS + 1)
    ]
    total_error = F.sum(
        F.abs(col("forecast_tests") - col("actual_tests")).cast("decimal(28,6)")
    )
    backtest_errors = (
        _compute_forecasts(history, origins, DECAYS, horizon)
        .groupBy("decay")
        .agg(total_error)
    )
    return min(
        ((error, decay) for decay, error in backtest_errors.collect()),
        default=(0, DECAYS[-1]),
    )[1]


def forecast_volumes(
    monthly_totals: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months for each site that reported before ``first_month``.

    ``monthly_totals`` is the output of :func:`~labqc.plans.analysis.sites.aggregate_site_months`.
    Rows from ``first_month`` onwards are used only for ``actual_tests``.
    """
    first_month = first_month.replace(day=1)
    monthly_totals = pin(monthly_totals.filter(col(SITE).isNotNull()))
    decay = choose_decay(
        monthly_totals.filter(col("month_start") < first_month), first_month, horizon
    )
    forecasts = _compute_forecasts(monthly_totals, [lit(first_month)], [decay], horizon)
    return forecasts.select(SITE, "month_start", "actual_tests", "forecast_tests")


def _compute_forecasts(
    monthly_totals: DataFrame,
    origins: Sequence[Column],
    decays: Sequence[float],
    horizon: int,
) -> DataFrame:
    """Compute forecasts for every combination of origin and decay, and join the actuals.

    Missing months after a site's first month count as zero tests. They have no rows, so the
    weights of all months are summed in closed form.
    """
    decay = col("decay")
    age_months = month_index("origin") - month_index("month_start")
    total_weight = (1 - decay ** F.max(age_months)) / (1 - decay)
    level = F.sum(col("tests") * decay ** (age_months - 1)) / total_weight
    forecast_month = explode(
        array(*(add_months("origin", step) for step in range(horizon)))
    )
    return (
        monthly_totals.withColumn("origin", explode(array(*origins)))
        .filter(age_months > 0)
        .withColumn("decay", explode(lit(list(decays))))
        .groupBy(SITE, "origin", "decay")
        .agg(level.alias("forecast_tests"))
        .withColumn("month_start", forecast_month)
        .join(monthly_totals, [SITE, "month_start"], "left")
        .withColumn("actual_tests", zeroifnull("tests"))
    )


def forecast_site_volume(
    spark: SparkSession, data_dir: str, first_month: date = FORECAST_START
) -> DataFrame:
    """Forecast each site's test volume for a quarter, alongside actuals, for reagent planning."""
    tables = Tables(spark, data_dir)
    monthly_totals = aggregate_site_months(
        tables.wells, tables.samples, tables.instruments
    )
    return forecast_volumes(monthly_totals, first_month)
