"""Decompose the failure rate into site and assay effects.

Ranking by raw failure rate penalises sites that mostly run a failure-prone assay. The model is
``fitted = wells * site_rate * assay_factor``, estimated by iterative proportional fitting.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log, when

from labqc.errors import ConvergenceError
from labqc.functions.rates import ratio
from labqc.operators.lookups import with_model_and_site
from labqc.operators.totals import sum_columns, aggregate_well_counts
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin

SITE, ASSAY = "supplier_site_id", "test_type_id"
# The fit converges once every site's fitted and observed failures agree within either tolerance.
RELATIVE_TOLERANCE = 5e-4
ABSOLUTE_TOLERANCE = 5e-3
SWEEPS_PER_STEP = 3
MAX_STEPS = 300
_MAX_EXTRAPOLATION = math.log(100)


def aggregate_site_assay_totals(wells: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate ``wells`` and ``failed`` counts per non-null site and assay."""
    instrument_totals = with_model_and_site(
        aggregate_well_counts(wells, "instrument_id", ASSAY), instruments
    )
    valid_totals = instrument_totals.dropna(subset=[SITE, ASSAY])
    return valid_totals.groupBy(SITE, ASSAY).agg(*sum_columns("wells", "failed"))


def fit_effects(totals: DataFrame) -> DataFrame:
    """Add ``site_rate``, ``assay_factor`` and ``fitted``, with a mean factor of 1 over all wells.

    Sparse tables can converge very slowly, so each step first extrapolates along the last update,
    doubling the step size each time. It falls back to plain sweeps if the likelihood does not
    improve.
    """
    fit = pin(totals.withColumns({"assay_factor": lit(1.0), "drift": lit(0.0)}))
    best_log_likelihood, step_size = -math.inf, 0
    for _ in range(MAX_STEPS):
        extrapolation = greatest(
            lit(-_MAX_EXTRAPOLATION),
            least(lit(_MAX_EXTRAPOLATION), col("drift") * step_size),
        )
        candidate = fit.withColumn(
            "assay_factor", col("assay_factor") * exp(extrapolation)
        )
        for _ in range(SWEEPS_PER_STEP):
            candidate = _run_fitting_sweep(candidate)
        candidate = pin(candidate)
        max_scaled_error, log_likelihood, mean_factor = _evaluate_fit(candidate)
        if max_scaled_error is None or max_scaled_error <= 1:
            return _normalise_effects(candidate, mean_factor).select(
                *totals.columns,
                "site_rate",
                "assay_factor",
                _fitted_failures().alias("fitted"),
            )
        if step_size and log_likelihood <= best_log_likelihood:
            step_size = 0
        else:
            fit = candidate
            best_log_likelihood = log_likelihood
            step_size = max(1.0, 2.0 * step_size)
    raise ConvergenceError(
        f"site and assay effects did not settle in {MAX_STEPS} steps"
    )


def _fitted_failures() -> Column:
    return col("wells") * col("site_rate") * col("assay_factor")


def _run_fitting_sweep(fit: DataFrame) -> DataFrame:
    """Rescale the effects to match the site totals, then the assay totals.

    Each window partition holds only one row per site or assay.
    """

    def estimate_effect(key: str, other_effect: str) -> Column:
        window = Window.partitionBy(key)
        exposure = F.sum(col("wells") * col(other_effect)).over(window)
        return coalesce(ratio(F.sum("failed").over(window), exposure), lit(0.0))

    assay_factor = estimate_effect(ASSAY, "site_rate")
    log_change = coalesce(log(ratio(assay_factor, "assay_factor")), lit(0.0))
    with_site_rates = fit.withColumn("site_rate", estimate_effect(SITE, "assay_factor"))
    return with_site_rates.withColumns(
        {"drift": log_change, "assay_factor": assay_factor}
    )


def _evaluate_fit(fit: DataFrame) -> tuple[float | None, float, float]:
    """Return the max site error relative to tolerance, Poisson log-likelihood and mean factor."""
    log_term = when(
        col("failed") > 0, col("failed") * log(_fitted_failures())
    ).otherwise(0)
    site_totals = fit.groupBy(SITE).agg(
        *sum_columns("wells", "failed"),
        F.sum(_fitted_failures()).alias("fitted"),
        F.sum(log_term - _fitted_failures()).alias("likelihood"),
        F.sum(col("wells") * col("assay_factor")).alias("factors"),
    )
    tolerance = greatest(col("failed") * RELATIVE_TOLERANCE, lit(ABSOLUTE_TOLERANCE))
    return site_totals.agg(
        F.max(F.abs(col("fitted") - col("failed")) / tolerance),
        F.sum("likelihood"),
        F.sum("factors") / F.sum("wells"),
    ).first()


def _normalise_effects(fit: DataFrame, mean_factor: float | None) -> DataFrame:
    if not mean_factor:
        return fit.withColumn("assay_factor", lit(1.0))
    return fit.withColumns(
        {
            "site_rate": col("site_rate") * mean_factor,
            "assay_factor": col("assay_factor") / mean_factor,
        }
    )


def site_assay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of site and assay on the well failure rate."""
    tables = Tables(spark, data_dir)
    return fit_effects(aggregate_site_assay_totals(tables.wells, tables.instruments))
