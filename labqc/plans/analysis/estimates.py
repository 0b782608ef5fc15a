"""Approximate analyses using sketches and sampling, where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from labqc.functions.dates import month_start, quarter_start
from labqc.functions.rates import ratio, sample_failed, well_failed
from labqc.functions.records import extract_plate_id
from labqc.operators.joins import join_null_safe
from labqc.operators.ordering import top_per_key
from labqc.operators.totals import aggregate_plate_totals, sum_columns
from labqc.sources.tables import Tables, store_table
from labqc.sources.workspace import resolve_output_dir

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# This many counters keeps a frequent list's count error below 1 in 4,000 failed tests.
MAX_TRACKED_ITEMS = 10_000
# Number of buckets that the per-task sketches are distributed across for the first merge stage.
SKETCH_MERGE_TASKS = 256


def build_monthly_plate_sketches(wells: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the plates with a failed well, per code and month."""
    # Hash the id because sketches skip nulls and empty strings, and both are valid plate ids here.
    plate_hash = xxhash64(col("test_record_id").isNull(), extract_plate_id())
    return (
        wells.filter(well_failed() & col("test_date").isNotNull())
        .groupBy("error_type_id", month_start())
        .agg(hll_sketch_agg(plate_hash, SKETCH_PRECISION).alias("sketch"))
    )


def estimate_plates_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct plates per code by month, quarter, year and all time."""
    period_starts = {
        kind: trunc("month_start", kind) for kind in ("month", "quarter", "year")
    }
    period_starts["all"] = lit(None).cast("date")
    periods = [
        struct(lit(kind).alias("period_kind"), start.alias("period_start"))
        for kind, start in period_starts.items()
    ]
    return (
        sketches.select("error_type_id", "sketch", inline(array(*periods)))
        .groupBy("error_type_id", "period_kind", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("plates_estimate"))
    )


def estimate_failure_rate_quantiles(wells: DataFrame) -> DataFrame:
    """Count plates and estimate quantiles of their well failure rates, per country."""
    failure_rate = ratio("failed", "wells")
    quantiles = percentile_approx(
        failure_rate, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    plates = aggregate_plate_totals(wells, ["country_code"])
    return plates.groupBy("country_code").agg(
        count("*").alias("plates"), *quantile_cols
    )


def estimate_frequent_code_lists(
    samples: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Find complete code lists that occur in at least ``1 / support_denominator`` of failed tests.

    The result is approximate, but never includes a list with half that support or less.

    A single pass builds a frequent-items sketch per task, so the long tail is never shuffled.
    The sketches are merged in two stages, since there can be too many for one task.
    """
    partial_sketch = expr(
        f"approx_top_k_accumulate(error_code_list, {MAX_TRACKED_ITEMS})"
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})")
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * support_denominator)
    )
    summary = (
        samples.filter(sample_failed())
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(partial_sketch.alias("sketch"), count("*").alias("total_tests"))
        # Unlike a global aggregate, grouping by a constant returns no row if there are no sketches.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), *sum_columns("total_tests"))
    )
    return (
        summary.select(
            inline("top").alias("error_code_list", "tests_estimate"), "total_tests"
        )
        .withColumn("share_estimate", ratio("tests_estimate", "total_tests"))
        .filter(col("share_estimate") >= 0.75 / support_denominator)
        .select("error_code_list", "tests_estimate", "share_estimate", "total_tests")
    )


def sample_failed_plates(
    wells: DataFrame, per_stratum: int = 3, seed: int = 0
) -> DataFrame:
    """Sample failed plates, stratified by instrument and quarter, and add sampling weights.

    Plates are ordered by a seeded hash of their ids, so the sample does not depend on row order
    or partitioning.
    """
    stratum_keys = ["instrument_id", "quarter_start"]
    plates = (
        aggregate_plate_totals(wells, ["instrument_id", "test_date"])
        .filter(col("failed") > 0)
        .select("instrument_id", quarter_start(), "plate")
    )
    hash_order = [xxhash64(lit(seed), "plate"), "plate"]
    sampled = top_per_key(plates, stratum_keys, hash_order, per_stratum, "draw_no")
    stratum_sizes = plates.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_plates")
    )
    weight = col("stratum_plates") / least("stratum_plates", lit(per_stratum))
    return join_null_safe(sampled, stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw_no", "plate", "stratum_plates", weight.alias("weight")
    )


def approx_plates_affected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches of affected plates per code, and roll them up to longer periods."""
    sketches = build_monthly_plate_sketches(Tables(spark, data_dir).wells)
    stored = store_table(
        sketches, f"{resolve_output_dir(spark, output_dir)}/plate_sketches"
    )
    return estimate_plates_by_period(stored)


def approx_plate_failure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the per-plate failure rate for each country."""
    return estimate_failure_rate_quantiles(Tables(spark, data_dir).wells)


def approx_frequent_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent complete code lists, with a bounded error in their counts."""
    return estimate_frequent_code_lists(Tables(spark, data_dir).samples)


def audit_plate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of failed plates from every instrument and quarter."""
    return sample_failed_plates(Tables(spark, data_dir).wells)
