"""Audit what the sample report omits: truncated or malformed codes, and filtered instruments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    transform,
    trim,
    upper,
    when,
)

from labqc.functions.codes import SLOT_NAMES, split_code_list
from labqc.functions.rates import sample_failed
from labqc.operators.joins import join_null_safe
from labqc.operators.lookups import filter_model_family, with_numeric_ids
from labqc.operators.totals import counts, aggregate_sample_totals
from labqc.sources.tables import Tables


def measure_code_losses(samples: DataFrame) -> DataFrame:
    """Count tests per trimmed, upper-cased code, broken down by how the report handles them.

    A test is ``reported`` if a slot matches the code exactly, ``misspelt`` if a slot matches only
    after trimming and upper-casing, and ``cut_off`` if the code appears only after the last slot.
    """
    num_slots = len(SLOT_NAMES)
    exploded_codes = (
        samples.filter(sample_failed())
        .select(split_code_list().alias("items"))
        .withColumn("cleaned", transform("items", lambda code: upper(trim(code))))
        .select(
            F.slice("items", 1, num_slots).alias("slot_items"),
            F.slice("cleaned", 1, num_slots).alias("slot_codes"),
            explode(array_distinct("cleaned")).alias("error_code"),
        )
        .filter(col("error_code") != "")
    )
    exact_match = array_contains("slot_items", col("error_code"))
    in_slot = array_contains("slot_codes", col("error_code"))
    return exploded_codes.groupBy("error_code").agg(
        count("*").alias("tests"),
        *counts(
            reported=exact_match,
            misspelt=~exact_match & in_slot,
            cut_off=~exact_match & ~in_slot,
        ),
    )


def audit_model_filter(samples: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count lookup rows per instrument in the feed, overall and in the reported model family."""
    totals = aggregate_sample_totals(samples, "instrument_id").withColumnRenamed(
        "failed", "failed_tests"
    )
    lookups = {
        "master_rows": with_numeric_ids(instruments),
        "family_rows": filter_model_family(instruments),
    }
    for count_col, lookup in lookups.items():
        lookup_counts = lookup.groupBy("instrument_id").agg(count("*").alias(count_col))
        totals = join_null_safe(totals, lookup_counts, ["instrument_id"]).fillna(
            0, [count_col]
        )
    outcome = (
        when(col("master_rows") == 0, "unregistered")
        .when(col("family_rows") == 0, "other_model")
        .when(col("family_rows") == 1, "kept")
        .otherwise("multiplied")
    )
    joined_test_count = col("tests") * col("family_rows")
    return totals.withColumns({"outcome": outcome, "numbered_tests": joined_test_count})


def code_list_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tests per code lost to the nine-slot limit or to whitespace and case mismatches."""
    return measure_code_losses(Tables(spark, data_dir).samples)


def model_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether the sample report keeps, drops or duplicates each instrument's tests."""
    tables = Tables(spark, data_dir)
    return audit_model_filter(tables.samples, tables.instruments)
