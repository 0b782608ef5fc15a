"""Intermediate steps of the sample report. Steps that reshape code lists apply no model filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from labqc.functions.text import build_composite_key
from labqc.operators.lookups import filter_supplier_codes
from labqc.operators.slots import (
    explode_codes,
    explode_first_slots,
    explode_slots,
    drop_unused_slots,
    split_slots_to_columns,
    unpivot_slots,
)
from labqc.plans.reports.sample_codes import (
    family_samples,
    sample_errors_from,
    with_descriptions,
    with_internal_ids,
    with_overrides,
)
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables


def _select_code_lists(tables: Tables) -> DataFrame:
    return tables.samples.select(ROW_ORDER, "error_code_list")


def family_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the tests included in the report, once per matching instrument master row."""
    tables = Tables(spark, data_dir)
    return family_samples(
        tables.samples.select(ROW_ORDER, "instrument_id"), tables.instruments
    )


def internal_id_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ``internal_id`` in the report to its feed row and instrument master row."""
    tests_with_ids = with_internal_ids(family_tests(spark, data_dir))
    return tests_with_ids.select("internal_id", ROW_ORDER, "register_row")


def split_code_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each test's code list into nine columns, the wide format used in spreadsheets."""
    return split_slots_to_columns(_select_code_lists(Tables(spark, data_dir)))


def all_code_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide format into nine rows per test, including unused slots."""
    return unpivot_slots(split_code_slots(spark, data_dir).drop("dropped_items"))


def used_code_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the slots that contain a code, plus the first slot of each test with no codes."""
    return drop_unused_slots(all_code_slots(spark, data_dir))


def flag_repeated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each test's used slots, flagging the duplicate codes that the report drops."""
    slots = explode_slots(_select_code_lists(Tables(spark, data_dir)))
    return slots.select(ROW_ORDER, "name", "error_code", "is_repeat")


def first_code_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each test's codes, keeping the first slot in which each occurs."""
    slots = explode_first_slots(_select_code_lists(Tables(spark, data_dir)))
    return slots.select(ROW_ORDER, "name", "error_code")


def code_slot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each used slot's composite (test, code) key. Duplicates within a test share a key."""
    composite_key = build_composite_key(ROW_ORDER, "error_code").alias("test_and_code")
    return explode_slots(_select_code_lists(Tables(spark, data_dir))).select(
        ROW_ORDER, "name", composite_key
    )


def sample_catalogue_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the sample supplier's catalogue entries with the number of tests that raised each code."""
    tables = Tables(spark, data_dir)
    tests_by_code = explode_codes(tables.samples).groupBy(
        col("error_code").alias("error_type_id")
    )
    supplier_codes = filter_supplier_codes(tables.error_types)
    joined = supplier_codes.join(
        tests_by_code.agg(count("*").alias("tests")), "error_type_id", "left"
    )
    test_count = zeroifnull("tests").alias("tests")
    return joined.select(ROW_ORDER, "error_type_id", "error_type_name", test_count)


def catalogue_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each test's distinct codes with their catalogue descriptions."""
    error_types = Tables(spark, data_dir).error_types
    return with_descriptions(first_code_slots(spark, data_dir), error_types)


def printed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the catalogue descriptions after the fixed overrides are applied."""
    return with_overrides(catalogue_descriptions(spark, data_dir))


def sample_errors_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the sample report with helper columns dropped, without saving or publishing it."""
    return sample_errors_from(Tables(spark, data_dir))
