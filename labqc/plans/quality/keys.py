"""Referential integrity checks between the feeds and their lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct, upper

from labqc.functions.text import normalize_key, format_as_text
from labqc.operators.joins import join_null_safe
from labqc.operators.lookups import (
    filter_model_family,
    filter_supplier_codes,
    with_numeric_ids,
)
from labqc.operators.slots import explode_codes, explode_slots
from labqc.operators.totals import union_labelled
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables


def filter_referenced_entries(
    lookup: DataFrame, key: str, source: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the lookup rows whose ``key`` has a null-safe match in ``source[foreign_key]``."""
    referenced_keys = source.select(col(foreign_key).alias(key)).distinct()
    return join_null_safe(lookup, referenced_keys, [key], "semi")


def find_missing_keys(source: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Find non-null keys missing from the lookup, with each one's row count and first source row."""
    key_counts = (
        source.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("row_count"), F.min(ROW_ORDER).alias("first_src_row"))
    )
    return _key_as_text(key_counts.join(lookup, key, "anti"), key)


def find_misspelt_keys(source: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Find values of a string ``key`` that match the lookup only after normalisation.

    ``suggested_key`` is the first matching lookup key. It is safe to use if ``candidates`` is 1.
    """
    suggestions = lookup.groupBy(normalize_key(key).alias("form")).agg(
        min_by(key, ROW_ORDER).alias("suggested_key"),
        count_distinct(key).alias("candidates"),
    )
    return (
        find_missing_keys(source, lookup, key)
        .join(
            suggestions.filter(col("form") != ""),
            normalize_key("key_text") == col("form"),
        )
        .select("key_text", "suggested_key", "candidates", "row_count")
    )


def find_duplicate_keys(lookup: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Find duplicate lookup keys and count the extra rows that each would add to a join."""
    attributes = struct(*lookup.drop(ROW_ORDER, key).columns)
    duplicates = (
        lookup.groupBy(key)
        .agg(
            count("*").alias("lookup_rows"),
            count_distinct(attributes).alias("variants"),
        )
        .filter(col("lookup_rows") > 1)
    )
    reference_counts = source.groupBy(key).agg(count("*").alias("referring_rows"))
    duplicate_stats = join_null_safe(duplicates, reference_counts, [key]).fillna(
        0, ["referring_rows"]
    )
    extra_rows = col("referring_rows") * (col("lookup_rows") - 1)
    return _key_as_text(duplicate_stats.withColumn("extra_rows", extra_rows), key)


def _key_as_text(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        format_as_text(key, dict(df.dtypes)[key]).alias("key_text"), "*"
    ).drop(key)


def active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered instruments that each feed references.

    Plates are matched on the string ID and samples on the numeric ID.
    """
    tables = Tables(spark, data_dir)
    instruments = with_numeric_ids(tables.instruments, "instrument_number").select(
        ROW_ORDER,
        "instrument_id",
        "instrument_number",
        upper("instrument_model").alias("instrument_model"),
        "supplier_site_id",
    )
    return union_labelled(
        "feed",
        plate=filter_referenced_entries(
            instruments, "instrument_id", tables.wells, "instrument_id"
        ),
        sample=filter_referenced_entries(
            instruments, "instrument_number", tables.samples, "instrument_id"
        ),
    )


def observed_error_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sample supplier's error types that the reported model family has raised."""
    tables = Tables(spark, data_dir)
    instrument_codes = (
        explode_slots(tables.samples).select("instrument_id", "error_code").distinct()
    )
    family_instruments = filter_model_family(tables.instruments)
    family_codes = filter_referenced_entries(
        instrument_codes, "instrument_id", family_instruments, "instrument_id"
    )
    supplier_codes = filter_supplier_codes(tables.error_types)
    observed_codes = filter_referenced_entries(
        supplier_codes, "error_type_id", family_codes, "error_code"
    )
    return observed_codes.select(ROW_ORDER, "error_type_id", "error_type_description")


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced instruments, assays, codes and sites missing from their lookup tables."""
    tables = Tables(spark, data_dir)
    wells = tables.wells
    samples = tables.samples
    instruments = tables.instruments
    sample_codes = explode_codes(samples).withColumnRenamed(
        "error_code", "error_type_id"
    )
    return union_labelled(
        "link",
        plate_instrument=find_missing_keys(wells, instruments, "instrument_id"),
        plate_assay=find_missing_keys(wells, tables.assays, "test_type_id"),
        plate_code=find_missing_keys(wells, tables.error_types, "error_type_id"),
        sample_instrument=find_missing_keys(
            samples, with_numeric_ids(instruments), "instrument_id"
        ),
        sample_assay=find_missing_keys(samples, tables.assays, "test_type_id"),
        sample_code=find_missing_keys(
            sample_codes, filter_supplier_codes(tables.error_types), "error_type_id"
        ),
        instrument_site=find_missing_keys(
            instruments, tables.sites, "supplier_site_id"
        ),
    )


def key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections from the lookup tables for unmatched instrument IDs and error codes."""
    tables = Tables(spark, data_dir)
    wells = tables.wells
    error_types = tables.error_types
    sample_codes = explode_codes(tables.samples).withColumnRenamed(
        "error_code", "error_type_id"
    )
    return union_labelled(
        "link",
        plate_instrument=find_misspelt_keys(wells, tables.instruments, "instrument_id"),
        plate_code=find_misspelt_keys(wells, error_types, "error_type_id"),
        sample_code=find_misspelt_keys(
            sample_codes, filter_supplier_codes(error_types), "error_type_id"
        ),
    )


def repeated_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the lookup tables and count the report rows that each would add."""
    tables = Tables(spark, data_dir)
    wells = tables.wells
    samples = tables.samples
    instruments = tables.instruments
    return union_labelled(
        "lookup",
        instrument_text=find_duplicate_keys(instruments, wells, "instrument_id"),
        instrument_number=find_duplicate_keys(
            with_numeric_ids(instruments), samples, "instrument_id"
        ),
        test_type=find_duplicate_keys(tables.assays, wells, "test_type_id"),
        error_type=find_duplicate_keys(tables.error_types, wells, "error_type_id"),
        site=find_duplicate_keys(tables.sites, instruments, "supplier_site_id"),
    )
