"""Data quality checks for the plate feed: duplicate wells and report reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
    xxhash64,
)

from labqc.functions.dates import month_label, month_start
from labqc.functions.rates import well_failed, well_has_code
from labqc.operators.joins import join_null_safe
from labqc.operators.lookups import join_all_matches, filter_assays_by_class
from labqc.operators.screens import KeyBloomFilter
from labqc.operators.totals import sum_columns
from labqc.schemas import ROW_ORDER, WELL_COLUMNS
from labqc.sources.tables import Tables


def find_duplicate_wells(wells: DataFrame) -> DataFrame:
    """Return one row per duplicated record id, listing the columns with conflicting values.

    Duplicates are rare, so candidates are first found by id hash, which shuffles eight bytes per
    well instead of the whole row. Only rows that pass a Bloom filter of those hashes are compared.
    The final filter removes any false positives.
    """
    value_columns = sorted(name for name in WELL_COLUMNS if name != "test_record_id")
    hashed = wells.filter(col("test_record_id").isNotNull()).withColumn(
        "id_hash", xxhash64("test_record_id")
    )
    duplicate_hashes = (
        hashed.groupBy("id_hash").count().filter(col("count") > 1).select("id_hash")
    )
    versions = (
        KeyBloomFilter(duplicate_hashes)
        .candidates(hashed)
        .groupBy("test_record_id", *value_columns)
        .agg(
            count("*").alias("copies"),
            F.min(ROW_ORDER).alias("first_src_row"),
            F.max(ROW_ORDER).alias("last_src_row"),
        )
    )
    differing_columns = array_compact(
        array(*(when(_has_conflicting_values(name), name) for name in value_columns))
    )
    return (
        versions.groupBy("test_record_id")
        .agg(
            *sum_columns("copies"),
            count("*").alias("versions"),
            F.min("first_src_row").alias("first_src_row"),
            F.max("last_src_row").alias("last_src_row"),
            differing_columns.alias("differing_columns"),
        )
        .filter(col("copies") > 1)
    )


def _has_conflicting_values(column: str) -> Column:
    partly_null = count(column).between(1, count("*") - 1)
    return partly_null | (F.min(column) != F.max(column))


def reconcile_reports(
    wells: DataFrame,
    instruments: DataFrame,
    assays: DataFrame,
    error_types: DataFrame,
    sites: DataFrame,
) -> DataFrame:
    """Count the wells included in both plate reports, only one or neither, per month and country.

    ``detail_rows`` is derived from the product of each well's lookup match counts, which avoids
    building the details report.
    """
    well_counts = wells.groupBy(
        month_start(),
        "country_code",
        well_failed().alias("in_rates"),
        "error_type_id",
        # The details report excludes wells without an error code, regardless of instrument or assay.
        when(well_has_code(), col("instrument_id")).alias("instrument_id"),
        when(well_has_code(), col("test_type_id")).alias("test_type_id"),
    ).agg(count("*").alias("wells"))
    lookups = {
        "test_type_id": filter_assays_by_class(assays),
        "instrument_id": join_all_matches(instruments, sites, "supplier_site_id", []),
        "error_type_id": error_types,
    }
    for join_key, lookup in lookups.items():
        match_counts = lookup.groupBy(join_key).agg(
            count("*").alias(f"{join_key}_matches")
        )
        well_counts = join_null_safe(well_counts, match_counts, [join_key])
    # An unregistered instrument has a null site id, so it matches every site with a null id.
    null_site_matches = sites.agg(
        greatest(count_if(col("supplier_site_id").isNull()), lit(1))
    )
    rows_per_well = (
        col("test_type_id_matches")
        * coalesce("instrument_id_matches", null_site_matches.scalar())
        * coalesce("error_type_id_matches", lit(1))
    )

    def count_wells_if(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(when(condition, col("wells") * weight).otherwise(0))

    in_details = well_has_code() & col("test_type_id_matches").isNotNull()
    in_rates = col("in_rates")
    return well_counts.groupBy(month_label("month_start"), "country_code").agg(
        *sum_columns("wells"),
        count_wells_if(in_details & in_rates).alias("in_both"),
        count_wells_if(in_details & ~in_rates).alias("details_only"),
        count_wells_if(~in_details & in_rates).alias("rates_only"),
        count_wells_if(~in_details & ~in_rates).alias("in_neither"),
        count_wells_if(in_details, rows_per_well).alias("detail_rows"),
    )


def repeated_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record ids, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_wells(Tables(spark, data_dir).wells)


def plate_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the details and rates reports by counting the wells that each one includes."""
    tables = Tables(spark, data_dir)
    lookups = (tables.instruments, tables.assays, tables.error_types, tables.sites)
    return reconcile_reports(tables.wells, *lookups)
