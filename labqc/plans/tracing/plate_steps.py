"""Intermediate steps of the two plate reports. Rows keep ``src_row`` until they are aggregated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labqc.functions.rates import well_failed, well_has_code
from labqc.operators.lookups import (
    join_all_matches,
    filter_assays_by_class,
    with_model_names,
)
from labqc.operators.totals import union_labelled
from labqc.plans.quality.keys import filter_referenced_entries
from labqc.plans.reports.plate_details import details_from, with_printed_columns
from labqc.plans.reports.plate_rates import (
    RATE_KEYS,
    count_affected_plates,
    count_monthly_plates,
    build_rates_report,
    with_model_and_site,
    with_plate,
)
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables


def plate_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct instrument ids in the plate feed, including unregistered ones."""
    return Tables(spark, data_dir).wells.select("instrument_id").distinct()


def lookup_entries_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and values that the plate feed references in the four lookup tables."""
    tables = Tables(spark, data_dir)

    def select_referenced(
        lookup: DataFrame, referencing_df: DataFrame, join_key: str, label_column: str
    ) -> DataFrame:
        referenced = filter_referenced_entries(
            lookup, join_key, referencing_df, join_key
        )
        optional_columns = [
            (col(name) if name in lookup.columns else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in (
                ("supplier_site_id", "bigint"),
                ("error_type_description", "string"),
            )
        ]
        key_text = col(join_key).cast("string").alias("key_text")
        return referenced.select(
            key_text, col(label_column).alias("label"), *optional_columns
        )

    instrument_ids = tables.wells.select("instrument_id").distinct()
    instrument_sites = join_all_matches(
        instrument_ids, tables.instruments, "instrument_id", ["supplier_site_id"]
    )
    return union_labelled(
        "lookup",
        instrument=select_referenced(
            tables.instruments, tables.wells, "instrument_id", "instrument_model"
        ),
        site=select_referenced(
            tables.sites, instrument_sites, "supplier_site_id", "supplier_site_name"
        ),
        assay=select_referenced(
            tables.assays, tables.wells, "test_type_id", "test_type_psm"
        ),
        code=select_referenced(
            tables.error_types, tables.wells, "error_type_id", "error_type_name"
        ),
    )


def wells_with_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each well with the model and site id of every matching instrument master row."""
    tables = Tables(spark, data_dir)
    wells = tables.wells.select(ROW_ORDER, "instrument_id")
    instruments = tables.instruments
    lookup_columns = ["instrument_model", "supplier_site_id"]
    return join_all_matches(
        wells, with_model_names(instruments), "instrument_id", lookup_columns
    )


def wells_with_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each well with the name of every site joined through its matching instruments."""
    tables = Tables(spark, data_dir)
    enriched = with_model_and_site(tables.wells, tables.instruments, tables.sites)
    return enriched.select(
        ROW_ORDER, "instrument_id", "supplier_site_id", "supplier_site_name"
    )


def wells_with_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each well with the class of every matching assay."""
    tables = Tables(spark, data_dir)
    wells = tables.wells.select(ROW_ORDER, "test_type_id")
    return join_all_matches(wells, tables.assays, "test_type_id", ["test_type_psm"])


def wells_with_error_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each error-coded well with every catalogue entry for its code, from any supplier."""
    tables = Tables(spark, data_dir)
    wells_with_code = tables.wells.filter(well_has_code()).select(
        ROW_ORDER, "error_type_id"
    )
    lookup_columns = ["error_type_name", "error_type_description"]
    return join_all_matches(
        wells_with_code, tables.error_types, "error_type_id", lookup_columns
    )


def wells_of_reported_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the wells that pass the details report's assay class filter."""
    tables = Tables(spark, data_dir)
    wells = tables.wells.select(ROW_ORDER, "test_type_id")
    assays = filter_assays_by_class(tables.assays)
    return join_all_matches(wells, assays, "test_type_id", ["test_type_psm"], "inner")


def coded_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the wells with an error code, which are the input to the details report."""
    return Tables(spark, data_dir).wells.filter(well_has_code())


def failed_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the wells with a positive error count, which are the input to the rate numerators."""
    return Tables(spark, data_dir).wells.filter(well_failed())


def derived_well_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the plate, well number, formatted date and month label derived for each well."""
    derived = with_printed_columns(with_plate(Tables(spark, data_dir).wells))
    return derived.select(
        ROW_ORDER, "plate", "well_number", "test_date", "test_month_year"
    )


def details_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the details report with its final schema, without saving or publishing it."""
    return details_from(Tables(spark, data_dir))


def plates_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the rate numerators: affected plates per month, code, model, site and country."""
    tables = Tables(spark, data_dir)
    return count_affected_plates(
        with_plate(tables.wells), tables.instruments, tables.sites
    )


def plates_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the rate denominators, including months with no failures."""
    return count_monthly_plates(with_plate(Tables(spark, data_dir).wells))


def rate_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the numerator and denominator of each rate."""
    return build_rates_report(Tables(spark, data_dir)).drop("percentage")


def rate_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the percentage for each group in the rates report."""
    return build_rates_report(Tables(spark, data_dir)).select(*RATE_KEYS, "percentage")


def rates_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the sorted rates report, without saving or publishing it."""
    return build_rates_report(Tables(spark, data_dir), ordered=True)
