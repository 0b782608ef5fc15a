"""Value conversions applied by the reports, showing each raw value with its converted form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, upper, zeroifnull

from labqc.functions import dates
from labqc.functions.cells import parse_number
from labqc.functions.records import extract_plate_id, extract_well_number
from labqc.functions.text import plain_number, without_trademark
from labqc.operators.joins import join_null_safe
from labqc.operators.lookups import join_all_matches, with_numeric_ids
from labqc.plans.corrections.staging import parse_staged_date
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables


def build_conversion_table(df: DataFrame, column: str, converted: Column) -> DataFrame:
    """Return each distinct value of ``column`` with its ``converted`` form and ``row_count``."""
    value_counts = df.groupBy(column).agg(count("*").alias("row_count"))
    return value_counts.select(column, converted, "row_count")


def _build_model_conversions(tables: Tables, converted: Column) -> DataFrame:
    wells = join_all_matches(
        tables.wells, tables.instruments, "instrument_id", ["instrument_model"]
    )
    return build_conversion_table(wells, "instrument_model", converted)


def models_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of the plate feed's raw model names become equal when upper-cased."""
    converted = upper("instrument_model").alias("upper_cased")
    return _build_model_conversions(Tables(spark, data_dir), converted)


def models_without_trademark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which of the plate feed's raw model names become equal when ``®`` is removed."""
    converted = without_trademark("instrument_model").alias("without_trademark")
    return _build_model_conversions(Tables(spark, data_dir), converted)


def well_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the well number extracted from each record id."""
    return Tables(spark, data_dir).wells.select(
        ROW_ORDER, "test_record_id", extract_well_number()
    )


def plate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the plate id extracted from each record id."""
    return Tables(spark, data_dir).wells.select(
        ROW_ORDER, "test_record_id", extract_plate_id()
    )


def register_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each instrument master id parsed as a number, with its count of matching sample tests."""
    tables = Tables(spark, data_dir)
    instruments = with_numeric_ids(tables.instruments, "instrument_number")
    samples_by_instrument = tables.samples.groupBy(
        col("instrument_id").alias("instrument_number")
    )
    joined = join_null_safe(
        instruments,
        samples_by_instrument.agg(count("*").alias("tests")),
        ["instrument_number"],
    )
    test_count = zeroifnull("tests").alias("tests")
    return joined.select(ROW_ORDER, "instrument_id", "instrument_number", test_count)


def codes_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each plate error code as a numeric export would store it: ``0412`` becomes ``412``."""
    converted = plain_number(parse_number("error_type_id")).alias("text_of_number")
    return build_conversion_table(
        Tables(spark, data_dir).wells, "error_type_id", converted
    )


def staged_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct date string in the staged wells with its parsed date."""
    converted = parse_staged_date().alias("parsed_date")
    return build_conversion_table(
        Tables(spark, data_dir).staged, "test_date", converted
    )


def printed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each date in the plate feed as formatted in the details report."""
    converted = dates.iso_text().alias("date_text")
    return build_conversion_table(Tables(spark, data_dir).wells, "test_date", converted)


def plate_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each date in the plate feed with the month label used in the plate reports."""
    return build_conversion_table(
        Tables(spark, data_dir).wells, "test_date", dates.month_label()
    )


def sample_month_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each date in the sample feed with the first day of its month."""
    return build_conversion_table(
        Tables(spark, data_dir).samples, "test_date", dates.month_start()
    )


def sample_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each date in the sample feed with the month label used in the sample report."""
    return build_conversion_table(
        Tables(spark, data_dir).samples, "test_date", dates.month_name_label()
    )
