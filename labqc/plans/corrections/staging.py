"""Validate staged wells for merging and select the latest version of each well."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from labqc.functions.cells import cell_text, parse_date
from labqc.functions.dates import month_label
from labqc.functions.records import extract_plate_id, extract_well_number
from labqc.operators.ordering import last_per_key
from labqc.sources.tables import Tables, write_table
from labqc.sources.workspace import resolve_output_dir

STATUS_VALID = "ok"


def parse_staged_date() -> Column:
    """Parse a staged well's free-form ``test_date``, returning null if it is not a valid date."""
    return parse_date(cell_text("test_date"))


def staged_status() -> Column:
    """Return the first matching status: ``no_record_id``, ``no_date``, ``bad_date`` or ``ok``."""
    return (
        when(col("test_record_id").isNull(), "no_record_id")
        .when(cell_text("test_date").isNull(), "no_date")
        .when(parse_staged_date().isNull(), "bad_date")
        .otherwise(STATUS_VALID)
        .alias("status")
    )


def load_order() -> Column:
    """Return the version sort key: load time, then arrival order. Unstaged rows sort first."""
    return struct("loaded_at", "stage_id")


def get_valid_wells(staged: DataFrame) -> DataFrame:
    """Return the staged rows that pass validation, with their dates parsed."""
    return staged.filter(staged_status() == STATUS_VALID).withColumn(
        "test_date", parse_staged_date()
    )


def get_invalid_wells(staged: DataFrame) -> DataFrame:
    """Return the deduplicated staged rows that fail validation, with raw values and ``status``."""
    return (
        staged.select("*", staged_status())
        .filter(col("status") != STATUS_VALID)
        .distinct()
    )


def get_latest_wells(versions: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each record id."""
    return last_per_key(versions, ["test_record_id"], load_order())


def check_staged(staged: DataFrame) -> DataFrame:
    """Return one row per staged record, with its delivery count, parsed id and date, and status."""
    delivery_counts = staged.groupBy("stage_id", "test_record_id", "test_date").agg(
        count("*").alias("deliveries")
    )
    parsed = delivery_counts.withColumns(
        {"status": staged_status(), "test_date": parse_staged_date()}
    )
    return parsed.select(
        "stage_id",
        "deliveries",
        extract_plate_id(),
        extract_well_number(),
        "test_date",
        month_label(),
        "status",
    )


def validate_staged_wells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the ids and dates of staged wells, and quarantine the rows that cannot be merged."""
    staged = Tables(spark, data_dir).staged
    write_table(
        get_invalid_wells(staged),
        f"{resolve_output_dir(spark, output_dir)}/staged_quarantine",
    )
    return check_staged(staged)
