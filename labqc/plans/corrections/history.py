"""Build the change history of staged wells and classify corrections by change type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when

from labqc.functions.dates import month_start
from labqc.functions.rates import well_failed
from labqc.operators.joins import semi_join
from labqc.operators.ordering import last_per_key
from labqc.operators.screens import KeyBloomFilter
from labqc.operators.versions import build_scd2_history
from labqc.plans.corrections.staging import get_latest_wells, get_valid_wells
from labqc.schemas import ROW_ORDER, WELL_COLUMNS
from labqc.sources.tables import Tables, store_table
from labqc.sources.workspace import pin, resolve_output_dir

RESULT_COLUMNS = ("error_type_id", "error_count")


def build_result_history(wells: DataFrame, staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per staged record id and result version.

    The initial version is the id's last row in the feed, if any, and has a null start time.
    Reverting to an earlier result creates a new version.
    """
    has_id = col("test_record_id").isNotNull()
    updates = staged.filter(has_id).select(
        "test_record_id", "loaded_at", "stage_id", *RESULT_COLUMNS
    )
    feed_rows = wells.filter(has_id).select(
        "test_record_id", ROW_ORDER, *RESULT_COLUMNS
    )
    superseded = semi_join(feed_rows, updates.select("test_record_id"))
    baseline = last_per_key(superseded, ["test_record_id"])
    # Deduplicate to avoid skew: redelivered rows are identical, so no sort can spread them over tasks.
    events = updates.distinct().unionByName(
        baseline.drop(ROW_ORDER), allowMissingColumns=True
    )
    versions = build_scd2_history(
        events, "test_record_id", RESULT_COLUMNS, "loaded_at", "stage_id"
    )
    return versions.withColumn("is_current", col("valid_to").isNull())


def classify_corrections(wells: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the latest valid version of each staged well, with its change type in ``kind``.

    Each version is compared with the id's last row in the feed. The first matching type is used.
    """
    well_values = struct(*WELL_COLUMNS, well_failed().alias("failed"))
    corrections = pin(get_latest_wells(get_valid_wells(staged)))
    candidates = KeyBloomFilter(corrections.select("test_record_id")).candidates(wells)
    stored = candidates.groupBy("test_record_id").agg(
        max_by(well_values, ROW_ORDER).alias("old")
    )
    old = col("old")
    kind = (
        when(old.isNull(), "new_well")
        .when(old["failed"] & ~well_failed(), "failure_withdrawn")
        .when(~old["failed"] & well_failed(), "failure_added")
        .when(~old["error_type_id"].eqNullSafe(col("error_type_id")), "code_changed")
        .when(~old["test_date"].eqNullSafe(col("test_date")), "date_changed")
        .when(old != well_values, "other_change")
        .otherwise("no_change")
    )
    return (
        corrections.join(stored, "test_record_id", "left")
        .withColumn("kind", kind)
        .drop("old")
    )


def well_result_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each staged well's result, with its validity period."""
    tables = Tables(spark, data_dir)
    history = build_result_history(tables.wells, tables.staged)
    return store_table(
        history, f"{resolve_output_dir(spark, output_dir)}/well_result_history"
    )


def correction_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections by change type, to identify countries that often withdraw failures."""
    tables = Tables(spark, data_dir)
    classified = classify_corrections(tables.wells, tables.staged)
    grouped = classified.groupBy("country_code", month_start(), "kind")
    return grouped.agg(count("*").alias("wells"))
