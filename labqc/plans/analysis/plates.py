"""Plate-level analysis: well counts, control outcomes and failures by well position."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    grouping,
    inline,
    min_by,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from labqc.functions.dates import month_start
from labqc.functions.rates import ratio, well_failed, well_has_code
from labqc.functions.records import (
    extract_plate_id,
    extract_well_position,
    extract_suffix,
)
from labqc.operators.lookups import with_model_and_site
from labqc.operators.totals import (
    counts,
    aggregate_plate_totals,
    sum_columns,
    aggregate_well_counts,
)
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables, store_table
from labqc.sources.workspace import resolve_output_dir

# Canonical well number format: ASCII digits without a leading zero.
_PLAIN_WELL_NUMBER = r"\A[1-9][0-9]{0,8}\z"
_BITS_PER_WORD = 64


def summarise_plates(wells: DataFrame) -> DataFrame:
    """Return one row per plate with its size, failures, codes, and month and instrument counts."""

    def partial_value(name: str) -> Column:
        return when(col("is_stretch"), col(name))

    def sum_partials(name: str) -> Column:
        return F.sum(partial_value(name)).alias(name)

    aggregates = _aggregate_partials_and_bitmaps(wells)
    return aggregates.groupBy("plate").agg(
        min_by("instrument_id", partial_value(ROW_ORDER)).alias("instrument_id"),
        count_distinct("instrument_id").alias("instruments"),
        F.min("test_date").alias("first_date"),
        F.max("test_date").alias("last_date"),
        array_size(collect_set(month_start())).cast("bigint").alias("months"),
        sum_partials("wells"),
        F.sum(when(~col("is_stretch"), bit_count("bits"))).alias("record_ids"),
        sum_partials("failed_wells"),
        sum_partials("failed_controls"),
        sort_array(collect_set("failed_code")).alias("error_codes"),
    )


def _aggregate_partials_and_bitmaps(wells: DataFrame) -> DataFrame:
    """Aggregate each plate by two grouping sets in one scan, without shuffling one row per well.

    Rows flagged ``is_stretch`` are partial aggregates per instrument, date and failure code. The
    rest are bitmap words for an exact distinct count of record ids: a canonical well number sets
    one of a word's 64 ``bits``, and any other id gets its own word.
    """
    record_id = col("test_record_id")
    well_number = col("number")
    failed = well_failed()
    bit_offset = zeroifnull(well_number % _BITS_PER_WORD)
    numbered = wells.withColumn(
        "number", extract_suffix(record_id, _PLAIN_WELL_NUMBER).cast("int")
    )
    parsed = numbered.withColumns(
        {
            "plate": extract_plate_id(),
            "failed_code": when(failed, col("error_type_id")),
            "word": floor(well_number / _BITS_PER_WORD),
            "other_id": when(well_number.isNull(), record_id),
            "bit": call_function(
                "shiftleft", record_id.isNotNull().cast("bigint"), bit_offset
            ),
        }
    )
    partial_keys = ["instrument_id", "test_date", "failed_code"]
    bitmap_keys = ["word", "other_id"]
    grouped = parsed.groupingSets(
        [["plate", *partial_keys], ["plate", *bitmap_keys]],
        "plate",
        *partial_keys,
        *bitmap_keys,
    )
    return grouped.agg(
        (grouping("word") == 1).alias("is_stretch"),
        bit_or("bit").alias("bits"),
        F.min(ROW_ORDER).alias(ROW_ORDER),
        count("*").alias("wells"),
        *counts(failed_wells=failed, failed_controls=failed & col("is_control_test")),
    )


def count_losses_by_control_state(wells: DataFrame) -> DataFrame:
    """Count failed patient wells by instrument and plate control state (failed, passed, absent)."""
    is_control = col("is_control_test")
    is_patient = col("is_patient_test")
    plates = aggregate_plate_totals(
        wells,
        ["instrument_id"],
        controls=is_control,
        failed_controls=is_control & well_failed(),
        patient_wells=is_patient,
        failed_patient_wells=is_patient & well_failed(),
    )
    control_state = (
        when(col("failed_controls") > 0, "failed")
        .when(col("controls") > 0, "passed")
        .otherwise("absent")
    )
    return (
        plates.groupBy("instrument_id", control_state.alias("control_state"))
        .agg(
            count("*").alias("plates"),
            *sum_columns("patient_wells", "failed_patient_wells"),
        )
        .withColumn(
            "patient_failure_rate", ratio("failed_patient_wells", "patient_wells")
        )
    )


def compute_position_risks(wells: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each position's failure rate and its risk relative to other positions, per model."""
    model_window = Window.partitionBy("instrument_model")
    other_failed = F.sum("failed").over(model_window) - col("failed")
    other_wells = F.sum("wells").over(model_window) - col("wells")
    return (
        aggregate_well_counts(
            with_model_and_site(wells, instruments),
            "instrument_model",
            extract_well_position(),
        )
        .filter(col("well_position").isNotNull())
        .withColumn("failure_rate", ratio("failed", "wells"))
        .withColumn(
            "relative_risk", ratio("failure_rate", ratio(other_failed, other_wells))
        )
    )


def find_adjacent_failures(wells: DataFrame, min_length: int = 3) -> DataFrame:
    """Find runs of consecutive positions on a plate that failed with the same code.

    A plate has at most 1,000 positions, so they fit in one array regardless of row count. A run
    starts at a position with no predecessor in the array and ends at one with no successor.
    """
    failed_positions = (
        wells.filter(well_failed() & well_has_code())
        .groupBy(extract_plate_id(), "error_type_id")
        .agg(sort_array(collect_set(extract_well_position())).alias("positions"))
        .filter(array_size("positions") >= min_length)
    )
    starts = array_except(
        "positions", transform("positions", lambda position: position + 1)
    )
    ends = array_except(
        "positions", transform("positions", lambda position: position - 1)
    )
    runs = inline(arrays_zip(starts, ends)).alias("first_position", "last_position")
    return (
        failed_positions.select("plate", "error_type_id", runs)
        .withColumn("run_length", col("last_position") - col("first_position") + 1)
        .filter(col("run_length") >= min_length)
    )


def plate_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a table with one row per plate: its size, failures, codes, months and instruments."""
    plates = summarise_plates(Tables(spark, data_dir).wells)
    return store_table(plates, f"{resolve_output_dir(spark, output_dir)}/plate_summary")


def control_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patient well failures on plates with and without failed controls."""
    return count_losses_by_control_state(Tables(spark, data_dir).wells)


def well_position_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure rates across well positions, per analyser model."""
    tables = Tables(spark, data_dir)
    return compute_position_risks(tables.wells, tables.instruments)


def adjacent_failed_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent wells that failed with the same code, suggesting a blocked channel or spill."""
    return find_adjacent_failures(Tables(spark, data_dir).wells)
