"""Failure predicates for each feed, and failure rate calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

from labqc.functions import ColumnOrName, as_column

# A plate is bad when its well failure rate is at least 1 / denominator.
BAD_PLATE_RATE_DENOMINATOR = 10
# An instrument-day is bad when its well failure rate is at least 1 / denominator and its
# failure count reaches the minimum.
BAD_DAY_RATE_DENOMINATOR = 5
BAD_DAY_MIN_FAILED = 5


def well_failed() -> Column:
    """Check whether a well has a positive error count. A null count is treated as a pass."""
    return col("error_count").isNotNull() & (col("error_count") > 0)


def well_has_code() -> Column:
    """Check whether a well has an error code. Codes and failures can occur independently."""
    return col("error_type_id").isNotNull()


def sample_failed() -> Column:
    """Check whether a sample test failed: its code list is non-null, even if empty."""
    return col("error_code_list").isNotNull()


def is_bad_plate(
    failed_count: ColumnOrName = "failed", well_count: ColumnOrName = "wells"
) -> Column:
    """Check whether at least 10% of the plate's wells failed, using exact integer arithmetic."""
    return as_column(failed_count) * BAD_PLATE_RATE_DENOMINATOR >= as_column(well_count)


def is_bad_day(
    failed_count: ColumnOrName = "failed", well_count: ColumnOrName = "wells"
) -> Column:
    """Check whether the day has at least five failed wells and a failure rate of at least 20%."""
    failed_count = as_column(failed_count)
    return (failed_count >= BAD_DAY_MIN_FAILED) & (
        failed_count * BAD_DAY_RATE_DENOMINATOR >= as_column(well_count)
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero or null."""
    return try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator * 100 / denominator``, without rounding or capping at 100."""
    return ratio(as_column(numerator).cast("double") * 100, denominator).alias(
        "percentage"
    )
