"""Expressions that derive calendar periods and report labels from test dates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, lit, month, trunc, year

from labqc.functions import ColumnOrName, as_column

MONTH_FORMAT = "MM-yyyy"
MONTH_NAME_FORMAT = "MMM yyyy"
UNDATED_PARTITION = "undated"


def iso_text(day: ColumnOrName = "test_date") -> Column:
    """Format the date as an ISO string, e.g. ``2023-01-05``."""
    return as_column(day).cast("string")


def month_label(day: ColumnOrName = "test_date") -> Column:
    """Format the month for plate reports, e.g. ``01-2023``."""
    return date_format(day, MONTH_FORMAT).alias("test_month_year")


def month_name_label(day: ColumnOrName = "test_date") -> Column:
    """Format the month for sample reports, e.g. ``Jan 2023``."""
    return date_format(day, MONTH_NAME_FORMAT).alias("test_month_year")


def month_partition(day: ColumnOrName = "test_date") -> Column:
    """Return the monthly partition value, e.g. ``2023-01``, or ``undated`` for a null date."""
    return coalesce(date_format(day, "yyyy-MM"), lit(UNDATED_PARTITION))


def week_start(day: ColumnOrName = "test_date") -> Column:
    """Truncate the date to the Monday of its week."""
    return trunc(day, "week").alias("week_start")


def month_start(day: ColumnOrName = "test_date") -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month").alias("month_start")


def quarter_start(day: ColumnOrName = "test_date") -> Column:
    """Truncate the date to the first day of its calendar quarter."""
    return trunc(day, "quarter").alias("quarter_start")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index for window range frames and month differences."""
    return year(day) * 12 + month(day)
