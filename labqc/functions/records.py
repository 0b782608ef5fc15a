"""Parse plate feed record ids, which combine a plate name and a well number as ``PLATE|07``.

Plate names may contain pipes, so only the suffix after the last pipe can be a well number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, left, length, lit, substring_index, when

from labqc.functions import ColumnOrName, as_column

# Unicode decimal digits in any script.
WELL_NUMBER_PATTERN = r"\A\p{Nd}+\z"
# Well numbers that identify a physical position. This limits a plate to 1,000 positions.
POSITION_PATTERN = r"\A[0-9]{1,3}\z"


def extract_suffix(record_id: ColumnOrName, pattern: str) -> Column:
    """Return the suffix after the id's last pipe if it matches ``pattern``, otherwise null.

    Matching only the short suffix takes about half as long as searching the whole id.
    """
    suffix = substring_index(record_id, "|", -1)
    return when((suffix != as_column(record_id)) & suffix.rlike(pattern), suffix)


def extract_plate_id(record_id: ColumnOrName = "test_record_id") -> Column:
    """Strip the trailing pipe and well number. An id with no well number is returned unchanged."""
    suffix_length = coalesce(length(extract_well_number(record_id)) + 1, lit(0))
    return left(record_id, length(record_id) - suffix_length).alias("plate")


def extract_well_number(record_id: ColumnOrName = "test_record_id") -> Column:
    """Return the well number with leading zeros preserved, or null if the id has none."""
    return extract_suffix(record_id, WELL_NUMBER_PATTERN).alias("well_number")


def extract_well_position(record_id: ColumnOrName = "test_record_id") -> Column:
    """Return the well position as an integer (``02`` equals ``2``), or null if the id has none."""
    return (
        extract_suffix(record_id, POSITION_PATTERN).cast("int").alias("well_position")
    )
