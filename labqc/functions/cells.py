"""Strict parsers for text cells. Each returns null for invalid input and never raises.

Spark's casts are too lenient to use alone: they accept ``12F`` as a number, ``yes`` as a boolean
and ``2023`` as a date. Each parser therefore validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    try_element_at,
    when,
)

from labqc.functions import ColumnOrName, as_column

# Null marker used in CSV files.
MISSING_TEXT = "NA"

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
SEPARATED_DATE_PATTERN = r"\A(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}\z"
COMPACT_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
TIME_OF_DAY_PATTERN = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
BOOLEAN_WORDS = {"false": False, "true": True, "f": False, "t": True}
BOOLEAN_LITERALS = {**BOOLEAN_WORDS, "0": False, "1": True}


def cell_text(cell: ColumnOrName) -> Column:
    """Trim spaces from a cell, returning null if the result is empty or ``NA``."""
    text = trim(cell)
    return when(~text.isin("", MISSING_TEXT), text)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    text = as_column(text)
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal such as ``0101``, ``1.5`` or ``7E3`` as a double.

    The sign, fraction and exponent are optional.
    """
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse ``true``/``false``, ``t``/``f`` or ``1``/``0`` as a boolean, ignoring case."""
    boolean_map = map_from_arrays(
        lit(list(BOOLEAN_LITERALS)), lit(list(BOOLEAN_LITERALS.values()))
    )
    return try_element_at(boolean_map, lower(text))


def parse_separated_date(text: ColumnOrName) -> Column:
    """Parse a valid date formatted as ``2023-1-5`` or ``2023/1/5``, with optional leading zeros."""
    text = as_column(text)
    hyphenated = replace(text, lit("/"), lit("-"))
    return when(text.rlike(SEPARATED_DATE_PATTERN), hyphenated.try_cast("date"))


def parse_date(text: ColumnOrName, allow_time: bool = False) -> Column:
    """Parse a valid date formatted as ``2023-1-5``, ``2023/1/5`` or ``20230105``.

    With ``allow_time``, a trailing space and ``HH:mm:ss`` is stripped instead of being rejected.
    """
    text = (
        regexp_replace(text, TIME_OF_DAY_PATTERN, "") if allow_time else as_column(text)
    )
    compact_as_iso = when(
        text.rlike(COMPACT_DATE_PATTERN),
        regexp_replace(text, COMPACT_DATE_PATTERN, "$1-$2-$3"),
    )
    return coalesce(parse_separated_date(text), compact_as_iso.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a date as in :func:`parse_date`, with an optional time after a space or ``T``.

    The time defaults to midnight.
    """
    date_part, time_part = (
        regexp_extract(text, r"(?s)\A([^ T]*)(.*)", group) for group in (1, 2)
    )
    return concat(parse_date(date_part).cast("string"), time_part).try_cast(
        "timestamp_ntz"
    )


def parse_as(text: ColumnOrName, data_type: str, allow_time: bool = False) -> Column:
    """Parse text already cleaned by :func:`cell_text` as the Spark type named ``data_type``."""
    match data_type:
        case "bigint":
            return parse_integer(text)
        case "double":
            return parse_number(text)
        case "boolean":
            return parse_flag(text)
        case "date":
            return parse_date(text, allow_time)
        case "timestamp_ntz":
            return parse_timestamp(text)
        case _:
            return as_column(text).try_cast(data_type)
