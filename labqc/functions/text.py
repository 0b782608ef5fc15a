"""Formatting and normalization of model names, numbers and keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    upper,
    when,
)

from labqc.functions import ColumnOrName, as_column
from labqc.functions.cells import MISSING_TEXT

TRADEMARK = "®"
# Enough optional decimal places to represent the smallest double.
_DECIMAL_FORMAT = "0." + "#" * 340
_MAX_EXACT_INTEGER = 2**53


def without_trademark(text: ColumnOrName) -> Column:
    """Remove every ``®``, preserving the surrounding spaces."""
    return replace(text, lit(TRADEMARK), lit(""))


def model_name(model: ColumnOrName = "instrument_model") -> Column:
    """Format the model name for reports: upper-cased and without ``®``."""
    return without_trademark(upper(model)).alias("instrument_model")


def plain_number(number: ColumnOrName) -> Column:
    """Format a double without an exponent or trailing ``.0``, e.g. ``31122977`` or ``6282.36``."""
    number = as_column(number)
    integer_part = number.try_cast("bigint")
    return (
        when(
            (number == integer_part) & (F.abs(number) < _MAX_EXACT_INTEGER),
            integer_part.cast("string"),
        )
        .when(F.abs(number) >= float("inf"), number.cast("string"))
        .otherwise(call_function("format_number", number, lit(_DECIMAL_FORMAT)))
    )


def format_as_text(value: ColumnOrName, data_type: str) -> Column:
    """Format a value of the Spark type named ``data_type`` as a human-readable string."""
    return (
        plain_number(value)
        if data_type == "double"
        else as_column(value).cast("string")
    )


def build_composite_key(*parts: ColumnOrName) -> Column:
    """Join values with hyphens. Nulls become ``NA`` so that every part keeps its position."""
    string_parts = [
        coalesce(as_column(part).cast("string"), lit(MISSING_TEXT)) for part in parts
    ]
    return concat_ws("-", *string_parts)


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize a name for comparison by lower-casing it and keeping only letters and digits."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def normalize_key(key: ColumnOrName) -> Column:
    """Lower-case an id or code and strip spaces, punctuation and leading zeros for matching."""
    return ltrim(normalize_name(key), lit("0"))
