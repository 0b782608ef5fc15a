"""Expressions for the sample feed's comma-separated error code lists, such as ``A,B,C``.

Items are used verbatim: they are untrimmed and case-sensitive, and an empty item counts as a code.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, get, lit, split, when

from labqc.functions import ColumnOrName, as_column

# Report slots for the codes of one test. Items beyond the last slot are not reported.
SLOT_NAMES = ("a", "b", "c", "d", "e", "f", "g", "h", "i")


def split_code_list(code_list: ColumnOrName = "error_code_list") -> Column:
    """Split a code list into an array, preserving order. Return null for a null list."""
    return split(code_list, ",")


def slot_items(code_list: ColumnOrName = "error_code_list") -> Column:
    """Return the items that fit into the report slots, preserving order and duplicates."""
    return F.slice(split_code_list(code_list), 1, len(SLOT_NAMES))


def distinct_codes(code_list: ColumnOrName = "error_code_list") -> Column:
    """Return the distinct codes in a test's slots, in order of first appearance."""
    return array_distinct(slot_items(code_list))


def slot_name(index: ColumnOrName) -> Column:
    """Return the slot letter for a zero-based index."""
    return get(lit(list(SLOT_NAMES)), as_column(index).cast("int"))


def apply_text_overrides(
    code: ColumnOrName, text: ColumnOrName, overrides: Mapping[str, str]
) -> Column:
    """Look up ``code`` in ``overrides``, falling back to ``text``."""
    result = as_column(text)
    for key, replacement in overrides.items():
        result = when(as_column(code) == key, replacement).otherwise(result)
    return result
