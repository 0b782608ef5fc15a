"""Parse records and cells from CSV text stored in a column rather than a file.

``from_csv`` requires one record per row and a known number of cells, and delivered files provide
neither. All patterns here use possessive quantifiers, so they run in linear time and constant
stack depth regardless of record length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    transform,
    trim,
    when,
)

from labqc.functions import ColumnOrName, as_column

# A quote opens a quoted value only at the start of a cell; elsewhere it is a literal character.
_QUOTED_PATTERN = r' *+"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
# Fast path: most lines contain no quotes and can be matched whole instead of cell by cell.
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
# A record cannot start at a leading byte-order mark, a line ending or the end of the text.
_RECORD_PATTERN = rf"(?!\A\ufeff|\r?\n|\z)(?:{_UNQUOTED_LINE_PATTERN}|{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
_FULLY_QUOTED_PATTERN = r'(?s)\A *+"(.*)" *+\z'


def split_csv_records(content: ColumnOrName) -> Column:
    """Split CSV text into raw records, starting with the header. Empty lines are skipped."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def csv_cells(record: ColumnOrName) -> Column:
    """Split a record into cells, unquoting them without trimming."""
    record = as_column(record)
    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    return when(record.contains('"'), transform(cells, _unquote)).otherwise(
        split(record, ",")
    )


def parse_csv_header(content: ColumnOrName) -> Column:
    """Return the trimmed column names, or null if the text contains no records."""
    return transform(
        csv_cells(regexp_substr(content, lit(_RECORD_PATTERN))), lambda name: trim(name)
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_extract(cell, _FULLY_QUOTED_PATTERN, 1), lit('""'), lit('"')
    )
    return when(cell.rlike(_FULLY_QUOTED_PATTERN), unquoted).otherwise(cell)
