"""Parse delivered CSV files, stored one per row, into headers, records and typed feed rows.

Column order and formatting vary between files. Spark's CSV source cannot handle this because it
maps the columns of every file by position against a single header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    explode_outer,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    try_element_at,
    when,
)

from labqc.functions.cells import cell_text, parse_as
from labqc.functions.csv_text import csv_cells, parse_csv_header, split_csv_records
from labqc.schemas import FEED_COLUMNS, TABLES_WITH_TIMED_DATES

STATUS_ACCEPTED = "ok"
RECORD_KEY = ("file_id", "record_no")
RECORDS_PER_CHUNK = 500


def inspect_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``missing_columns``, ``extra_columns`` and ``status``.

    The status is the first match among ``unknown_table``, ``empty``, ``missing_columns``, ``ok``.
    """
    empty_array = array().cast("array<string>")
    expected = empty_array
    for table, columns in FEED_COLUMNS.items():
        expected = when(col("table_name") == table, lit(list(columns))).otherwise(
            expected
        )
    actual = coalesce("header", empty_array)
    status = (
        when(~col("table_name").isin(*FEED_COLUMNS), "unknown_table")
        .when(col("header").isNull(), "empty")
        .when(array_size("missing_columns") > 0, "missing_columns")
        .otherwise(STATUS_ACCEPTED)
    )
    return (
        files_df.withColumn("header", parse_csv_header("content"))
        .withColumn("missing_columns", sort_array(array_except(expected, actual)))
        .withColumn("extra_columns", sort_array(array_except(actual, expected)))
        .withColumn("status", status)
    )


def content_digest() -> Column:
    """Return the SHA-256 digest of a file's content, used to compare files."""
    return sha2("content", 256).alias("digest")


def split_records(files_df: DataFrame, *file_cols: str) -> DataFrame:
    """Explode each file into one row per record, excluding the header.

    The output columns are ``file_id``, ``file_cols``, ``record_no`` and ``cells``. A file with no
    records produces one row with null ``record_no`` and ``cells``.

    Only record boundary detection processes a whole file. Records are then repartitioned in chunks
    so that a very large file does not cause skew.
    """
    base_cols = ["file_id", *file_cols]
    last_record_no = greatest(array_size("lines") - 1, lit(1))
    chunk_starts = sequence(lit(1), last_record_no, lit(RECORDS_PER_CHUNK))
    chunk = F.slice("lines", col("first_no") + 1, RECORDS_PER_CHUNK)
    record_no = (col("first_no") + col("offset")).cast("bigint")
    return (
        files_df.select(*base_cols, split_csv_records("content").alias("lines"))
        .withColumn("first_no", explode_outer(chunk_starts))
        .select(*base_cols, "first_no", chunk.alias("chunk"))
        .repartition("file_id", "first_no")
        .select(
            *base_cols, "first_no", posexplode_outer("chunk").alias("offset", "line")
        )
        .select(
            *base_cols, record_no.alias("record_no"), csv_cells("line").alias("cells")
        )
    )


def extract_raw_records(files_df: DataFrame, table: str) -> DataFrame:
    """Extract the feed's columns as trimmed strings from the files accepted for ``table``."""
    names = list(FEED_COLUMNS[table])
    # Resolve column positions from the header once per file rather than once per record.
    positions = array(*(array_position("header", name).cast("int") for name in names))
    status_df = inspect_headers(files_df.filter(col("table_name") == table))
    valid_df = status_df.filter(col("status") == STATUS_ACCEPTED).withColumn(
        "places", positions
    )
    cells = (
        try_element_at("cells", col("places")[index]).alias(name)
        for index, name in enumerate(names)
    )
    return (
        split_records(valid_df, "places")
        .filter(col("record_no").isNotNull())
        .select(*RECORD_KEY, *cells)
        .withColumns({name: cell_text(name) for name in names})
    )


def cast_feed_column(table: str, name: str) -> Column:
    """Cast a column from :func:`extract_raw_records` to its type in the feed schema."""
    return parse_as(
        name, FEED_COLUMNS[table][name], table in TABLES_WITH_TIMED_DATES
    ).alias(name)


def parse_feed_records(files_df: DataFrame, table: str) -> DataFrame:
    """Parse the files accepted for ``table`` into typed records. Unparseable values become null."""
    typed_cols = (cast_feed_column(table, name) for name in FEED_COLUMNS[table])
    return extract_raw_records(files_df, table).select(*RECORD_KEY, *typed_cols)
