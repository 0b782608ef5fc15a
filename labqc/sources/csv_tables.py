"""Read and write CSV tables, stored as a single file or a folder of part files.

Files have a header row, use ``NA`` for null and escape quotes by doubling them. Records end at an
unquoted LF or CRLF, and a file may mix the two. A CR within a record is treated as data. Empty
lines are skipped, but a line containing only spaces is a record.
"""

from collections.abc import Mapping
from itertools import pairwise, starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    to_json,
    when,
)

from labqc.functions import exact_column
from labqc.functions.cells import MISSING_TEXT, cell_text, parse_as
from labqc.functions.text import plain_number
from labqc.operators.joins import join_derived
from labqc.schemas import ROW_ORDER
from labqc.sources.storage import save_replacing
from labqc.sources.workspace import pin

CSV_OPTIONS = {
    "header": True,
    "nullValue": MISSING_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default formats would truncate timestamps to milliseconds.
TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
TIME_SUFFIX_PATTERN = (
    r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# Multiline CSV files are not splittable across tasks, so keep output files small.
ROWS_PER_FILE = 1_000_000
# Gzip is the codec most widely supported by CSV readers.
COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Spark pads part file numbers to five digits, so only this many sort correctly by name.
MAX_ORDERED_PARTS = 100_000


def write_csv(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write ``df`` as a folder of CSV files, overwriting existing output.

    Whitespace is preserved and complex types are serialized as JSON. Doubles use plain decimal
    notation, since Spark would otherwise write instrument 31122977 as ``3.1122977E7``. With
    ``compress``, the output is ``.csv.gz``, which this module's readers handle transparently.
    """
    formatted = {}
    for name, dtype in df.dtypes:
        if dtype == "double":
            formatted[name] = plain_number(exact_column(name))
        elif dtype.startswith(("array", "map", "struct")):
            formatted[name] = to_json(exact_column(name))
    writer = (
        df.withColumns(formatted)
        .write.format("csv")
        .options(**CSV_OPTIONS, **TIMESTAMP_FORMATS)
    )
    writer = writer.options(**COMPRESSION_OPTIONS) if compress else writer
    save_replacing(
        df.sparkSession, writer.option("maxRecordsPerFile", ROWS_PER_FILE), path
    )


def write_csv_in_order(df: DataFrame, path: str, parts: int = 1) -> None:
    """Write ``df`` sorted by ``src_row`` across and within part files, omitting that column.

    The output is range-partitioned into ``parts`` files, or more if needed to limit file size.
    """
    min_parts = df.count() // ROWS_PER_FILE + 1
    partitioned_df = df.repartitionByRange(
        min(max(parts, min_parts), MAX_ORDERED_PARTS), ROW_ORDER
    )
    write_csv(partitioned_df.sortWithinPartitions(ROW_ORDER).drop(ROW_ORDER), path)


def read_csv_text(
    spark: SparkSession, path: str, split_files: bool = False
) -> DataFrame:
    """Read all columns as untrimmed strings. Any header mismatch between files is an error.

    By default, each file is read by a single task regardless of size. ``split_files`` splits files
    across tasks, but the caller must guarantee one record per line: no embedded LFs or blank lines.
    """
    # Use a sentinel nullValue so that only missing or empty cells are read as null.
    reader = spark.read.options(
        **{**CSV_OPTIONS, "nullValue": "\0\0"}, enforceSchema=False
    )
    raw_df = reader.csv(path, multiLine=not split_files, lineSep="\n")
    cells = list(map(exact_column, raw_df.columns))

    # Spark supports one line separator per file, so split on LF and strip the CR of a CRLF here.
    def clean_cell(cell: Column, next_cell: Column) -> Column:
        without_cr = nullif(left(cell, length(cell) - 1), lit(""))
        text = when(next_cell.isNull() & cell.endswith("\r"), without_cr).otherwise(
            cell
        )
        return nullif(text, lit(MISSING_TEXT))

    cells.append(lit(None))
    records_df = raw_df.filter(~(cells[0].eqNullSafe("\r") & cells[1].isNull()))
    names = (name.lstrip("\ufeff").strip(" \r") for name in raw_df.columns)
    return records_df.select(*starmap(clean_cell, pairwise(cells))).toDF(*names)


def read_csv_in_order(
    spark: SparkSession, path: str, split_files: bool = False
) -> DataFrame:
    """Read a table as strings, adding a ``src_row`` row number if the column is missing.

    Generated row numbers are consecutive from 1, with files ordered by name.
    """
    df = read_csv_text(spark, path, split_files)
    return df if ROW_ORDER in df.columns else _number_records(df)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    allow_time: bool = False,
    split_files: bool = False,
) -> DataFrame:
    """Read and cast the declared ``columns`` present in a table, matching them by name.

    Values are trimmed, and empty, ``NA`` or unparseable values become null. In date columns,
    timestamps in the :func:`write_csv` format are truncated to the date.
    """

    def cast_column(name: str, dtype: str) -> Column:
        text = (
            regexp_replace(name, TIME_SUFFIX_PATTERN, "") if dtype == "date" else name
        )
        return parse_as(text, dtype, allow_time).alias(name)

    df = read_csv_in_order(spark, path, split_files)
    dtypes = {name: dtype for name, dtype in columns.items() if name in df.columns}
    trimmed_df = df.select(
        *(cell_text(col(name).cast("string")).alias(name) for name in dtypes)
    )
    return trimmed_df.select(
        *(cast_column(name, dtype) for name, dtype in dtypes.items())
    )


def _number_records(df: DataFrame) -> DataFrame:
    """Add consecutive row numbers to a file scan without shuffling the records.

    Each file split is read sequentially by one task, so generated ids are consecutive within it.
    Only the list of splits is sorted, to compute each split's row offset. The scan is checkpointed
    so that both sides of the join see the same ids.
    """
    split_keys = ["_file", "_start"]
    scanned_df = pin(
        df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_start"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    cumulative_count = F.sum("records").over(Window.orderBy(*split_keys))
    offsets_df = (
        scanned_df.groupBy(*split_keys)
        .agg(count("*").alias("records"), F.max("_id").alias("last_id"))
        .select(*split_keys, (cumulative_count - col("last_id")).alias("_shift"))
    )
    return (
        join_derived(scanned_df, offsets_df, split_keys)
        .select((col("_id") + col("_shift")).alias(ROW_ORDER), "*")
        .drop(*split_keys, "_id", "_shift")
    )
