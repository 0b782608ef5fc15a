"""Data quality checks for delivered files: file validation, unparseable cells and type drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    when,
)

from labqc.functions.cells import (
    DECIMAL_PATTERN,
    BOOLEAN_WORDS,
    cell_text,
    parse_separated_date,
)
from labqc.functions.csv_text import csv_cells, split_csv_records
from labqc.operators.joins import join_derived
from labqc.operators.totals import counts, sum_columns, union_all
from labqc.schemas import FEED_COLUMNS
from labqc.sources.deliveries import (
    RECORD_KEY,
    content_digest,
    extract_raw_records,
    inspect_headers,
    split_records,
    cast_feed_column,
)
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin

# Maps each declared type to the label shown in the ``expected`` column of the cell report.
EXPECTED_TYPE_LABELS = {
    "bigint": "integer",
    "double": "number",
    "date": "date",
    "boolean": "flag",
}


def check_files(files: DataFrame) -> DataFrame:
    """Return each file's status, record counts and, for duplicates, the original file's id.

    Each file is read once, and its digest is shuffled instead of its content.
    """
    record_count = greatest(array_size("lines") - 1, lit(0))
    ragged_lines = F.filter(
        "lines", lambda line: array_size(csv_cells(line)) != array_size("header")
    )
    file_stats = pin(
        inspect_headers(files)
        .withColumn("lines", coalesce(split_csv_records("content"), array()))
        .select(
            "file_id",
            "table_name",
            "status",
            "missing_columns",
            "extra_columns",
            record_count.cast("bigint").alias("records"),
            array_size(ragged_lines).cast("bigint").alias("ragged_records"),
            content_digest(),
        )
    )
    duplicates = (
        file_stats.groupBy("table_name", "digest")
        .agg(F.min("file_id").alias("original"), count("*").alias("copies"))
        .filter((col("copies") > 1) & col("digest").isNotNull())
    )
    return join_derived(file_stats, duplicates, ["table_name", "digest"]).select(
        *file_stats.drop("digest").columns,
        nullif("original", "file_id").alias("duplicate_of")
    )


def find_unparseable_cells(files: DataFrame, table: str) -> DataFrame:
    """Return the non-empty cells that cast to null in the files accepted for ``table``."""
    column_types = {
        name: dtype
        for name, dtype in FEED_COLUMNS[table].items()
        if dtype in EXPECTED_TYPE_LABELS
    }
    cell_checks = [
        struct(
            lit(name).alias("column_name"),
            lit(table).alias("table_name"),
            lit(EXPECTED_TYPE_LABELS[dtype]).alias("expected"),
            when(cast_feed_column(table, name).isNull(), col(name)).alias("cell_text"),
        )
        for name, dtype in column_types.items()
    ]
    exploded = extract_raw_records(files, table).select(
        *RECORD_KEY, inline(array(*cell_checks))
    )
    return exploded.filter(col("cell_text").isNotNull())


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from its non-empty cells."""
    group_keys = ["file_id", "table_name", "column_name"]
    text = col("text")
    cell_type = (
        when(lower(text).isin(*BOOLEAN_WORDS), "flag")
        .when(text.rlike(DECIMAL_PATTERN), "number")
        .when(parse_separated_date(text).isNotNull(), "date")
    )
    type_conditions = {
        label: col("looks_like") == label for label in ("flag", "number", "date")
    }
    inferred_type = when(col("cells") == 0, "none")
    for label in type_conditions:
        inferred_type = inferred_type.when(col(label) == col("cells"), label)
    return (
        split_records(inspect_headers(files), "table_name", "header")
        .select("*", posexplode("header").alias("index", "column_name"))
        .select(*group_keys, cell_text(get("cells", "index")).alias("text"))
        .withColumn("looks_like", cell_type)
        .groupBy(*group_keys)
        .agg(count(text).alias("cells"), *counts(**type_conditions))
        .select(
            *group_keys, inferred_type.otherwise("text").alias("guessed_type"), "cells"
        )
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for missing columns, ragged records and duplicate delivery."""
    return check_files(Tables(spark, data_dir).deliveries)


def csv_cell_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered cell that loads as null because it cannot be cast to its column type."""
    files = Tables(spark, data_dir).deliveries
    return union_all(find_unparseable_cells(files, table) for table in FEED_COLUMNS)


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each column's inferred types across files to reveal type drift."""
    inferred_types = infer_column_types(Tables(spark, data_dir).deliveries)
    return inferred_types.groupBy("table_name", "column_name", "guessed_type").agg(
        count("*").alias("files"),
        *sum_columns("cells"),
        F.min("file_id").alias("first_file_id")
    )
