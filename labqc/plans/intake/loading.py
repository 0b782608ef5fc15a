"""Load delivered files into one typed table per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labqc.schemas import PLATE_FEED, SAMPLE_FEED
from labqc.sources.deliveries import (
    STATUS_ACCEPTED,
    parse_feed_records,
    inspect_headers,
)
from labqc.sources.tables import Tables, store_table, write_table
from labqc.sources.workspace import resolve_output_dir


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with the rejection ``reason`` and missing columns."""
    rejected = inspect_headers(files).filter(col("status") != STATUS_ACCEPTED)
    return rejected.select(
        "file_id",
        "table_name",
        "delivered_at",
        col("status").alias("reason"),
        "missing_columns",
    )


def load_feed(files: DataFrame, table: str, output_dir: str) -> DataFrame:
    """Load the files delivered for ``table``, including duplicates, and return the stored rows.

    Overwrites ``<output_dir>/<table>.parquet`` with the rows and
    ``<output_dir>/<table>_rejected.parquet`` with the list of rejected files.
    """
    output_tables = Tables(files.sparkSession, output_dir)
    rejected = get_rejected_files(files.filter(col("table_name") == table))
    write_table(rejected, output_tables.path(f"{table}_rejected"))
    return store_table(parse_feed_records(files, table), output_tables.path(table))


def load_plate_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered plate files into one typed table, matching columns by name."""
    files = Tables(spark, data_dir).deliveries
    return load_feed(files, PLATE_FEED, resolve_output_dir(spark, output_dir))


def load_sample_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered sample files into one typed table, keeping each code list as a string."""
    files = Tables(spark, data_dir).deliveries
    return load_feed(files, SAMPLE_FEED, resolve_output_dir(spark, output_dir))
