"""Read and write a folder of named tables, each stored as ``<name>.parquet`` or ``<name>.csv``."""

from collections.abc import Mapping, Sequence
from copy import copy
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from labqc import schemas
from labqc.errors import InputError
from labqc.functions.text import format_as_text
from labqc.sources.csv_tables import read_csv, read_csv_in_order, write_csv
from labqc.sources.storage import Storage, save_replacing

FILE_FORMATS = ("parquet", "csv")


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", compress: bool = False
) -> None:
    """Write ``df`` to ``path``, overwriting existing output. ``compress`` applies only to CSV."""
    if file_format == "csv":
        write_csv(df, path, compress)
    else:
        save_replacing(df.sparkSession, df.write.format(file_format), path)


def store_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting existing output, and read it back."""
    save_replacing(
        df.sparkSession, df.write.format("parquet").partitionBy(*partition_by), path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def child_path(root: str, name: str) -> str:
    """Join ``name`` to ``root``, rejecting empty and dot components to prevent path traversal."""
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise InputError(f"{name!r} is not a usable table name")
    return f"{root.rstrip('/')}/{name}"


class Tables:
    """Lazy access to the tables under a root folder.

    ``stored_names`` maps standard table names to their names in storage, for exports that name the
    feeds differently. Three options apply only to CSV: ``split_files`` is passed to
    :func:`~labqc.sources.csv_tables.read_csv_text`, ``keep_times`` reads the sample feed's dates
    as timestamps, and ``compress`` gzips the output files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        stored_names: Mapping[str, str] | None = None,
        split_files: bool = False,
        keep_times: bool = False,
        compress: bool = False,
    ):
        if file_format not in FILE_FORMATS:
            raise InputError(
                f"file format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self._stored_names = stored_names or {}
        self._split_files = split_files
        self._keep_times = keep_times
        self._compress = compress

    def path(self, name: str) -> str:
        """Return a table's path, whether or not it exists."""
        return f"{child_path(self.root, self._stored_names.get(name, name))}.{self.file_format}"

    def locate(self, name: str) -> str:
        """Return a table's path, raising :class:`InputError` if it is missing or incomplete."""
        path = self.path(name)
        storage = Storage(self.spark)
        if storage.is_half_written(path):
            raise InputError(f"input table {name} is only half written at {path}")
        if not storage.names(path):
            raise InputError(
                f"input table {name} is missing: there is no data at {path}"
            )
        return path

    def read(self, name: str) -> DataFrame:
        """Read a standard table with typed columns, converting numeric codes and ids to strings."""
        path, schema = self.locate(name), schemas.TABLE_COLUMNS[name]
        if self.file_format == "csv":
            allow_time = name in schemas.TABLES_WITH_TIMED_DATES
            if allow_time and self._keep_times:
                schema = {**schema, "test_date": "timestamp_ntz"}
            return read_csv(self.spark, path, schema, allow_time, self._split_files)
        df = self.spark.read.parquet(path)
        string_cols = {
            column: format_as_text(column, dtype)
            for column, dtype in df.dtypes
            if schema.get(column) == "string" and dtype != "string"
        }
        return df.withColumns(string_cols) if string_cols else df

    def read_as_stored(self, name: str) -> DataFrame:
        """Read all columns of any table without casting or cleaning its values.

        CSV tables get a ``src_row`` column if they lack one, so that copies preserve row order.
        """
        if self.file_format == "csv":
            return read_csv_in_order(self.spark, self.locate(name), self._split_files)
        return self.spark.read.parquet(self.locate(name))

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite the named table without affecting the others."""
        write_table(df, self.path(name), self.file_format, self._compress)

    def pooled(self, subfolders: Sequence[str]) -> "Tables":
        """Return a copy that reads each standard table from the first subfolder containing it."""
        storage = Storage(self.spark)
        stored_names = dict(self._stored_names)
        for name, subfolder in product(schemas.TABLE_COLUMNS, reversed(subfolders)):
            candidate = f"{subfolder}/{self._stored_names.get(name, name)}"
            if storage.exists(self.path(candidate)):
                stored_names[name] = candidate
        options = (self._split_files, self._keep_times, self._compress)
        return Tables(self.spark, self.root, self.file_format, stored_names, *options)

    def with_wells(self, wells_df: DataFrame) -> "Tables":
        """Return a copy that uses ``wells_df`` instead of the stored plate feed."""
        tables = copy(self)
        tables.wells = wells_df
        return tables

    @cached_property
    def wells(self) -> DataFrame:
        """The plate feed: one row per well, with at most one error code."""
        return self.read(schemas.PLATE_FEED)

    @cached_property
    def samples(self) -> DataFrame:
        """The sample feed: one row per test, with a list of error codes."""
        return self.read(schemas.SAMPLE_FEED)

    @cached_property
    def arrivals(self) -> DataFrame:
        """Records of when plate feed rows were loaded into the database."""
        return self.read(schemas.PLATE_ARRIVALS)

    @cached_property
    def staged(self) -> DataFrame:
        """New and corrected wells staged for merging into the plate feed."""
        return self.read(schemas.STAGED_WELLS)

    @cached_property
    def deliveries(self) -> DataFrame:
        """CSV files delivered for either feed, one row per file."""
        return self.read(schemas.DELIVERIES)

    @cached_property
    def instruments(self) -> DataFrame:
        """Reference table of analysers, with the model and site of each."""
        return self.read(schemas.INSTRUMENTS)

    @cached_property
    def sites(self) -> DataFrame:
        """Reference table of laboratories."""
        return self.read(schemas.SITES)

    @cached_property
    def error_types(self) -> DataFrame:
        """Reference table of error codes for all suppliers."""
        return self.read(schemas.ERROR_TYPES)

    @cached_property
    def assays(self) -> DataFrame:
        """Reference table of assays and their classes."""
        return self.read(schemas.ASSAYS)
