"""Helpers for building small tables and comparing results."""

import csv
import math
import uuid
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from datetime import date
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from labqc.schemas import ROW_ORDER, TABLE_COLUMNS, table_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

day = date.fromisoformat


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the standard schema for ``table``.

    Omitted columns are null, and ``src_row`` defaults to the 1-based row number.
    """
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in TABLE_COLUMNS[table].items()
    )
    numbered_rows = [
        {ROW_ORDER: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the same schema and defaults as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table, rows), table_ddl(table))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every standard table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as Python dicts for the brute-force reference implementations."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_csv_records(csv_dir: Path) -> list[dict]:
    """Read all CSV files in ``csv_dir`` in filename order, without Spark."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, counting duplicates and comparing doubles to nine digits."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or _rows_are_close(
            row, expected_row
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each standard table in ``data_dir``."""
    conn = duckdb.connect()
    for table in TABLE_COLUMNS:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return conn


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert the schema and rows match DuckDB's result for ``sql`` over the same tables."""
    with connect_duckdb(data_dir) as conn:
        cursor = conn.execute(sql)
        columns = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
        assert result.dtypes == [
            (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
        ]
        assert_same_rows(result, cursor.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if ``df`` has been collected, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)


def inject_failures(
    func: Callable, on_calls: Container[int], afterwards: bool = False
) -> Callable:
    """Wrap ``func`` to raise ``OSError`` on the 1-based call numbers in ``on_calls``.

    The error is raised before ``func`` runs, or after it if ``afterwards`` is set.
    """
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) not in on_calls:
            return func(*args, **kwargs)
        if afterwards:
            func(*args, **kwargs)
        raise OSError("outage made up for the test")

    return wrapper


def _row_sort_key(row: tuple) -> str:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(
        (
            non_floats,
            [f"{value:.9g}" if isinstance(value, float) else "" for value in row],
        )
    )


def _rows_are_close(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
