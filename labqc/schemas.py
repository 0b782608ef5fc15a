"""Names and schemas of the input tables.

Schemas are always explicit: inference would turn the code ``0412`` into 412 and the list
``123,456`` into a single number.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from labqc.errors import InputError

PLATE_FEED = "test_activity_plate"
SAMPLE_FEED = "test_activity_sample"
PLATE_ARRIVALS = "plate_arrivals"
STAGED_WELLS = "staged_wells"
DELIVERIES = "csv_files"
INSTRUMENTS = "instrument_master"
SITES = "site"
ERROR_TYPES = "error_type"
ASSAYS = "test_type"

# A row's position in its export: unique and increasing, but not consecutive. Spark tables are
# unordered, so any logic that depends on "the first row" orders by this column.
ROW_ORDER = "src_row"

ROLE_FLAGS = (
    "is_patient_test",
    "is_control_test",
    "patient_test_error_flag",
    "control_test_error_flag",
)

WELL_COLUMNS = {
    "test_record_id": "string",
    "instrument_id": "string",
    "country_code": "string",
    "test_type_id": "bigint",
    "error_type_id": "string",
    "error_count": "bigint",
    "test_date": "date",
    **dict.fromkeys(ROLE_FLAGS, "boolean"),
    "excluded_tests": "boolean",
}

SAMPLE_COLUMNS = {
    "instrument_id": "double",
    "error_code_list": "string",
    "country_code": "string",
    "test_type_id": "bigint",
    "test_date": "date",
    **dict.fromkeys(ROLE_FLAGS, "boolean"),
    "excluded_test": "boolean",
}

FEED_COLUMNS = {PLATE_FEED: WELL_COLUMNS, SAMPLE_FEED: SAMPLE_COLUMNS}

TABLE_COLUMNS = {
    PLATE_FEED: {ROW_ORDER: "bigint", **WELL_COLUMNS},
    SAMPLE_FEED: {ROW_ORDER: "bigint", **SAMPLE_COLUMNS},
    STAGED_WELLS: {
        "stage_id": "bigint",
        "loaded_at": "timestamp_ntz",
        **WELL_COLUMNS,
        "test_date": "string",
    },
    PLATE_ARRIVALS: {ROW_ORDER: "bigint", "arrived_at": "timestamp_ntz"},
    DELIVERIES: {
        "file_id": "bigint",
        "table_name": "string",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    INSTRUMENTS: {
        ROW_ORDER: "bigint",
        "instrument_id": "string",
        "instrument_model": "string",
        "supplier_site_id": "bigint",
    },
    SITES: {
        ROW_ORDER: "bigint",
        "supplier_site_id": "bigint",
        "supplier_site_name": "string",
    },
    ERROR_TYPES: {
        ROW_ORDER: "bigint",
        "error_type_id": "string",
        "supplier_id": "bigint",
        "error_type_name": "string",
        "error_type_description": "string",
    },
    ASSAYS: {ROW_ORDER: "bigint", "test_type_id": "bigint", "test_type_psm": "string"},
}

# Dates from sample analysers may include a time component, which is invalid in any other table.
TABLES_WITH_TIMED_DATES = frozenset({SAMPLE_FEED})


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def table_ddl(table_name: str) -> str:
    """Return the DDL schema string of a standard input table."""
    return ddl(TABLE_COLUMNS[table_name])


def require_columns(
    df: DataFrame, table_name: str, columns: Iterable[str]
) -> DataFrame:
    """Select ``columns`` from ``df``, or raise ``InputError`` listing the missing columns."""
    columns = list(columns)
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(
            f"table {table_name} lacks the needed column(s): {', '.join(missing)}"
        )
    return df.select(*columns)
