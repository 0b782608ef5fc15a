"""A synthetic example dataset, small enough to compute the expected reports by hand."""

from labqc import schemas
from tests.support import day


def _rows_to_dicts(table, rows):
    columns = [
        column for column in schemas.TABLE_COLUMNS[table] if column != schemas.ROW_ORDER
    ]
    return [dict(zip(columns, row, strict=False)) for row in rows]


_ROWS = {
    schemas.INSTRUMENTS: [
        ("A1", "q2000®", 10),
        ("A2", "Telmo® m", 20),
        ("0101", "orca® 6100", 10),
        ("102", "orca® 8100", 30),
        ("103", "DUO/TQ", 20),
        ("104", "orca® 4100", 20),
    ],
    schemas.SITES: [(10, "North Lab"), (20, "South Lab")],
    schemas.ASSAYS: [(1, "VL"), (2, "EID"), (3, "EID/VL"), (4, "TB")],
    schemas.ERROR_TYPES: [
        ("4457", 2000, "IC", "Control failed,\nrun again"),
        ("3153", 2000, "LIQ", "Low liquid"),
        ("3153", 1000, "CLOT", "Clot found"),
        ("U06T", 1000, "PIP", "Pipetting anomaly"),
        ("U06T", 1000, "PIP2", "Another text"),
        ("6282.36", 1000, "VOL", "Old text"),
    ],
    schemas.PLATE_FEED: [
        ("P1|1", "A1", "KE", 1, "4457", 1, day("2023-01-05")),
        ("P1|02", "A1", "KE", 2, "4457", 2, day("2023-01-05")),
        ("P1|3", "A1", "KE", 1, None, 0, day("2023-01-05")),
        ("P2|1", "A2", "UG", 3, "3153", 1, day("2023-01-31")),
        ("P2|2", "A2", "UG", 1, "4457", 1, day("2023-02-01")),
        ("P3|X|7", "A2", "UG", 4, "4457", 1, day("2023-02-10")),
        ("P4", "A9", "KE", 1, "9999", 0, day("2023-01-20")),
        ("P1|4", "A1", "KE", 1, None, 1, day("2023-03-01")),
        (None, "A1", "KE", 1, "4457", 1, None),
        ("P5|1", "A1", "KE", 1, None, None, day("2023-01-09")),
        ("P5|2", "A1", "KE", 1, None, 0, day("2022-12-30")),
    ],
    schemas.SAMPLE_FEED: [
        (101, None, "KE", 1, day("2023-01-05")),
        (103, "U06T", "UG", 1, day("2023-01-06")),
        (101, "U06T,3153,U06T", "KE", 2, day("2023-01-31")),
        (102, "6282.36, U06T,,4457", "TZ", 4, day("2023-02-01")),
        (999, "U06T", "KE", 1, day("2023-02-02")),
        (101, "X,X,X,X,X,X,X,X,Y,Z", "KE", 1, day("2023-02-28")),
        (None, "3153", "KE", 1, day("2023-03-01")),
    ],
}
EXAMPLE_TABLES = {name: _rows_to_dicts(name, rows) for name, rows in _ROWS.items()}
