"""Small synthetic test tables consisting mostly of edge cases."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from labqc import schemas
from labqc.schemas import FEED_COLUMNS, ROLE_FLAGS

INSTRUMENTS = [
    ("A1", "Orla® 200", 10),
    ("A1", "ORLA 200", 10),
    ("A1", "Orla® 200", 20),
    ("A2", "Évo ® m", 20),
    ("A3", None, None),
    ("A4", "Vex 410®0", 99),
    (None, "Loan 100", 30),
    ("0101", "Kestrel® 6100", 10),
    ("101", "kestrel 6100", 30),
    (" 102 ", "Kestrel® 8100", None),
    ("1.03e2", "Duo/TQ", 20),
    ("104.5", "Vex 410®0", 40),
    ("31122977", "Kestrel 6100", 40),
    ("12F", "Kestrel 8100", 20),
    ("1_0", "Duo/TQ", 20),
]
SITES = [
    (10, "North Lab"),
    (10, "North  Lab, annex"),
    (20, 'South "Lab"'),
    (30, "North Lab"),
    (40, None),
    (None, "Unplaced"),
    (None, "Unplaced"),
]
ASSAYS = [
    (1, "VL"),
    (1, "EID/VL"),
    (2, "EID"),
    (3, "vl"),
    (4, None),
    (None, "VL"),
    (5, "TB"),
] * 2
ERROR_TYPES = [
    ("0412", 2000, "SEAL", 'Seal "open",\nsee notes'),
    ("412", 2000, "LAMP", None),
    ("412", 1000, "LAMP", "Lamp dim"),
    ("K1", 1000, "TIP", "Tip blocked"),
    ("K1", 1000, "TIP2", "Tip bent"),
    ("K2", None, None, "Of no supplier"),
    ("6282.36", 1000, "VOL", "Old text"),
    ("", 1000, "BLANK", "Empty code"),
    (None, 1000, "NONE", "Nothing flagged"),
    (None, 2000, "NONE", None),
]

PLATES = [f"P{n}" for n in range(60)] + [
    "",
    "p1",
    "P1|B",
    "P1|2",
    'R "é",\nx',
    " P2 ",
    "NA",
    "😀",
]
EDGE_CASE_WELL_SUFFIXES = [
    "|02",
    "|٣",
    "|A1",
    "",
    "|",
    "|0",
    "|64",
    "|999",
    "|1000",
    "|7\n",
    "|" + "9" * 25,
]
WELL_INSTRUMENTS = ["A1", "A1", "A2", "A3", "A4", "a1", "unknown", "", None]
WELL_CODES = ["0412", "0412", "412", "K1", "Zed", "", "😀", "￮", None]
SAMPLE_INSTRUMENTS = [101.0, 101.0, 102.0, 103.0, 104.5, 31122977.0, 12.0, 10.0, None]
CODE_LIST_ITEMS = [
    "K1",
    "K1",
    "K2",
    "k1",
    " K1",
    "412",
    "0412",
    "6282.36",
    "",
    " ",
    "NA",
    "é",
    "😀",
    "￮",
]
COUNTRIES = ["XA", "XA", "XA", "XB", "xa", "", None]
FLAGS = [True, True, False, False, False, None]
VALID_DATES = ["2023-01-05", "2023/1/5", "20240229"]
INVALID_DATES = [
    "",
    "NA",
    " NA ",
    "pending",
    "2023-02-30",
    "05/01/2023",
    "2023-1/5",
    "2023115",
    None,
]
DATE_WINDOW_STARTS = [
    date(2022, 12, 20),
    date(2023, 1, 25),
    date(2023, 2, 8),
    date(2024, 1, 28),
]
EMPTY_FILE_CONTENTS = [None, "", "\ufeff", "\n\n"]
CELL_VALUES_BY_TYPE = {
    "string": [
        "0412",
        " x ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "a\r\n\r\nb",
        "123,456",
        "\tt",
        "®",
    ],
    "bigint": [
        "1",
        "+2",
        "-3",
        "007",
        " 4 ",
        "1.0",
        "1e2",
        "٣",
        str(2**63),
        str(-(2**63)),
    ],
    "double": [
        "101",
        "1.5",
        ".5",
        "5.",
        "-7E3",
        "12F",
        "1d",
        "1_0",
        "NaN",
        "Infinity",
        "0x10",
    ],
    "date": [*VALID_DATES, "20230229", "2023-1-5 10:00:00", "2023", "1/2/23"],
    "boolean": ["true", "FALSE", "T", "f", "1", "0", " True ", "yes", "2"],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate every standard table, with rows in random order and one heavily skewed plate."""
    rng = random.Random(seed)
    wells = _wells(rng)
    tables = {
        schemas.PLATE_FEED: _assign_row_order(rng, wells),
        schemas.SAMPLE_FEED: _assign_row_order(
            rng, [_generate_sample(rng) for _ in range(900)]
        ),
        schemas.STAGED_WELLS: _generate_staged_wells(rng, wells),
        schemas.DELIVERIES: _generate_deliveries(rng),
        schemas.INSTRUMENTS: _build_lookup(schemas.INSTRUMENTS, INSTRUMENTS),
        schemas.SITES: _build_lookup(schemas.SITES, SITES),
        schemas.ASSAYS: _build_lookup(schemas.ASSAYS, ASSAYS),
        schemas.ERROR_TYPES: _build_lookup(schemas.ERROR_TYPES, ERROR_TYPES),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return {
        **tables,
        schemas.PLATE_ARRIVALS: _generate_arrivals(rng, tables[schemas.PLATE_FEED]),
    }


def _generate_arrivals(rng: random.Random, wells: list[dict]) -> list[dict]:
    """Generate zero or more arrivals per well, including month boundaries and orphan records."""
    timestamps = [
        None,
        datetime(2022, 5, 1),
        datetime(2023, 3, 1),
        datetime(2024, 6, 30, 23, 59),
    ]
    row_ids = rng.choices(
        [well["src_row"] for well in wells] + [2**62], k=2 * len(wells)
    )
    return [
        {"src_row": row_id, "arrived_at": rng.choice(timestamps)} for row_id in row_ids
    ]


def _build_lookup(table: str, entries: list[tuple]) -> list[dict]:
    columns = schemas.TABLE_COLUMNS[table]
    return [
        dict(zip(columns, (3 * n, *entry), strict=True))
        for n, entry in enumerate(entries)
    ]


def _assign_row_order(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign increasing ``src_row`` values from a negative start, in steps of 1 to 2**41."""
    row_id, numbered_rows = -(2**43), []
    for row in rows:
        row_id += rng.choices([1, 101, 2**17, 2**41], [50, 40, 9, 1])[0]
        numbered_rows.append({"src_row": row_id, **row})
    return numbered_rows


def _generate_date(rng: random.Random) -> date:
    return rng.choice(DATE_WINDOW_STARTS) + timedelta(rng.randrange(14))


def _generate_common_fields(rng: random.Random, exclusion_column: str) -> dict:
    flags = {name: rng.choice(FLAGS) for name in (*ROLE_FLAGS, exclusion_column)}
    assay_id = rng.choice([1, 1, 2, 3, 4, 5, 77, None])
    return {"country_code": rng.choice(COUNTRIES), "test_type_id": assay_id, **flags}


def _generate_well(
    rng: random.Random, record_id: str | None, defaults: dict, failure_rate: float
) -> dict:
    failed = rng.random() < failure_rate
    well = {
        "test_record_id": record_id,
        "instrument_id": rng.choice(WELL_INSTRUMENTS),
        "error_type_id": rng.choice(WELL_CODES),
        "error_count": rng.choice([1, 1, 3] if failed else [0, 0, 0, -1, None]),
        "test_date": rng.choice([_generate_date(rng), _generate_date(rng), None]),
        **_generate_common_fields(rng, "excluded_tests"),
    }
    well.update({name: value for name, value in defaults.items() if rng.random() < 0.9})
    if not failed and rng.random() < 0.9:
        well["error_type_id"] = None
    return well


def _wells(rng: random.Random) -> list[dict]:
    wells = []
    for plate in PLATES:
        defaults = {
            "instrument_id": rng.choice(WELL_INSTRUMENTS),
            "test_date": _generate_date(rng),
            "error_type_id": rng.choice(WELL_CODES),
        }
        failure_rate = rng.choice([0, 0, 0.1, 0.8])
        suffixes = [f"|{n}" for n in range(1, rng.randrange(2, 16))] + rng.sample(
            EDGE_CASE_WELL_SUFFIXES, 2
        )
        wells += [
            _generate_well(rng, plate + suffix, defaults, failure_rate)
            for suffix in suffixes
        ]
    duplicates = rng.sample(wells, 60)
    reruns = [
        _generate_well(rng, well["test_record_id"], {}, 0.4)
        for well in rng.sample(wells, 150)
    ]
    hot_key_wells = [
        _generate_well(rng, rng.choice([None, "HOT|1"]), {}, 0.1) for _ in range(500)
    ]
    return wells + duplicates + reruns + hot_key_wells


def _generate_sample(rng: random.Random) -> dict:
    codes = rng.choices(CODE_LIST_ITEMS, k=rng.choice([0, 0, 0, 1, 1, 2, 3, 9, 10, 25]))
    return {
        "instrument_id": rng.choice(SAMPLE_INSTRUMENTS),
        "error_code_list": ",".join(codes) if codes else None,
        "test_date": _generate_date(rng) if rng.random() < 0.9 else None,
        **_generate_common_fields(rng, "excluded_test"),
    }


def _generate_staged_wells(rng: random.Random, wells: list[dict]) -> list[dict]:
    record_ids = [well["test_record_id"] for well in rng.sample(wells, 80)]
    record_ids += [
        f"{plate}|{n}" for plate in ("NEW", "P3", "NEWER") for n in (1, 40, 41)
    ]
    staged = []
    for stage_id in range(400):
        test_date = _generate_date(rng) + timedelta(rng.choice([0, 0, 0, 200]))
        unpadded = f"{test_date.year}/{test_date.month}/{test_date.day}"
        date_variants = [
            f"{test_date}",
            f" {test_date} ",
            f"{test_date:%Y%m%d}",
            unpadded,
        ]
        raw_date = rng.choice(
            [*date_variants, f"{test_date} 10:00:00", rng.choice(INVALID_DATES)]
        )
        well = _generate_well(
            rng, rng.choice(record_ids), {"error_count": 1, "error_type_id": "412"}, 0.6
        )
        loaded_at = datetime(2024, 3, 10, 2, 30) + timedelta(hours=rng.randrange(12))
        staged.append(
            {
                **well,
                "stage_id": 7 * stage_id,
                "loaded_at": loaded_at,
                "test_date": raw_date,
            }
        )
    return staged + rng.choices(staged, k=40)


def _generate_csv_file(rng: random.Random, table: str, num_records: int) -> str:
    columns = [
        *FEED_COLUMNS[table].items(),
        *rng.choice([[], [], [("remark, if any", "string")]]),
    ]
    rng.shuffle(columns)
    header = [rng.choice([name, name, f" {name} "]) for name, _ in columns]
    if num_records < 100 and rng.random() < 0.2:
        header[0] = header[0].upper()
    value_pools = [
        [*rng.sample(CELL_VALUES_BY_TYPE[dtype], rng.choice([1, 4])), "", "NA"]
        for _, dtype in columns
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(num_records):
        cells = [rng.choice(pool) for pool in value_pools]
        writer.writerow(
            rng.choice([cells] * 7 + [cells[:3], [*cells, "more"], [], [""], [" "]])
        )
    content = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    return rng.choice([content, content.rstrip("\r\n")])


def _generate_deliveries(rng: random.Random) -> list[dict]:
    files = [
        (table, _generate_csv_file(rng, table, num_records))
        for table in FEED_COLUMNS
        for num_records in (0, 0, 1, 1, 2, 5, 5, 9, 20, 20, 40, 1200)
    ]
    files += [
        (table, content) for table in FEED_COLUMNS for content in EMPTY_FILE_CONTENTS
    ]
    files += [
        ("stock", files[3][1]),
        ("stock", None),
        (schemas.SAMPLE_FEED, files[3][1]),
    ]
    files += rng.choices(files, k=15)
    delivered_at = datetime(2024, 1, 1)
    return [
        {
            "file_id": 5 * n,
            "table_name": table,
            "delivered_at": delivered_at,
            "content": content,
        }
        for n, (table, content) in enumerate(files)
    ]
