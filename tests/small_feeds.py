"""Synthetic well, sample and instrument rows for tests with hand-computed expected results."""

from datetime import timedelta

from tests.support import day

MONDAY = day("2023-01-02")
JANUARY = day("2023-01-01")
FEBRUARY = day("2023-02-01")
INSTRUMENT_ROWS = [
    {"instrument_id": "A", "instrument_model": "orla®", "supplier_site_id": 1},
    {"instrument_id": "B", "instrument_model": "ORLA", "supplier_site_id": 2},
    {"instrument_id": "07", "instrument_model": "Vex", "supplier_site_id": 1},
]


def after(days=0, weeks=0):
    return MONDAY + timedelta(days=days, weeks=weeks)


def wells(when, failed=0, passed=0, code=None, plate="P", instrument="A", country=None):
    """Build the well rows for one plate, with failed wells before passed wells."""
    base_row = {"test_date": when, "instrument_id": instrument, "country_code": country}
    return [
        {
            **base_row,
            "test_record_id": f"{plate}|{n}",
            "error_count": count,
            "error_type_id": code,
        }
        for n, count in enumerate([1] * failed + [0] * passed, start=1)
    ]


def samples(when, failed=0, passed=0, instrument=7, country=None):
    base_row = {"test_date": when, "instrument_id": instrument, "country_code": country}
    return [
        {**base_row, "error_code_list": codes}
        for codes in [""] * failed + [None] * passed
    ]
