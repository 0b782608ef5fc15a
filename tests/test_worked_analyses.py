"""Test analysis functions on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

from labqc import schemas
from labqc.plans.analysis.fleet import (
    estimate_survival_curves,
    build_survival_intervals,
)
from labqc.plans.analysis.retests import measure_yield
from labqc.plans.corrections.history import classify_corrections
from labqc.plans.quality.arrival import compute_monthly_completeness
from labqc.plans.quality.keys import find_misspelt_keys
from tests.support import assert_same_rows, make_dataframe

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def make_well(record_id, test_date, error_count=0, **values):
    keys = {"test_record_id": record_id, "instrument_id": "A", "test_date": test_date}
    return {**keys, "error_count": error_count, **values}


def test_censored_interval_is_at_risk_only_while_observed(spark):
    # Intervals of 2 and 3 active days end in failure; a third is right-censored at 2 days.
    failures = [0, 1, 0, 0, 1, 0, 0]
    wells = [
        make_well("P|1", date(2023, 1, 1 + 4 * n), count)
        for n, count in enumerate(failures)
    ] * 5
    intervals_df = build_survival_intervals(
        make_dataframe(spark, schemas.PLATE_FEED, wells)
    )
    curve_df = estimate_survival_curves(
        intervals_df, make_dataframe(spark, schemas.INSTRUMENTS, [])
    )
    result_df = curve_df.select("active_days", "at_risk", "bad_days", "survival")
    assert_same_rows(result_df, [(2, 3, 1, 2 / 3), (3, 1, 1, 0.0)])


def test_yield_groups_by_first_attempt_and_uses_last_outcome(spark):
    wells = [
        make_well("recovered|1", FEBRUARY),
        make_well("recovered|1", JANUARY, 1),
        make_well("resent as passed|1", JANUARY, 1),
        make_well("resent as passed|1", JANUARY),
        make_well("lost|1", JANUARY, 1),
        make_well("passed|1", JANUARY),
        make_well(None, JANUARY, 1),
    ]
    instruments_df = make_dataframe(
        spark, schemas.INSTRUMENTS, [{"instrument_id": "A", "supplier_site_id": 7}]
    )
    yields_df = measure_yield(
        make_dataframe(spark, schemas.PLATE_FEED, wells), instruments_df
    )
    assert_same_rows(yields_df, [(7, JANUARY, 4, 2, 1, 1, 0.5, 0.75)])


def test_monthly_completeness_increases_as_late_wells_arrive(spark):
    wells = [
        *[make_well("P|1", JANUARY)] * 3,
        make_well("Q|1", FEBRUARY),
        make_well("P|2", JANUARY, 1),
    ]
    assert_same_rows(
        compute_monthly_completeness(make_dataframe(spark, schemas.PLATE_FEED, wells)),
        [
            (JANUARY, 0, 3, 0, 0.75, 0.0),
            (JANUARY, 1, 1, 1, 1.0, 0.25),
            (FEBRUARY, 0, 1, 0, 1.0, 0.0),
        ],
    )


def test_corrections_are_classified_by_highest_priority_change(spark):
    changes = {
        "failure_withdrawn": ({"error_count": 1, "error_type_id": "X"}, {}),
        "failure_added": ({}, {"error_count": 2}),
        "code_changed": ({}, {"error_type_id": "X", "test_date": "2023-02-01"}),
        "date_changed": ({}, {"test_date": "2023-02-01"}),
        "other_change": ({}, {"country_code": "XA"}),
        "no_change": ({}, {}),
    }
    wells = [{**make_well(kind, JANUARY), **old} for kind, (old, _) in changes.items()]
    corrections = [
        {**make_well(kind, "2023/1/1"), **new} for kind, (_, new) in changes.items()
    ]
    staged_rows = [
        {**row, "stage_id": n, "loaded_at": datetime(2024, 1, 1)}
        for n, row in enumerate([*corrections, make_well("new_well", "20230101")])
    ]
    classified_df = classify_corrections(
        make_dataframe(spark, schemas.PLATE_FEED, wells),
        make_dataframe(spark, schemas.STAGED_WELLS, staged_rows),
    )
    expected = [(kind, kind) for kind in [*changes, "new_well"]]
    assert_same_rows(classified_df.select("test_record_id", "kind"), expected)


def test_misspelt_keys_report_ambiguous_matches(spark):
    def make_codes_df(table, *codes):
        return make_dataframe(spark, table, [{"error_type_id": code} for code in codes])

    error_types_df = make_codes_df(schemas.ERROR_TYPES, "0412", "412", "K-1", "?")
    wells_df = make_codes_df(
        schemas.PLATE_FEED, "412", "00412", " k1", " k1", "K2", "!", None
    )
    suggestions_df = find_misspelt_keys(wells_df, error_types_df, "error_type_id")
    assert_same_rows(suggestions_df, [("00412", "0412", 2, 1), (" k1", "K-1", 1, 2)])
