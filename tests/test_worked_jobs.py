"""Test analysis and data quality jobs on small synthetic inputs against hand-computed results."""

import pytest

from labqc.plans.analysis.plates import summarise_plates
from labqc.schemas import ASSAYS, ERROR_TYPES, INSTRUMENTS, SAMPLE_FEED, SITES
from labqc.sources.tables import Tables
from tests.small_feeds import FEBRUARY, JANUARY, MONDAY, after, samples, wells
from tests.support import assert_same_rows, day, get_physical_plan


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def with_values(rows, **values):
    return [{**row, **values} for row in rows]


def make_rows_with_record_ids(*record_ids, **values):
    return [{"test_record_id": record_id, **values} for record_id in record_ids]


def make_rows_with_error_codes(*code_lists, when=MONDAY, instrument=7):
    common_fields = {"test_date": when, "instrument_id": instrument}
    return [{**common_fields, "error_code_list": codes} for codes in code_lists]


INSTRUMENT_MODELS = table(
    "instrument_id instrument_model",
    *[("1", "X50"), ("2", "X800"), ("3", "X800"), ("03", "Y400"), ("x", "Z100")],
)
SITES_WITH_DUPLICATE_ID = table(
    "supplier_site_id supplier_site_name", (1, "North"), (1, "Later name")
)
ERROR_TYPES_WITH_SHARED_CODE = table(
    "error_type_id supplier_id error_type_description",
    ("K", 2000, "Clot"),
    ("K", 1000, "Foam"),
)


def test_plate_summary_counts_distinct_ids_across_days_and_instruments(run):
    feed = [
        *make_rows_with_record_ids(
            "P|1", "P|01", "P|65", None, error_type_id="never failed"
        ),
        *wells(MONDAY, 2, code="b"),
        *with_values(
            wells(FEBRUARY, 1, code="B", instrument="B"), is_control_test=True
        ),
    ]
    assert_same_rows(
        run("plate_summary", feed),
        [
            ("P", None, 2, MONDAY, FEBRUARY, 2, 6, 4, 3, 1, ["B", "b"]),
            (None, None, 0, None, None, 0, 1, 0, 0, 0, []),
        ],
    )


def test_plates_are_summarised_in_one_scan(spark, example_dir):
    plan = get_physical_plan(summarise_plates(Tables(spark, example_dir).wells))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_adjacent_failures_require_three_consecutive_wells_with_same_code(run):
    positions = ["1", "02", "3", "3", "5", "6", "998", "999", "1000"]
    feed = make_rows_with_record_ids(
        *(f"P|{position}" for position in positions), error_type_id="K", error_count=1
    )
    feed += make_rows_with_record_ids("P|4", error_type_id="L", error_count=1)
    feed += make_rows_with_record_ids("P|7", error_type_id="K", error_count=0)
    assert_same_rows(run("adjacent_failed_wells", feed), [("P", "K", 1, 3, 3)])


def test_code_matrix_counts_first_nine_codes_once_per_sample(run):
    sample_rows = (
        make_rows_with_error_codes("a,a, a")
        + make_rows_with_error_codes("a", when=day("2023-12-31"))
        + make_rows_with_error_codes("a", when=None)
    )
    sample_rows += make_rows_with_error_codes(
        "a," * 9 + "tenth", when=day("2024-01-01")
    )
    assert_same_rows(
        run("code_month_matrix", [], **{SAMPLE_FEED: sample_rows}),
        [
            (None, 2023, "a", 1, *[0] * 10, 1, 2),
            (None, 2023, " a", 1, *[0] * 11, 1),
            (None, 2024, "a", 1, *[0] * 11, 1),
        ],
    )


def test_code_pair_lift_is_computed_over_failed_samples(run):
    result_df = run(
        "code_pairs",
        [],
        **{SAMPLE_FEED: make_rows_with_error_codes("b,B,b", "B,b", "B", "c", None)},
    )
    assert_same_rows(result_df, [("B", "b", 2, 3, 2, 2 / 3, 1.0, 4 / 3)])


def test_median_gap_averages_middle_values_for_even_count(run):
    sample_rows = [
        sample
        for days in (17, 0, 0, 1, 3, 7)
        for sample in make_rows_with_error_codes("a", when=after(days))
    ]
    assert_same_rows(
        run(
            "code_recurrence",
            [],
            **{SAMPLE_FEED: sample_rows + make_rows_with_error_codes("b")},
        ),
        [
            (7.0, "a", 5, MONDAY, after(17), 4.25, 3.0, 10),
            (7.0, "b", 1, MONDAY, MONDAY, None, None, None),
        ],
    )


def test_code_spread_orders_by_date_and_ignores_error_count(run):
    april = day("2023-04-01")
    occurrences = [
        (FEBRUARY, "A"),
        (FEBRUARY, "B"),
        (MONDAY, "A"),
        (april, "A"),
        (JANUARY, None),
    ]
    feed = with_values(
        table("test_date instrument_id", *occurrences), error_type_id="K"
    )
    months = [(JANUARY, 1, 1, 1), (FEBRUARY, 2, 1, 2), (april, 1, 0, 2)]
    assert_same_rows(
        run("code_spread", feed), [("K", *month, MONDAY) for month in months]
    )


def test_patient_failures_are_attributed_to_first_instrument_of_plate(run):
    controls = wells(MONDAY, 1, 1) + wells(MONDAY, 0, 1, plate="Q")
    patients = wells(MONDAY, 1, 3, instrument="B") + wells(MONDAY, 1, plate="R")
    feed = with_values(controls, is_control_test=True) + with_values(
        patients, is_patient_test=True
    )
    states = [
        ("failed", 1, 4, 1, 0.25),
        ("passed", 1, 0, 0, None),
        ("absent", 1, 1, 1, 1.0),
    ]
    assert_same_rows(
        run("control_failure_impact", feed), [("A", *state) for state in states]
    )


def test_rollup_depth_distinguishes_null_keys_from_subtotals(run):
    feed = wells(MONDAY, 1, 1, instrument="07") + wells(None, 0, 1, instrument=None)
    assert_same_rows(
        run("failure_rollup", feed, **{SAMPLE_FEED: samples(MONDAY, 1)}),
        [
            (0, None, None, None, None, 4, 2, 2, 0.5),
            *[(depth, None, None, None, None, 1, 0, 0, 0.0) for depth in (1, 2, 3)],
            *[(depth, 2023, None, None, None, 3, 2, 2, 2 / 3) for depth in (1, 2)],
            (3, 2023, None, 1, None, 3, 2, 2, 2 / 3),
            (4, 2023, None, 1, "plate", 2, 1, 1, 0.5),
            (4, 2023, None, 1, "sample", 1, 1, 1, 1.0),
            (4, None, None, None, "plate", 1, 0, 0, 0.0),
        ],
    )


def test_error_flag_counts_only_when_role_matches_and_not_excluded(run):
    rows = [
        {"is_control_test": True, "patient_test_error_flag": True},
        {"control_test_error_flag": True},
        {"patient_test_error_flag": True, "excluded_tests": True},
    ]
    feed = with_values(rows, is_patient_test=True, test_type_id=1, test_date=MONDAY)
    assays = table("test_type_id test_type_psm", (1, "VL"), (1, "EID"), (None, "Other"))
    assert_same_rows(
        run("patient_control_error_rates", feed, **{ASSAYS: assays, SAMPLE_FEED: [{}]}),
        [
            ("plate", "VL", None, JANUARY, 1, 2, 1, 0.5, 1, 0, 0.0),
            ("sample", None, None, None, 0, 0, 0, None, 0, 0, None),
        ],
    )


def test_trend_lags_by_calendar_month_and_resets_year_to_date_rate(run):
    december = day("2023-12-01")
    new_year = day("2024-01-01")
    feed = wells(MONDAY, 1) + wells(december, 0, 2) + wells(new_year, 1)
    assert_same_rows(
        run("site_monthly_trend", feed, **{SAMPLE_FEED: samples(MONDAY, 0, 1)}),
        [
            (1, JANUARY, 2, 1, 0.5, None, None, 0.5),
            (1, december, 2, 0, 0.0, None, None, 0.25),
            (1, new_year, 1, 1, 1.0, 0.0, 0.5, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("passed", "expected", "above"), [(12, 1.0, False), (13, 16 / 17, True)]
)
def test_site_is_flagged_only_when_strictly_above_upper_limit(
    run, passed, expected, above
):
    feed = wells(MONDAY, 4) + wells(MONDAY, 0, passed, instrument="B")
    feed += wells(FEBRUARY, 9, instrument="B")
    assert_same_rows(
        run("site_peer_comparison", feed).filter("supplier_site_id = 1"),
        [(1, 4, 4, expected, 4 / expected, expected + 3 * expected**0.5, above)],
    )


def test_site_error_rates_count_plate_in_every_active_month(run):
    feed = (
        wells(MONDAY, 2, code="K") + wells(FEBRUARY, 1) + wells(MONDAY, 0, 1, plate="Q")
    )
    feed += wells(MONDAY, 0, 1, plate="R", instrument="B")
    assert_same_rows(
        run("site_plate_error_rates", feed, **{SITES: SITES_WITH_DUPLICATE_ID}),
        [
            (1, "North", JANUARY, "K", 1, 2, 50.0),
            (1, "North", FEBRUARY, None, 1, 1, 100.0),
        ],
    )


def test_relative_risk_is_null_when_no_other_position_fails(run):
    feed = wells(MONDAY, 1, 1) + make_rows_with_record_ids("Q|01", instrument_id="B")
    feed += make_rows_with_record_ids("Q|1000", instrument_id="B", error_count=1)
    expected = [("ORLA", 1, 2, 1, 0.5, None), ("ORLA", 2, 1, 0, 0.0, 0.0)]
    assert_same_rows(run("well_position_failures", feed), expected)


def test_instrument_join_key_is_string_for_wells_and_numeric_for_samples(run):
    entries = [
        (1, "0101", 101.0),
        (2, " 1e3 ", 1000.0),
        (3, "12F", None),
        (4, "A", None),
    ]
    instruments = with_values(
        [{"instrument_id": text} for _, text, _ in entries], instrument_model="m®"
    )
    sample_rows = [{"instrument_id": number} for number in (101, 101, 1000, None)]
    feed = [{"instrument_id": "A"}, {"instrument_id": "101"}]
    active = [("plate", *entries[3]), *(("sample", *entry) for entry in entries)]
    assert_same_rows(
        run(
            "active_instruments",
            feed,
            **{INSTRUMENTS: instruments, SAMPLE_FEED: sample_rows},
        ),
        [(*row, "M®", None) for row in active],
    )


def test_empty_items_count_towards_nine_code_limit(run):
    sample_rows = make_rows_with_error_codes(
        "A, a", " a", "," * 8 + "A", "," * 9 + "A", "a" + "," * 9 + "A"
    )
    assert_same_rows(
        run("code_list_losses", [], **{SAMPLE_FEED: sample_rows}), [("A", 5, 2, 2, 1)]
    )


def test_profile_breaks_numeric_frequency_ties_lexicographically(run):
    sample_rows = [{"instrument_id": number} for number in (9, 9, 10, 10, None)]
    profile_df = run("feed_profile", [], **{SAMPLE_FEED: sample_rows})
    assert_same_rows(
        profile_df.filter("column_name = 'instrument_id'").drop("column_name"),
        [("plate", 0, 0, 0, None, 0), ("sample", 5, 1, 2, "10", 2)],
    )


def test_row_can_have_multiple_flag_conflicts_unless_incomplete(run):
    role_columns = "is_patient_test is_control_test"
    feed = table(
        f"{role_columns} patient_test_error_flag control_test_error_flag error_count",
        (True, False, True, False, 1),
        (True, True, False, False, 1),
        (False, True, True, False, None),
        (False, False, False, True, 0),
        (True, True, None, False, 1),
    )
    assert_same_rows(
        run("flag_conflicts", feed), [("plate", None, None, 5, 1, 2, 2, 1, 2)]
    )


def test_model_filter_audit_reports_fan_out_from_duplicate_instruments(run):
    sample_rows = [
        sample
        for number in (1, 2, 3, 4, None)
        for sample in samples(MONDAY, 1, 1, number)
    ]
    assert_same_rows(
        run(
            "model_filter_audit",
            [],
            **{INSTRUMENTS: INSTRUMENT_MODELS, SAMPLE_FEED: sample_rows},
        ),
        [
            (1.0, 2, 1, 1, 0, "other_model", 0),
            (2.0, 2, 1, 1, 1, "kept", 2),
            (3.0, 2, 1, 2, 2, "multiplied", 4),
            (4.0, 2, 1, 0, 0, "unregistered", 0),
            (None, 2, 1, 1, 1, "kept", 2),
        ],
    )


def test_observed_codes_include_empty_string_and_null(run):
    sample_rows = make_rows_with_error_codes(
        "a" + "," * 9 + "tenth", None, instrument=2
    ) + make_rows_with_error_codes("b", instrument=1)
    entries = [(code, 1000) for code in ("a", "a", "b", "tenth", None, "")]
    error_types = table("error_type_id supplier_id", *entries, ("a", 2000))
    tables = {
        INSTRUMENTS: INSTRUMENT_MODELS,
        SAMPLE_FEED: sample_rows,
        ERROR_TYPES: error_types,
    }
    observed_df = run("observed_error_types", [], **tables).select(
        "src_row", "error_type_id"
    )
    assert_same_rows(observed_df, [(1, "a"), (2, "a"), (5, None), (6, "")])


def test_reconciliation_applies_separate_inclusion_rule_per_report(run):
    coded_wells = wells(MONDAY, 1, 1, code="K")
    feed = with_values(coded_wells, test_type_id=1) + with_values(
        coded_wells, test_type_id=2
    )
    assays = table("test_type_id test_type_psm", (1, "VL"), (1, "EID"), (2, "vl"))
    tables = {
        ASSAYS: assays,
        SITES: SITES_WITH_DUPLICATE_ID,
        ERROR_TYPES: ERROR_TYPES_WITH_SHARED_CODE,
    }
    result_df = run("plate_report_reconciliation", feed, **tables)
    assert_same_rows(result_df, [("01-2023", None, 4, 1, 1, 1, 1, 16)])


def test_non_numeric_ids_count_as_duplicate_null_keys(run):
    sample_rows = samples(MONDAY, 3, instrument=None)
    tables = {
        SAMPLE_FEED: sample_rows,
        SITES: SITES_WITH_DUPLICATE_ID[:1] * 3,
        ERROR_TYPES: ERROR_TYPES_WITH_SHARED_CODE,
    }
    assert_same_rows(
        run("repeated_lookup_keys", [], **tables),
        [
            ("instrument_number", None, 2, 2, 3, 3),
            ("site", "1", 3, 1, 2, 4),
            ("error_type", "K", 2, 2, 0, 0),
        ],
    )


def test_duplicate_well_comparison_is_null_safe(run):
    feed = make_rows_with_record_ids("P|2", "P|02", "P|2", error_count=1)
    feed += make_rows_with_record_ids("P|2", "Q|1", "Q|1", None, None, country_code="X")
    assert_same_rows(
        run("repeated_wells", feed),
        [("P|2", 3, 2, 1, 4, ["country_code", "error_count"]), ("Q|1", 2, 1, 5, 6, [])],
    )


def test_unmatched_keys_are_evaluated_per_feed(run):
    sample_rows = make_rows_with_error_codes("K,K") + make_rows_with_error_codes(
        None, instrument=31122977
    )
    tables = {
        SAMPLE_FEED: sample_rows,
        SITES: SITES_WITH_DUPLICATE_ID,
        ERROR_TYPES: ERROR_TYPES_WITH_SHARED_CODE[:1],
    }
    assert_same_rows(
        run("unmatched_keys", wells(MONDAY, 2, code="K", instrument="7"), **tables),
        [
            ("plate_instrument", "7", 2, 1),
            ("sample_code", "K", 1, 1),
            ("sample_instrument", "31122977", 1, 2),
            ("instrument_site", "2", 1, 2),
        ],
    )


def test_first_row_per_plate_is_selected_even_with_null_date(run):
    rows = [(9, "P|1", JANUARY), (3, "P|02", None), (4, "P|1|2", FEBRUARY)]
    feed = table(
        "src_row test_record_id test_date",
        *rows,
        (5, None, FEBRUARY),
        (6, None, JANUARY),
    )
    assert_same_rows(
        run("first_row_per_plate", feed).drop("instrument_id", "country_code"),
        [
            ("P", 3, "02", None, None),
            ("P|1", 4, "2", FEBRUARY, "02-2023"),
            (None, 5, None, FEBRUARY, "02-2023"),
        ],
    )


def test_shared_code_description_is_resolved_per_feed(run):
    tables = {
        SAMPLE_FEED: make_rows_with_error_codes("K,K", when=None),
        SITES: SITES_WITH_DUPLICATE_ID,
        ERROR_TYPES: ERROR_TYPES_WITH_SHARED_CODE,
    }
    assert_same_rows(
        run(
            "unified_error_events",
            wells(MONDAY, 0, 1, code="K") + wells(MONDAY, 1),
            **tables,
        ),
        [
            (
                "plate",
                1,
                "K",
                "Clot",
                "A",
                "ORLA",
                1,
                "North",
                None,
                None,
                MONDAY,
                JANUARY,
            ),
            ("sample", 1, "K", "Foam", "7", "VEX", 1, "North", None, None, None, None),
        ],
    )
