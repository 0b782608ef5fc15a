"""Test threshold boundaries and tie-breaking on synthetic rows against hand-computed results."""

from datetime import date, datetime

from labqc import schemas
from tests.small_feeds import (
    FEBRUARY,
    JANUARY,
    MONDAY,
    INSTRUMENT_ROWS,
    after,
    samples,
    wells,
)
from tests.support import assert_same_rows, day


def staged(stage_id, record_id, hour=0, **values):
    keys = {"stage_id": stage_id, "test_record_id": record_id, "instrument_id": "A"}
    return {
        **keys,
        "loaded_at": datetime(2024, 1, 1, hour),
        "test_date": "2023-01-02",
        **values,
    }


def test_outbreak_requires_five_failures_two_instruments_and_over_triple_baseline_rate(
    run,
):
    def make_history(
        country, failures=5, total=20, second="B", weeks_before=8, baseline=(1, 12)
    ):
        common_args = {"code": "K", "country": country}
        return [
            *wells(after(weeks=9 - weeks_before), *baseline, **common_args),
            *wells(after(weeks=9), failures - 1, total - failures, **common_args),
            *wells(after(days=6, weeks=9), 1, instrument=second, **common_args),
        ]

    feed = [
        *make_history("at every limit"),
        *make_history("four hits", failures=4, total=4),
        *make_history("one instrument", second=None),
        *make_history("baseline too old", weeks_before=9),
        *make_history("exactly three times", baseline=(1, 11)),
        *make_history("one clean well before", weeks_before=1, baseline=(0, 1)),
    ]
    assert_same_rows(
        run("error_outbreaks", feed),
        [
            ("at every limit", after(weeks=9), "K", 20, 5, 2, 13, 1),
            ("one clean well before", after(weeks=9), "K", 20, 5, 2, 1, 0),
        ],
    )


def test_streak_requires_two_consecutive_plates_with_ten_percent_failures(run):
    feed = [
        *wells(after(30), 2, 18, plate="second"),
        *wells(after(30), 1, 10, plate="just good"),
        *wells(after(30), 5, plate="alone"),
        *wells(after(0), 1, 9, plate="first, sent last"),
    ]
    expected = [("A", "first, sent last", "second", after(0), after(30), 2, 30, 3)]
    assert_same_rows(run("failing_plate_streaks", feed), expected)


def test_change_point_ties_resolve_to_earliest_date(run):
    peaked = [*wells(after(0), 0, 2), *wells(after(1), 2), *wells(after(2), 0, 2)]
    flat = [well for n in range(3) for well in wells(after(n), 0, 1, instrument="B")]
    assert_same_rows(
        run(
            "instrument_change_points",
            [*peaked, *flat, *wells(MONDAY, 1, instrument="one day")],
        ),
        [("A", after(1), 2, 4, 0.0, 0.5, 1 / 3), ("B", after(1), 1, 2, 0.0, 0.0, 0.0)],
    )


def test_week_at_control_limit_is_in_control(run):
    # With a baseline rate of 0.5, the upper control limit for 36 tests is 0.5 + 3 / 12.
    feed = [sample for n in (1, 2, 3) for sample in samples(MONDAY, 1, 1, instrument=n)]
    feed += samples(after(weeks=12), 27, 9, instrument=1)
    feed += samples(after(weeks=1), 28, 8, instrument=2)
    feed += samples(after(weeks=13), 36, instrument=3)
    chart_df = run("instrument_control_chart", [], test_activity_sample=feed).filter(
        "tests = 36"
    )
    assert_same_rows(
        chart_df.select(
            "instrument_id", "baseline_rate", "upper_limit", "out_of_control"
        ),
        [(1.0, 0.5, 0.75, False), (2.0, 0.5, 0.75, True), (3.0, None, None, False)],
    )


def test_downtime_starts_at_fourteen_idle_days(run):
    feed = [*wells(after(0), 1, code="Z"), *wells(after(0), 0, 1, code="later row")]
    feed += [*wells(after(14), 1), *wells(after(29), 1, code="afterwards")]
    expected = [("A", after(14), after(29), 14, "later row", after(0))]
    assert_same_rows(run("instrument_downtime", feed), expected)


def test_rolling_window_includes_27_preceding_days(run):
    feed = [*wells(after(28), 0, 4), *wells(after(0), 1), *wells(after(27), 1, 1)]
    assert_same_rows(
        run("instrument_rolling_failure", feed),
        [
            ("A", after(0), 1, 1, 1, 1, 1.0),
            ("A", after(27), 2, 1, 3, 2, 2 / 3),
            ("A", after(28), 4, 0, 6, 1, 1 / 6),
        ],
    )


def test_pareto_code_after_exactly_80_percent_is_not_vital(run):
    counts = {"a": 1, "z": 7, "B": 1, "c": 1, None: 5}
    feed = [well for code, n in counts.items() for well in wells(MONDAY, n, 3, code)]
    assert_same_rows(
        run("error_code_pareto", feed),
        [
            ("ORLA", "z", 7, 1, 0.7, 0.7, True),
            ("ORLA", "B", 1, 2, 0.1, 0.8, True),
            ("ORLA", "a", 1, 3, 0.1, 0.9, False),
            ("ORLA", "c", 1, 4, 0.1, 1.0, False),
        ],
    )


def test_top_five_codes_are_ranked_by_plates_then_wells_then_code(run):
    counts = {"a": 1, "b": 1, "c": 1, "D": 1, "most wells": 9, "two plates": 1}
    feed = [well for code, n in counts.items() for well in wells(MONDAY, n, 0, code)]
    feed += wells(day("2023-03-31"), 1, code="two plates", plate="Q")
    feed += wells(day("2023-04-01"), 1, code="c")
    ranked = [
        ("two plates", 2, 2),
        ("most wells", 1, 9),
        ("D", 1, 1),
        ("a", 1, 1),
        ("b", 1, 1),
    ]
    expected = [
        (1, JANUARY, rank, *entry) for rank, entry in enumerate(ranked, start=1)
    ]
    result_df = run("top_codes_per_site", feed).drop("error_type_name")
    assert_same_rows(result_df, [*expected, (1, day("2023-04-01"), 1, "c", 1, 1)])


def test_reporting_gap_starts_at_one_missing_month_and_ends_with_either_feed(run):
    feed = [*wells(day("2022-12-01"), 1), *wells(day("2023-01-31"), 1)]
    feed += wells(day("2023-04-30"), 1, instrument="B")
    sample_rows = [*samples(day("2023-03-01"), 1), *samples(day("2023-05-31"), 1)]
    assert_same_rows(
        run("site_reporting_gaps", feed, test_activity_sample=sample_rows),
        [
            (1, FEBRUARY, FEBRUARY, 1, False),
            (1, date(2023, 4, 1), date(2023, 4, 1), 1, False),
            (2, date(2023, 5, 1), date(2023, 5, 1), 1, True),
        ],
    )


def test_well_is_late_from_eighth_day(run):
    dates = ["2023-01-31", "2023-01-24", "2023-01-23", "2023-02-01", "2023-01-31"]
    assert_same_rows(
        run(
            "late_wells",
            [well for test_date in dates for well in wells(day(test_date), 1)],
        ),
        [
            ("A", JANUARY, 4, 1, 1, 8, (0 + 7 + 8 + 1) / 4),
            ("A", FEBRUARY, 1, 0, 0, 0, 0.0),
        ],
    )


def test_retest_uses_last_row_of_next_test_date(run):
    feed = [*wells(after(0), 1, code="resent"), *wells(after(0), 1, code="K")]
    feed += [*wells(after(5), 0, 1), *wells(after(1), 1, code="K")]
    feed += [*wells(after(0), 1, plate="Q"), *wells(after(2), 1, plate="Q")]
    expected = [("K", 2, 2, 1, 1, 2.5, 4), (None, 2, 1, 0, 1, 2.0, 2)]
    assert_same_rows(run("retest_outcomes", feed), expected)


def test_duplicate_lookup_keys_fan_out_errors_but_not_wells(run):
    feed = [
        *wells(MONDAY, 2, 1, "K"),
        {**wells(MONDAY, 1, 0, "K")[0], "error_count": 7},
    ]
    lookups = {
        schemas.INSTRUMENTS: INSTRUMENT_ROWS * 2,
        schemas.ERROR_TYPES: [{"error_type_id": "K"}] * 5,
    }
    expected = [("P", "01-2023", "ORLA", None, None, "K", 30, 3)]
    assert_same_rows(run("errors_per_plate", feed, **lookups), expected)


def test_revisions_detect_added_rows_removed_rows_and_changed_counts(run):
    feed = [*wells(MONDAY, 1, code="gone"), *wells(MONDAY, 1, code="stays", plate="Q")]
    feed += wells(FEBRUARY, 1, code="untouched", plate="R")
    staged_rows = [
        staged(1, "P|1", error_count=0),
        staged(2, "S|1", error_count=1, error_type_id="new"),
    ]
    revisions_df = run("report_revisions", feed, staged_wells=staged_rows)
    assert_same_rows(
        revisions_df.select("error_type_id", *revisions_df.columns[5:]),
        [
            ("gone", "removed", 1, None, 2, None, 50.0, None),
            ("stays", "changed", 1, 1, 2, 3, 50.0, 100 / 3),
            ("new", "added", None, 1, None, 3, None, 100 / 3),
        ],
    )


def test_reverted_result_creates_new_version_within_same_load(run):
    staged_rows = [
        staged(9, "P|1", 1, error_count=0),
        staged(5, "P|1", 2, error_count=0),
    ]
    staged_rows += [staged(4, "P|1", 2, error_count=1)] * 2
    feed = [*wells(MONDAY, 1), *wells(MONDAY, 0, 1)]
    loaded_at = datetime(2024, 1, 1, 2)
    assert_same_rows(
        run("well_result_history", feed, staged_wells=staged_rows),
        [
            ("P|1", 1, None, 0, None, loaded_at, False),
            ("P|1", 2, None, 1, loaded_at, loaded_at, False),
            ("P|1", 3, None, 0, loaded_at, None, True),
        ],
    )


def test_most_common_country_ties_resolve_alphabetically(run):
    feed = [*wells(after(0), 1, country="UG"), *wells(after(3), 1, country="UG")]
    feed += [*wells(after(1), 2, country="KE"), *wells(after(1), 9)]
    sample_rows = [*samples(MONDAY, 3, country="UG"), *samples(MONDAY, 1, country="KE")]
    assert_same_rows(
        run("country_conflicts", feed, test_activity_sample=sample_rows),
        [
            ("plate", "A", "UG", 2, after(0), after(3), "KE", 0.5),
            ("sample", "7", "KE", 1, MONDAY, MONDAY, "UG", 0.25),
        ],
    )


def test_daily_capacity_is_95th_percentile_per_model(run):
    # For daily counts of 1, 2 and 12 wells, p95 is interpolated 90% of the way from 2 to 12.
    feed = [
        *wells(after(0), 1),
        *wells(after(1), 2),
        *wells(after(1), 12, instrument="B"),
    ]
    utilisation_df = run(
        "instrument_utilisation", feed, test_activity_sample=samples(MONDAY, 4)
    )
    assert_same_rows(
        utilisation_df.select(
            "instrument_id", "active_days", "tests", "full_day", "utilisation"
        ),
        [("A", 2, 3, 11.0, 3 / 22), ("B", 1, 12, 11.0, 12 / 11), ("7", 1, 4, 4.0, 1.0)],
    )


def test_backfill_includes_only_wells_that_arrived_before_run_date(run):
    feed = [
        *wells(day("2024-11-30"), 0, 1),
        *wells(day("2024-12-01"), 1),
        *wells(MONDAY, 2),
    ]
    times = [
        (1, "2025-01-01T00:00"),
        (2, "2025-01-05"),
        (2, "2024-12-31T23:59"),
        (3, "2025-02-01"),
    ]
    arrivals = [
        {"src_row": row, "arrived_at": datetime.fromisoformat(ts)} for row, ts in times
    ]
    editions_df = run(
        "backfill_report_editions", feed, plate_arrivals=[*arrivals, {"src_row": 4}]
    )
    assert_same_rows(
        editions_df.select("run_date", "test_month_year", "plates_affected", "plates"),
        [(day("2025-01-01"), "12-2024", 1, 1), (day("2025-02-01"), "12-2024", 1, None)],
    )
