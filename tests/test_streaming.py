"""Test that streaming jobs match their batch results despite out-of-order rows and restarts."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from labqc.plans.reports.plate_rates import plate_error_rates
from labqc.schemas import SAMPLE_COLUMNS, SAMPLE_FEED
from labqc.sources import stored
from labqc.sources.stored import BatchLog, KeyedLog, VersionedTable
from labqc.sources.tables import Tables
from labqc.streaming.intake import DeliveryStream, StagedWellStream
from labqc.streaming.plates import AlertStream, RatesStream
from labqc.streaming.samples import CodeCountStream, EpisodeStream
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    inject_failures,
    read_rows,
    collect_tuples,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes each list of rows as one micro-batch and runs the job."""
    landing_dir = tmp_path / "landing"
    file_numbers = count()
    landing_dir.mkdir()

    def write_and_run(job, *batches):
        for rows in batches:
            path = landing_dir / f"{next(file_numbers)}.parquet"
            pq.write_table(make_arrow_table(job.source_table, rows), path)
        return job.catch_up(job.watch(str(landing_dir), files_per_batch=1))

    return write_and_run


@pytest.fixture
def deliver_with_a_stop(deliver, awkward_dir, monkeypatch):
    """Return a function that streams the edge-case table in three micro-batches.

    It injects a failure just after the given write, then restarts the job.
    """

    def run_with_restart(job, target_class, method, call):
        rows = read_rows(awkward_dir, job.source_table)
        monkeypatch.setattr(
            target_class,
            method,
            inject_failures(getattr(target_class, method), {call}, afterwards=True),
        )
        with pytest.raises(StreamingQueryException, match="outage"):
            deliver(job, rows[0::3], rows[1::3], rows[2::3])
        return deliver(job), rows

    return run_with_restart


def test_late_first_row_reassigns_plate_month(spark, example_dir, folder, deliver):
    job = RatesStream(spark, folder, Tables(spark, example_dir))
    first = {"src_row": 1, "test_record_id": "P|1", "test_date": day("2023-01-31")}
    second = {"src_row": 2, "test_record_id": "P|2", "test_date": day("2023-02-01")}
    columns = ["test_month_year", "plates"]
    assert collect_tuples(
        deliver(job, [{**second, "error_count": 1}]).select(columns)
    ) == [("02-2023", 1)]
    assert collect_tuples(deliver(job, [first]).select(columns)) == [("02-2023", None)]


def test_alert_is_retracted_when_later_wells_pass(spark, folder, deliver):
    job = AlertStream(spark, folder)
    today = day("2023-01-05")
    passed = {"instrument_id": "A", "test_date": today, "error_type_id": "passed"}
    codes = ["b", "a", None, None, None]
    failed = [{**passed, "error_count": 1, "error_type_id": code} for code in codes]
    assert collect_tuples(deliver(job, failed, [passed] * 20)) == [
        ("A", today, 25, 5, 0.2, "a")
    ]
    assert deliver(job, [passed]).isEmpty()


def test_alerts_match_brute_force(spark, folder, deliver_with_a_stop):
    alerts_df, wells = deliver_with_a_stop(
        AlertStream(spark, folder), VersionedTable, "replace", 3
    )
    wells_by_instrument_day = defaultdict(list)
    expected = []
    for well in wells:
        wells_by_instrument_day[well["instrument_id"], well["test_date"]].append(well)
    for key, rows in wells_by_instrument_day.items():
        codes = [well["error_type_id"] for well in rows if brute_force.fails(well)]
        top_code = max(sorted(set(codes) - {None}), key=codes.count, default=None)
        if None not in key and len(codes) >= max(5, len(rows) / 5):
            expected.append(
                (*key, len(rows), len(codes), len(codes) / len(rows), top_code)
            )
    assert expected
    assert_same_rows(alerts_df, expected)


def test_code_counts_match_brute_force(spark, folder, deliver_with_a_stop):
    job = CodeCountStream(spark, folder)
    counts_df, samples = deliver_with_a_stop(job, VersionedTable, "replace", 2)
    test_counts, control_counts = Counter(), Counter()
    for sample in samples:
        test_date = sample["test_date"]
        week_start = test_date and test_date - timedelta(test_date.weekday())
        keys = [
            (week_start, sample["country_code"], code)
            for code in brute_force.codes_of(sample)
        ]
        test_counts.update(keys)
        control_counts.update(keys if sample["is_control_test"] else [])
    assert_same_rows(
        counts_df, [(*key, n, control_counts[key]) for key, n in test_counts.items()]
    )


def test_late_sample_merges_two_episodes(spark, folder, deliver):
    def make_error_rows(*days):
        return [
            {"instrument_id": 1, "error_code_list": "K", "test_date": day(d)}
            for d in days
        ]

    job = EpisodeStream(spark, folder)
    assert (
        deliver(job, make_error_rows("2023-01-28", "2023-02-03", "2023-02-07")).count()
        == 3
    )
    assert_same_rows(
        deliver(job, make_error_rows("2023-01-31", "2023-01-31")),
        [
            (1.0, "K", day("2023-01-28"), day("2023-02-03"), 3, 4),
            (1.0, "K", day("2023-02-07"), day("2023-02-07"), 1, 1),
        ],
    )


def test_episodes_match_brute_force(spark, folder, deliver_with_a_stop):
    job = EpisodeStream(spark, folder)
    episodes_df, samples = deliver_with_a_stop(job, VersionedTable, "replace", 2)
    error_events = sorted(
        (sample["instrument_id"], code, sample["test_date"])
        for sample in samples
        if sample["instrument_id"] is not None and sample["test_date"]
        for code in brute_force.codes_of(sample)
    )
    episodes = []
    for *key, test_date in error_events:
        if (
            not episodes
            or episodes[-1][0] != key
            or (test_date - episodes[-1][1][-1]).days > 3
        ):
            episodes.append((key, []))
        episodes[-1][1].append(test_date)
    expected = [
        (*key, days[0], days[-1], len(set(days)), len(days)) for key, days in episodes
    ]
    assert_same_rows(episodes_df, expected)


def test_staged_wells_keep_latest_version(spark, folder, deliver_with_a_stop):
    job = StagedWellStream(spark, folder)
    latest_df, staged_rows = deliver_with_a_stop(job, VersionedTable, "replace", 2)
    versions_by_id = defaultdict(dict)
    invalid_ids = set()
    for row in staged_rows:
        parsed_date = brute_force.parse_date(
            (row["test_date"] or "").strip(" "), brute_force.DATE_PATTERNS
        )
        if parsed_date and row["test_record_id"] is not None:
            sort_key = row["loaded_at"], row["stage_id"]
            versions_by_id[row["test_record_id"]][sort_key] = {
                **row,
                "test_date": parsed_date,
            }
        else:
            invalid_ids.add((row["stage_id"],))
    latest_records = [
        {**versions[max(versions)], "versions": len(versions)}
        for versions in versions_by_id.values()
    ]
    assert_same_rows(
        latest_df,
        [[record[name] for name in latest_df.columns] for record in latest_records],
    )
    assert_same_rows(job.quarantined().select("stage_id"), invalid_ids)


@pytest.mark.parametrize(("log", "call"), [(BatchLog, 4), (BatchLog, 6), (KeyedLog, 2)])
def test_each_distinct_file_is_loaded_once(
    spark, folder, deliver_with_a_stop, log, call
):
    job = DeliveryStream(spark, folder)
    summary_df, files = deliver_with_a_stop(job, log, "write", call)
    assert_same_rows(summary_df, brute_force.delivery_summary(files))
    status_counts = Counter(
        "repeated" if status == "ok" and duplicate_of is not None else status
        for _, _, status, *_, duplicate_of in brute_force.file_checks(files)
    )
    assert_same_rows(
        job.receipts.read().groupBy("status").count(), status_counts.items()
    )


def make_long_history(job_class):
    """Yield about two years of daily rows for a stream's source table, each with a unique key."""
    for n in range(720):
        test_date = day("2023-01-01") + timedelta(n)
        well = {"test_record_id": f"P{n}|1"}
        staging_fields = {
            "stage_id": n,
            "loaded_at": datetime(2025, 1, 1),
            "test_date": str(test_date),
        }
        file = {
            "table_name": SAMPLE_FEED,
            "content": f"{','.join(SAMPLE_COLUMNS)}\n{n}",
        }
        yield {
            RatesStream: {**well, "test_date": test_date},
            StagedWellStream: {**well, **staging_fields},
            DeliveryStream: {**file, "file_id": n},
            EpisodeStream: {
                "instrument_id": n,
                "error_code_list": "K",
                "test_date": test_date,
            },
        }[job_class]


@pytest.mark.parametrize(
    "job_class", [RatesStream, StagedWellStream, DeliveryStream, EpisodeStream]
)
def test_small_batch_avoids_full_history_scan(
    spark, example_dir, folder, deliver, monkeypatch, job_class
):
    monkeypatch.setattr(stored, "ROWS_PER_BUCKET", 30)
    lookups = [Tables(spark, example_dir)] if job_class is RatesStream else []
    job = job_class(spark, folder, *lookups)
    history = list(make_long_history(job_class))
    deliver(job, history)

    scanned_paths = set()
    read_folders = stored._read_folders

    def spy_read_folders(spark, schema, folders):
        scanned_paths.update(folders)
        return read_folders(spark, schema, folders)

    monkeypatch.setattr(stored, "_read_folders", spy_read_folders)
    monkeypatch.setattr(job, "result", lambda: None)
    deliver(job, [history[380]])
    assert (
        0 < sum(len(pq.read_table(path)) for path in scanned_paths) < len(history) / 8
    )
