"""Test shuffle volume: processing a few wells must not shuffle the entire feed."""

from datetime import datetime

import pytest

from labqc.operators import joins, screens
from labqc.operators.screens import KeyBloomFilter
from labqc.plans.catalog import get_sql_definition
from labqc.plans.corrections import merge
from labqc.plans.corrections.history import correction_kinds
from labqc.plans.quality.wells import repeated_wells
from labqc.schemas import PLATE_FEED, STAGED_WELLS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    count_shuffled_rows,
    write_tables,
)

WELL_COUNT = 20_000


@pytest.fixture
def no_keys_fit_a_broadcast(monkeypatch, spark_settings):
    monkeypatch.setattr(joins, "BROADCAST_MEASURED_BYTES", 0)
    spark_settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def shuffled_by(spark, tmp_path, no_keys_fit_a_broadcast):
    """Return a function that checks a job against its SQL definition and counts shuffled rows.

    The input feed contains only a few duplicates and corrections.
    """
    wells = [
        {
            "test_record_id": f"P{n}|1",
            "test_date": day(f"2023-0{n % 3 + 1}-01"),
            "error_count": 0,
        }
        for n in [*range(WELL_COUNT), *range(0, WELL_COUNT, 400)]
    ]
    staging_fields = {"loaded_at": datetime(2024, 1, 1), "test_date": "2023-04-01"}
    staged_rows = [
        {
            "stage_id": n,
            "test_record_id": f"P{n}|1",
            "error_count": n % 3,
            **staging_fields,
        }
        for n in range(0, WELL_COUNT + 1000, 200)
    ]
    folder = write_tables(tmp_path, {PLATE_FEED: wells, STAGED_WELLS: staged_rows})

    def measure_shuffle(job):
        sql = get_sql_definition(job)
        return count_shuffled_rows(
            spark, lambda: assert_matches_sql(job(spark, folder), sql, folder)
        )

    return measure_shuffle


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS key", "id % 10 = 0 AS is_listed"
    )
    bloom_filter = KeyBloomFilter(df.filter("is_listed").select("key"))
    candidate_count = bloom_filter.candidates(df).count()
    rejected_df = bloom_filter.others(df)
    assert rejected_df.filter("is_listed").isEmpty()
    assert candidate_count + rejected_df.count() == 50_000 and candidate_count < 5100


@pytest.mark.usefixtures("no_keys_fit_a_broadcast")
def test_semi_join_keeps_matches_when_key_types_differ(spark):
    keys_df = spark.range(3).selectExpr("CAST(id AS int) AS id")
    assert_same_rows(joins.semi_join(spark.range(9), keys_df), [(0,), (1,), (2,)])


@pytest.mark.usefixtures("no_keys_fit_a_broadcast")
def test_semi_join_shuffles_few_unmatched_rows(spark):
    def run_join():
        matched_df = joins.semi_join(spark.range(WELL_COUNT), spark.range(100))
        assert_same_rows(matched_df, [(n,) for n in range(100)])

    assert 100 <= count_shuffled_rows(spark, run_join) < WELL_COUNT / 10


def test_merge_does_not_shuffle_large_month_partitions(shuffled_by, monkeypatch):
    monkeypatch.setattr(merge, "SMALL_MONTH_BYTES", 1000)
    assert shuffled_by(merge.merge_staged_wells) < WELL_COUNT / 10


def test_merge_is_correct_with_saturated_bloom_filter(shuffled_by, monkeypatch):
    monkeypatch.setattr(merge, "SMALL_MONTH_BYTES", 1000)
    monkeypatch.setattr(screens, "MAX_BLOCKS", 1)
    assert shuffled_by(merge.merge_staged_wells) > WELL_COUNT / 10


def test_duplicate_detection_shuffles_one_hash_per_well(shuffled_by):
    assert shuffled_by(repeated_wells) < WELL_COUNT * 1.1


def test_corrections_are_classified_without_shuffling_the_feed(shuffled_by):
    assert shuffled_by(correction_kinds) < WELL_COUNT / 10
