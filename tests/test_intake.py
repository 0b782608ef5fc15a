"""Test CSV validation and ingestion against Python's built-in CSV reader."""

import pytest

from labqc.plans.intake.checks import (
    csv_cell_problems,
    csv_type_drift,
    validate_csv_files,
)
from labqc.plans.intake.loading import load_plate_files, load_sample_files
from labqc.schemas import DELIVERIES, PLATE_FEED, SAMPLE_FEED
from tests import brute_force
from tests.support import assert_same_rows, read_rows


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (validate_csv_files, brute_force.file_checks),
        (csv_cell_problems, brute_force.cell_problems),
        (csv_type_drift, brute_force.type_drift),
    ],
)
def test_checks_match_brute_force(spark, data_dir, job, expected):
    assert_same_rows(job(spark, data_dir), expected(read_rows(data_dir, DELIVERIES)))


@pytest.mark.parametrize(
    ("job", "table"), [(load_plate_files, PLATE_FEED), (load_sample_files, SAMPLE_FEED)]
)
def test_each_file_is_loaded_or_rejected_with_reason(
    spark, data_dir, tmp_path, job, table
):
    files = read_rows(data_dir, DELIVERIES)
    spark.range(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same_rows(
        job(spark, data_dir, str(tmp_path)),
        brute_force.get_expected_feed_rows(files, table),
    )
    rejected_df = spark.read.parquet(str(tmp_path / f"{table}_rejected.parquet"))
    assert_same_rows(
        rejected_df.select("file_id", "table_name", "reason", "missing_columns"),
        [
            row[:4]
            for row in brute_force.file_checks(files)
            if row[1] == table and row[2] != "ok"
        ],
    )
