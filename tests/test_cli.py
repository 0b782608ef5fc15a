"""Tests for the CLI using the example dataset."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from labqc import schemas
from labqc.cli import main
from labqc.sources.stored import VersionedTable
from labqc.sources.tables import Tables
from labqc.streaming.intake import DeliveryStream
from tests.support import assert_same_rows, read_csv_records


@pytest.fixture
def labqc(spark, capsys):
    """Return a function that runs a CLI command, asserts success and returns its stdout."""

    def run(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run


@pytest.fixture
def destinations(tmp_path):
    dir_args = [
        "--output-dir",
        tmp_path / "latest",
        "--archive-dir",
        tmp_path / "archive",
    ]
    return [*dir_args, "--run-date", "2025-01-02"]


def test_list_shows_job_descriptions(labqc):
    assert "Follow each plate analyser's failure rate" in labqc("list")


def test_run_prints_or_writes_result(labqc, example_dir, tmp_path):
    assert "01-2023" in labqc("run", "plates_per_month", example_dir)
    labqc(
        "run",
        "plates_per_month",
        example_dir,
        "--result",
        tmp_path / "out",
        "--format",
        "csv",
    )
    assert {"test_month_year": "01-2023", "plates": "4"} in read_csv_records(
        tmp_path / "out"
    )


def test_run_does_not_overwrite_existing_result_path(
    spark, example_dir, tmp_path, capsys
):
    (tmp_path / "notes.txt").write_text("keep")
    assert (
        main(["run", "plates_per_month", example_dir, "--result", str(tmp_path)]) == 1
    )
    assert "already exists" in capsys.readouterr().err
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_run_accepts_job_specific_options(labqc, example_dir, tmp_path):
    forecast = labqc(
        "run", "forecast_site_volume", example_dir, "--first-month", "2023-03-01"
    )
    assert "2023-05-01" in forecast
    labqc(
        "run", "plate_error_rates", example_dir, "--ordered", "--output-dir", tmp_path
    )
    records = read_csv_records(tmp_path / "latest" / "error_percentages.csv")
    assert [record["test_month_year"] for record in records][2:] == [
        "02-2023",
        "03-2023",
        "NA",
    ]


def test_missing_table_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["run", "late_wells", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith(
        "labqc: input table test_activity_plate is missing"
    )


def test_stream_processes_available_data_and_stops(spark, labqc, example_dir, tmp_path):
    Tables(spark, example_dir).wells.write.parquet(str(tmp_path / "landing"))
    dir_args = [tmp_path / "landing", tmp_path / "job"]
    assert "TELMO M" in labqc("stream", "details", *dir_args, "--lookups", example_dir)
    assert not spark.streams.active


def test_stream_ingests_csv_files_by_landing_directory(spark, labqc, tmp_path):
    def write_landing_file(subdir, name, content):
        (tmp_path / "shared" / subdir).mkdir(parents=True, exist_ok=True)
        (tmp_path / "shared" / subdir / name).write_text(content)

    content = ",".join(schemas.SAMPLE_COLUMNS) + '\n101,"A,B",KE\n102,NA,KE\n'
    write_landing_file(schemas.SAMPLE_FEED, "monday.csv", content)
    write_landing_file("stock", "monday.csv", content)
    labqc("stream", "csv-files", tmp_path / "shared", tmp_path / "job")
    write_landing_file(schemas.SAMPLE_FEED, "monday again.csv", content)
    labqc("stream", "csv-files", tmp_path / "shared", tmp_path / "job")

    job = DeliveryStream(spark, str(tmp_path / "job"))
    assert_same_rows(job.result(), [(schemas.SAMPLE_FEED, "KE", None, 1, 2, 1)])
    statuses = job.receipts.read().select("status")
    assert_same_rows(statuses, [("ok",), ("repeated",), ("unknown_table",)])


def test_unused_lists_superseded_partitions_without_deleting_them(
    spark, labqc, tmp_path
):
    table = VersionedTable(spark, str(tmp_path / "counts"), "id bigint", lit("all"))
    for batch_id in range(2):
        table.replace(batch_id, ["all"], spark.range(1))
    (tmp_path / "notes" / "data" / "kept").mkdir(parents=True)
    (superseded,) = tmp_path.glob("counts/data/0-*/part=all")
    assert labqc("unused", tmp_path).split() == [str(superseded)]
    assert superseded.exists()
