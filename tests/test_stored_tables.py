"""Tests for tables and logs that are updated incrementally, one batch at a time."""

import pytest
from pyspark.sql.functions import col

from labqc.sources import stored
from labqc.sources.storage import Storage
from labqc.sources.stored import BatchLog, KeyedLog, VersionedTable, find_unused_folders
from tests.support import assert_same_rows, inject_failures

SCHEMA = "key int, month string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, col("month"))
    table.replace(0, (), rows((1, "jan"), (2, "feb"), (None, "mar")))
    return table


def test_upsert_rewrites_only_affected_partitions(table, rows):
    folders_before = table.folders()
    rewritten = table.upsert(
        1, rows((None, "feb"), (3, "feb")), ["key"], moved_from=["mar"]
    )
    assert rewritten == {"feb", "mar"}
    assert_same_rows(table.read(), [(1, "jan"), (2, "feb"), (None, "feb"), (3, "feb")])
    assert set(table.folders()) == {"jan", "feb"}
    assert table.folders()["jan"] == folders_before["jan"]
    superseded = [f"{table.path}/{folders_before[month]}" for month in ("feb", "mar")]
    assert find_unused_folders(table.spark, table.path) == superseded


def test_replace_skips_already_committed_batch(table, rows):
    table.replace(0, ["jan"], rows((9, "jan")))
    assert_same_rows(table.read(["jan", "dec"]), [(1, "jan")])


def test_failed_batch_is_not_visible_until_retried(table, rows, monkeypatch):
    monkeypatch.setattr(Storage, "move", inject_failures(Storage.move, on_calls={1}))
    with pytest.raises(OSError, match="outage"):
        table.upsert(1, rows((4, "jan")), ["key"])
    assert_same_rows(table.read(["jan"]), [(1, "jan")])
    assert find_unused_folders(table.spark, table.path) == []
    table.upsert(1, rows((4, "jan")), ["key"])
    assert_same_rows(table.read(["jan"]), [(1, "jan"), (4, "jan")])


def test_batch_log_reads_each_committed_batch_once(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.read().isEmpty()
    for batch_id, month in [(2, "jan"), (10, "lost"), (10, "feb")]:
        log.write(batch_id, rows((batch_id, month)))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    rows((11, "mar")).write.options(**no_success_marker).parquet(
        str(tmp_path / "batch=11")
    )
    assert_same_rows(log.read(), [(2, "jan"), (10, "feb")])
    assert_same_rows(log.read(before=10), [(2, "jan")])


def test_keyed_log_lookup_prunes_files(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored, "ROWS_PER_BUCKET", 50)
    log = KeyedLog(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        log.write(
            batch_id, rows(*((key, str(batch_id)) for key in (None, *range(199))))
        )
    matched_df = log.look_up(rows((7, "any"), (None, "any")), before=6)
    assert_same_rows(
        matched_df, [(key, str(batch_id)) for key in (7, None) for batch_id in range(6)]
    )
    assert len(matched_df.inputFiles()) <= 4
    assert spark.read.parquet(*matched_df.inputFiles()).count() < 1200 / 4
    compacted_runs = ["0-0-200", "0-1-400", "0-2-600", "3-3-200"]
    assert find_unused_folders(spark, log.path) == [
        f"{log.path}/runs/{run}" for run in compacted_runs
    ]
