"""Staged corrections give the same result regardless of batching, order, replays or failures."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from labqc.operators import joins
from labqc.plans.catalog import get_sql_definition
from labqc.plans.corrections.merge import StoredFeed, merge_staged_wells
from labqc.plans.corrections.rates import (
    IncrementalRates,
    get_before_after_snapshots,
    get_latest_corrections,
    select_representative_wells,
    refresh_plate_error_rates,
    split_into_loads,
)
from labqc.plans.corrections.staging import validate_staged_wells
from labqc.schemas import PLATE_FEED, STAGED_WELLS
from labqc.sources.storage import Storage
from labqc.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    inject_failures,
    make_dataframe,
    collect_tuples,
    write_tables,
)


def make_staged_well(stage_id, record_id, test_date, **values):
    keys = {
        "stage_id": stage_id,
        "loaded_at": datetime(2024, 1, 1),
        "test_record_id": record_id,
    }
    return {**keys, "test_date": test_date, **values}


def test_invalid_rows_are_quarantined_once_with_their_raw_values(spark, tmp_path):
    rows = [
        make_staged_well(1, "P|1", " 2023/1/5"),
        make_staged_well(2, None, "pending"),
        make_staged_well(3, "P|2", " NA"),
        make_staged_well(4, "P|3", "2023-02-30"),
    ]
    validate_staged_wells(
        spark, write_tables(tmp_path, {STAGED_WELLS: rows * 2}), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "staged_quarantine"))
    assert_same_rows(
        quarantine_df.select("stage_id", "test_date", "status"),
        [
            (2, "pending", "no_record_id"),
            (3, " NA", "no_date"),
            (4, "2023-02-30", "bad_date"),
        ],
    )


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    feed = StoredFeed(spark, str(tmp_path))
    first_load, second_load = split_into_loads(tables.staged, 2)
    feed.initialise(tables.wells)
    for load in (second_load, first_load, first_load):
        feed.merge(load)
    assert_matches_sql(feed.read(), get_sql_definition(merge_staged_wells), awkward_dir)
    invalid_df = validate_staged_wells(spark, awkward_dir).filter("status <> 'ok'")
    columns = ["stage_id", "status"]
    assert_same_rows(
        feed.quarantined().select(columns), collect_tuples(invalid_df.select(columns))
    )


def test_failed_merge_leaves_feed_unchanged(spark, example_dir, tmp_path, monkeypatch):
    feed = StoredFeed(spark, str(tmp_path))
    feed.initialise(Tables(spark, example_dir).wells)
    rows_before = collect_tuples(feed.read())
    partitions_before = feed.table.folders()
    load = make_dataframe(
        spark, STAGED_WELLS, [make_staged_well(1, "P1|4", "2023-04-01")]
    )
    monkeypatch.setattr(
        Storage, "write_text", inject_failures(Storage.write_text, on_calls={1})
    )
    with pytest.raises(OSError, match="outage"):
        feed.merge(load)
    assert_same_rows(feed.read(), rows_before)

    feed.merge(load)
    changed_df = (
        feed.read().filter("merge_action <> 'kept'").select("src_row", "merge_action")
    )
    assert collect_tuples(changed_df) == [(8, "updated")]
    assert set(dict(feed.table.folders().items() ^ partitions_before.items())) == {
        "pending"
    }

    rows_after = collect_tuples(feed.read())
    feed.compact()
    assert_same_rows(feed.read(), rows_after)
    rewritten_partitions = dict(
        feed.table.folders().items() ^ partitions_before.items()
    )
    assert set(rewritten_partitions) == {"2023-03", "2023-04"}


def test_load_too_large_to_broadcast_is_compacted_to_one_file_per_month(
    spark, small_dir, tmp_path, monkeypatch, spark_settings
):
    monkeypatch.setattr(joins, "BROADCAST_MEASURED_BYTES", 0)
    spark_settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_settings("spark.sql.shuffle.partitions", "16")
    merged_df = merge_staged_wells(spark, small_dir, str(tmp_path))
    partitions = [path.split("/")[-2] for path in merged_df.inputFiles()]
    assert (
        len(partitions) == len(set(partitions)) > 20
        and "part=pending" not in partitions
    )
    assert_matches_sql(merged_df, get_sql_definition(merge_staged_wells), small_dir)


def test_failed_wells_with_null_ids_do_not_skew_partitions(spark, spark_settings):
    spark_settings("spark.sql.adaptive.enabled", "false")
    wells = [{"error_type_id": str(n), "error_count": 1} for n in range(800)]
    wells_df = select_representative_wells(make_dataframe(spark, PLATE_FEED, wells))
    _, after_df = get_before_after_snapshots(
        wells_df, get_latest_corrections(make_dataframe(spark, STAGED_WELLS, []))
    )
    partition_counts = Counter(
        collect_tuples(after_df.filter("error_count > 0").select(spark_partition_id()))
    )
    assert partition_counts.total() == 800 and max(partition_counts.values()) < 150


def test_refresh_rewrites_only_changed_partitions(spark, example_dir, tmp_path):
    tables = Tables(spark, example_dir)
    report = IncrementalRates(
        str(tmp_path), tables.wells, tables.instruments, tables.sites
    )
    report.initialise()
    partitions_before = report.rates.table.folders()
    # The correction moves the only March error to April.
    load = make_dataframe(
        spark, STAGED_WELLS, [make_staged_well(1, "P1|4", "2023-04-01", error_count=1)]
    )
    report.apply(load)
    partitions_after = report.rates.table.folders()
    assert set(dict(partitions_before.items() - partitions_after.items())) == {
        "03-2023"
    }
    assert set(dict(partitions_after.items() - partitions_before.items())) == {
        "04-2023"
    }
    report.apply(load)
    assert report.rates.table.folders() == partitions_after


def test_refresh_handles_write_failure_and_out_of_order_loads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    report = IncrementalRates(
        str(tmp_path), tables.wells, tables.instruments, tables.sites
    )
    first_load, second_load = split_into_loads(tables.staged, 2)
    monkeypatch.setattr(
        Storage, "write_text", inject_failures(Storage.write_text, on_calls={2})
    )
    with pytest.raises(OSError, match="outage"):
        report.apply(first_load)
    report.apply(second_load)
    report.apply(first_load)
    assert_matches_sql(
        report.rates.read(), get_sql_definition(refresh_plate_error_rates), awkward_dir
    )
