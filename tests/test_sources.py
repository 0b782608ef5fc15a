"""Test CSV reads and writes, table storage and working directories."""

import gzip
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from labqc import schemas
from labqc.errors import InputError
from labqc.sources.csv_tables import read_csv, write_csv, write_csv_in_order
from labqc.sources.storage import Storage
from labqc.sources.tables import Tables, store_table
from labqc.sources.workspace import ensure_checkpoint_dir, resolve_output_dir
from tests.support import (
    assert_same_rows,
    read_csv_records,
    day,
    inject_failures,
    read_rows,
    collect_tuples,
)


def test_csv_columns_are_read_by_name_with_declared_types(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_bytes(
        '\ufeffwhen, code ,extra.column,n\r\n2023/1/5,"123,456",x, 7 \r\n\r\n'
        'NA," 0412 ",x,7.5\r\n,"",x\r\n20230105,"say ""hi""\nagain",x,1,surplus\r\n'.encode()
    )
    schema = {"src_row": "bigint", "code": "string", "n": "bigint", "when": "date"}
    assert_same_rows(
        read_csv(spark, str(path), schema),
        [
            (1, "123,456", 7, day("2023-01-05")),
            (2, "0412", None, None),
            (3, None, None, None),
            (4, 'say "hi"\nagain', 1, day("2023-01-05")),
        ],
    )


def test_mismatched_csv_headers_raise_instead_of_binding_by_position(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"a": "bigint", "b": "bigint"}).collect()


def test_csv_round_trip_preserves_row_order(spark, data_dir, tmp_path):
    csv_tables = Tables(spark, str(tmp_path), "csv")
    write_csv_in_order(
        Tables(spark, data_dir).wells, csv_tables.path(schemas.PLATE_FEED), parts=5
    )

    def normalise_cell(value):
        value = value.strip(" ") if isinstance(value, str) else value
        return None if value in ("", "NA") else value

    wells = sorted(
        tuple(well.values()) for well in read_rows(data_dir, schemas.PLATE_FEED)
    )
    expected = [
        (n, *map(normalise_cell, well[1:])) for n, well in enumerate(wells, start=1)
    ]
    assert_same_rows(csv_tables.wells, expected)


@pytest.mark.parametrize("first_ending", ["\n", "\r\n"])
def test_csv_parsing_is_consistent_across_file_sizes_and_line_endings(
    spark, tmp_path, spark_settings, first_ending
):
    spark_settings("spark.sql.files.maxPartitionBytes", "2000")
    lines = (
        'a,true\r\n   \n\r\nlone\rCR,false\n"line\nbreak","true"\r\nshort\r\nNA,NA\r\n'
    )
    records = [("a", True), (None, None), ("lone\rCR", False), ("line\nbreak", True)]
    records += [("short", None), (None, None)]
    (tmp_path / "1 small.csv").write_bytes(f"text,flag{first_ending}{lines}".encode())
    (tmp_path / "2 large.csv").write_bytes(
        f"text,flag{first_ending}{lines * 500}".encode()
    )
    schema = {"src_row": "bigint", "text": "string", "flag": "boolean"}
    df = read_csv(spark, str(tmp_path), schema)
    assert_same_rows(
        df, [(n, *record) for n, record in enumerate(records * 501, start=1)]
    )


@pytest.mark.parametrize("split_files", [False, True])
def test_csv_file_is_split_into_partitions_only_when_enabled(
    spark, tmp_path, spark_settings, split_files
):
    spark_settings("spark.sql.files.maxPartitionBytes", "20000")
    path = tmp_path / "large.csv"
    line_endings = ["\n", "\r\n"]
    lines = (f'"a, ""b""",{n}{line_endings[n % 2]}' for n in range(1, 10_001))
    path.write_bytes(("remark,n\n" + "".join(lines)).encode())
    df = read_csv(
        spark, str(path), {"src_row": "bigint", "n": "bigint"}, split_files=split_files
    )
    assert_same_rows(df, [(n, n) for n in range(1, 10_001)])
    assert (df.rdd.getNumPartitions() > 1) == split_files


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_written_timestamps_can_be_read_as_date_or_timestamp(spark, tmp_path, kind):
    timestamp = datetime(2023, 1, 31, 23, 59, 59, 123456)
    path = str(tmp_path / "table")
    write_csv(spark.sql(f"SELECT CAST('{timestamp}' AS {kind}) AS at"), path)
    assert collect_tuples(read_csv(spark, path, {"at": "date"})) == [
        (timestamp.date(),)
    ]
    assert collect_tuples(read_csv(spark, path, {"at": "timestamp_ntz"})) == [
        (timestamp,)
    ]


def test_empty_table_is_written_as_header_only(spark, tmp_path):
    write_csv(spark.createDataFrame([], "a int, b string"), str(tmp_path / "empty"))
    assert [path.read_text() for path in (tmp_path / "empty").glob("*.csv")] == [
        "a,b\n"
    ]


def test_numbers_are_written_as_plain_decimals_and_arrays_as_json(spark, tmp_path):
    rows = [(31122977.0, ["a", "b"]), (100 / 3, []), (None, None)]
    df = spark.createDataFrame(rows, "`a.b` double, codes array<string>")
    write_csv(df, str(tmp_path / "table"))
    assert read_csv_records(tmp_path / "table") == [
        {"a.b": "31122977", "codes": '["a","b"]'},
        {"a.b": repr(100 / 3), "codes": "[]"},
        {"a.b": "NA", "codes": "NA"},
    ]


def test_store_table_forces_full_overwrite_and_success_marker(
    spark, spark_settings, tmp_path
):
    spark_settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark_settings("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    for month in ("jan", "feb"):
        df = spark.createDataFrame([(1, month)], "n int, month string")
        stored_df = store_table(df, str(tmp_path / "table"), ("month",))
    assert collect_tuples(stored_df) == [(1, "feb")]
    assert Storage(spark).is_complete(str(tmp_path / "table"))


def test_reading_partially_written_table_raises(spark, tmp_path):
    (tmp_path / "site.csv" / "_temporary").mkdir(parents=True)
    (tmp_path / "site.csv" / "part-0.csv").write_text("supplier_site_id\n1\n")
    with pytest.raises(InputError, match="site is only half written"):
        Tables(spark, str(tmp_path), "csv").read("site")


def test_overwrite_backs_up_table_and_rolls_back_if_swap_fails(
    spark, tmp_path, monkeypatch
):
    tables = Tables(spark, str(tmp_path))
    monkeypatch.setattr(Storage, "move", inject_failures(Storage.move, on_calls={3}))
    tables.write("copy", spark.range(1))
    with pytest.raises(OSError, match="outage"):
        tables.write("copy", spark.range(2))
    assert tables.read_as_stored("copy").count() == 1
    tables.write("copy", spark.range(3))
    (backup,) = Storage(spark).superseded(str(tmp_path))
    assert (
        tables.read_as_stored("copy").count(),
        spark.read.parquet(backup).count(),
    ) == (3, 1)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_directory_without_data_files_is_a_missing_table(spark, tmp_path, file_format):
    (tmp_path / f"site.{file_format}").mkdir()
    with pytest.raises(InputError, match="input table site is missing"):
        Tables(spark, str(tmp_path), file_format).read("site")


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(ensure_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
