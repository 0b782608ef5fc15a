"""Test the published reports against manually calculated results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from labqc import schemas
from labqc.errors import InputError
from labqc.plans.reports.plate_rates import (
    compute_error_rates,
    plate_error_rates,
    build_rates_report,
)
from labqc.sources.tables import Tables
from tests.support import read_csv_records, collect_tuples

FIXED_TEXT = "Pipetted volume was not sufficient. Sample was not transferred"


@pytest.fixture
def example(spark, example_dir):
    return Tables(spark, example_dir)


def test_rates_count_each_plate_in_the_month_of_its_first_row(example):
    assert collect_tuples(build_rates_report(example, ordered=True)) == [
        ("01-2023", "3153", "TELMO M", "South Lab", "UG", 1, 4, 25),
        ("01-2023", "4457", "Q2000", "North Lab", "KE", 1, 4, 25),
        ("02-2023", "4457", "TELMO M", "South Lab", "UG", 2, 1, 200),
        ("03-2023", None, "Q2000", "North Lab", "KE", 1, None, None),
        (None, "4457", "Q2000", "North Lab", "KE", 1, 1, 100),
    ]


def test_numeric_error_codes_are_read_as_strings(spark, example, tmp_path):
    numeric_tables = Tables(spark, str(tmp_path))
    as_double = col("error_type_id").cast("double")
    numeric_tables.write(
        schemas.PLATE_FEED, example.wells.withColumn("error_type_id", as_double)
    )
    assert sorted(collect_tuples(numeric_tables.wells)) == sorted(
        collect_tuples(example.wells)
    )


@pytest.mark.parametrize("job", [plate_error_rates])
def test_missing_table_error_includes_table_name(spark, tmp_path, job):
    with pytest.raises(InputError, match=r"input table \w+ is missing"):
        job(spark, str(tmp_path))


def test_missing_column_raises_only_if_required(example):
    with pytest.raises(InputError, match="test_activity_plate lacks .*: error_count"):
        compute_error_rates(
            example.wells.drop("error_count"), example.instruments, example.sites
        )
    with pytest.raises(InputError, match="site lacks .*: supplier_site_name"):
        compute_error_rates(
            example.wells, example.instruments, example.sites.drop("supplier_site_name")
        )
    wells_df = example.wells.drop("excluded_tests")
    assert (
        compute_error_rates(wells_df, example.instruments, example.sites).count() == 5
    )
