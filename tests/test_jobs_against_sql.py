"""Check that every job with an SQL definition matches the result of that SQL in DuckDB."""

from pathlib import Path

import pytest

from labqc import plans
from labqc.plans.catalog import discover_jobs, get_sql_definition
from labqc.sources.tasks import map_concurrently
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_sql_definition(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, medium_dir, awkward_dir, empty_dir, name):
    job = JOBS_WITH_SQL[name]

    def assert_job_matches_sql(data_dir):
        assert_matches_sql(job(spark, data_dir), get_sql_definition(job), data_dir)

    map_concurrently(
        spark, assert_job_matches_sql, [medium_dir, awkward_dir, empty_dir]
    )


def test_every_sql_file_belongs_to_a_job():
    sql_files = Path(plans.__file__).parent.glob("*/sql/*.sql")
    assert {path.stem for path in sql_files} == set(JOBS_WITH_SQL)
