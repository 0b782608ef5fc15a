"""Shared fixtures for the Spark session and test data directories."""

import os
import re

import pytest

from labqc import schemas
from labqc.plans.catalog import discover_jobs
from labqc.session import build_session
from labqc.sources import tasks
from tests.awkward import generate_edge_case_tables
from tests.example import EXAMPLE_TABLES
from tests.small_feeds import INSTRUMENT_ROWS
from tests.support import get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on wells, a small instrument lookup and optional tables."""

    def run_job(name, wells, **tables):
        input_tables = {
            schemas.PLATE_FEED: wells,
            schemas.INSTRUMENTS: INSTRUMENT_ROWS,
            **tables,
        }
        return discover_jobs()[name](spark, write_tables(tmp_path, input_tables))

    return run_job


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(autouse=True)
def no_pause_between_attempts(monkeypatch):
    monkeypatch.setattr(tasks, "PAUSE_SECONDS", 0)


@pytest.fixture(autouse=True)
def no_products_and_no_python(spark, monkeypatch):
    """Fail if a checkpointed or collected plan has a cross join, nested loop join or Python UDF."""
    dataframe_class = type(spark.range(0))

    def with_plan_check(action):
        def check_and_run(df, *args, **kwargs):
            forbidden_pattern = (
                r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
            )
            assert not re.findall(forbidden_pattern, get_physical_plan(df))
            return action(df, *args, **kwargs)

        return check_and_run

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_class, name, with_plan_check(getattr(dataframe_class, name))
        )
