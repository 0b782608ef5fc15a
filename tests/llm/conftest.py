"""Shared fixtures for the corpus operator tests."""

import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import get_physical_plan, read_rows


@pytest.fixture(scope="session")
def realistic_rows(small_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]


@pytest.fixture(params=["realistic", "awkward", "empty"])
def rows(request, realistic_rows):
    """Parametrize a test over realistic, edge-case and empty lists of ``(doc_id, text)`` pairs."""
    return {"realistic": realistic_rows, "awkward": EDGE_CASE_TEXTS, "empty": []}[
        request.param
    ]


@pytest.fixture
def docs(spark, rows):
    return documents(spark, rows)


@pytest.fixture(autouse=True)
def no_products_and_no_python(spark, monkeypatch):
    """Fail if a plan contains a node in the returned list. Python UDFs are allowed by default."""
    dataframe_class = type(spark.range(0))
    forbidden_nodes = ["CartesianProduct", "NestedLoopJoin"]

    def with_plan_check(action):
        def check_and_run(df, *args, **kwargs):
            assert not re.findall("|".join(forbidden_nodes), get_physical_plan(df))
            return action(df, *args, **kwargs)

        return check_and_run

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_class, name, with_plan_check(getattr(dataframe_class, name))
        )
    return forbidden_nodes


@pytest.fixture
def only_spark_expressions(no_products_and_no_python):
    no_products_and_no_python += ["EvalPython", "InPandas", "InArrow"]
