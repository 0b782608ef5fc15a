"""Job discovery and lookup by name, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from labqc import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in ``labqc.plans`` whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``(spark, data_dir)``. Each has a default."""
    return list(inspect.signature(job).parameters.values())[2:]


def get_sql_definition(job: Job) -> str | None:
    """Return the SQL definition of ``job`` as one complete statement, or None if it has none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    shared_sql = (Path(__file__).parent / "sql" / "shared_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
