"""Run full-table writes concurrently and retry them after transient failures."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from labqc.errors import TransferError

MAX_ATTEMPTS = 3
PAUSE_SECONDS = 0.5
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger(__name__)


def with_retries(description: str, action: Callable[[], Result]) -> Result:
    """Try an idempotent ``action`` up to ``MAX_ATTEMPTS`` times, then raise :class:`TransferError`.

    Spark already retries failed tasks. This covers storage outages during job setup or commit,
    which Spark does not retry.
    """
    for attempt in range(MAX_ATTEMPTS):
        time.sleep(PAUSE_SECONDS * attempt)
        try:
            return action()
        except (Py4JJavaError, PySparkException, OSError) as error:
            log.warning(
                "%s failed on attempt %d of %d", description, attempt + 1, MAX_ATTEMPTS
            )
            last_error = error
    raise TransferError(
        f"{description} failed after {MAX_ATTEMPTS} attempts"
    ) from last_error


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently, so that small tables do not leave executors idle.

    Every item is attempted. Once all have finished, the first failure in input order is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
