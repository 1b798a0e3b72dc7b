"""Small helpers for running the steps of a job."""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spinledger.operators.joins import null_safe_join
from spinledger.sources.warehouse import Transaction

log = logging.getLogger(__name__)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all of them, then returns their results or raises the first exception.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_retry(name: str, step: Callable, retries: int, delay_seconds: float):
    """Run an idempotent step, retrying after a delay on failure. Raises the last exception if all attempts fail."""
    for _ in range(retries):
        try:
            return step()
        except Exception:
            log.exception("%s failed; trying again in %s seconds", name, delay_seconds)
            time.sleep(delay_seconds)
    return step()


def append_unseen(
    change: Transaction, name: str, rows: DataFrame, key: Sequence[str]
) -> None:
    """Append to a log or quarantine table, skipping rows whose key already exists in it."""
    change.append(
        name,
        null_safe_join(
            rows,
            change.read(name, rows.schema).select(*key).distinct(),
            key,
            "left_anti",
        ),
    )
