"""SparkSession setup for the CLI and concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def get_spark_session(app_name: str = "cohortline") -> SparkSession:
    """Get or create a session using the master, memory and partition counts of ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently and return their results in submission order.

    Iterative model fitting leaves the cluster idle between iterations, so other steps can use that
    capacity. The steps inherit the caller's job group, tags and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
