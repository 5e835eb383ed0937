"""Spark session setup and concurrent job submission."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def get_session(app_name: str = "sheetlake") -> SparkSession:
    """A session for the command line. Master, memory and `spark.checkpoint.dir` come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # A run generates more classes than the default codegen cache holds, and replays and streams reuse them.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently, since running small jobs sequentially underutilises the cluster.

    Returns results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
