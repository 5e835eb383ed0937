"""Entry points that expose every job and report as a `(spark, folder)` function over a folder of input tables.

The folder contains `<table>.parquet` for the tables in `inputs.TABLES`. If it is a lake root, bronze, silver
and the pipeline state are read from that lake. The folder is never modified: jobs that write data use a new
lake under `spark.checkpoint.dir` and return the output read back from there.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sheetlake.queries import (
    analytics,
    bronze,
    ingestion,
    runs,
    silver,
    state,
    streams,
    validation,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            runs,
            ingestion,
            validation,
            state,
            bronze,
            silver,
            analytics,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
