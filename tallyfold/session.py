"""SparkSession defaults and serialisation of the library's Python helpers for executors."""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single load generates more classes than the default codegen cache holds, and streaming jobs run it repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("tallyfold").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
