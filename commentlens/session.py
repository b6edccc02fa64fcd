"""SparkSession setup and default configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# ICU case mapping builds a table over all of Unicode in each new executor, which stalls its first task for many
# seconds. The JVM's built-in mapping needs no warm-up and uses the same Unicode version as its regex engine.
DEFAULTS = {"spark.sql.icu.caseMappings.enabled": "false"}

# Streaming queries keep one state entry per comment, which at cluster scale does not fit in executor heap memory.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings that cannot change after the session starts. Jobs repeat the same plans for every commit and batch,
# so enlarge the codegen cache and disable call-site capture during plan construction.
NEW_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the library defaults."""
    builder = SparkSession.builder.appName("commentlens").config(
        map={**NEW_SESSION_DEFAULTS, **(settings or {})}
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime defaults without overriding values that are already set."""
    defaults = DEFAULTS if is_local(spark) else {**DEFAULTS, **CLUSTER_DEFAULTS}
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [pool.submit(inherit_job_group(func), item) for item in items]
    return [future.result() for future in futures]
