"""SparkSession creation and helpers that work with any session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "geopanel",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so that iterative jobs leave none behind.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full job has more codegen stages than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical stages in an iterative job reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}
_MAX_CONCURRENT_JOBS = 6

Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session configured with ``DEFAULT_SETTINGS``, overridden by ``settings``.

    The master and resources are left to ``spark-submit`` unless specified in ``settings``.
    """
    conf = SparkConf().setAll({**DEFAULT_SETTINGS, **(settings or {})}.items())
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for expensive stages.

    This is the shuffle partition count, or one task per core if that is unset in local mode.
    """
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return get_shuffle_partitions(spark)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent tasks in a thread pool so that their small Spark jobs use idle executors."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap each task separately so every thread gets its own copy of the caller's job properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}
