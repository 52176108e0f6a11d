"""Helpers for creating Spark sessions and managing session configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. Jobs can also run on any other session.

    ANSI mode (Spark's default) makes totals raise on 64-bit overflow instead of wrapping around.
    To reduce planning time, call site capture is disabled for column expressions, and the codegen
    cache is sized to cover every step of an iteration or batch.
    """
    builder = SparkSession.builder.appName("tallyrail").config(
        map={
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ansi.enabled": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently so that small jobs do not block each other."""
    first_step, *other_steps = steps
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in other_steps
        ]
        first_step()
    for future in futures:
        future.result()


@contextmanager
def conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
