"""Intermediate results, persisted to shared storage so that they survive executor loss.

They are written as Parquet rather than with ``checkpoint()``. Both truncate the lineage, but
Parquet also gives the optimizer accurate size statistics and allows column pruning downstream.
"""

import tempfile
from collections import Counter
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyrail.sources.files import RunScopedFolder, make_unique_path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyrail-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return make_unique_path(get_shared_folder(spark), prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to avoid recomputing it on reuse."""
    return _write_and_read(df, make_scratch_path(df.sparkSession, prefix))


class IterationState:
    """Versioned scratch tables for an iterative job. Only the latest version of each is kept."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = RunScopedFolder(spark, get_shared_folder(spark), prefix)
        self._versions = Counter()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table, invalidating DataFrames that read the previous one."""
        self._versions[name] += 1
        version = self._versions[name]
        saved_df = _write_and_read(df, f"{self._folder.root}/{name}-{version}")
        if version > 1:
            self._folder.remove(f"{name}-{version - 1}")
        return saved_df

    def save_counting(
        self, name: str, df: DataFrame, metric_expr: str = "count(1)"
    ) -> tuple[DataFrame, Any]:
        """Like ``save``, but also return a metric observed during the write, with no extra job."""
        observation = Observation()
        saved_df = self.save(
            name, df.observe(observation, expr(metric_expr).alias("figure"))
        )
        return saved_df, observation.get["figure"]

    def discard(self, *names: str) -> None:
        """Delete tables that are no longer needed."""
        for name in names:
            self._folder.remove(f"{name}-{self._versions[name]}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
