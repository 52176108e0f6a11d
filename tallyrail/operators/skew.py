"""Hot key detection and skew-aware joins using broadcasting or salting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    rand,
    when,
    xxhash64,
)

from tallyrail.session import get_shuffle_parallelism

SALT = "_salt"

# Salt buckets per shuffle task. Using several helps distribute hot keys evenly across tasks.
SPLITS_PER_TASK = 4

# Each sampled row consists of a key hash and an order column value.
SAMPLES_PER_SPLIT = 64
SAMPLE_ROW_BYTES = 16

# Loops join a new table in every iteration, so the broadcast threshold is split this many ways.
BROADCASTS_PER_LOOP = 32


@dataclass(frozen=True)
class SkewProfile:
    """Sampled skew statistics for a DataFrame.

    A key is hot if it accounts for more than about ``1 / pieces`` of the rows, so ``hot_hashes``
    has at most ``pieces`` entries. ``cuts`` holds quantile boundaries of the order column.
    Both are estimates that only affect partitioning, never the results.
    """

    keys: tuple[str, ...]
    pieces: int
    hot_hashes: list[int]
    cuts: list[int]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_col: str | None = None
    ) -> Self:
        """Profile a DataFrame from a sample whose size scales with the cluster, not the data."""
        num_splits = SPLITS_PER_TASK * get_shuffle_parallelism(rows.sparkSession)
        columns = [xxhash64(*keys), col(order_col) if order_col else lit(0)]
        sample = _sample_rows(rows, columns, num_splits * SAMPLES_PER_SPLIT)
        hashes, counts = np.unique(sample.column(0).to_numpy(), return_counts=True)
        hot_hashes = hashes[counts * num_splits > sample.num_rows]
        step = max(1, sample.num_rows // num_splits)
        boundaries = np.unique(np.sort(sample.column(1).to_numpy())[::step])
        return cls(tuple(keys), num_splits, hot_hashes.tolist(), boundaries.tolist())

    def is_hot(self) -> Column:
        if not self.hot_hashes:
            return lit(False)
        return expr(
            f"xxhash64({', '.join(self.keys)}) in ({long_literals(self.hot_hashes)})"
        )

    def piece_of(self, *columns: str) -> Column:
        """Hash ``columns`` to a bucket from 1 to ``pieces`` that is stable across task retries."""
        return expr(f"pmod(hash({', '.join(columns)}), {self.pieces}) + 1")

    def spread(self, rows: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Add a salt column that distributes hot keys across buckets and is 0 for other keys."""
        return rows.withColumn(
            SALT, when(self.is_hot(), self.piece_of(*row_id)).otherwise(0)
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key for every salt value that ``spread`` can assign."""
        salts = when(self.is_hot(), expr(f"sequence(1, {self.pieces})"))
        return table.withColumn(SALT, explode(salts.otherwise(expr("array(0)"))))


@dataclass(frozen=True)
class SkewAwareJoiner:
    """Joins a DataFrame that may be skewed on ``keys`` to one or more lookup tables.

    ``row_id`` lists the columns that distinguish rows with the same key. If ``rows`` is expensive
    to compute, pass a cheaper DataFrame with the same keys as ``probe`` for hot key detection.
    """

    rows: DataFrame
    keys: Sequence[str]
    row_id: Sequence[str]
    probe: DataFrame | None = None

    @cached_property
    def skew(self) -> SkewProfile:
        return SkewProfile.of(
            self.rows if self.probe is None else self.probe, self.keys
        )

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join a table that has one row per key. ``how`` must be inner or a left join type.

        The table is broadcast if it fits the broadcast threshold. Otherwise hot keys are salted,
        and only the table rows for those keys are replicated. Detecting hot keys requires an
        extra pass over the data.
        """
        if fits_broadcast(table):
            return self.rows.join(broadcast(table), list(self.keys), how)
        salted_df = self.skew.spread(self.rows, self.row_id)
        return salted_df.join(self.skew.replicate(table), [*self.keys, SALT], how).drop(
            SALT
        )


def join_keyed(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a one-off ``SkewAwareJoiner.join``: broadcast a small table, otherwise salt hot keys."""
    return SkewAwareJoiner(rows, keys, row_id, probe).join(table, how)


class IterativeJoiner(SkewAwareJoiner):
    """Context manager for joining the same DataFrame to a new table in each loop iteration.

    Regular joins would reshuffle ``rows`` each time or broadcast every table via the driver. Here
    only very small tables are broadcast. For larger ones, ``rows`` is salted, repartitioned, sorted
    and persisted once, so only the table is shuffled in each iteration.
    """

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if "_held" in vars(self):
            self._held.unpersist()

    @cached_property
    def _held(self) -> DataFrame:
        salted_df = self.skew.spread(self.rows, self.row_id)
        partitioned_df = salted_df.repartition(
            get_shuffle_parallelism(salted_df.sparkSession), *self.keys, SALT
        )
        return partitioned_df.sortWithinPartitions(*self.keys, SALT).persist()

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join a table that has one row per key. ``how`` must be inner or a left join type."""
        if fits_broadcast(table, BROADCASTS_PER_LOOP):
            return self.rows.join(broadcast(table), list(self.keys), how)
        replicated_df = self.skew.replicate(table).hint("merge")
        return self._held.join(replicated_df, [*self.keys, SALT], how).drop(SALT)


def join_in_loop(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    row_id: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Inner join like ``join_keyed``, for loops where both sides change in every iteration.

    Only very small tables are broadcast. The merge hint stops AQE from broadcasting larger ones.
    """
    joiner = SkewAwareJoiner(rows, keys, row_id, probe)
    if fits_broadcast(table, BROADCASTS_PER_LOOP):
        return joiner.join(table)
    replicated_df = joiner.skew.replicate(table).hint("merge")
    return (
        joiner.skew.spread(rows, row_id).join(replicated_df, [*keys, SALT]).drop(SALT)
    )


def join_skewed(left: SkewAwareJoiner, right: SkewAwareJoiner) -> DataFrame:
    """Inner join two DataFrames where either or both may be skewed on the join key."""
    if fits_broadcast(right.rows):
        return left.join(right.rows)
    salt_rename = {SALT: "_lane"}
    salted_df = right.skew.spread(right.rows, right.row_id).withColumnsRenamed(
        salt_rename
    )
    replicated_df = right.skew.replicate(left.rows).withColumnsRenamed(salt_rename)
    return join_keyed(
        replicated_df, salted_df, [*left.keys, "_lane"], row_id=left.row_id
    ).drop("_lane")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the keys in ``rows``, before a join that would drop the rest.

    Spark pushes this below a stored table's merge, so a small batch scans the table without
    shuffling it. This is a no-op if the table can be broadcast or ``rows`` cannot.
    """
    if fits_broadcast(table) or not fits_broadcast(rows):
        return table
    return table.join(broadcast(rows.select(key)), key, "left_semi")


def fits_broadcast(table: DataFrame, multiplier: int = 1) -> bool:
    """Whether ``times`` a frame's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return multiplier * _estimated_bytes(table) <= threshold


def long_literals(values: Sequence[int]) -> str:
    """Format integers as SQL bigint literals, so a list of any length needs only one JVM call."""
    return ", ".join(f"{value}L" for value in values)


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _sample_rows(rows: DataFrame, columns: list[Column], sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` rows. Run a count only if the size estimate yields too few."""

    def collect_sample(fraction: float) -> pa.Table:
        sampled_df = rows.sample(min(fraction, 1.0), seed=0).select(*columns)
        return sampled_df.orderBy(rand(1)).limit(sample_size).toArrow()

    fraction = (
        sample_size * SAMPLE_ROW_BYTES / max(_estimated_bytes(rows.select(*columns)), 1)
    )
    sample = collect_sample(fraction)
    if fraction < 1 and sample.num_rows < sample_size / 4:
        return collect_sample(sample_size / max(rows.count(), 1))
    return sample
