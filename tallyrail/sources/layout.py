"""Layouts for persisted tables: schema, partitioning and merge strategies for upserts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by
from pyspark.sql.types import StructType

from tallyrail.functions.money import exact_sum

# Column holding the ID of the write that produced a row. Later writes have higher IDs.
WRITE = "write"

# Number of hash buckets, one directory each, for tables that are looked up by key.
KEY_BUCKETS = 8


@dataclass(frozen=True)
class KeepLatest:
    """Merge strategy that keeps the latest row for each key."""

    keys: Sequence[str]

    def __call__(self, df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, WRITE).alias(name) for name in _values(df, self.keys)
        )
        return df.groupBy(*self.keys).agg(*latest_values)


@dataclass(frozen=True)
class SumByKey:
    """Merge strategy that sums the value columns for each key."""

    keys: Sequence[str]

    def __call__(self, df: DataFrame) -> DataFrame:
        sums = (exact_sum(name).alias(name) for name in _values(df, self.keys))
        return df.groupBy(*self.keys).agg(*sums)

    def peak(self, df: DataFrame) -> str:
        """Return a SQL aggregate expression for the largest absolute delta in any value column."""
        max_abs_exprs = (f"max(abs(double({name})))" for name in _values(df, self.keys))
        return f"greatest(0D, {', '.join(max_abs_exprs)})"


@dataclass(frozen=True)
class Clustering:
    """Layout sorted by ``key`` and partitioned by ``bucket``, an integer expression of that key.

    Set ``uneven`` when there are many skewed buckets. Rows are then rebalanced on write, since each
    task would otherwise write a small file to every bucket.
    """

    key: str
    bucket: str
    uneven: bool = False

    @classmethod
    def by_hash(cls, key: str) -> Self:
        return cls(key, f"pmod(xxhash64({key}), {KEY_BUCKETS})")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column and sort rows within partitions for writing."""
        df = df.withColumn("bucket", expr(self.bucket))
        df = df.hint("rebalance", "bucket") if self.uneven else df
        return df.sortWithinPartitions("bucket", self.key)


# Daily buckets for tables with an ``hour`` column (hours since the Unix epoch).
BY_DAY = Clustering("hour", "hour div 24", uneven=True)


@dataclass(frozen=True)
class Table:
    """A table's layout. ``merge`` reduces the rows from multiple upserts to the current state.

    Data is partitioned by bucket if ``clustering`` is set, and otherwise by ``partition_by``.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    clustering: Clustering | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def folder_column(self) -> str | None:
        return "bucket" if self.clustering else self.partition_by

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        input_columns = df.columns
        return df.selectExpr(
            *(
                f"cast({column.name if column.name in input_columns else 'null'}"
                f" as {column.dataType.simpleString()}) as {column.name}"
                for column in StructType.fromDDL(self.schema)
            )
        )

    def pattern(self, write_id: int | str = "*", partition: int | str = "*") -> str:
        """Return a glob for a write's output directories, relative to the table root."""
        write_dir = f"{WRITE}={write_id}"
        return (
            f"{self.folder_column}={partition}/{write_dir}"
            if self.folder_column
            else write_dir
        )


def _values(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in (*keys, WRITE)]
