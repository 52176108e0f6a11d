"""DataFrame utilities."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from tallyrail.flows import Flow


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def collect_distinct_if_small(df: DataFrame, max_rows: int = 1_000) -> list[Row] | None:
    """Collect distinct rows for use as filter literals; return None if they exceed ``max_rows``."""
    rows = df.distinct().take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def is_among(column: str, values: Iterable[int | str | None]) -> Column:
    """Build an IN predicate like ``isin``, but send all values to the JVM in a single call."""
    literals = (
        f"string(x'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in values
        if value is not None
    )
    return expr(f"{column} in ({', '.join(literals) or 'null'})")


def with_flow(df: DataFrame, flow: Flow) -> DataFrame:
    """Prepend a ``flow`` column containing the flow's name."""
    return df.select(lit(flow.name).alias("flow"), "*")


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit.

    Lineage is preserved, so partitions cached on a lost executor can be recomputed.
    """
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()
