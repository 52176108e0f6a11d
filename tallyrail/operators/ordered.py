"""Exact, skew-tolerant window aggregates over ordered groups of any size.

A window partitioned by key sorts all of a key's rows in one task. This module range-partitions hot
keys into slices on the order column. Each slice computes its own window and combines the result
with the subtotals of preceding slices, read from a small pre-aggregated table. Other keys are not
split. The rows are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import inf
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, max_by, when

from tallyrail.operators.skew import SALT, SkewProfile, long_literals

_SLICE = "_slice"
_UNSLICED = -1
_ON_BOUNDARY = 1
_BEFORE = -1


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``column`` from the start of a group to ``end``, a window frame bound.

    ``aggregate`` takes the value and order column names. ``combine`` merges the result within a
    slice with that of the preceding slices, either of which may be null.
    """

    column: str
    aggregate: Callable[[str, str], Column]
    combine: Callable[[Column, Column], Column]
    end: int


def _null_safe_add(own: Column, earlier: Column) -> Column:
    return coalesce(own + earlier, own, earlier)


def running_sum(column: str) -> WindowAggregate:
    """Return the cumulative sum through the current row and its ties; null before any value."""
    return WindowAggregate(
        column, lambda value, _: F.sum(value), _null_safe_add, Window.currentRow
    )


def running_max(column: str) -> WindowAggregate:
    """Return the cumulative maximum through the current row and its ties."""
    return WindowAggregate(
        column, lambda value, _: F.max(value), greatest, Window.currentRow
    )


def preceding_max(column: str) -> WindowAggregate:
    """Return the maximum over rows strictly before the current row."""
    return replace(running_max(column), end=_BEFORE)


def group_sum(column: str) -> WindowAggregate:
    """Return the sum over the current row's entire group."""
    return replace(running_sum(column), end=Window.unboundedFollowing)


def previous_value(column: str) -> WindowAggregate:
    """Return the previous row's value. Requires a unique order per group and non-null values."""
    return WindowAggregate(column, max_by, coalesce, _BEFORE)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered by ``order``, a non-null bigint column."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: str

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: str, row_id: str | None = None
    ) -> Self:
        """Split hot keys into slices. ``df`` is read repeatedly, so it should be cheap to compute.

        Each boundary value gets its own slice, as does each range between two boundaries. A value
        with many ties is always a boundary. Its rows share the same results and need no window,
        so they are salted by ``row_id``.
        """
        skew = SkewProfile.of(df, keys, order)
        # Bucketizer works on doubles, so deduplicate boundaries that are equal as doubles. Comparing
        # with the original boundary afterwards keeps the slices exact beyond 53 bits.
        bounds = {float(bound): bound for bound in skew.cuts or [0]}
        bucketizer = Bucketizer(
            splits=[-inf, *bounds, inf], inputCol=order, outputCol="_passed"
        )
        bound = f"get(array({long_literals(list(bounds.values()))}), int(_passed) - 1)"
        side = f"case when {order} < {bound} then 0 when {order} = {bound} then {_ON_BOUNDARY} else 2 end"
        slice_id = when(skew.is_hot(), expr(f"3 * int(_passed) + {side}")).otherwise(
            _UNSLICED
        )
        salt = when(
            expr(f"pmod({_SLICE}, 3) = {_ON_BOUNDARY}"), skew.piece_of(row_id or order)
        )
        sliced = bucketizer.transform(df).withColumn(_SLICE, slice_id).drop("_passed")
        return cls(sliced.withColumn(SALT, salt.otherwise(0)), tuple(keys), order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, SALT)

    def measure(self, **aggregates: WindowAggregate) -> Self:
        """Add a column for each aggregate. Chained calls can use them without another shuffle."""
        partition_cols = [*self.keys, _SLICE, SALT]
        slice_window = Window.partitionBy(*partition_cols).orderBy(self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        is_sliced = col(_SLICE) != _UNSLICED
        is_tie = col(SALT) != 0
        start = Window.unboundedPreceding

        local_cols = {}
        subtotal_aggs = []
        carry_cols = []
        result_cols = {}
        for name, spec in aggregates.items():
            row_agg = spec.aggregate(spec.column, self.order)
            slice_agg = spec.aggregate(name, _SLICE)
            # If the frame covers the row's whole window partition, the subtotals alone are enough.
            is_covered = is_sliced if spec.end == Window.unboundedFollowing else is_tie
            local_cols[name] = row_agg.over(slice_window.rangeBetween(start, spec.end))
            subtotal_aggs.append(row_agg.alias(name))
            carry_cols.append(
                when(
                    is_covered,
                    slice_agg.over(group_window.rangeBetween(start, spec.end)),
                )
                .otherwise(slice_agg.over(group_window.rangeBetween(start, _BEFORE)))
                .alias(f"_carried_{name}")
            )
            carry = col(f"_carried_{name}")
            result_cols[name] = when(is_covered, carry).otherwise(
                spec.combine(col(name), carry)
            )

        subtotals = (
            self.sliced.filter(is_sliced).groupBy(*partition_cols).agg(*subtotal_aggs)
        )
        joined = self.sliced.withColumns(local_cols).join(
            subtotals.select(*partition_cols, *carry_cols), partition_cols, "left"
        )
        result = joined.withColumns(result_cols).drop(
            *(f"_carried_{name}" for name in aggregates)
        )
        return replace(self, sliced=result)


def lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    row_id: str | None = None,
) -> DataFrame:
    """Return each key's ``size`` n and exact ``median``, the value at sorted position ceil(n/2).

    Each row represents ``weight`` equal values, so the input can be a histogram.
    """
    groups = OrderedGroups.of(df, keys, value, row_id)
    ranked = groups.measure(position=running_sum(weight), size=group_sum(weight)).rows
    upper_half = ranked.filter("2 * position >= size")
    return upper_half.groupBy(*keys).agg(
        F.max("size").alias("size"), F.min(value).alias("median")
    )
