"""Log offset utilities: split a log into ranges, resume from offsets and track applied offsets."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, row_number

from tallyrail.operators.frames import collect_distinct_if_small
from tallyrail.operators.ordered import OrderedGroups, running_sum
from tallyrail.operators.skew import join_keyed
from tallyrail.sources.scratch import IterationState

# Bitmap with one bit per offset and 64 offsets per row. A high-water mark would be smaller, but
# would skip messages that arrive out of order.
APPLIED_SCHEMA = "partition_id bigint, block bigint, applied bigint"
BLOCK_KEY = ["partition_id", "block"]

# Maximum number of partitions for which per-partition offset predicates are pushed down.
PUSHED_RANGES = 64

_BLOCK = "shiftright(msg_offset, 6)"
_BIT = "shiftleft(1L, int(msg_offset & 63))"


def range_bucket_id(df: DataFrame, order: str, count: int) -> Column:
    """Bucket the non-null ``order`` column into ``count`` consecutive ranges of similar size."""
    quantiles = df.approxQuantile(order, [n / count for n in range(1, count)], 0.01)
    above_bound = (
        (col(order) > min(int(bound), 2**63 - 1)).cast("int") for bound in quantiles
    )
    return sum(above_bound, lit(0))


def split_into_ranges(df: DataFrame, order: str, count: int) -> list[DataFrame]:
    """Return one DataFrame per ``range_bucket_id``. Each row appears in exactly one of them."""
    bucket_id = range_bucket_id(df, order, count)
    return [df.filter(bucket_id == n) for n in range(count)]


def filter_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep messages at or after ``start_offsets``, given as (partition, start offset) rows.

    Partitions without a start offset are excluded. The bounds are pushed down to the scan, which
    skips earlier files.
    """
    start_offsets = start_offsets.toDF("partition_id", "start")
    if (
        offset_rows := collect_distinct_if_small(start_offsets, PUSHED_RANGES)
    ) is not None:
        predicates = (
            f"partition_id = {p}L and msg_offset >= {start}L"
            for p, start in offset_rows
        )
        return messages.filter(reduce(or_, map(expr, predicates), lit(False)))
    recent = messages.filter(
        col("msg_offset") >= start_offsets.agg(F.min("start")).first()[0]
    )
    joined = join_keyed(recent, start_offsets, ["partition_id"], row_id=["msg_offset"])
    return joined.filter("msg_offset >= start").select(*messages.columns)


def assign_next_offsets(end_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Assign partitions and offsets for appending to a log, given (partition, max offset) rows.

    Messages are hash-partitioned by key, or by offset if the key is null. The original
    ``msg_offset`` must be unique; it determines the order and is preserved as ``seq``.
    """
    partition_index = row_number().over(Window.orderBy("partition_id")) - 1
    partitions = end_offsets.toDF("partition_id", "end").withColumn(
        "slot", partition_index.cast("long")
    )
    assigned = messages.drop("partition_id").selectExpr(
        "*",
        "msg_offset as seq",
        "1L as one",
        f"pmod(xxhash64(coalesce(msg_key, string(msg_offset))), {end_offsets.count()}) as slot",
    )
    ranked = (
        OrderedGroups.of(assigned, ["slot"], "seq")
        .measure(turn=running_sum("one"))
        .rows
    )
    joined = join_keyed(ranked, partitions, ["slot"], row_id=["seq"], probe=assigned)
    return joined.withColumn("msg_offset", expr("end + turn")).select(
        *messages.columns, "seq"
    )


def offset_bits(messages: DataFrame, *kept: str) -> DataFrame:
    """Encode each offset as a one-bit mask in ``APPLIED_SCHEMA``, retaining the ``kept`` columns."""
    return messages.selectExpr(
        *kept, "partition_id", f"{_BLOCK} as block", f"{_BIT} as applied"
    )


def merge_applied(applied: DataFrame, *scope: str) -> DataFrame:
    """Merge applied-offset bitmaps with a bitwise OR, grouped by the ``scope`` columns."""
    return applied.groupBy(*scope, *BLOCK_KEY).agg(bit_or("applied").alias("applied"))


def filter_unapplied(
    messages: DataFrame, applied: DataFrame, state: IterationState, *scope: str
) -> DataFrame:
    """Keep messages whose offsets are not in ``applied``. No join key has more than 64 rows.

    Only bitmap blocks within the messages' offset range are read. They are first joined to the
    incoming offsets alone, which avoids shuffling the messages if none has been applied.
    """
    keys = [*scope, *BLOCK_KEY]
    incoming = merge_applied(offset_bits(messages, *scope), *scope).toDF(
        *keys, "offered"
    )
    incoming, bounds = state.save_counting(
        "offered", incoming, "array(min(block), max(block))"
    )
    matched_blocks = applied.filter(col("block").between(*bounds)).join(incoming, keys)
    overlap = matched_blocks.filter("applied & offered != 0").select(*keys, "applied")
    overlap, num_blocks = state.save_counting("overlap", overlap)
    if not num_blocks:
        return messages
    joined = messages.withColumn("block", expr(_BLOCK)).join(overlap, keys, "left")
    return joined.filter(f"coalesce(applied, 0L) & {_BIT} = 0").select(
        *messages.columns
    )
