"""Sessionization based on inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyrail.functions.money import exact_sum
from tallyrail.functions.times import epoch_micros, interval, period_number


def merge_sessions(
    spans: DataFrame, key: str, gap: timedelta, sums: list[str]
) -> DataFrame:
    """Merge each key's spans (``first_time`` to ``last_time``) that are at most ``gap`` apart.

    A span is a single event or an existing session, so sessions can be built incrementally in any
    order. Spans that start in the same ``gap``-sized time bucket always merge, so they are
    pre-aggregated before the shuffle. This leaves at most one row per key and bucket to sort,
    regardless of the number of events.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(exact_sum(name).alias(name) for name in sums),
    ]
    time_bucket = period_number(
        epoch_micros("first_time"), max(gap, timedelta.resolution)
    )
    bucketed = spans.groupBy(key, time_bucket.alias("_period")).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy("first_time")
    prev_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "_after_pause", col("first_time") - prev_end > interval(gap)
    )
    sessionized = flagged.withColumn("_session", count_if("_after_pause").over(window))
    return sessionized.groupBy(key, "_session").agg(*agg_exprs).drop("_session")
