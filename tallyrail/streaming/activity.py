"""Streaming views of sender activity: sliding-window burst alerts and gap-based sessions.

Late payments are never dropped, and results do not depend on micro-batch boundaries.
"""

from datetime import timedelta
from functools import partial
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS
from tallyrail.functions.money import exact_sum
from tallyrail.functions.times import (
    epoch_micros,
    hour_number,
    explode_nearby_hours,
    to_micros,
)
from tallyrail.operators.routing import accepted_payments, key_by_sender
from tallyrail.operators.sessions import merge_sessions
from tallyrail.operators.skew import prefilter_by_keys
from tallyrail.sources.layout import BY_DAY, SumByKey, KeepLatest, Table
from tallyrail.sources.scratch import IterationState
from tallyrail.sources.warehouse import Commit
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, start_commit_stream

SESSION_GAP = timedelta(minutes=30)

STEPS = Table(
    "steps",
    "account_id string, step_start timestamp_ntz, hour bigint, payments bigint, gbp_amount bigint",
    SumByKey(["account_id", "step_start", "hour"]),
    clustering=BY_DAY,
)
BURSTS = Table(
    "bursts",
    "account_id string, window_start timestamp_ntz, payments bigint, gbp_amount bigint",
    KeepLatest(["account_id", "window_start"]),
)


def start_burst_alerts(
    events: DataFrame,
    run: Run,
    length: timedelta = timedelta(hours=1),
    step: timedelta = timedelta(minutes=15),
    threshold: int = 5,
) -> StreamingQuery:
    """Maintain the sliding windows in which a sender made at least ``threshold`` payments.

    Window counts only increase, so an alert may be updated but is never retracted. State is one row
    per sender and step in a table clustered by day. Each batch reads only the affected hours and
    recomputes only the windows that gain payments.
    """
    scratch = IterationState(events.sparkSession, "bursts")
    grain_micros = gcd(to_micros(length), to_micros(step))
    sums = [exact_sum(name).alias(name) for name in ("payments", "gbp_amount")]

    def window_start(time_col: str, *durations: int) -> Column:
        return window(
            time_col, *(f"{duration} microseconds" for duration in durations)
        )["start"]

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        new_steps = scratch.save("steps", STEPS.merge(batch))
        nearby_steps = commit.read(
            STEPS,
            new_steps.select(explode_nearby_hours(epoch_micros("step_start"), length)),
        )
        prior_steps = prefilter_by_keys(
            nearby_steps, new_steps, "account_id"
        ).withColumn("is_new", lit(False))
        steps = new_steps.withColumn("is_new", lit(True)).unionByName(prior_steps)
        windows = steps.withColumn(
            "window_start",
            window_start("step_start", to_micros(length), to_micros(step)),
        ).groupBy("account_id", "window_start")
        updated_windows = windows.agg(*sums, F.max("is_new").alias("is_new")).filter(
            "is_new"
        )
        commit.upsert(BURSTS, updated_windows.filter(col("payments") >= threshold))
        commit.upsert(STEPS, new_steps)

    payments = key_by_sender(accepted_payments(events))
    payment_steps = payments.withColumn(
        "step_start", window_start("event_time", grain_micros)
    ).select(
        "account_id",
        "step_start",
        hour_number(epoch_micros("step_start")),
        lit(1).alias("payments"),
        "gbp_amount",
    )
    return start_commit_stream(payment_steps, run, BURSTS.name, process_batch)


def make_sessions_table(gap: timedelta = SESSION_GAP) -> Table:
    """Define the sessions table, where upserts extend or merge sessions within ``gap``."""
    return Table(
        "sessions",
        "account_id string, first_time timestamp_ntz, last_time timestamp_ntz, payments bigint, "
        "gbp_amount bigint",
        partial(
            merge_sessions, key="account_id", gap=gap, sums=["payments", "gbp_amount"]
        ),
    )


def start_sessions(
    events: DataFrame, run: Run, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize each sender's payments, splitting on inactivity longer than ``gap``.

    Spark's ``session_window`` is unsuitable: it either drops late rows or emits all sessions in
    every batch, and it sorts all of a sender's payments in one task.
    """
    table = make_sessions_table(gap)
    intervals = key_by_sender(accepted_payments(events)).selectExpr(
        "account_id",
        "event_time as first_time",
        "event_time as last_time",
        "1 as payments",
        "gbp_amount",
    )
    return start_commit_stream(
        intervals,
        run,
        table.name,
        lambda commit, batch: commit.upsert(table, table.merge(batch)),
    )


@job
def payments_stream_burst_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find senders that made five or more payments within a one-hour sliding window."""
    return (
        _create_payments_playback(spark, tables, output)
        .play(start_burst_alerts)
        .result(BURSTS)
    )


@job
def payments_stream_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Group each sender's streamed payments into sessions with a 30-minute inactivity gap."""
    return (
        _create_payments_playback(spark, tables, output)
        .play(start_sessions)
        .result(make_sessions_table())
    )


def _create_payments_playback(
    spark: SparkSession, tables: str, output: str | None
) -> Playback:
    return Playback(spark, tables, PAYMENTS.events_table, output=output)
