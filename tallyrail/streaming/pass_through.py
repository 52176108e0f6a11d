"""Detect pass-through payments, where an account sends the same amount soon after receiving it.

Either payment of a pair may arrive weeks late, so none can be evicted. A stream-stream join would
hold them all in executor state and could not split a skewed account key. They are stored in Parquet
instead, partitioned by day, and only the hours relevant to a batch are read back.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS
from tallyrail.functions.times import (
    epoch_micros,
    hour_number,
    explode_nearby_hours,
    to_micros,
    period_number,
)
from tallyrail.operators.routing import accepted_payments
from tallyrail.operators.skew import (
    SkewAwareJoiner,
    join_skewed,
    join_keyed,
    prefilter_by_keys,
)
from tallyrail.sources.layout import BY_DAY, Table
from tallyrail.sources.scratch import IterationState
from tallyrail.sources.warehouse import Commit, Warehouse
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, start_commit_stream

SEEN_PAYMENTS = Table(
    "seen_payments",
    "seq bigint, instant bigint, from_account string, to_account string, gbp_amount bigint, "
    "hour bigint",
    clustering=BY_DAY,
)
PASS_THROUGHS = Table(
    "pass_throughs",
    "in_seq bigint, out_seq bigint, account_id string, gbp_amount bigint, delay_micros bigint",
)

# Keys for matching incoming to outgoing payments. A period is as long as the maximum delay.
_JOIN_KEYS = ["account_id", "gbp_amount", "period"]


def start_pass_throughs(
    events: DataFrame, run: Run, within: timedelta = timedelta(hours=1)
) -> StreamingQuery:
    """Append each matched pair once, in the batch where its second payment arrives."""
    scratch = IterationState(events.sparkSession, "pass-through")
    warehouse = Warehouse(events.sparkSession, run.output)
    max_delay_micros = to_micros(within)

    def match_batch(commit: Commit, batch: DataFrame) -> None:
        new_df = commit.append(SEEN_PAYMENTS, batch)
        history_df = warehouse.read(
            SEEN_PAYMENTS, new_df.select(explode_nearby_hours(col("instant"), within))
        )
        new_sides = _build_join_sides(new_df, within, True)
        old_sides = _build_join_sides(history_df, within, False)
        sides = new_sides.unionByName(
            prefilter_by_keys(old_sides, new_sides, "meeting")
        )
        candidate_keys = scratch.save("meetings", _find_candidate_keys(sides))
        candidates = join_keyed(
            sides, candidate_keys, ["meeting"], "left_semi", row_id=["seq"]
        )
        commit.append(
            PASS_THROUGHS,
            _match_new_pairs(scratch.save("candidates", candidates), max_delay_micros),
        )

    payments = accepted_payments(events).filter("gbp_amount > 0")
    timestamped = payments.withColumn("instant", epoch_micros("event_time"))
    hour = hour_number(col("instant"))
    timestamped = timestamped.select(
        "seq", "instant", "from_account", "to_account", "gbp_amount", hour
    )
    return start_commit_stream(timestamped, run, PASS_THROUGHS.name, match_batch)


@job
def payments_stream_pass_through(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find payment pairs where an account sent the same amount within an hour of receiving it."""
    playback = Playback(spark, tables, PAYMENTS.events_table, output=output)
    return playback.play(start_pass_throughs).result(PASS_THROUGHS)


def _build_join_sides(
    payments: DataFrame, within: timedelta, is_new: bool
) -> DataFrame:
    """Emit each payment as outgoing in its period, and as incoming in that period and the next."""
    with_period = payments.withColumn(
        "own_period", period_number(col("instant"), within)
    )
    sides = with_period.selectExpr(
        "seq",
        "instant",
        "gbp_amount",
        f"{is_new} as is_new",
        "stack(3, from_account, own_period, true, to_account, own_period, false,"
        " to_account, own_period + 1, false) as (account_id, period, is_sent)",
    )
    return sides.filter("account_id is not null").withColumn(
        "meeting", xxhash64(*_JOIN_KEYS)
    )


def _find_candidate_keys(sides: DataFrame) -> DataFrame:
    """Find join keys with a new row and an outflow after an inflow. Shuffles only their hashes."""
    is_candidate = expr(
        "max(is_new) and max(if(is_sent, instant, null)) > min(if(is_sent, null, instant))"
    )
    key_flags = sides.groupBy("meeting").agg(is_candidate.alias("promising"))
    return key_flags.filter("promising").select("meeting")


def _match_new_pairs(sides: DataFrame, max_delay_micros: int) -> DataFrame:
    """Return pairs at most ``max_delay_micros`` apart that include at least one new payment.

    Incoming payments are first joined to the distinct send timestamps. Duplicates that share a
    timestamp and have no match then cost one comparison each, avoiding a quadratic join.
    """
    received = sides.filter("not is_sent").selectExpr(
        *_JOIN_KEYS, "seq as in_seq", "instant as received", "is_new as in_new"
    )
    sent = sides.filter("is_sent").selectExpr(
        *_JOIN_KEYS, "seq as out_seq", "instant as sent", "is_new as out_new"
    )
    sent_keys = [*_JOIN_KEYS, "sent"]
    sent_times = SkewAwareJoiner(
        sent.select(*sent_keys).distinct(), _JOIN_KEYS, ["sent"]
    )
    delays = join_skewed(SkewAwareJoiner(received, _JOIN_KEYS, ["in_seq"]), sent_times)
    delays = delays.selectExpr("*", "sent - received as delay_micros")
    in_window = SkewAwareJoiner(
        delays.filter(col("delay_micros").between(1, max_delay_micros)),
        sent_keys,
        ["in_seq"],
    )
    return join_skewed(in_window, SkewAwareJoiner(sent, sent_keys, ["out_seq"])).filter(
        "in_new or out_new"
    )
