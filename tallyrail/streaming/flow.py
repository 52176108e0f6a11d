"""An end-to-end flow as one streaming query: consume, validate, adjust, route and update totals."""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS, SALES, Flow
from tallyrail.functions.times import timestamp_literal
from tallyrail.operators.frames import cached
from tallyrail.operators.journal import build_journal
from tallyrail.operators.offsets import filter_unapplied
from tallyrail.operators.routing import stage_counters, triage_messages
from tallyrail.outputs import CONSUMED, MAY_REPEAT, FlowOutputs, Relay
from tallyrail.plans.inputs import read_messages
from tallyrail.plans.replay import replay
from tallyrail.plans.strict import filter_before_blockers, find_first_invalid_messages
from tallyrail.sources.scratch import IterationState
from tallyrail.sources.tables import POSITION_COLUMNS
from tallyrail.sources.warehouse import Commit
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, IncompleteBatchError, start_commit_stream


class InvalidMessageError(IncompleteBatchError):
    """A flow running with ``stop_on_invalid`` encountered an invalid message."""


def start_flow(
    messages: DataFrame,
    run: Run,
    flow: Flow,
    *,
    relay: Relay | None = None,
    stop_on_invalid: bool = False,
    count_stages: bool = False,
) -> StreamingQuery:
    """Run a flow on a stream of messages. Use ``FlowOutputs`` to read the results.

    One query feeds every output, so each message is parsed once and only partial sums are shuffled.
    Messages are skipped if and only if a batch run has already written them to the same outputs.

    With ``stop_on_invalid`` nothing is quarantined: each partition is delivered up to its first
    invalid message, and then the query fails. It fails at the same offset on every restart until it
    is started without the option. ``count_stages`` adds each batch's stage counts to the query's
    progress as the observed metric ``stages``. For ``relay``, see ``FlowOutputs``.
    """
    outputs = FlowOutputs(messages.sparkSession, run.output, flow, relay)
    scratch = IterationState(messages.sparkSession, flow.name)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        # Observed batches are already parsed. Cache them so rereads do not inflate the counts.
        needs_cache = count_stages and (stop_on_invalid or commit.notes.get(MAY_REPEAT))
        with cached(batch) if needs_cache else nullcontext():
            if commit.notes.get(MAY_REPEAT):
                batch = filter_unapplied(batch, commit.read(CONSUMED), scratch)
            triaged = batch if count_stages else triage_messages(batch, flow)
            if stop_on_invalid:
                write_until_invalid(commit, triaged)
            else:
                outputs.consume(commit, build_journal(triaged, flow))

    def write_until_invalid(commit: Commit, triaged: DataFrame) -> None:
        with cached(triaged):
            blockers = scratch.save("blockers", find_first_invalid_messages(triaged))
            outputs.consume(
                commit, build_journal(filter_before_blockers(triaged, blockers), flow)
            )
        if blocker := blockers.orderBy("partition_id").first():
            commit.notes[MAY_REPEAT] = True
            position = (
                f"offset {blocker.stop_offset} of partition {blocker.partition_id}"
            )
            raise InvalidMessageError(f"{blocker.reason} at {position}")

    outputs.send_unsent()
    if count_stages:
        messages = triage_messages(messages, flow).observe(
            "stages", *stage_counters(flow)
        )
    return start_commit_stream(messages, run, flow.name, process_batch)


@job
def payments_stream_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the payment topic through the payment flow, and read both rails topics back."""
    return _stream_routed_messages(spark, tables, PAYMENTS, output)


@job
def sales_stream_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the sales topic through the sales flow, and read both store topics back."""
    return _stream_routed_messages(spark, tables, SALES, output)


@job
def payments_replay_then_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    handover: datetime = datetime(2024, 3, 12),
) -> DataFrame:
    """Backfill the payments sent before ``handover`` in batch, then switch to streaming.

    The stream receives all messages, but each is counted only once. Per account, the result has
    the balance at handover, the number of payments on the rails topics and the final balance.
    """
    playback = Playback(spark, tables, PAYMENTS.messages_table, output=output)
    backlog = read_messages(spark, tables, PAYMENTS).filter(
        col("sent_at") < timestamp_literal(handover)
    )
    outputs = replay(backlog, FlowOutputs(spark, playback.run.output, PAYMENTS))
    handover_balances = outputs.totals().withColumnRenamed(
        "balance", "handover_balance"
    )
    playback.play(lambda messages, run: start_flow(messages, run, PAYMENTS))

    delivered = outputs.entries(*PAYMENTS.output_topics)
    by_sender = delivered.groupBy(col("store_key").alias("account_id"))
    account_totals = by_sender.agg(count("amount").alias("payments")).join(
        outputs.totals(), "account_id"
    )
    return account_totals.join(handover_balances, "account_id", "left").select(
        "account_id", "handover_balance", "payments", "balance"
    )


def _stream_routed_messages(
    spark: SparkSession, tables: str, flow: Flow, output: str | None
) -> DataFrame:
    playback = Playback(spark, tables, flow.messages_table, output=output)
    playback.play(lambda messages, run: start_flow(messages, run, flow))
    routed = FlowOutputs(spark, playback.run.output, flow).routed()
    return routed.selectExpr(
        *POSITION_COLUMNS, "topic", "sent_at", "msg_key", "string(payload) as payload"
    )
