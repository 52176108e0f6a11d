"""Batch replay of a topic from the beginning or from a timestamp, and reconciliation of the
outputs against the input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS, SALES, Flow
from tallyrail.functions.money import exact_sum, sum_or_zero
from tallyrail.functions.times import timestamp_literal
from tallyrail.operators.codec import decode
from tallyrail.operators.frames import union_all
from tallyrail.operators.journal import build_journal
from tallyrail.operators.offsets import filter_from_offsets
from tallyrail.operators.routing import triage_messages
from tallyrail.operators.totals import keyed_amounts
from tallyrail.outputs import (
    CONSUMED,
    TOPICS,
    FlowOutputs,
    record_batch_run_status,
    get_store_table,
)
from tallyrail.plans.inputs import union_topic_reports, read_messages
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import make_scratch_path
from tallyrail.sources.tables import POSITION_COLUMNS
from tallyrail.sources.warehouse import Warehouse

RESTART_OFFSETS = Table("restart_offsets", "partition_id bigint, restart_offset bigint")
REBUILT_BALANCES = Table(
    "balance", "account_id string, payments bigint, balance bigint"
)


def replay(messages: DataFrame, outputs: FlowOutputs) -> FlowOutputs:
    """Rebuild a flow's topics, quarantine and store from a log, overwriting existing outputs."""
    flow = outputs.flow
    with outputs.warehouse.commit() as commit:
        commit.clear(TOPICS, CONSUMED, get_store_table(flow))
        outputs.consume(commit, build_journal(triage_messages(messages, flow), flow))
        record_batch_run_status(commit, complete=True)
    return outputs


def replay_balances_from(
    messages: DataFrame, reset_to: datetime, output_path: str
) -> DataFrame:
    """Rebuild balances in an empty store, simulating a consumer offset reset to a timestamp.

    As on a broker, each partition restarts at its first offset with a timestamp at or after
    ``reset_to``. All messages from that offset are replayed, even those with earlier timestamps.
    """
    since_reset = messages.filter(col("sent_at") >= timestamp_literal(reset_to))
    restart_offsets = since_reset.groupBy("partition_id").agg(
        F.min("msg_offset").alias("restart_offset")
    )
    warehouse = Warehouse(messages.sparkSession, output_path)
    with warehouse.commit() as commit:
        replayed = filter_from_offsets(
            messages, commit.replace(RESTART_OFFSETS, restart_offsets)
        )
        by_sender = keyed_amounts(decode(replayed, PAYMENTS), PAYMENTS).groupBy(
            "account_id"
        )
        balances = by_sender.agg(
            count("*").alias("payments"), exact_sum("amount").alias("balance")
        )
        commit.replace(REBUILT_BALANCES, balances)
    return warehouse.read(REBUILT_BALANCES)


def reconcile(messages: DataFrame, outputs: FlowOutputs) -> DataFrame:
    """Return a single-row reconciliation of an input topic against a flow's outputs.

    Amounts are decoded from the delivered payloads, as a consumer would read them, to provide an
    independent check on the store totals.
    """
    flow = outputs.flow
    amount_column = flow.amount_column
    metrics = union_all(
        [
            messages.selectExpr("1L as received"),
            outputs.dropped().selectExpr("1L as dropped"),
            outputs.quarantine().selectExpr("1L as invalid"),
            decode(outputs.routed(), flow).selectExpr(
                "1L as routed",
                f"{amount_column} as routed_total",
                f"if({flow.group_column} is null, {amount_column}, 0) as unkeyed_total",
            ),
            outputs.totals().selectExpr(f"{flow.store_value} as store_total"),
        ]
    )
    totals = metrics.agg(*(sum_or_zero(name).alias(name) for name in metrics.columns))
    return totals.selectExpr(
        "*",
        "received = dropped + invalid + routed"
        " and routed_total = store_total + unkeyed_total as balanced",
    )


@job
def payments_batch_replay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay the full payment log and decode the rebuilt rails topics.

    Rerunning with the same ``output`` overwrites the previous results.
    """
    return _replay_and_decode(spark, tables, PAYMENTS, output)


@job
def sales_batch_replay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay the full sales log and decode the rebuilt store topics.

    Rerunning with the same ``output`` overwrites the previous results.
    """
    return _replay_and_decode(spark, tables, SALES, output)


@job
def payments_replay_from_time(
    spark: SparkSession,
    tables: str,
    reset_to: datetime = datetime(2024, 3, 12, 10, 30),
    output: str | None = None,
) -> DataFrame:
    """Reset the payment flow to a point in time and rebuild the balances from there."""
    messages = read_messages(spark, tables, PAYMENTS)
    return replay_balances_from(
        messages, reset_to, output or make_scratch_path(spark, "reset")
    )


@job
def outputs_reconcile(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay both topics and reconcile message counts and amounts against the written outputs."""

    def replay_and_reconcile(messages: DataFrame, flow: Flow) -> DataFrame:
        outputs = FlowOutputs(spark, output and f"{output}/{flow.name}", flow)
        return reconcile(messages, replay(messages, outputs))

    return union_topic_reports(spark, tables, replay_and_reconcile)


def _replay_and_decode(
    spark: SparkSession, tables: str, flow: Flow, output: str | None
) -> DataFrame:
    outputs = FlowOutputs(spark, output, flow)
    replay(read_messages(spark, tables, flow), outputs)
    return decode(outputs.routed(), flow).select(
        *POSITION_COLUMNS, "topic", "msg_key", *flow.fields
    )
