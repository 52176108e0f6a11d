"""Strict mode: each partition stops before its first invalid message instead of skipping it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tallyrail.catalog import job
from tallyrail.flows import INVALID, PAYMENTS, SALES, Flow
from tallyrail.functions.money import exact_sum
from tallyrail.operators.journal import build_journal
from tallyrail.operators.offsets import filter_unapplied
from tallyrail.operators.routing import triage_messages
from tallyrail.operators.skew import join_keyed
from tallyrail.outputs import COMPLETE, CONSUMED, FlowOutputs, record_batch_run_status
from tallyrail.plans.inputs import read_messages
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import IterationState
from tallyrail.sources.tables import POSITION_COLUMNS

BLOCKERS = Table(
    "blockers",
    "partition_id bigint, stop_offset bigint, reason string, blocking_key string",
)


def run_strict(messages: DataFrame, outputs: FlowOutputs) -> bool:
    """Consume each partition's pending messages, stopping before its first invalid message.

    Returns whether the run is complete. An incomplete run is flagged in the commit's ``complete``
    note, and the blocking messages are recorded in ``blockers``. Later runs revalidate those
    first and skip partitions that are still blocked. A partition resumes once its blocking message
    is fixed or removed from the log.
    """
    flow = outputs.flow
    scratch = IterationState(messages.sparkSession, "strict")
    with outputs.warehouse.commit() as commit:
        pending = filter_unapplied(messages, commit.read(CONSUMED), scratch)
        if commit.notes.get(COMPLETE, True):
            commit.clear(BLOCKERS)
        else:
            blocker_offsets = commit.read(BLOCKERS).selectExpr(
                "partition_id", "stop_offset as msg_offset"
            )
            to_revalidate = pending.join(
                blocker_offsets, list(POSITION_COLUMNS), "left_semi"
            )
            unresolved_blockers = commit.replace(
                BLOCKERS,
                find_first_invalid_messages(triage_messages(to_revalidate, flow)),
            )
            pending = _join_on_partition(pending, unresolved_blockers, "left_anti")

        if not pending.isEmpty():
            new_blockers = commit.append(
                BLOCKERS, find_first_invalid_messages(triage_messages(pending, flow))
            )
            unblocked = filter_before_blockers(pending, new_blockers)
            outputs.consume(
                commit, build_journal(triage_messages(unblocked, flow), flow)
            )

        is_complete = commit.read(BLOCKERS).isEmpty()
        record_batch_run_status(commit, is_complete)
    return is_complete


def find_first_invalid_messages(triaged: DataFrame) -> DataFrame:
    """Return each partition's first invalid message, using the ``blockers`` schema."""
    by_partition = triaged.filter(col("verdict") == INVALID).groupBy("partition_id")
    return by_partition.agg(
        F.min("msg_offset").alias("stop_offset"),
        min_by("reason", "msg_offset").alias("reason"),
        min_by("msg_key", "msg_offset").alias("blocking_key"),
    )


def filter_before_blockers(messages: DataFrame, blockers: DataFrame) -> DataFrame:
    """Keep the messages before each partition's stop offset, or all of them if it has none."""
    joined = _join_on_partition(
        messages, blockers.select("partition_id", "stop_offset"), "left"
    )
    return joined.filter("stop_offset is null or msg_offset < stop_offset").drop(
        "stop_offset"
    )


def build_strict_report(outputs: FlowOutputs) -> DataFrame:
    """Report each partition's stop offset, reason, consumed and routed counts, and routed total."""
    by_partition = outputs.entries(*outputs.flow.output_topics).groupBy("partition_id")
    routed_totals = by_partition.agg(
        count("*").alias("routed"), exact_sum("amount").alias("total")
    )
    return (
        outputs.warehouse.read(BLOCKERS)
        .join(outputs.positions(), "partition_id", "full")
        .join(routed_totals, "partition_id", "left")
        .select("partition_id", "stop_offset", "reason", "consumed", "routed", "total")
        .fillna(0, ["consumed", "routed", "total"])
    )


@job
def payments_stop_on_invalid(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the payment flow in strict mode, restart it, and report where each partition stopped."""
    return _run_and_restart(spark, tables, PAYMENTS, output)


@job
def sales_stop_on_invalid(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the sales flow in strict mode, restart it, and report where each partition stopped."""
    return _run_and_restart(spark, tables, SALES, output)


def _run_and_restart(
    spark: SparkSession, tables: str, flow: Flow, output: str | None
) -> DataFrame:
    messages = read_messages(spark, tables, flow)
    outputs = FlowOutputs(spark, output, flow)
    if not run_strict(messages, outputs):
        run_strict(messages, outputs)
    return build_strict_report(outputs)


def _join_on_partition(messages: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    return join_keyed(messages, lookup, ["partition_id"], how, row_id=["msg_offset"])
