"""Jobs that publish, decode and validate input topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS, ROUTED, SALES, Flow
from tallyrail.operators.codec import decode
from tallyrail.operators.frames import union_all
from tallyrail.operators.journal import as_messages
from tallyrail.operators.routing import route, triage_messages
from tallyrail.operators.totals import topic_totals
from tallyrail.outputs import FlowOutputs
from tallyrail.plans.inputs import read_events, read_messages
from tallyrail.plans.replay import replay
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import make_scratch_path
from tallyrail.sources.tables import MESSAGE_SCHEMA, POSITION_COLUMNS
from tallyrail.sources.topics import FolderTopics
from tallyrail.sources.warehouse import Warehouse

REJECTS = Table(
    "rejects",
    f"{MESSAGE_SCHEMA}, verdict string, reason string",
    partition_by="verdict",
)


def write_rejected_messages(messages_df: DataFrame, flow: Flow, path: str) -> DataFrame:
    """Write the messages that the flow would not route, unchanged and with rejection reasons.

    The table is partitioned by verdict; ``verdict=invalid`` is the quarantine.
    """
    rejected_df = triage_messages(messages_df, flow).filter(col("verdict") != ROUTED)
    warehouse = Warehouse(messages_df.sparkSession, path)
    with warehouse.commit() as commit:
        commit.replace(REJECTS, rejected_df)
    return warehouse.read(REJECTS)


@job
def payments_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode raw payment messages into typed rows, with a status flagging undecodable ones."""
    return _read_decoded_messages(spark, tables, PAYMENTS)


@job
def sales_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode raw sale messages into typed rows, with a status flagging undecodable ones."""
    return _read_decoded_messages(spark, tables, SALES)


@job
def payments_rejects(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report rejected payment messages with their reasons and quarantine the invalid ones."""
    return _run_validation(spark, tables, PAYMENTS, output)


@job
def sales_rejects(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report rejected sale messages with their reasons and quarantine the invalid ones."""
    return _run_validation(spark, tables, SALES, output)


@job
def payments_topic_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the expected payment count and total per rails topic without writing output."""
    return _compute_expected_totals(spark, tables, PAYMENTS)


@job
def sales_topic_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the expected sale count and total per store topic without writing output."""
    return _compute_expected_totals(spark, tables, SALES)


@job
def payments_publish(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the recorded payments as JSON keyed by payment ID, and read the topic back."""
    return _cast_payload_to_string(_publish_events(spark, tables, PAYMENTS, output))


@job
def sales_publish(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the recorded sales as JSON keyed by event ID, and read the topic back."""
    return _cast_payload_to_string(_publish_events(spark, tables, SALES, output))


@job
def payments_topic_append(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append recorded payments to a copy of their topic and return their partitions and offsets.

    Payments on the first configured rails are published first, and the rest in a second batch.
    """
    topics = FolderTopics(output or make_scratch_path(spark, "topics"))
    topic = PAYMENTS.inbound_topic
    topics.create(read_messages(spark, tables, PAYMENTS), topic)
    events_df = read_events(spark, tables, PAYMENTS)
    in_first_batch = col("rails").eqNullSafe(next(iter(PAYMENTS.routes)))
    offsets_df = union_all(
        topics.publish(
            as_messages(events_df.filter(batch_filter), PAYMENTS), topic, partitions=1
        )
        for batch_filter in (in_first_batch, ~in_first_batch)
    )
    appended_df = offsets_df.join(topics.read(spark, topic), list(POSITION_COLUMNS))
    return appended_df.selectExpr(
        "seq", *POSITION_COLUMNS, "sent_at", "msg_key", "string(payload) as payload"
    )


@job
def payments_round_trip_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the payments, run the flow, then count and sum the messages on each rails topic."""
    return _run_end_to_end(spark, tables, PAYMENTS, output)


@job
def sales_round_trip_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the sales, run the flow, then count and sum the messages on each store topic."""
    return _run_end_to_end(spark, tables, SALES, output)


def _read_decoded_messages(spark: SparkSession, tables: str, flow: Flow) -> DataFrame:
    decoded_df = decode(read_messages(spark, tables, flow), flow)
    return decoded_df.select(*POSITION_COLUMNS, "msg_key", "status", *flow.fields)


def _run_validation(
    spark: SparkSession, tables: str, flow: Flow, output: str | None
) -> DataFrame:
    path = output or make_scratch_path(spark, flow.name)
    rejected_df = write_rejected_messages(
        read_messages(spark, tables, flow), flow, path
    )
    return rejected_df.select(*POSITION_COLUMNS, "msg_key", "verdict", "reason")


def _compute_expected_totals(spark: SparkSession, tables: str, flow: Flow) -> DataFrame:
    routed_df = route(decode(read_messages(spark, tables, flow), flow), flow)
    return topic_totals(
        routed_df.withColumnRenamed(flow.amount_column, "amount"), flow.output_topics
    )


def _publish_events(
    spark: SparkSession, tables: str, flow: Flow, output: str | None
) -> DataFrame:
    topics = FolderTopics(output or make_scratch_path(spark, "topics"))
    topics.create(
        as_messages(read_events(spark, tables, flow), flow), flow.inbound_topic
    )
    return topics.read(spark, flow.inbound_topic)


def _cast_payload_to_string(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        "msg_offset as seq", "topic", "sent_at", "msg_key", "string(payload) as payload"
    )


def _run_end_to_end(
    spark: SparkSession, tables: str, flow: Flow, output: str | None
) -> DataFrame:
    published_df = _publish_events(spark, tables, flow, output and f"{output}/input")
    outputs = replay(published_df, FlowOutputs(spark, output, flow))
    routed_df = decode(outputs.routed(), flow).withColumnRenamed(
        flow.amount_column, "amount"
    )
    return topic_totals(routed_df, flow.output_topics)
