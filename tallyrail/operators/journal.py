"""Convert events to outgoing messages, either published by a producer or forwarded by a flow."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, pmod, when, xxhash64

from tallyrail.flows import DROPPED, ROUTED, Flow
from tallyrail.operators.codec import encoded_event
from tallyrail.operators.routing import output_topic
from tallyrail.sources.tables import HEADERS_TYPE, MESSAGE_SCHEMA

JOURNAL_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, store_key string, amount bigint"


def as_messages(events: DataFrame, flow: Flow, num_partitions: int = 8) -> DataFrame:
    """Convert recorded events to messages for the flow's input topic, keyed by event ID.

    Messages are hash-partitioned by key, or by ``seq`` if the key is null. ``seq`` is also used as
    the offset: it preserves arrival order and offsets may have gaps, so no sort is needed. These
    partitions and offsets apply to a new topic; appending to an existing topic reassigns them.
    """
    partition_key = coalesce(col(flow.id_column), col("seq").cast("string"))
    return events.select(
        pmod(xxhash64(partition_key), lit(num_partitions)).alias("partition_id"),
        col("seq").alias("msg_offset"),
        lit(flow.inbound_topic).alias("topic"),
        col("event_time").alias("sent_at"),
        col(flow.id_column).alias("msg_key"),
        encoded_event(flow).alias("payload"),
        array().cast(HEADERS_TYPE).alias("headers"),
    )


def build_journal(triaged: DataFrame, flow: Flow) -> DataFrame:
    """Build one journal row per triaged message, with the ``topic`` determined by its verdict.

    Routed messages carry the adjusted event. Invalid messages go to the quarantine topic and
    dropped messages to the dropped topic, both with their reason and original payload. All keep
    their source partition, offset, timestamp, key and headers. ``store_key`` and ``amount``
    denormalize a routed message's store update, so totals can be computed without re-parsing.
    """
    return triaged.withColumns(flow.adjustments()).select(*_journal_columns(flow))


@cache
def _journal_columns(flow: Flow) -> list[Column | str]:
    is_routed = col("verdict") == ROUTED
    topic = (
        when(is_routed, output_topic(flow))
        .when(col("verdict") == DROPPED, flow.dropped_topic)
        .otherwise(flow.quarantine_topic)
    )
    return [
        "partition_id",
        "msg_offset",
        topic.alias("topic"),
        "sent_at",
        "msg_key",
        when(is_routed, encoded_event(flow)).otherwise(col("payload")).alias("payload"),
        "headers",
        "reason",
        when(is_routed, col(flow.group_column)).alias("store_key"),
        when(is_routed, col(flow.amount_column)).alias("amount"),
    ]
