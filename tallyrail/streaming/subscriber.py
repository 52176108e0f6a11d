"""Subscribe to the output topics as a downstream consumer, using only their directories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import Flow
from tallyrail.functions.money import exact_sum
from tallyrail.operators import offsets
from tallyrail.operators.codec import decode
from tallyrail.operators.frames import union_all
from tallyrail.outputs import FlowOutputs
from tallyrail.sources.files import Folder
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import IterationState
from tallyrail.sources.tables import MESSAGE_SCHEMA, POSITION_COLUMNS
from tallyrail.sources.topics import stream_folder
from tallyrail.sources.warehouse import Commit, Warehouse
from tallyrail.streaming.runner import Run, start_commit_stream, await_queries
from tallyrail.streaming.service import create_playback_service


def _merge_topic_stats(figures: DataFrame) -> DataFrame:
    return figures.groupBy("topic").agg(
        F.sum("messages").alias("messages"),
        zeroifnull(exact_sum("total")).alias("total"),
        F.max("last_sent").alias("last_sent"),
    )


TOPIC_STATS = Table(
    "figures",
    "topic string, messages bigint, total bigint, last_sent timestamp_ntz",
    _merge_topic_stats,
)
RECEIVED_OFFSETS = Table(
    "received",
    f"topic string, {offsets.APPLIED_SCHEMA}",
    lambda received: offsets.merge_applied(received, "topic"),
)


def subscribe(outputs: FlowOutputs) -> DataFrame:
    """Stream a flow's output topics from the earliest message. The topics need not exist yet.

    Failed writes are never visible. A replay redelivers its messages, which compensates for any
    files it replaced before they were read.
    """
    spark, streams = outputs.warehouse.spark, []
    for topic in outputs.flow.output_topics:
        folder = Folder(spark, outputs.topic_folder(topic))
        folder.make()
        messages = stream_folder(
            spark,
            folder.root,
            MESSAGE_SCHEMA,
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
        )
        streams.append(messages.withColumn("topic", lit(topic)))
    return union_all(streams)


def start_subscriber(streams: Mapping[Flow, DataFrame], run: Run) -> StreamingQuery:
    """Maintain a count and total per output topic, deduplicating by source partition and offset."""
    amounts = union_all(
        decode(messages, flow).selectExpr(
            "topic",
            *POSITION_COLUMNS,
            f"{flow.amount_column} as total",
            "sent_at as last_sent",
        )
        for flow, messages in streams.items()
    )
    scratch = IterationState(amounts.sparkSession, "subscriber")

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        # Materialize the batch, as a replay might replace the topic files between two reads.
        deduplicated = scratch.save(
            "batch", batch.dropDuplicates(["topic", *POSITION_COLUMNS])
        )
        new_messages = offsets.filter_unapplied(
            deduplicated, commit.read(RECEIVED_OFFSETS), scratch, "topic"
        )
        commit.upsert(
            TOPIC_STATS, _merge_topic_stats(new_messages.withColumn("messages", lit(1)))
        )
        commit.upsert(
            RECEIVED_OFFSETS,
            RECEIVED_OFFSETS.merge(offsets.offset_bits(deduplicated, "topic")),
        )

    return start_commit_stream(amounts, run, "subscriber", process_batch)


def read_topic_stats(spark: SparkSession, run: Run, topics: Sequence[str]) -> DataFrame:
    """Read the subscriber's per-topic statistics, filling in zeros for topics with no messages."""
    zero_counts = spark.range(1).select(
        explode(lit(topics)).alias("topic"), lit(0).alias("messages")
    )
    return _merge_topic_stats(
        union_all([Warehouse(spark, run.output).read(TOPIC_STATS), zero_counts])
    )


@job
def output_topics_subscribe(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count and sum the four output topics as the flows write to them, across a restart."""
    playback, service = create_playback_service(spark, tables, output)
    run = playback.run.part("subscriber")
    streams = {outputs.flow: subscribe(outputs) for outputs in service.outputs()}
    for _ in playback.deliveries():
        service.serve()
        await_queries(start_subscriber(streams, run))
    return read_topic_stats(
        spark, run, [topic for flow in streams for topic in flow.output_topics]
    )
