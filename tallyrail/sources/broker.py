"""Kafka-backed topics with the same interface as ``FolderTopics``.

Requires Spark's Kafka connector, ``org.apache.spark:spark-sql-kafka-0-10_2.13``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tallyrail.functions.text import decode_utf8
from tallyrail.functions.times import to_utc_time
from tallyrail.sources.tables import HEADERS_TYPE


@dataclass(frozen=True)
class BrokerTopics:
    """Topics on a Kafka cluster. ``client_options`` holds Kafka client properties, e.g. for TLS."""

    servers: str
    client_options: Mapping[str, str] = field(default_factory=dict)
    batch_messages: int = 500_000_000
    task_messages: int = 1_000_000

    def connection_options(self) -> dict[str, str]:
        client_config = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{key}": value for key, value in client_config.items()}

    def source_options(self, topic: str) -> dict[str, str]:
        """Return the Kafka source options for a topic.

        The first run reads from the earliest offset; later runs resume from the checkpoint. Large
        partitions are split across tasks, and the job fails if messages expire before being read.
        """
        return {
            **self.connection_options(),
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "failOnDataLoss": "true",
            "maxRecordsPerPartition": str(self.task_messages),
        }

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages currently in a topic as a batch."""
        return from_kafka_records(self._load(spark.read, self.source_options(topic)))

    def read_from(
        self, spark: SparkSession, topic: str, offsets: Mapping[int, int]
    ) -> DataFrame:
        """Read from per-partition starting offsets, or read the whole topic if any are missing."""
        if offsets:
            options = {
                **self.source_options(topic),
                "startingOffsets": json.dumps({topic: offsets}),
            }
            messages = from_kafka_records(self._load(spark.read, options))
            try:
                messages.isEmpty()
                return messages
            except (Py4JJavaError, PySparkException) as error:
                if "TopicPartitions" not in str(error):
                    raise
        return self.read(spark, topic)

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic as a stream, starting from the earliest offset."""
        options = {
            **self.source_options(topic),
            "maxOffsetsPerTrigger": str(self.batch_messages),
        }
        return from_kafka_records(self._load(spark.readStream, options))

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Publish messages with at-least-once delivery, blocking until all are acknowledged."""
        options = {"kafka.acks": "all", **self.connection_options(), "topic": topic}
        self._save(to_kafka_records(messages), options)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, options: dict
    ) -> DataFrame:
        return reader.load(format="kafka", **options)

    def _save(self, records: DataFrame, options: dict) -> None:
        records.write.save(format="kafka", **options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        "topic",
        to_utc_time("timestamp").alias("sent_at"),
        decode_utf8(col("key")).alias("msg_key"),
        col("value").alias("payload"),
        col("headers").cast(HEADERS_TYPE),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. The sink takes no timestamp, so Kafka assigns one."""
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("payload").alias("value"),
        col("headers").cast("array<struct<key: string, value: binary>>"),
    )
