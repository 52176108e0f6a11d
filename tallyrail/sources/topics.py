"""Topics backed by Parquet directories, for running the service without a broker."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyrail.operators.offsets import assign_next_offsets
from tallyrail.sources.files import Folder
from tallyrail.sources.scratch import materialize
from tallyrail.sources.tables import MESSAGE_SCHEMA, POSITION_COLUMNS

# Approximate micro-batch size for a backlog, which limits how much is reprocessed after a failure.
BATCH_BYTES = 256 * 2**30

# By default, Spark silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# File storing the partition count of a topic that started empty, as partitions may still be empty.
_PARTITIONS = "_partitions"


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int | None = BATCH_BYTES,
    **options,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, oldest files first."""
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.schema(schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, **rate_limit, **options
    )
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored at ``<root>/<topic>``. Each topic supports only one producer at a time."""

    root: str
    batch_bytes: int = BATCH_BYTES

    def folder(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages currently in a topic as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder(topic))

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic as a stream, starting from the earliest message."""
        return stream_folder(
            spark, self.folder(topic), MESSAGE_SCHEMA, self.batch_bytes
        )

    def create(self, messages: DataFrame, topic: str) -> None:
        """Create a topic, preserving message partitions and offsets. Fails if the topic exists."""
        messages.write.parquet(self.folder(topic))

    def publish(
        self, messages: DataFrame, topic: str, partitions: int = 8
    ) -> DataFrame:
        """Append messages to a topic and return each one's ``seq``, assigned partition and offset.

        Input offsets must be unique; they define the order and are returned as ``seq``. Existing
        partitions are preserved, so ``partitions`` applies only if the topic has none.
        """
        spark = messages.sparkSession
        publish_id = uuid4().hex
        assigned = assign_next_offsets(self._ends(spark, topic, partitions), messages)
        assigned.withColumn("publish", lit(publish_id)).write.parquet(
            self.folder(topic), "append"
        )
        reader = spark.read.schema(f"{MESSAGE_SCHEMA}, seq bigint, publish string")
        published = reader.parquet(self.folder(topic)).filter(
            col("publish") == publish_id
        )
        return published.select("seq", *POSITION_COLUMNS)

    def _ends(self, spark: SparkSession, topic: str, partitions: int) -> DataFrame:
        folder = Folder(spark, self.folder(topic))
        folder.make()
        positions = self.read(spark, topic).select(*POSITION_COLUMNS)
        if not folder.exists(_PARTITIONS) and positions.isEmpty():
            folder.create_text(_PARTITIONS, str(partitions))
        if folder.exists(_PARTITIONS):
            positions = positions.union(
                spark.range(int(folder.read_text(_PARTITIONS))).selectExpr("id", "-1")
            )
        last_offsets = positions.groupBy("partition_id").agg(
            F.max("msg_offset").alias("end")
        )
        return materialize(last_offsets, "topic-ends")
