"""Replay recorded tables through a streaming job, restarting it between increments.

Rows reach the job unchanged. Use playback to run a stream over historical data, or to verify
before a deployment that it resumes from its checkpoint.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from os.path import commonprefix
from posixpath import basename
from typing import Self
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrail.flows import FLOWS
from tallyrail.operators.offsets import range_bucket_id
from tallyrail.sources.files import Folder
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import make_scratch_path
from tallyrail.sources.tables import ARRIVAL_ORDER_COLUMNS, SCHEMAS, read_table
from tallyrail.sources.topics import BATCH_BYTES, stream_folder
from tallyrail.sources.warehouse import Warehouse
from tallyrail.streaming.runner import Run, await_queries

QueryStarter = Callable[..., StreamingQuery | Sequence[StreamingQuery]]

NUM_INCREMENTS = 2

_TABLE_BY_TOPIC = {flow.inbound_topic: flow.messages_table for flow in FLOWS}


class PlannedCrash(RuntimeError):
    """Raised deliberately to fail a query and exercise its recovery."""


class Playback:
    """Replay recorded tables in a run that writes to ``output``, which must be a new directory.

    A multi-file table is streamed in place, and each increment exposes more of its files. A
    single-file table cannot be split that way, nor can a table whose rows must arrive
    ``in_order``. Those are copied once, range-partitioned by arrival order.

    Like ``FolderTopics``, a playback exposes its topics through ``read`` and ``stream``.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        *table_names: str,
        output: str | None = None,
        in_order: bool = False,
    ):
        output = output or make_scratch_path(spark, "playback")
        if Folder(spark, output).glob("*"):
            raise FileExistsError(
                f"a playback starts afresh, but {output} is not empty"
            )
        self.spark = spark
        self.run = Run(output, f"{output}/_progress")
        self._feeds = {
            name: _StreamSource(spark, tables, name, in_order) for name in table_names
        }

    def deliveries(self) -> Iterator[None]:
        """Expose the next increment of every table on each iteration."""
        for increment in range(NUM_INCREMENTS):
            for source in self._feeds.values():
                source.deliver(increment)
            yield

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the messages delivered to a topic so far."""
        source = self._feeds[_TABLE_BY_TOPIC[topic]]
        return (
            spark.read.schema(source.schema)
            .options(**source.options)
            .parquet(source.folder)
        )

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read a topic's delivered messages as a streaming DataFrame."""
        return self._feeds[_TABLE_BY_TOPIC[topic]].stream(spark)

    def play(self, start_queries: QueryStarter, crash_first: bool = False) -> Self:
        """After each increment, call ``start_queries(*streams, run)`` and await termination.

        With ``crash_first``, a failure is injected into the first run after its output is
        committed but before the batch is checkpointed.
        """
        deliveries = self.deliveries()
        if crash_first:
            next(deliveries)
            try:
                self._work_off(start_queries, replace(self.run, on_commit=_crash))
            except StreamingQueryException as exc:
                if PlannedCrash.__name__ not in str(exc):
                    raise
        for _ in deliveries:
            self._work_off(start_queries, self.run)
        return self

    def result(self, table: Table) -> DataFrame:
        """Read one of the job's output tables."""
        return Warehouse(self.spark, self.run.output).read(table)

    def _work_off(self, start_queries: QueryStarter, run: Run) -> None:
        queries = start_queries(
            *(source.stream(self.spark) for source in self._feeds.values()), run
        )
        await_queries(*(queries if isinstance(queries, Sequence) else [queries]))


class _StreamSource:
    """A table's streaming source directory and the reader options that select delivered files."""

    def __init__(self, spark: SparkSession, tables: str, name: str, in_order: bool):
        df = read_table(spark, tables, name)
        self.schema = SCHEMAS[name]
        self.options = {"recursiveFileLookup": "true"}
        self._files = sorted({unquote(basename(path)) for path in df.inputFiles()})
        self._batch_bytes = None if in_order else BATCH_BYTES
        self._copy = None
        self.folder = f"{tables}/{name}.parquet"
        if in_order or len(self._files) < NUM_INCREMENTS:
            self._copy = Folder(spark, make_scratch_path(spark, name))
            self._copy.make("inbox")
            self.folder = self._copy.resolve("inbox")
            increment = range_bucket_id(df, ARRIVAL_ORDER_COLUMNS[name], NUM_INCREMENTS)
            writer = df.withColumn("instalment", increment).write.partitionBy(
                "instalment"
            )
            writer.parquet(self._copy.resolve("waiting"))

    def deliver(self, increment: int) -> None:
        if self._copy:
            self._copy.move(f"waiting/instalment={increment}", f"inbox/{increment}")
        else:
            num_visible = len(self._files) * (increment + 1) // NUM_INCREMENTS
            self.options = {
                "pathGlobFilter": _build_prefix_glob(num_visible, self._files)
            }

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_folder(
            spark, self.folder, self.schema, self._batch_bytes, **self.options
        )


def _build_prefix_glob(count: int, names: list[str]) -> str:
    """Build a glob for the first ``count`` sorted names, using prefixes to keep it short."""
    if count == len(names):
        return "*"
    prefixes = {
        name[: len(commonprefix([name, names[count]])) + 1] for name in names[:count]
    }
    return (
        "{" + ",".join(re.sub(r"\W", "?", prefix) for prefix in sorted(prefixes)) + "}*"
    )


def _crash(batch: int) -> None:
    raise PlannedCrash(f"planned crash after the output of batch {batch}")
