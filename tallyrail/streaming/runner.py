"""Run streaming queries with exactly-once batch commits."""

import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from threading import Event
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyrail.session import conf_defaults, get_shuffle_parallelism
from tallyrail.sources.layout import Table
from tallyrail.sources.warehouse import Commit, Warehouse

# State never expires and may outgrow the heap, so use RocksDB with changelog checkpointing.
# Tracking the row count for progress metrics would add a read to every write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ProgressMismatchError(RuntimeError):
    """The output was written with a different checkpoint, so resuming would double-count rows."""


class IncompleteBatchError(RuntimeError):
    """Stops a query but commits the batch's partial writes. The batch is retried on restart."""


@dataclass(frozen=True)
class Run:
    """Output path, checkpoint location (``progress``) and trigger settings for a stream.

    With an ``interval`` such as "10 seconds" the stream runs until it is stopped. Without one it
    processes the available data and terminates. ``on_commit`` is called with each batch ID once
    the batch's output is visible, for example to notify a consumer.
    """

    output: str
    progress: str
    interval: str | None = None
    on_commit: Callable[[int], None] | None = None

    def part(self, name: str) -> Self:
        """Return a copy of this config scoped to a subdirectory, for one of several queries."""
        return replace(
            self, output=f"{self.output}/{name}", progress=f"{self.progress}/{name}"
        )


def start(
    spark: SparkSession, writer: DataStreamWriter, run: Run, name: str
) -> StreamingQuery:
    """Start a query, resuming from the run's checkpoint if one exists."""
    trigger_options = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    unique_name = f"{name}-{zlib.crc32(run.progress.encode()):08x}"
    defaults = {
        **STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_shuffle_parallelism(spark)),
        # Let AQE coalesce the partitions of a small cached batch, so it writes fewer files.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    with conf_defaults(spark, defaults):
        return writer.trigger(**trigger_options).start(
            queryName=unique_name, checkpointLocation=run.progress
        )


def start_commit_stream(
    stream: DataFrame,
    run: Run,
    name: str,
    write_batch: Callable[[Commit, DataFrame], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each batch within one commit to the warehouse at ``run.output``.

    The commit records the batch ID, which makes writes idempotent. If the job fails before Spark
    checkpoints the batch, it is replayed on restart but not written again.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        warehouse = Warehouse(spark, run.output)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        metadata = warehouse.notes()
        if metadata.get("query", query_id) != query_id:
            raise ProgressMismatchError(
                f"{run.output} was not written under {run.progress}"
            )
        if batch_id <= metadata.get("batch", -1):
            # The rows are already committed, but must be computed for the query's state to advance.
            batch.write.save(format="noop", mode="append")
        else:
            deferred_error = None
            with warehouse.commit() as commit:
                commit.notes["query"] = query_id
                try:
                    write_batch(commit, batch)
                    commit.notes["batch"] = batch_id
                except IncompleteBatchError as exc:
                    deferred_error = exc
            if deferred_error:
                raise deferred_error
        if run.on_commit:
            run.on_commit(batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(stream.sparkSession, writer, run, name)


def start_upsert_stream(
    aggregates: DataFrame, run: Run, table: Table
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only the changed rows."""
    return start_commit_stream(
        aggregates,
        run,
        table.name,
        lambda commit, batch: commit.upsert(table, batch),
        "update",
    )


def await_queries(*queries: StreamingQuery, stop: Event | None = None) -> None:
    """Wait for all queries to terminate. If one fails, stop the others immediately.

    Setting ``stop`` shuts each query down gracefully once its current batch has finished.
    """
    running = list(queries)
    try:
        while running and not (stop and stop.is_set()):
            running = [query for query in running if not query.awaitTermination(1)]
        for query in running:
            _await_current_batch(query)
            query.stop()
    finally:
        for query in running:
            query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_timestamp = get_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(0.05)
