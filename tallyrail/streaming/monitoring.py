"""Service monitoring: consumer lag and invalid message rates."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    min_by,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import DROPPED, INVALID, PAYMENTS, SALES, Flow
from tallyrail.functions.times import (
    epoch_micros,
    hour_start,
    timestamp_literal,
    utc_now,
)
from tallyrail.operators.frames import union_all, with_flow
from tallyrail.operators.offsets import filter_from_offsets, filter_unapplied
from tallyrail.operators.routing import triage_messages
from tallyrail.outputs import CONSUMED, FlowOutputs, summarize_consumed_offsets
from tallyrail.settings import ServiceSettings
from tallyrail.sources.broker import BrokerTopics
from tallyrail.sources.layout import KeepLatest, Table
from tallyrail.sources.scratch import IterationState
from tallyrail.sources.tables import POSITION_COLUMNS
from tallyrail.sources.warehouse import Warehouse
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, start_upsert_stream, await_queries
from tallyrail.streaming.service import (
    Topics,
    get_flow_outputs,
    create_playback_service,
)

LAG_READINGS = Table(
    "lag_readings",
    "flow string, partition_id bigint, observed_at timestamp_ntz, end_offset bigint, "
    "consumed_offset bigint, consumed bigint, lag_messages bigint, next_sent_at timestamp_ntz",
)
REJECT_RATES = Table(
    "reject_rates",
    "flow string, hour_start timestamp_ntz, messages bigint, invalid bigint, dropped bigint, "
    "invalid_share double, alert boolean",
    KeepLatest(["flow", "hour_start"]),
)


def compute_partition_lag(topics: Topics, outputs: FlowOutputs) -> DataFrame:
    """Count a flow's uncommitted messages in each partition of its input topic.

    Messages are counted because offsets have gaps. ``next_sent_at`` is the timestamp of the first
    pending message. The topic is read from the committed offsets. Unlike a broker, a file source
    may add lower offsets or new partitions; a row count mismatch then triggers a full scan.
    """
    spark = outputs.warehouse.spark
    topic = outputs.flow.inbound_topic
    scratch = IterationState(spark, "lag")
    consumed = outputs.warehouse.read(CONSUMED)
    positions, consumed_count = scratch.save_counting(
        "positions", summarize_consumed_offsets(consumed), "sum(consumed)"
    )
    start_offsets = positions.selectExpr("partition_id", "last_offset + 1")

    def compute_backlog(pending: DataFrame) -> tuple[DataFrame, int | None]:
        backlog = pending.groupBy("partition_id").agg(
            F.max("msg_offset").alias("end_offset"),
            count("*").alias("lag_messages"),
            min_by("sent_at", "msg_offset").alias("next_sent_at"),
        )
        return scratch.save_counting("backlog", backlog, "sum(lag_messages)")

    if isinstance(topics, BrokerTopics):
        recent = topics.read_from(spark, topic, dict(start_offsets.collect()))
        recent = scratch.save("recent", recent.select(*POSITION_COLUMNS, "sent_at"))
        backlog, _ = compute_backlog(filter_unapplied(recent, consumed, scratch))
    else:
        messages = topics.read(spark, topic)
        backlog, pending_count = compute_backlog(
            filter_from_offsets(messages, start_offsets)
        )
        if (consumed_count or 0) + (pending_count or 0) != messages.count():
            backlog, _ = compute_backlog(filter_unapplied(messages, consumed, scratch))
    joined = positions.join(backlog, "partition_id", "full").fillna(
        0, ["consumed", "lag_messages"]
    )
    partition_lag = joined.withColumn(
        "end_offset", greatest("end_offset", "last_offset")
    )
    return partition_lag.withColumnRenamed("last_offset", "consumed_offset")


@dataclass(frozen=True)
class LagMonitor:
    """Compares a service's input topics with its outputs, whether or not it is running."""

    spark: SparkSession
    settings: ServiceSettings
    topics: Topics
    output: str

    def record(self, now: datetime | None = None) -> None:
        """Record the current lag of every partition."""
        readings = union_all(map(self._measure, self.settings.flows()))
        with self._readings().commit() as commit:
            observed_at = timestamp_literal(now or utc_now())
            commit.append(LAG_READINGS, readings.withColumn("observed_at", observed_at))

    def report(self) -> DataFrame:
        """Return all lag readings, with consumption and catch-up rates since the previous one.

        ``catch_up_per_second`` is negative while lag is growing. ``seconds_to_catch_up`` is null
        in that case, and 0 when there is no lag.
        """
        window = Window.partitionBy("flow", "partition_id").orderBy("observed_at")

        def delta(metric: Column) -> Column:
            return metric - F.lag(metric).over(window)

        elapsed_seconds = delta(epoch_micros("observed_at")) / 1e6
        lag = col("lag_messages")
        catch_up_rate = col("catch_up_per_second")
        rates = {
            "consumed_per_second": try_divide(delta(col("consumed")), elapsed_seconds),
            "catch_up_per_second": try_divide(delta(-lag), elapsed_seconds),
        }
        remaining_seconds = when(lag == 0, 0.0).when(
            catch_up_rate > 0, lag / catch_up_rate
        )
        readings = self._readings().read(LAG_READINGS)
        return readings.withColumns(rates).withColumn(
            "seconds_to_catch_up", remaining_seconds
        )

    def _measure(self, flow: Flow) -> DataFrame:
        outputs = get_flow_outputs(self.spark, self.settings, self.output, flow)
        return with_flow(compute_partition_lag(self.topics, outputs), flow)

    def _readings(self) -> Warehouse:
        return Warehouse(
            self.spark, f"{self.output}/{self.settings.service_id}/monitor"
        )


def start_reject_rates(
    payments: DataFrame, sales: DataFrame, run: Run, alert_one_in: int = 10
) -> StreamingQuery:
    """Track hourly rejects per topic, alerting when the invalid rate exceeds ``1 / alert_one_in``.

    Late messages update the hour they were sent in. State is only one row per flow and hour, so
    it is never evicted.
    """
    triaged = union_all(
        with_flow(triage_messages(messages, flow).select("sent_at", "verdict"), flow)
        for flow, messages in ((PAYMENTS, payments), (SALES, sales))
    )
    hourly_counts = triaged.groupBy(
        "flow", hour_start("sent_at").alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        count_if(col("verdict") == INVALID).alias("invalid"),
        count_if(col("verdict") == DROPPED).alias("dropped"),
    )
    rates = hourly_counts.selectExpr(
        "*",
        "invalid / messages as invalid_share",
        f"invalid * {alert_one_in} > messages as alert",
    )
    return start_upsert_stream(rates, run, REJECT_RATES)


@job
def service_lag_monitor(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report each partition's lag and catch-up rate, sampled during and after processing."""
    playback, service = create_playback_service(spark, tables, output)
    monitor = LagMonitor(spark, service.settings, service.topics, service.run.output)
    for _ in playback.deliveries():
        queries = service.start()
        try:
            monitor.record()
        finally:
            await_queries(*queries)
    monitor.record()
    return monitor.report()


@job
def topics_stream_reject_rate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the hourly invalid message rate for both topics, flagging hours over the threshold."""
    playback = Playback(
        spark, tables, PAYMENTS.messages_table, SALES.messages_table, output=output
    )
    return playback.play(start_reject_rates).result(REJECT_RATES)
