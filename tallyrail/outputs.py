"""The outputs of a flow, for both batch and streaming runs.

    topics/topic=<name>/   a partition per output topic, plus the quarantine and the drop log
    <store>/               the totals: ``balance`` or ``totalAmount``
    consumed/              the exact offsets consumed from each input partition
    releases/              the quarantined messages that were delivered from a correction

All are updated in a single commit, so the store is always consistent with the topics.
"""

from collections.abc import Callable
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyrail.flows import Flow
from tallyrail.operators.journal import JOURNAL_SCHEMA
from tallyrail.operators.offsets import APPLIED_SCHEMA, BLOCK_KEY, offset_bits
from tallyrail.operators.totals import sum_by_key
from tallyrail.session import run_concurrently
from tallyrail.sources.layout import SumByKey, Clustering, Table
from tallyrail.sources.scratch import make_scratch_path
from tallyrail.sources.tables import POSITION_COLUMNS
from tallyrail.sources.warehouse import Commit, Warehouse

Relay = Callable[[DataFrame, str], object]

_CONSUMED_FIGURES = [
    "bit_or(applied) as applied",
    "max(last_offset) as last_offset",
    "sum(consumed) as consumed",
]


def _merge_consumed(consumed: DataFrame) -> DataFrame:
    return consumed.groupBy(*BLOCK_KEY).agg(*map(expr, _CONSUMED_FIGURES))


def _as_consumed(messages: DataFrame) -> DataFrame:
    bitmaps = offset_bits(messages, "msg_offset")
    with_counts = bitmaps.selectExpr("*", "msg_offset as last_offset", "1L as consumed")
    grouped = with_counts.groupingSets([BLOCK_KEY, ["partition_id"]], *BLOCK_KEY)
    return grouped.agg(*map(expr, _CONSUMED_FIGURES)).sortWithinPartitions("block")


TOPICS = Table("topics", JOURNAL_SCHEMA, partition_by="topic")
RELEASES = Table(
    "releases", "partition_id bigint, msg_offset bigint, correction_id bigint"
)

# Each partition has one row per offset block, plus a summary row with a null block.
CONSUMED = Table(
    "consumed",
    f"{APPLIED_SCHEMA}, last_offset bigint, consumed bigint",
    _merge_consumed,
)

# Commit metadata keys: whether the last batch run processed all its input; whether a stream may
# receive already consumed messages; and the first write whose messages have not been relayed.
COMPLETE = "complete"
MAY_REPEAT = "may_repeat"
UNSENT_SINCE = "unsent_since"


def get_store_table(flow: Flow) -> Table:
    """Return the flow's store table, where upserts add amounts to each key's total."""
    schema = f"{flow.store_key} string, {flow.store_value} bigint"
    clustering = Clustering.by_hash(flow.store_key) if flow.has_many_keys else None
    return Table(flow.store, schema, SumByKey([flow.store_key]), clustering=clustering)


def summarize_consumed_offsets(consumed: DataFrame) -> DataFrame:
    """Return the highest consumed offset and the message count for each input partition."""
    return consumed.filter("block is null").select(
        "partition_id", "last_offset", "consumed"
    )


def record_batch_run_status(commit: Commit, complete: bool) -> None:
    """Record whether a batch run completed, and clear earlier streaming progress as stale."""
    for note_key in ("query", "batch"):
        commit.notes.pop(note_key, None)
    commit.notes.update({COMPLETE: complete, MAY_REPEAT: True})


class FlowOutputs:
    """The outputs of a flow, by default in a new shared folder. They can be read while it runs.

    A ``relay`` also publishes the output topics to an external sink, such as a broker. It runs
    before each commit, so delivery is at-least-once: a crash may duplicate messages but never loses
    them. Messages written without a relay are published by the next run that has one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        flow: Flow,
        relay: Relay | None = None,
    ):
        self.flow = flow
        self.relay = relay
        self.warehouse = Warehouse(spark, folder or make_scratch_path(spark, flow.name))

    def under(self, flow: Flow) -> Self:
        """Return a copy that reads and writes the same outputs using the rules of ``flow``."""
        outputs = copy(self)
        outputs.flow = flow
        return outputs

    def deliver(self, commit: Commit, entries: DataFrame) -> None:
        """Append journal entries to their topics, add their amounts to the store and relay them."""
        self._pass_on(commit, commit.append(TOPICS, entries), commit.last_write)

    def consume(self, commit: Commit, entries: DataFrame) -> None:
        """Deliver the journal entries of newly read messages and record them as consumed."""
        written = commit.append(TOPICS, entries)
        write_id = commit.last_write
        run_concurrently(
            entries.sparkSession,
            lambda: self._pass_on(commit, written, write_id),
            lambda: commit.upsert(CONSUMED, _as_consumed(written)),
        )

    def send_unsent(self) -> None:
        """Relay the backlog of messages written by runs that had no relay."""
        if self.relay and UNSENT_SINCE in self.warehouse.notes():
            with self.warehouse.commit() as commit:
                self._send(commit)

    def topic_folder(self, topic: str) -> str:
        """Return the folder that contains exactly a topic's current messages, as plain Parquet."""
        return self.warehouse.folder.resolve(f"{TOPICS.name}/topic={topic}")

    def entries(self, *topics: str) -> DataFrame:
        """Return the journal entries of the given topics, reading only their partitions."""
        return self.warehouse.read(TOPICS).filter(col("topic").isin(*topics))

    def routed(self) -> DataFrame:
        """Return the messages on the output topics."""
        return self.entries(*self.flow.output_topics).drop(
            "reason", "store_key", "amount"
        )

    def quarantine(self) -> DataFrame:
        """Return invalid messages with their reasons, excluding those released by a correction."""
        invalid = self.entries(self.flow.quarantine_topic).drop("store_key", "amount")
        return invalid.join(
            self.warehouse.read(RELEASES), list(POSITION_COLUMNS), "left_anti"
        )

    def dropped(self) -> DataFrame:
        """Return dropped messages with their reasons, excluding those later recovered.

        A message counts as recovered if it is on an output topic and has a non-null reason.
        """
        entries = self.warehouse.read(TOPICS).drop("store_key", "amount")
        topic = col("topic")
        is_delivered = ~topic.isin(self.flow.dropped_topic, self.flow.quarantine_topic)
        recovered = (
            entries.filter(is_delivered)
            .filter("reason is not null")
            .select(*POSITION_COLUMNS)
        )
        dropped = entries.filter(topic == self.flow.dropped_topic)
        return dropped.join(recovered, list(POSITION_COLUMNS), "left_anti")

    def totals(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the store, optionally pruned to the part that may contain ``keys``."""
        return self.warehouse.read(get_store_table(self.flow), keys)

    def entry_of(self, key: str) -> DataFrame:
        """Return the store row for ``key``, if any, reading only the files in its bucket."""
        key_df = self.warehouse.spark.sql(
            f"values (?) as asked ({self.flow.store_key})", [key]
        )
        return self.totals(key_df).filter(col(self.flow.store_key) == key)

    def total_of(self, key: str) -> int | None:
        """Return the total for ``key``, or None if it has none. For many keys, use ``look_up``."""
        rows = self.entry_of(key).collect()
        return rows[0][self.flow.store_value] if rows else None

    def positions(self) -> DataFrame:
        """Return the highest consumed offset and the message count for each input partition."""
        return summarize_consumed_offsets(self.warehouse.read(CONSUMED))

    def _pass_on(self, commit: Commit, written: DataFrame, write_id: int) -> None:
        amounts = written.filter("store_key is not null and amount is not null")
        deltas = sum_by_key(
            amounts.withColumnRenamed("store_key", self.flow.store_key), self.flow
        )
        commit.upsert(get_store_table(self.flow), deltas)
        has_backlog = commit.notes.setdefault(UNSENT_SINCE, write_id) < write_id
        if self.relay:
            self._send(commit, None if has_backlog else written)

    def _send(self, commit: Commit, unsent: DataFrame | None = None) -> None:
        """Relay ``unsent`` if given, otherwise the full backlog for every output topic in it."""
        since = commit.notes.pop(UNSENT_SINCE)
        topics = self.flow.output_topics
        if unsent is None:
            unsent = commit.read(TOPICS, since=since)
            backlog_topics = {
                row.topic for row in unsent.select("topic").distinct().collect()
            }
            topics = sorted(
                backlog_topics - {self.flow.quarantine_topic, self.flow.dropped_topic}
            )
        for topic in topics:
            self.relay(unsent.filter(col("topic") == topic), topic)
