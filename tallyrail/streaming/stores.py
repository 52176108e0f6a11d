"""Streaming all-time totals and point lookups, for when the routed messages are not needed.

There is no watermark: late messages are always counted, and totals never expire.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import DROPPED, INVALID, PAYMENTS, SALES, Flow
from tallyrail.functions.money import exact_sum
from tallyrail.functions.times import timestamp_literal, utc_now
from tallyrail.operators.frames import cached, union_all
from tallyrail.operators.routing import triage_messages
from tallyrail.operators.totals import response_status, message_totals
from tallyrail.outputs import TOPICS, FlowOutputs, get_store_table
from tallyrail.sources.layout import Table
from tallyrail.sources.tables import read_table
from tallyrail.sources.warehouse import Commit
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, start_commit_stream

BALANCE_CHANGES = Table(
    "balance_changes",
    "change_id bigint, saved_at timestamp_ntz, account_id string, balance bigint",
)


def start_totals(messages: DataFrame, run: Run, flow: Flow) -> StreamingQuery:
    """Maintain a flow's store and quarantine for ``FlowOutputs``, without writing output topics.

    Each batch is parsed once and reduced to per-key sums and invalid messages. Nothing else is
    shuffled or written.
    """
    key_column = flow.store_key
    value_column = flow.store_value
    invalid_record = when(
        col("verdict") == INVALID, struct(*messages.columns, "reason")
    )
    classified = triage_messages(messages, flow).filter(col("verdict") != DROPPED)
    entries = classified.withColumns(flow.adjustments()).select(
        col(flow.group_column).alias(key_column),
        flow.amount_column,
        invalid_record.alias("invalid"),
    )

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        sums = batch.groupBy(key_column, "invalid").agg(
            exact_sum(flow.amount_column).alias(value_column)
        )
        with cached(sums):
            commit.upsert(
                get_store_table(flow),
                sums.filter("invalid is null").dropna(
                    subset=[key_column, value_column]
                ),
            )
            quarantined = sums.filter("invalid is not null").select("invalid.*")
            commit.append(
                TOPICS, quarantined.withColumn("topic", lit(flow.quarantine_topic))
            )

    return start_commit_stream(entries, run, flow.store, write_batch)


def start_change_feed(messages: DataFrame, run: Run) -> StreamingQuery:
    """After each batch, publish one updated balance per account that sent a payment in it.

    All rows of a batch share a ``change_id``. An account's highest one marks its current balance.
    """

    def publish_changes(commit: Commit, balances: DataFrame) -> None:
        change_metadata = {
            "change_id": lit(commit.number),
            "saved_at": timestamp_literal(utc_now()),
        }
        commit.append(BALANCE_CHANGES, balances.withColumns(change_metadata))

    balances = message_totals(messages, PAYMENTS)
    return start_commit_stream(
        balances, run, BALANCE_CHANGES.name, publish_changes, "update"
    )


def look_up_account(store: FlowOutputs, account: str) -> DataFrame:
    """Return one row: ``account_id``, ``status`` (200 or 404) and last committed ``balance``."""
    balance_df = store.entry_of(account).agg(F.max("balance").alias("balance"))
    return balance_df.select(
        lit(account).alias("account_id"), response_status("balance"), "balance"
    )


@job
def payments_stream_balances(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain the total GBP sent per account from the payment topic, across a restart."""
    return _stream_to_store(spark, tables, PAYMENTS, output).totals()


@job
def sales_stream_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain the net total per sales type from the sales topic, across a restart."""
    return _stream_to_store(spark, tables, SALES, output).totals()


@job
def balance_point_lookup(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    account: str = "no-such-account",
) -> DataFrame:
    """Stream balances into a store, then run a point lookup for each selected account.

    Looks up the five most requested accounts, the five least requested, and ``account``.
    """
    store = _stream_to_store(spark, tables, PAYMENTS, output)
    requests = read_table(spark, tables, PAYMENTS.requests_table).filter(
        "account_id is not null"
    )
    request_counts = requests.groupBy("account_id").agg(
        count_distinct("request_id").alias("requests")
    )
    most_requested = request_counts.orderBy(desc("requests"), "account_id").limit(5)
    least_requested = request_counts.orderBy("requests", desc("account_id")).limit(5)
    accounts = {
        account,
        *(row.account_id for row in most_requested.union(least_requested).collect()),
    }
    return union_all(look_up_account(store, account) for account in sorted(accounts))


@job
def balance_stream_change_feed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build a balance change feed from the payment stream, with one row per account and batch."""
    playback = Playback(spark, tables, PAYMENTS.messages_table, output=output)
    return playback.play(start_change_feed).result(BALANCE_CHANGES)


def _stream_to_store(
    spark: SparkSession, tables: str, flow: Flow, output: str | None
) -> FlowOutputs:
    playback = Playback(spark, tables, flow.messages_table, output=output)
    playback.play(lambda messages, run: start_totals(messages, run, flow))
    return FlowOutputs(spark, playback.run.output, flow)
