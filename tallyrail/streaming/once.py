"""Streaming deduplication: process each row once, however often or late its duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, when
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS
from tallyrail.functions.text import has_text
from tallyrail.operators.frames import cached
from tallyrail.operators.routing import accepted_payments
from tallyrail.operators.totals import response_status, look_up
from tallyrail.outputs import FlowOutputs
from tallyrail.plans.inputs import read_payments
from tallyrail.plans.totals import balances, overwrite_store
from tallyrail.sources.layout import SumByKey, Table
from tallyrail.sources.warehouse import Commit
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, start_commit_stream

DEDUPLICATED_BALANCES = Table(
    "balance",
    "account_id string, payments bigint, balance bigint",
    SumByKey(["account_id"]),
)
LOOKUP_RESPONSES = Table(
    "answers",
    "request_id bigint, account_id string, requested_at timestamp_ntz, status int, balance bigint",
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Use in update mode.

    A streaming ``dropDuplicates`` shuffles every copy of a row to one task. Partial aggregation
    combines copies within each task first, so heavy duplication does not cause skew. The batch
    timestamp, which Spark checkpoints, distinguishes new rows from those seen in earlier batches.
    """
    batch_time = current_timestamp()
    grouped = stream.withColumn("_batch", batch_time).groupBy(*stream.columns)
    return (
        grouped.agg(expr("min(_batch) = max(_batch) as _new"))
        .filter("_new")
        .drop("_new")
    )


def start_deduplicated_balances(events: DataFrame, run: Run) -> StreamingQuery:
    """Maintain balances from payments deduplicated by ID and content.

    Without an ID, a duplicate is indistinguishable from a separate payment, so all are counted.
    """
    payments = accepted_payments(events).filter("from_account is not null")
    fallback_key = when(~has_text("payment_id"), col("seq")).alias("anonymous_seq")
    deduplicated = deduplicate_stream(
        payments.select(*PAYMENTS.fields, "gbp_amount", fallback_key)
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        commit.upsert(DEDUPLICATED_BALANCES, balances(batch))

    return start_commit_stream(
        deduplicated, run, "deduplicated-balances", process_batch, "update"
    )


def start_answering(
    requests: DataFrame, run: Run, store: FlowOutputs
) -> StreamingQuery:
    """Respond to each balance request once, with status 200 and the balance or with 404.

    Each batch reads the latest store snapshot, so the payment flow can run concurrently.
    """

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        with cached(batch):
            responses = look_up(batch, store.totals(batch), PAYMENTS)
            commit.append(
                LOOKUP_RESPONSES, responses.select("*", response_status("balance"))
            )

    return start_commit_stream(
        deduplicate_stream(requests),
        run,
        LOOKUP_RESPONSES.name,
        process_batch,
        "update",
    )


@job
def payments_stream_dedup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute balances from the deduplicated payment stream."""
    playback = Playback(spark, tables, PAYMENTS.events_table, output=output)
    return playback.play(start_deduplicated_balances).result(DEDUPLICATED_BALANCES)


@job
def balance_stream_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Serve the stream of balance requests from stored balances, with one response per request."""
    playback = Playback(spark, tables, PAYMENTS.requests_table, output=output)
    store = FlowOutputs(spark, f"{playback.run.output}/store", PAYMENTS)
    overwrite_store(balances(read_payments(spark, tables)), store)
    playback.play(lambda requests, run: start_answering(requests, run, store))
    return playback.result(LOOKUP_RESPONSES)
