"""Alert once per account, on the payment where its running balance first reaches a limit.

A per-account stateful function would process a hot key's whole batch in one task. Instead, account
state is one table row, and the running sum over that row and the batch is distributed across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS
from tallyrail.functions.money import exact_sum
from tallyrail.operators.frames import union_all
from tallyrail.operators.ordered import OrderedGroups, running_sum
from tallyrail.operators.routing import accepted_payments, key_by_sender
from tallyrail.operators.skew import prefilter_by_keys
from tallyrail.sources.layout import Clustering, Table
from tallyrail.sources.scratch import IterationState
from tallyrail.sources.warehouse import Commit
from tallyrail.streaming.playback import Playback
from tallyrail.streaming.runner import Run, start_commit_stream


def _aggregate_by_account(payments: DataFrame) -> DataFrame:
    return payments.groupBy("account_id").agg(
        F.max("seq").alias("seq"),
        exact_sum("gbp_amount").alias("gbp_amount"),
        F.sum("alerts").alias("alerts"),
    )


LIMIT_ALERTS = Table(
    "limit_alerts",
    "account_id string, seq bigint, event_time timestamp_ntz, balance bigint",
)
# Account state, stored as a single payment row: the last seq, the balance and the alert count.
ACCOUNTS = Table(
    "accounts",
    "account_id string, seq bigint, gbp_amount bigint, alerts bigint",
    _aggregate_by_account,
    clustering=Clustering.by_hash("account_id"),
)


def start_limit_alerts(
    events: DataFrame, run: Run, limit: int = 1_000_000
) -> StreamingQuery:
    """Append each alert once. Falling back below the limit neither retracts nor resets it.

    Rows within a batch may arrive in any order, but the job fails if a payment's ``seq`` is not
    greater than the account's last committed ``seq``.
    """
    scratch = IterationState(events.sparkSession, "limit-alerts")

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        payments = scratch.save("batch", batch)
        state = scratch.save(
            "past", _get_sender_state(payments, commit.read(ACCOUNTS, payments))
        )
        new_alerts = commit.append(
            LIMIT_ALERTS,
            _find_first_limit_breaches(union_all([payments, state]), limit),
        )
        alert_counts = new_alerts.selectExpr("account_id", "1 as alerts")
        commit.upsert(
            ACCOUNTS, _aggregate_by_account(union_all([payments, alert_counts]))
        )

    sender_payments = key_by_sender(accepted_payments(events))
    balance_changes = sender_payments.selectExpr(
        "account_id", "seq", "event_time", "gbp_amount", "0 as alerts"
    )
    return start_commit_stream(balance_changes, run, LIMIT_ALERTS.name, process_batch)


@job
def balance_stream_limit_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the payment at which each account's running balance first reached the limit."""
    playback = Playback(
        spark, tables, PAYMENTS.events_table, output=output, in_order=True
    )
    return playback.play(start_limit_alerts).result(LIMIT_ALERTS)


def _get_sender_state(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    senders = payments.groupBy("account_id").agg(F.min("seq").alias("next_seq"))
    validated_seq = expr(
        "if(seq < next_seq, seq, raise_error('payments came out of seq order'))"
    )
    state = prefilter_by_keys(accounts, payments, "account_id").join(
        senders, "account_id"
    )
    return state.withColumn("seq", validated_seq).drop("next_seq")


def _find_first_limit_breaches(payments: DataFrame, limit: int) -> DataFrame:
    running_totals = OrderedGroups.of(payments, ["account_id"], "seq").measure(
        balance=running_sum("gbp_amount"), raised=running_sum("alerts")
    )
    breaches = running_totals.rows.filter(
        (col("balance") >= limit) & (col("raised") == 0)
    )
    first_values = (
        min_by(name, "seq").alias(name) for name in ("seq", "event_time", "balance")
    )
    return breaches.groupBy("account_id").agg(*first_values)
