"""Recovery jobs for payments that were dropped, quarantined or missing from the input topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, trim, upper, when

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS, ROUTED
from tallyrail.functions.money import exact_sum
from tallyrail.functions.text import has_text
from tallyrail.operators.codec import OK, decode
from tallyrail.operators.journal import build_journal
from tallyrail.operators.routing import triage, triage_messages
from tallyrail.operators.skew import join_keyed
from tallyrail.operators.totals import keyed_amounts
from tallyrail.outputs import RELEASES, FlowOutputs
from tallyrail.plans.inputs import read_events, read_messages
from tallyrail.plans.replay import replay
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import materialize, make_scratch_path
from tallyrail.sources.tables import POSITION_COLUMNS, read_table
from tallyrail.sources.warehouse import Warehouse

REPAIRS = Table(
    "repairs",
    "partition_id bigint, msg_offset bigint, old_rails string, old_currency string",
)
CORRECTIONS = Table(
    "corrections",
    "account_id string, recovered bigint, added bigint, old_balance bigint",
)
REFUSALS = Table("refusals", "partition_id bigint, msg_offset bigint")
COMBINED_BALANCES = Table(
    "balance",
    "account_id string, topic_payments bigint, backfilled_payments bigint, balance bigint",
)

# Reason codes for recovered messages on the output topics.
REPAIRED = "repaired"
RAILS_ENABLED = "rails_enabled"
CORRECTED = "corrected"


def redrive_repairable(outputs: FlowOutputs) -> None:
    """Redrive payments dropped only because of casing or padding in their rails or currency.

    Reads the drop log rather than the input topic. Each message is delivered and removed from the
    log in the same commit, making the redrive idempotent. Original values are saved in ``repairs``.
    """
    flow, column_updates = outputs.flow, {}
    for column in ("rails", "currency"):
        column_updates |= {f"old_{column}": col(column), column: upper(trim(column))}
    with outputs.warehouse.commit() as commit:
        repaired = _reprocess_dropped_messages(outputs, column_updates, REPAIRED)
        if not repaired.isEmpty():
            outputs.deliver(commit, build_journal(repaired, flow))
            commit.append(REPAIRS, repaired)


def repairs(outputs: FlowOutputs) -> DataFrame:
    """Return the repaired payments on the rails topics with their original rails and currency."""
    delivered = outputs.entries(*outputs.flow.output_topics).filter(
        col("reason") == REPAIRED
    )
    return delivered.join(
        outputs.warehouse.read(REPAIRS), list(POSITION_COLUMNS)
    ).selectExpr(
        *POSITION_COLUMNS,
        "msg_key",
        "old_rails",
        "old_currency",
        "topic",
        "amount as gbp_amount",
    )


def backfill_new_rails(outputs: FlowOutputs) -> None:
    """Backfill previously dropped payments whose rails are now supported.

    Updates only the affected senders' balances and records the adjustments in ``corrections``.
    The backfill is idempotent.
    """
    flow = outputs.flow
    with outputs.warehouse.commit() as commit:
        recovered = _reprocess_dropped_messages(outputs, {}, RAILS_ENABLED)
        if recovered.isEmpty():
            return
        old_balances = outputs.totals().withColumnRenamed("balance", "old_balance")
        outputs.deliver(commit, build_journal(recovered, flow))
        by_sender = keyed_amounts(recovered, flow).groupBy("account_id")
        deltas = by_sender.agg(
            count("*").alias("recovered"), exact_sum("amount").alias("added")
        )
        commit.append(CORRECTIONS, deltas.join(old_balances, "account_id", "left"))


def corrections(outputs: FlowOutputs) -> DataFrame:
    """Return the backfill corrections joined with each account's current balance."""
    balances = outputs.totals().withColumnRenamed("balance", "new_balance")
    return outputs.warehouse.read(CORRECTIONS).join(balances, "account_id")


def redrive_corrected(payment_corrections: DataFrame, outputs: FlowOutputs) -> None:
    """Deliver quarantined messages from corrected payloads, given as ``payment_corrections``.

    Of a message's corrections, the first that the flow would route releases it. It goes to its
    topic with its own key, time and headers, and leaves the quarantine in the same commit, so no
    later run delivers it again. Corrections of other messages are ignored, and not even parsed.
    """
    flow = outputs.flow
    join_keys = list(POSITION_COLUMNS)
    quarantined = outputs.quarantine().drop("payload", "reason")
    candidates = join_keyed(
        payment_corrections,
        quarantined.select(*join_keys),
        join_keys,
        row_id=["correction_id"],
    )
    is_routable = col("verdict") == ROUTED
    first_routable = F.min(when(is_routable, struct("correction_id", "payload"))).alias(
        "first"
    )
    outcomes = triage_messages(candidates, flow).groupBy(*join_keys).agg(first_routable)
    outcomes = materialize(outcomes.select(*join_keys, "first.*"), "corrections")
    accepted = outcomes.filter("correction_id is not null")
    with outputs.warehouse.commit() as commit:
        refused = outcomes.filter("correction_id is null")
        commit.append(
            REFUSALS, refused.join(commit.read(REFUSALS), join_keys, "left_anti")
        )
        if not accepted.isEmpty():
            corrected = triage_messages(quarantined.join(accepted, join_keys), flow)
            outputs.deliver(
                commit,
                build_journal(corrected.withColumn("reason", lit(CORRECTED)), flow),
            )
            commit.append(RELEASES, accepted)


def quarantine_outcomes(outputs: FlowOutputs) -> DataFrame:
    """Report each payment ever quarantined as ``delivered``, ``refused`` or ``waiting``."""
    flow = outputs.flow
    join_keys = list(POSITION_COLUMNS)
    read = outputs.warehouse.read
    corrected = outputs.entries(*flow.output_topics).filter(col("reason") == CORRECTED)
    delivered = corrected.selectExpr(
        *join_keys, "topic", "payload", "store_key as account_id"
    )
    delivered = join_keyed(
        delivered, outputs.totals(), ["account_id"], "left", row_id=join_keys
    )
    return (
        outputs.entries(flow.quarantine_topic)
        .select(*join_keys, "msg_key", "reason")
        .join(read(REFUSALS).withColumn("refused", lit(True)), join_keys, "left")
        .join(read(RELEASES).join(delivered, join_keys), join_keys, "left")
        .selectExpr(
            *(*join_keys, "msg_key", "reason"),
            "if(topic is not null, 'delivered', if(refused, 'refused', 'waiting')) as outcome",
            *("correction_id", "topic", "string(payload) as payload", "balance"),
        )
    )


def backfill_balances(
    messages: DataFrame, events: DataFrame, output_path: str
) -> DataFrame:
    """Write balances from the topic's payments plus recorded payments whose IDs are not on it.

    Payments without an ID cannot be deduplicated, so they are counted from both sources.
    """
    decoded = decode(messages, PAYMENTS).filter(col("status") == OK)
    topic_payments = materialize(
        decoded.select(*PAYMENTS.fields).drop("to_account"), "decoded"
    )
    seen_ids = (
        topic_payments.filter(has_text("payment_id")).select("payment_id").distinct()
    )
    recorded = keyed_amounts(events, PAYMENTS, "payment_id", "seq")
    missing = join_keyed(
        recorded, seen_ids, ["payment_id"], "left_anti", row_id=["seq"]
    )

    amounts = keyed_amounts(topic_payments, PAYMENTS).selectExpr(
        "*", "true as from_topic"
    )
    amounts = amounts.unionByName(
        missing.selectExpr("account_id", "amount", "false as from_topic")
    )
    combined = amounts.groupBy("account_id").agg(
        count_if("from_topic").alias("topic_payments"),
        count_if(~col("from_topic")).alias("backfilled_payments"),
        exact_sum("amount").alias("balance"),
    )
    warehouse = Warehouse(messages.sparkSession, output_path)
    with warehouse.commit() as commit:
        commit.replace(COMBINED_BALANCES, combined)
    return warehouse.read(COMBINED_BALANCES)


@job
def payments_quarantine_redrive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Redrive quarantined payments from corrected payloads and report each payment's outcome.

    Runs the redrive twice on freshly replayed outputs to demonstrate idempotency.
    """
    outputs = _replay_payments(spark, tables, output)
    for _ in range(2):
        redrive_corrected(read_table(spark, tables, "payment_corrections"), outputs)
    return quarantine_outcomes(outputs)


@job
def payments_repair_redrive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Redrive payments dropped only for incorrect casing or padding to their rails topics.

    Runs the redrive twice on freshly replayed outputs to demonstrate idempotency.
    """
    outputs = _replay_payments(spark, tables, output)
    for _ in range(2):
        redrive_repairable(outputs)
    return repairs(outputs)


@job
def payments_enable_rail_backfill(
    spark: SparkSession,
    tables: str,
    rails: str = "BANK_RAILS_XXX",
    topic: str = "rails-xxx-topic",
    output: str | None = None,
) -> DataFrame:
    """Enable a new payment rail, backfill its dropped payments and update the balances.

    Runs the backfill twice on freshly replayed outputs to demonstrate idempotency.
    """
    outputs = _replay_payments(spark, tables, output).under(
        PAYMENTS.with_route(rails, topic)
    )
    for _ in range(2):
        backfill_new_rails(outputs)
    return corrections(outputs)


@job
def payments_backfill_balances(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute balances from the topic and recorded payments, deduplicating across the sources."""
    return backfill_balances(
        read_messages(spark, tables, PAYMENTS),
        read_events(spark, tables, PAYMENTS),
        output or make_scratch_path(spark, "backfill"),
    )


def _replay_payments(
    spark: SparkSession, tables: str, output: str | None
) -> FlowOutputs:
    return replay(
        read_messages(spark, tables, PAYMENTS), FlowOutputs(spark, output, PAYMENTS)
    )


def _reprocess_dropped_messages(
    outputs: FlowOutputs, column_updates: dict[str, Column], reason: str
) -> DataFrame:
    """Return dropped messages that are routable after the updates, tagged with ``reason``."""
    flow = outputs.flow
    triaged = triage(decode(outputs.dropped(), flow).withColumns(column_updates), flow)
    routed = triaged.filter(col("verdict") == ROUTED).withColumn("reason", lit(reason))
    return materialize(routed, reason)
