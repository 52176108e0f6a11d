"""Filter, branch, adjust and route events. Every step is a projection or a filter, so the same
functions work for batch and streaming, and none of them shuffles."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tallyrail.flows import (
    DROPPED,
    INVALID,
    PAYMENTS,
    ROUTED,
    SALES,
    Flow,
    PaymentFlow,
    SalesFlow,
)
from tallyrail.operators.codec import OK, decode


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the label of the first matching condition, or null if none matches."""
    (condition, label), *remaining_cases = cases
    case_expr = when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr


def filter_supported(events: DataFrame, flow: Flow) -> DataFrame:
    """Keep events whose payment rails or data store the flow supports."""
    return events.filter(flow.is_supported())


def label_branches(events: DataFrame, flow: Flow) -> DataFrame:
    """Label each event with its ``branch``, dropping events that neither branch can process.

    A label avoids creating one DataFrame per branch, each of which would rescan the input.
    """
    eligible = events.filter(flow.has_branch() & ~flow.cannot_adjust())
    adjusted = flow.adjusted_branch.lower()
    plain = flow.plain_branch.lower()
    return eligible.withColumn(
        "branch", when(flow.is_adjusted(), adjusted).otherwise(plain)
    )


def merge_branches(events: DataFrame, flow: Flow) -> DataFrame:
    """Merge both branches, applying currency conversion or fees to the adjusted branch only."""
    return events.withColumns(flow.adjustments()).drop("branch")


def output_topic(flow: Flow) -> Column:
    """Map an event's payment rails or data store to its output topic."""
    destination = col(flow.route_column)
    return first_match(
        (destination == value, topic) for value, topic in flow.routes.items()
    )


def route(events: DataFrame, flow: Flow) -> DataFrame:
    """Return the routable events with adjustments applied and their output ``topic`` added."""
    merged = merge_branches(label_branches(filter_supported(events, flow), flow), flow)
    return merged.withColumn("topic", output_topic(flow))


def triage(decoded: DataFrame, flow: Flow) -> DataFrame:
    """Add a ``verdict`` to each decoded message, and a ``reason`` unless it is routed."""
    rules = flow.rules()
    status, reason = col("status"), col("reason")
    reason_cases = [
        (status != OK, status),
        *((rule.applies, rule.reason) for rule in rules),
    ]
    is_dropped = reason.isin([rule.reason for rule in rules if rule.verdict == DROPPED])
    verdict = when(reason.isNull(), ROUTED).when(is_dropped, DROPPED).otherwise(INVALID)
    return decoded.withColumn("reason", first_match(reason_cases)).withColumn(
        "verdict", verdict
    )


def triage_messages(messages: DataFrame, flow: Flow) -> DataFrame:
    """Decode raw messages and add their event columns, verdict and reason."""
    return triage(decode(messages, flow), flow)


def stage_counters(flow: Flow) -> list[Column]:
    """Build aggregates that count the triaged messages passing each stage, branch and route.

    A route's counter is named after the last word of its destination, such as ``foo_routed``. On a
    name collision, the route's position is added, as in ``foo_3_routed``.
    """
    is_routed = col("verdict") == ROUTED
    conditions = {"inbound": col("status") == OK, "filtered": flow.is_supported()}
    for branch in (flow.plain_branch, flow.adjusted_branch):
        conditions[f"{branch.lower()}_branch"] = is_routed & (
            flow.branch_code() == branch
        )
    conditions["merged"] = is_routed
    for position, destination in enumerate(flow.routes, 1):
        name = destination.rpartition("_")[2].lower()
        name += f"_{position}" * (f"{name}_routed" in conditions)
        conditions[f"{name}_routed"] = is_routed & (
            col(flow.route_column) == destination
        )
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return [count("*").alias("received"), *counts]


def filter_accepted(events: DataFrame, flow: Flow) -> DataFrame:
    """Keep routed events that have an amount, without adjusting them. Reports use these events."""
    has_amount = col(flow.amount_column).isNotNull()
    return filter_supported(events, flow).filter(has_amount & flow.has_branch())


def accepted_payments(events: DataFrame, flow: PaymentFlow = PAYMENTS) -> DataFrame:
    """Return accepted payments with their GBP value as ``gbp_amount``."""
    return filter_accepted(events, flow).withColumn("gbp_amount", flow.gbp_amount())


def accepted_sales(events: DataFrame, flow: SalesFlow = SALES) -> DataFrame:
    """Return accepted sales with ``sales_class`` (CASH or CARD), ``fee`` and ``net_amount``."""
    return filter_accepted(events, flow).withColumns(
        {
            "sales_class": flow.branch_code(),
            "fee": flow.fee(),
            "net_amount": flow.net_amount(),
        }
    )


def key_by_sender(payments: DataFrame) -> DataFrame:
    """Drop payments without a sender and rename ``from_account`` to ``account_id``."""
    with_sender = payments.filter("from_account is not null")
    return with_sender.withColumnRenamed("from_account", "account_id")
