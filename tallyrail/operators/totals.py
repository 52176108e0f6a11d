"""Totals per key and per topic, and lookups against them."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyrail.flows import Flow
from tallyrail.functions.money import exact_sum, sum_or_zero
from tallyrail.functions.times import epoch_micros
from tallyrail.operators.codec import decode
from tallyrail.operators.ordered import OrderedGroups, running_sum
from tallyrail.operators.routing import route
from tallyrail.operators.skew import join_keyed, prefilter_by_keys
from tallyrail.sources.scratch import materialize


def keyed_amounts(events_df: DataFrame, flow: Flow, *extra_cols: str) -> DataFrame:
    """Select the store key and ``amount`` that each event contributes to the store.

    Unrouted events and events with a null key or amount are excluded.
    """
    amounts_df = route(events_df, flow).select(
        col(flow.group_column).alias(flow.store_key),
        col(flow.amount_column).alias("amount"),
        *extra_cols,
    )
    return amounts_df.filter(f"{flow.store_key} is not null and amount is not null")


def sum_by_key(amounts_df: DataFrame, flow: Flow) -> DataFrame:
    """Sum amounts by store key. Partial aggregation before the shuffle mitigates key skew."""
    return amounts_df.groupBy(flow.store_key).agg(
        exact_sum("amount").alias(flow.store_value)
    )


def message_totals(messages_df: DataFrame, flow: Flow) -> DataFrame:
    """Compute totals per store key from a batch or stream of raw messages."""
    return sum_by_key(keyed_amounts(decode(messages_df, flow), flow), flow)


def topic_totals(amounts_df: DataFrame, topics: list[str]) -> DataFrame:
    """Count rows and sum ``amount`` per ``topic``, including topics with no messages."""
    topic_aggs = [
        struct(
            lit(topic).alias("topic"),
            count_if(col("topic") == topic).alias("messages"),
            sum_or_zero(when(col("topic") == topic, col("amount"))).alias("total"),
        )
        for topic in topics
    ]
    return amounts_df.agg(array(*topic_aggs).alias("topics")).select(
        inline_outer("topics")
    )


def running_totals(events_df: DataFrame, flow: Flow) -> DataFrame:
    """Compute each key's running total after every event, ordered by ``seq``."""
    groups = OrderedGroups.of(
        keyed_amounts(events_df, flow, "seq"), [flow.store_key], "seq"
    )
    totals_df = groups.measure(**{flow.store_value: running_sum("amount")}).rows
    return totals_df.select("seq", flow.store_key, "amount", flow.store_value)


def look_up(requests_df: DataFrame, totals_df: DataFrame, flow: Flow) -> DataFrame:
    """Add each request's total and a ``found`` flag, true if a total exists, even a total of 0."""
    lookup_df = prefilter_by_keys(totals_df, requests_df, flow.store_key)
    joined_df = join_keyed(
        requests_df, lookup_df, [flow.store_key], "left", row_id=["request_id"]
    )
    return _format_responses(joined_df, requests_df.columns, flow)


def look_up_as_of(
    requests_df: DataFrame, events_df: DataFrame, flow: Flow
) -> DataFrame:
    """Look up each request's point-in-time total over events at or before ``requested_at``.

    Requests are unioned with the events and take the running sum at their timestamp. This avoids
    a range join of each request to all earlier events.
    """
    amounts_df = keyed_amounts(events_df, flow, "seq", "event_time").select(
        flow.store_key, "amount", "seq", epoch_micros("event_time").alias("instant")
    )
    timed_requests_df = materialize(requests_df, "requests").withColumns(
        {"seq": col("request_id"), "instant": epoch_micros("requested_at")}
    )
    timeline_df = amounts_df.unionByName(timed_requests_df, allowMissingColumns=True)
    groups = OrderedGroups.of(timeline_df, [flow.store_key], "instant", row_id="seq")
    totals_df = groups.measure(**{flow.store_value: running_sum("amount")}).rows
    return _format_responses(
        totals_df.filter("request_id is not null"), requests_df.columns, flow
    )


def response_status(total_col: str) -> Column:
    """Build the HTTP ``status`` column: 200 if the total is not null, otherwise 404."""
    ok_if_found = when(isnotnull(total_col), HTTPStatus.OK.value)
    return ok_if_found.otherwise(HTTPStatus.NOT_FOUND.value).alias("status")


def _format_responses(
    results_df: DataFrame, columns: list[str], flow: Flow
) -> DataFrame:
    found = col(flow.store_value).isNotNull().alias("found")
    return results_df.select(*columns, found, flow.store_value)
