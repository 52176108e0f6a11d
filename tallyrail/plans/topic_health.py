"""Input topic health: message loss, producer quality, schema drift, offset gaps and lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    inline_outer,
    lit,
    map_entries,
    reverse,
    substr,
)

from tallyrail.catalog import job
from tallyrail.flows import DROPPED, INVALID, PAYMENTS, SALES, Flow
from tallyrail.functions import json_text
from tallyrail.functions.text import last_header
from tallyrail.functions.times import date_of, epoch_micros, to_micros
from tallyrail.operators.ordered import OrderedGroups, previous_value, running_max
from tallyrail.operators.routing import stage_counters, triage_messages
from tallyrail.plans.inputs import union_topic_reports, read_messages

_PARTITION_KEYS = ["flow", "partition_id"]


def count_messages_by_stage(messages: DataFrame, flow: Flow) -> DataFrame:
    """Count daily messages for each stage, branch and route of a flow in a single pass."""
    by_date = triage_messages(messages, flow).groupBy(
        date_of("sent_at").alias("sent_date")
    )
    return by_date.agg(*stage_counters(flow))


def producer_quality(messages: DataFrame, flow: Flow) -> DataFrame:
    """Count each producer's rejected messages, null keys and keys that differ from the event ID."""
    producer = coalesce(last_header(col("headers"), "producer"), lit("unknown"))
    verdict, key = col("verdict"), col("msg_key")
    triaged = triage_messages(messages.withColumn("producer", producer), flow)
    return triaged.groupBy("producer").agg(
        count("*").alias("messages"),
        count_if(verdict == INVALID).alias("invalid"),
        count_if(verdict == DROPPED).alias("dropped"),
        count_if(key.isNull()).alias("null_keys"),
        count_if(key != col(flow.id_column)).alias("wrong_keys"),
    )


def field_usage(messages: DataFrame, flow: Flow) -> DataFrame:
    """Return message counts and first/last seen times per top-level JSON field and type.

    A duplicate key within an object is counted once, using its last value.
    """
    tokenized_json = json_text.expose_tokens(col("payload").cast("string"))
    field_map = from_json(tokenized_json, "map<string, string>", json_text.STRICT_JSON)
    # The parsed map preserves entry order and duplicate keys. Reverse the entries so that keeping
    # the first occurrence of each key selects its last value.
    tokens = messages.select("sent_at", reverse(map_entries(field_map)).alias("tokens"))
    fields = (
        tokens.selectExpr(
            "sent_at", "filter(tokens, token -> token.key != '') as tokens"
        )
        .selectExpr("*", "tokens.key as names")
        .selectExpr(
            "sent_at",
            "if(size(array_distinct(names)) = size(names), tokens,"
            " filter(tokens, (token, i) -> array_position(names, token.key) = i + 1)) as tokens",
        )
        .select("sent_at", inline_outer("tokens"))
        .filter("key is not null")
    )
    field_name = substr("key", lit(len(json_text.TOKEN_PREFIX) + 1))
    return fields.groupBy(
        field_name.alias("field_name"),
        json_text.token_type(col("value")).alias("json_kind"),
        field_name.isin(*flow.fields.values()).alias("in_schema"),
    ).agg(
        count("*").alias("messages"),
        F.min("sent_at").alias("first_seen"),
        F.max("sent_at").alias("last_seen"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages per ``flow`` and partition."""
    positions = messages.select(*_PARTITION_KEYS, "msg_offset", "sent_at")
    with_previous = OrderedGroups.of(positions, _PARTITION_KEYS, "msg_offset").measure(
        offset_before=previous_value("msg_offset"),
        sent_before=previous_value("sent_at"),
    )
    return with_previous.rows.filter("offset_before + 1 < msg_offset").selectExpr(
        *_PARTITION_KEYS,
        "offset_before + 1 as first_missing",
        "msg_offset - 1 as last_missing",
        "msg_offset - offset_before - 1 as missing",
        "sent_before",
        "sent_at as sent_after",
    )


def compute_lateness_profile(messages: DataFrame) -> DataFrame:
    """Summarize lateness relative to the running maximum timestamp per ``flow`` and partition."""
    times = messages.select(
        *_PARTITION_KEYS, "msg_offset", epoch_micros("sent_at").alias("instant")
    )
    with_max = OrderedGroups.of(times, _PARTITION_KEYS, "msg_offset").measure(
        latest=running_max("instant")
    )
    lateness = col("latest") - col("instant")
    return with_max.rows.groupBy(*_PARTITION_KEYS).agg(
        count("*").alias("messages"),
        count_if(lateness > 0).alias("late"),
        count_if(lateness > to_micros(timedelta(hours=1))).alias("late_over_hour"),
        count_if(lateness > to_micros(timedelta(days=1))).alias("late_over_day"),
        F.max(lateness).alias("max_late_micros"),
    )


@job
def payments_stage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily payment messages at each stage of the flow to locate message loss."""
    return count_messages_by_stage(read_messages(spark, tables, PAYMENTS), PAYMENTS)


@job
def sales_stage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily sale messages at each stage of the flow to locate message loss."""
    return count_messages_by_stage(read_messages(spark, tables, SALES), SALES)


@job
def producer_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report invalid or unsupported messages and key/event ID mismatches per producer."""
    return union_topic_reports(spark, tables, producer_quality)


@job
def payload_field_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report payload JSON fields, their types and when they appeared, including ignored fields."""
    return union_topic_reports(spark, tables, field_usage)


@job
def topic_offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Report offset gaps in the input topics, which should be reviewed before trusting a replay."""
    return find_offset_gaps(_read_input_topics(spark, tables))


@job
def topic_lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report how late out-of-order messages arrive, showing how long daily metrics can change."""
    return compute_lateness_profile(_read_input_topics(spark, tables))


def _read_input_topics(spark: SparkSession, tables: str) -> DataFrame:
    return union_topic_reports(spark, tables, lambda messages, _: messages)
