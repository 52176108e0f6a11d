"""Recorded input tables. Schemas are declared, never inferred, and all timestamps are UTC."""

from pyspark.sql import DataFrame, SparkSession

HEADERS_TYPE = "array<struct<header_key: string, header_value: binary>>"

MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, topic string, sent_at timestamp_ntz, msg_key string, "
    f"payload binary, headers {HEADERS_TYPE}"
)

# The columns that identify a message within its topic.
POSITION_COLUMNS = ("partition_id", "msg_offset")

SCHEMAS = {
    "payment_events": (
        "seq bigint, event_time timestamp_ntz, payment_id string, amount bigint, currency string, "
        "to_account string, from_account string, rails string"
    ),
    "sale_events": (
        "seq bigint, event_time timestamp_ntz, event_id string, sales_type string, "
        "sales_amount bigint, data_store string"
    ),
    "payment_messages": MESSAGE_SCHEMA,
    "sale_messages": MESSAGE_SCHEMA,
    "balance_requests": "request_id bigint, requested_at timestamp_ntz, account_id string",
    "total_requests": "request_id bigint, requested_at timestamp_ntz, sales_type string",
    "opening_balances": (
        "change_id bigint, saved_at timestamp_ntz, account_id string, carried_amount bigint"
    ),
    "opening_totals": "sales_type string, carried_amount bigint",
    "payment_corrections": (
        "correction_id bigint, corrected_at timestamp_ntz, partition_id bigint, msg_offset bigint, "
        "payload binary"
    ),
}

# The column that defines arrival order for each table recorded from a stream.
ARRIVAL_ORDER_COLUMNS = {
    "payment_events": "seq",
    "sale_events": "seq",
    "payment_messages": "msg_offset",
    "sale_messages": "msg_offset",
    "balance_requests": "request_id",
    "total_requests": "request_id",
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<tables>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. The false filter lets the optimizer prune it from the plan."""
    return spark.createDataFrame([], schema).filter("false")
