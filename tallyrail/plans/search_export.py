"""Export sales routed to the search store as date-partitioned JSON Lines for bulk loading."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyrail.catalog import job
from tallyrail.flows import SALES
from tallyrail.functions.times import date_of, timestamp_literal
from tallyrail.operators.codec import decode
from tallyrail.operators.routing import route
from tallyrail.plans.inputs import read_messages
from tallyrail.sources.layout import Table
from tallyrail.sources.scratch import make_scratch_path
from tallyrail.sources.warehouse import Warehouse

DOCUMENTS = Table(
    "documents",
    "partition_id bigint, msg_offset bigint, export_date date, sent_at timestamp_ntz, "
    "event_id string, sales_type string, net_amount bigint",
    partition_by="export_date",
    format="json",
    # By default, Spark omits null fields and truncates timestamps to milliseconds.
    options={
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
)


def export_sales(
    messages: DataFrame, warehouse: Warehouse, only: date | None = None
) -> None:
    """Export every date in a log, or just the date ``only``, leaving other partitions unchanged.

    Each ``documents/export_date=<date>`` directory contains only the current documents for that
    date, so a loader can read it directly.
    """
    if only is not None:
        start = datetime.combine(only, time())
        sent_at = col("sent_at")
        end = start + timedelta(days=1)
        messages = messages.filter(
            (sent_at >= timestamp_literal(start)) & (sent_at < timestamp_literal(end))
        )
    sales = route(decode(messages, SALES), SALES).filter("data_store = 'ES'")
    documents = sales.withColumns(
        {"export_date": date_of("sent_at"), "net_amount": col("sales_amount")}
    )
    # Rebalance to avoid small files from late-arriving records and to split skewed dates.
    rebalanced = documents.hint("rebalance", "export_date")
    dates_to_clear = [only] if only else []
    with warehouse.commit() as commit:
        commit.replace_partitions(DOCUMENTS, rebalanced, *dates_to_clear)


@job
def sales_search_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    only: date | None = None,
) -> DataFrame:
    """Export the search store's sales by date, and read the documents back.

    Rerunning with ``only`` set and the same ``output`` overwrites just that date's partition.
    """
    warehouse = Warehouse(spark, output or make_scratch_path(spark, "search-export"))
    export_sales(read_messages(spark, tables, SALES), warehouse, only)
    return warehouse.read(DOCUMENTS)
