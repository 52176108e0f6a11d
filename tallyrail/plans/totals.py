"""Account balances and sales totals from recorded events: final and running totals, and lookups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS, SALES, Flow
from tallyrail.functions.money import exact_sum
from tallyrail.operators.routing import key_by_sender
from tallyrail.operators.totals import (
    look_up,
    look_up_as_of,
    message_totals,
    running_totals,
)
from tallyrail.outputs import FlowOutputs, get_store_table
from tallyrail.plans.inputs import read_events, read_messages, read_payments, read_sales
from tallyrail.sources.tables import read_table


def balances(payments: DataFrame) -> DataFrame:
    """Return the count and sum of accepted payments per sender. Receivers are not credited."""
    by_sender = key_by_sender(payments).groupBy("account_id")
    return by_sender.agg(
        count("*").alias("payments"), exact_sum("gbp_amount").alias("balance")
    )


def compute_totals_by_spelling(sales: DataFrame) -> DataFrame:
    """Return the net total of accepted sales per exact type spelling, along with its class total.

    The window is small: one row per spelling, and a four-letter type has only a few dozen variants.
    """
    totals = sales.groupBy("sales_type", "sales_class").agg(
        count("*").alias("sale_count"), exact_sum("net_amount").alias("total")
    )
    class_total = F.sum(col("total").cast("decimal(20)")).over(
        Window.partitionBy("sales_class")
    )
    return totals.withColumn("class_total", class_total.cast("long"))


def overwrite_store(totals: DataFrame, outputs: FlowOutputs) -> FlowOutputs:
    """Overwrite the flow's store table with ``totals``."""
    with outputs.warehouse.commit() as commit:
        commit.replace(get_store_table(outputs.flow), totals)
    return outputs


@job
def account_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each account's balance directly from the recorded payments."""
    return balances(read_payments(spark, tables))


@job
def sales_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute net totals for the cash and card classes, broken down by sales type spelling."""
    return compute_totals_by_spelling(read_sales(spark, tables))


@job
def payments_running_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sender's running balance after each payment, in arrival order."""
    totals = running_totals(read_events(spark, tables, PAYMENTS), PAYMENTS)
    return totals.withColumnRenamed("amount", "gbp_amount")


@job
def sales_running_total(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sales type's running total after each sale, in arrival order."""
    totals = running_totals(read_events(spark, tables, SALES), SALES)
    return totals.withColumnRenamed("amount", "net_amount")


@job
def balance_lookup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Populate the balance store from the payment topic and query it for each logged request."""
    return _look_up_requests(spark, tables, PAYMENTS, output)


@job
def sales_total_lookup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Populate the sales store from the sales topic and query it for each logged request."""
    return _look_up_requests(spark, tables, SALES, output)


@job
def balance_lookup_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the balance for each request as of its request time."""
    return _look_up_requests_as_of(spark, tables, PAYMENTS)


@job
def sales_total_lookup_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the sales total for each request as of its request time."""
    return _look_up_requests_as_of(spark, tables, SALES)


def _look_up_requests(
    spark: SparkSession, tables: str, flow: Flow, output: str | None
) -> DataFrame:
    totals = message_totals(read_messages(spark, tables, flow), flow)
    store = overwrite_store(totals, FlowOutputs(spark, output, flow)).totals()
    requests = read_table(spark, tables, flow.requests_table)
    return look_up(
        requests.select("request_id", flow.store_key).distinct(), store, flow
    )


def _look_up_requests_as_of(spark: SparkSession, tables: str, flow: Flow) -> DataFrame:
    requests = read_table(spark, tables, flow.requests_table)
    distinct_requests = requests.select(
        "request_id", flow.store_key, "requested_at"
    ).distinct()
    return look_up_as_of(distinct_requests, read_events(spark, tables, flow), flow)
