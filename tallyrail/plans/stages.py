"""Jobs for inspecting the output of each payment and sales flow stage on recorded events."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS, SALES, Flow
from tallyrail.operators.routing import (
    accepted_payments,
    accepted_sales,
    filter_supported,
    merge_branches,
    route,
    label_branches,
)
from tallyrail.plans.inputs import read_events


def _read_supported_events(spark: SparkSession, tables: str, flow: Flow) -> DataFrame:
    return filter_supported(read_events(spark, tables, flow), flow)


@job
def payments_supported(spark: SparkSession, tables: str) -> DataFrame:
    """Return the recorded payments on supported rails."""
    return _read_supported_events(spark, tables, PAYMENTS)


@job
def sales_supported(spark: SparkSession, tables: str) -> DataFrame:
    """Return the recorded sales with a supported data store."""
    return _read_supported_events(spark, tables, SALES)


@job
def payments_currency_split(spark: SparkSession, tables: str) -> DataFrame:
    """Label each supported payment with its currency branch, ``gbp`` or ``usd``."""
    return label_branches(payments_supported(spark, tables), PAYMENTS)


@job
def sales_type_split(spark: SparkSession, tables: str) -> DataFrame:
    """Label each supported sale with its branch, ``cash`` or ``card``."""
    return label_branches(sales_supported(spark, tables), SALES)


@job
def payments_fx_ledger(
    spark: SparkSession, tables: str, rate: float = PAYMENTS.rate
) -> DataFrame:
    """Return the USD and GBP amounts of each currency conversion, a breakdown the topics omit."""
    flow = replace(PAYMENTS, rate=rate)
    converted = accepted_payments(read_events(spark, tables, flow), flow).filter(
        flow.is_adjusted()
    )
    return converted.selectExpr(
        "seq",
        "payment_id",
        "from_account",
        "rails",
        "amount as usd_amount",
        "gbp_amount",
    )


@job
def sales_fee_ledger(
    spark: SparkSession, tables: str, rate: float = SALES.rate
) -> DataFrame:
    """Return each card sale's gross amount, fee and net amount, a breakdown the topics omit."""
    flow = replace(SALES, rate=rate)
    card_sales = accepted_sales(read_events(spark, tables, flow), flow).filter(
        flow.is_adjusted()
    )
    return card_sales.withColumnRenamed("sales_amount", "gross_amount").select(
        "seq",
        "event_id",
        "sales_type",
        "data_store",
        "gross_amount",
        "fee",
        "net_amount",
    )


@job
def payments_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Combine the GBP payments with the converted USD payments."""
    return merge_branches(payments_currency_split(spark, tables), PAYMENTS)


@job
def sales_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Combine the cash sales with the card sales net of fees."""
    return merge_branches(sales_type_split(spark, tables), SALES)


@job
def payments_routed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the payments that the flow would deliver, each with its rails topic."""
    return route(read_events(spark, tables, PAYMENTS), PAYMENTS)


@job
def sales_routed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sales that the flow would deliver, each with its store topic."""
    return route(read_events(spark, tables, SALES), SALES)
