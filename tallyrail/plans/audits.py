"""Financial audits: duplicate payments, rounding drift and audit sampling."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS, SALES, Flow
from tallyrail.functions.money import apply_rate, exact_sum
from tallyrail.functions.text import has_text
from tallyrail.functions.times import date_of
from tallyrail.operators.frames import union_all
from tallyrail.operators.routing import filter_accepted
from tallyrail.operators.sampling import stratified_sample
from tallyrail.plans.inputs import read_events, read_payments


def find_duplicate_ids(payments_df: DataFrame) -> DataFrame:
    """Find duplicate IDs among accepted payments and the amount by which they overstate balances.

    A single variant indicates exact duplicates; more mean the ID was reused for different content.
    """
    with_id_df = payments_df.filter(has_text("payment_id"))
    variants_df = with_id_df.groupBy(*PAYMENTS.fields, "gbp_amount").agg(
        count("*").alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    total_amount = exact_sum("copies * gbp_amount")
    id_stats_df = variants_df.groupBy("payment_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        (total_amount - min_by("gbp_amount", "first_seq")).alias("excess_amount"),
    )
    return id_stats_df.filter("copies > 1")


def compute_rounding_drift(events_df: DataFrame, flow: Flow) -> DataFrame:
    """Compute the daily difference between rounded and exact event amounts at the flow's rate."""
    amount = col(flow.amount_column)
    adjusted_df = filter_accepted(events_df, flow).filter(flow.is_adjusted())
    daily_df = adjusted_df.groupBy(date_of("event_time").alias("event_date")).agg(
        count("*").alias("records"),
        exact_sum(amount).alias("gross_amount"),
        exact_sum(apply_rate(amount, flow.rate)).alias("booked_amount"),
    )
    unrounded = col("gross_amount") * Decimal(str(flow.rate))
    return daily_df.withColumn(
        "drift", (col("booked_amount") - unrounded).cast("decimal(38,4)")
    )


@job
def payments_duplicate_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicate payment IDs, distinguishing resends from conflicting records."""
    return find_duplicate_ids(read_payments(spark, tables))


@job
def rounding_drift_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Report the daily rounding gain or loss on currency conversions and card fees."""
    return union_all(
        compute_rounding_drift(read_events(spark, tables, flow), flow).select(
            lit(adjustment).alias("adjustment"), "*"
        )
        for adjustment, flow in {"fx": PAYMENTS, "card_fee": SALES}.items()
    )


@job
def payments_audit_sample(
    spark: SparkSession, tables: str, one_in: int = 100
) -> DataFrame:
    """Take a reproducible random sample of accepted payments, stratified by rails and currency."""
    sample_df = stratified_sample(
        read_payments(spark, tables), ["rails", "currency"], "seq", one_in
    )
    return sample_df.select(
        "seq", "payment_id", "rails", "currency", "amount", "gbp_amount", "group_size"
    )
