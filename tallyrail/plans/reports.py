"""Statements, settlement summaries and other reports on accepted payments and sales.

Each report pre-aggregates, so windows and rollups run on daily or account totals, not raw events.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    row_number,
    trunc,
    when,
)

from tallyrail.catalog import job
from tallyrail.flows import PAYMENTS, SALES, Flow
from tallyrail.functions.money import exact_sum, sum_or_zero
from tallyrail.functions.times import at_hour, date_of
from tallyrail.operators.frames import union_all
from tallyrail.operators.ordered import OrderedGroups, group_sum, running_sum
from tallyrail.operators.routing import key_by_sender
from tallyrail.plans.inputs import read_events, read_payments, read_sales
from tallyrail.sources.scratch import materialize

# Label for a rolled-up dimension in subtotal rows.
ALL = "ALL"


def build_daily_statements(payments: DataFrame) -> DataFrame:
    """Return the opening balance, amount sent and closing balance per sender and active day."""
    dated = key_by_sender(payments).withColumn("event_date", date_of("event_time"))
    daily_totals = dated.groupBy("account_id", "event_date").agg(
        count("*").alias("payments"), exact_sum("gbp_amount").alias("sent_amount")
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("event_date")
    return daily_totals.withColumn(
        "closing", F.sum("sent_amount").over(cumulative_window)
    ).selectExpr(
        "account_id",
        "event_date",
        "payments",
        "closing - sent_amount as opening",
        "sent_amount",
        "closing",
    )


def compute_net_positions(payments: DataFrame) -> DataFrame:
    """Return the sent, received and net amounts for each account."""
    legs = payments.selectExpr(
        "stack(2, from_account, gbp_amount, 0L, to_account, 0L, gbp_amount)"
        " as (account_id, sent, received)"
    )
    by_account = legs.filter("account_id is not null").groupBy("account_id")
    totals = by_account.agg(
        exact_sum("sent").alias("sent_amount"),
        exact_sum("received").alias("received_amount"),
    )
    return totals.selectExpr("*", "received_amount - sent_amount as net_amount")


def build_settlement_summary(payments: DataFrame) -> DataFrame:
    """Roll up payment counts, amounts and distinct senders by day, rail and currency."""
    dimensions = ["settlement_day", "rails", "currency"]
    dated = payments.withColumn("settlement_day", date_of("event_time"))
    sender_totals = dated.groupBy(*dimensions, "from_account").agg(
        count("*").alias("payments"), exact_sum("gbp_amount").alias("gbp_amount")
    )
    summary = sender_totals.rollup(*dimensions).agg(
        F.sum("payments").alias("payments"),
        exact_sum("gbp_amount").alias("gbp_amount"),
        count_distinct("from_account").alias("senders"),
    )
    return summary.filter("payments > 0").withColumns(
        {name: _fill_subtotal_label(name) for name in dimensions}
    )


def compute_bilateral_netting(payments: DataFrame) -> DataFrame:
    """Return the total in each direction and the net amount to settle per rail and account pair."""
    is_a_to_b = col("from_account") < col("to_account")
    amount = col("gbp_amount")
    by_pair = payments.filter("from_account != to_account").groupBy(
        "rails",
        least("from_account", "to_account").alias("account_a"),
        greatest("from_account", "to_account").alias("account_b"),
    )
    totals = by_pair.agg(
        count("*").alias("payments"),
        sum_or_zero(when(is_a_to_b, amount)).alias("a_to_b"),
        sum_or_zero(when(~is_a_to_b, amount)).alias("b_to_a"),
    )
    return totals.selectExpr("*", "a_to_b - b_to_a as net_amount")


def rank_top_senders(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top senders by amount for each rail and week (starting Monday).

    Spark pushes the rank filter down as a per-task limit before the shuffle, so the final sort
    processes ``top_n`` rows per task rather than every sender of the week.
    """
    weekly = key_by_sender(payments).withColumn(
        "week_start", trunc(date_of("event_time"), "week")
    )
    totals = weekly.groupBy("week_start", "rails", "account_id").agg(
        count("*").alias("payments"), exact_sum("gbp_amount").alias("gbp_amount")
    )
    rank_window = Window.partitionBy("week_start", "rails").orderBy(
        desc("gbp_amount"), "account_id"
    )
    ranked = totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        "week_start", "rails", "place", "account_id", "payments", "gbp_amount"
    )


def compute_daily_revenue(sales: DataFrame) -> DataFrame:
    """Return daily revenue and the exact median sale per class and store, with subtotals.

    Sales are scanned once into a count per amount, from which all metrics and subtotals derive.
    """
    amount_counts = sales.groupBy(
        date_of("event_time").alias("event_date"),
        "sales_class",
        "data_store",
        "sales_amount",
        "fee",
    ).agg(count("*").alias("sales"))
    expanded = materialize(amount_counts, "sale-amounts")
    for column in ("sales_class", "data_store"):
        expanded = expanded.withColumn(column, explode(array(column, lit(ALL))))

    group_keys = ["event_date", "sales_class", "data_store"]
    ranked = OrderedGroups.of(expanded, group_keys, "sales_amount").measure(
        position=running_sum("sales"), size=group_sum("sales")
    )
    return ranked.rows.groupBy(*group_keys).agg(
        expr("sum(sales) as sale_count"),
        expr("sum(if(sales_amount < 0, sales, 0)) as refunds"),
        exact_sum("sales * sales_amount").alias("gross_amount"),
        exact_sum("sales * fee").alias("fees"),
        exact_sum("sales * (sales_amount - fee)").alias("net_amount"),
        expr("min(if(2 * position >= size, sales_amount, null)) as median_amount"),
    )


def compute_hourly_volume(
    payment_events: DataFrame, sale_events: DataFrame
) -> DataFrame:
    """Return accepted payment and sales volume for all 24 hours of every date with any event."""
    events = union_all(
        [
            _select_hourly_values(
                payment_events, PAYMENTS, PAYMENTS.gbp_amount(), "gbp_amount"
            ),
            _select_hourly_values(sale_events, SALES, SALES.net_amount(), "net_amount"),
        ]
    )
    hourly_totals = events.groupBy("date", "hour").agg(
        count("gbp_amount").alias("payments"),
        exact_sum("gbp_amount").alias("gbp_amount"),
        count("net_amount").alias("sale_count"),
        exact_sum("net_amount").alias("net_amount"),
    )
    # Zero-fill gaps: explode each row to all 24 hours, counting its metrics only in its own hour.
    hour_grid = hourly_totals.withColumn("clock_hour", expr("explode(sequence(0, 23))"))
    is_event_hour = col("clock_hour") == col("hour")
    metrics = ["payments", "gbp_amount", "sale_count", "net_amount"]
    by_hour = hour_grid.groupBy(
        at_hour(col("date"), col("clock_hour")).alias("hour_start")
    )
    return by_hour.agg(
        *(sum_or_zero(when(is_event_hour, col(name))).alias(name) for name in metrics)
    )


@job
def account_daily_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Build a daily statement for each sender."""
    return build_daily_statements(read_payments(spark, tables))


@job
def account_net_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Report each account's net position, including the credits that the balance store omits."""
    return compute_net_positions(read_payments(spark, tables))


@job
def rails_settlement_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report daily settlement per rail and original currency, with subtotals and a grand total."""
    return build_settlement_summary(read_payments(spark, tables))


@job
def account_pair_netting(spark: SparkSession, tables: str) -> DataFrame:
    """Net the payments between each pair of accounts into one amount per rail."""
    return compute_bilateral_netting(read_payments(spark, tables))


@job
def top_senders_per_rail(spark: SparkSession, tables: str) -> DataFrame:
    """Report the top ten senders by amount for each rail and week."""
    return rank_top_senders(read_payments(spark, tables))


@job
def sales_takings_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report daily gross, fees, net, refunds and median sale by sales class and data store."""
    return compute_daily_revenue(read_sales(spark, tables))


@job
def flows_hourly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Report hourly payment and sales volume, including hours with no activity."""
    return compute_hourly_volume(
        read_events(spark, tables, PAYMENTS), read_events(spark, tables, SALES)
    )


def _fill_subtotal_label(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(ALL))


def _select_hourly_values(
    events: DataFrame, flow: Flow, value: Column, alias: str
) -> DataFrame:
    """Select each event's date, hour and value. The value is null unless the event is accepted."""
    return events.select(
        date_of("event_time").alias("date"),
        hour("event_time").alias("hour"),
        when(flow.is_supported() & flow.has_branch(), value).alias(alias),
    )
