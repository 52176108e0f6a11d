"""Risk checks that run outside the flow: reversal matching, velocity and amount outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_multiply

from tallyrail.catalog import job
from tallyrail.functions.times import epoch_micros, to_micros
from tallyrail.operators.ordered import (
    OrderedGroups,
    preceding_max,
    lower_medians,
    running_sum,
)
from tallyrail.operators.routing import key_by_sender
from tallyrail.operators.skew import join_keyed
from tallyrail.plans.inputs import read_payments
from tallyrail.sources.scratch import materialize


def match_reversals(payments: DataFrame) -> DataFrame:
    """Match each reversal (negative payment) to its original payment, if one is available.

    Matching is FIFO: a reversal takes the oldest unmatched earlier payment with the same accounts,
    currency and absolute amount. Running counts replace an explicit queue. The shortfall is
    cumulative reversals minus cumulative originals; a reversal is unmatched exactly when it raises
    the shortfall to a new positive maximum. The n-th matched reversal pairs with the n-th original.
    """
    match_keys = ["from_account", "to_account", "currency", "reversing_amount"]
    entries = payments.filter("amount != 0").selectExpr(
        "seq",
        "payment_id",
        "from_account",
        "to_account",
        "currency",
        "amount",
        "if(amount < 0, amount, -amount) as reversing_amount",
        "int(amount < 0) as is_reversal",
        "if(amount < 0, 1, -1) as step",
    )
    has_accounts = expr("from_account is not null and to_account is not null")
    null_account_reversals = entries.filter(~has_accounts).filter("amount < 0")
    entries = entries.filter(has_accounts)

    # Most payments are never reversed, so only rank the groups that contain a reversal.
    reversal_keys = materialize(
        entries.filter("amount < 0").select(*match_keys).distinct(), "queues"
    )
    candidates = join_keyed(
        entries, reversal_keys, match_keys, "left_semi", row_id=["seq"]
    )
    running_counts = (
        OrderedGroups.of(materialize(candidates, "queued"), match_keys, "seq")
        .measure(reversals=running_sum("is_reversal"), shortfall=running_sum("step"))
        .measure(worst_before=preceding_max("shortfall"))
        .rows.selectExpr("*", "greatest(worst_before, 0) as unmatched_before")
    )
    originals = running_counts.filter("amount > 0").selectExpr(
        *match_keys, "reversals - shortfall as turn", "seq as original_seq"
    )
    # Give each unmatched reversal a distinct negative `turn` so it cannot join to an original.
    reversals = running_counts.filter("amount < 0").selectExpr(
        "*",
        "if(shortfall > unmatched_before, -reversals, reversals - unmatched_before) as turn",
    )
    columns = ["seq", "payment_id", "from_account", "amount"]
    matched = reversals.join(originals, [*match_keys, "turn"], "left").select(
        *columns, "original_seq"
    )
    return matched.unionByName(
        null_account_reversals.select(*columns), allowMissingColumns=True
    )


def compute_payment_velocity(payments: DataFrame) -> DataFrame:
    """Return the sender's trailing 24-hour payment count and total as of each payment.

    A sliding window frame would be re-aggregated for every row. Instead, each payment is added to a
    running sum at its event time and subtracted a day later, which stays linear even for hot keys.
    """
    timestamped = key_by_sender(payments).withColumn(
        "start", epoch_micros("event_time")
    )
    deltas = timestamped.selectExpr(
        "seq",
        "account_id",
        "event_time",
        f"stack(2, start, 1, gbp_amount, start + {to_micros(timedelta(days=1))}, -1, -gbp_amount)"
        " as (instant, step, change)",
    )
    running_totals = OrderedGroups.of(
        deltas, ["account_id"], "instant", row_id="seq"
    ).measure(payments_24h=running_sum("step"), amount_24h=running_sum("change"))
    payment_rows = running_totals.rows.filter("step = 1")
    return payment_rows.select(
        "seq", "account_id", "event_time", "payments_24h", "amount_24h"
    )


def find_amount_outliers(
    payments: DataFrame, min_payments: int = 10, factor: float = 10
) -> DataFrame:
    """Return payments above ``factor`` times their sender's median positive payment.

    Only senders with at least ``min_payments`` positive payments are checked.
    """
    positive_payments = key_by_sender(payments).filter("gbp_amount > 0")
    amounts = positive_payments.selectExpr(
        "seq", "account_id", "gbp_amount", "1 as weight"
    )
    medians = lower_medians(
        amounts, ["account_id"], "gbp_amount", "weight", row_id="seq"
    )
    eligible_medians = materialize(
        medians.filter(col("size") >= min_payments), "medians"
    )
    with_median = join_keyed(
        positive_payments, eligible_medians, ["account_id"], row_id=["seq"]
    )
    outliers = with_median.filter(
        col("gbp_amount") > try_multiply("median", lit(factor))
    )
    return outliers.selectExpr(
        "seq", "payment_id", "account_id", "gbp_amount", "median as median_amount"
    )


@job
def payments_reversal_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Match each reversal to its original payment, keeping unmatched reversals in the result."""
    return match_reversals(read_payments(spark, tables))


@job
def payments_velocity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sender's trailing 24-hour spend at each payment, for spending limit checks."""
    return compute_payment_velocity(read_payments(spark, tables))


@job
def payments_amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find payments far above their sender's median, such as mistyped amounts."""
    return find_amount_outliers(read_payments(spark, tables))
